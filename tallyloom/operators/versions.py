"""Keep one row per key: the latest version, or one of several exact copies.

Both are hash aggregates, so Spark combines map-side before the shuffle and
only one row per key and task crosses the network.  Callers project the
columns they need first: a column left out of the input is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows equal in key and version must be copies, so which copy wins does not
    matter.  Rows with a null version lose to any non-null version.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*rest), F.col(version_col)).alias("_latest")))
    return picked.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in rest]).select(*df.columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are exact copies."""
    return df.dropDuplicates(list(keys))
