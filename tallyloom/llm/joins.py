"""Joins of rows with a table that was aggregated by the same keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``totals`` so that Spark can split a key that very many rows share.

    Adaptive execution splits a partition only where both sides come straight
    from a shuffle.  An aggregate by the same keys would lend its partitions to
    the join instead, and a hot key would stay in one task.  One more key, a bit
    that follows from the others, makes the join shuffle both sides.
    """
    tagged = [table.withColumn("joined_by", F.xxhash64(*keys) > 0) for table in (rows, totals)]
    return tagged[0].join(tagged[1], [*keys, "joined_by"], how).drop("joined_by")
