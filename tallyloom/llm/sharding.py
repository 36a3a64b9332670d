"""Shards that each hold the same mixture of sources as the whole table.

The rows of each source are shuffled by a seeded hash and ranked.  A row's rank
as a fraction of its source's size is its place in the mixture: sorted by it, the
sources interleave in proportion, and any stretch of the order has their shares.
The order is cut into stretches of equal length.

Ranks and places are numbered in buckets, of which there are about as many as each
has rows.  A small table of bucket sizes says where each bucket starts, so no source
and no order passes through one task.  Everything is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interleave_sources(documents: DataFrame, shards: int = 8, source_col: str = "source", seed: int = 42) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to every row of ``documents``.

    Shard sizes differ by one row at most, and each source has its share of every shard,
    give or take a few rows; very many small sources add a little to that.  The same table, seed and number of shards give the same result.
    All columns move along, twice; where only a digest of a long text is needed, take it before.

    Rows with a null source are a source of their own.  Rows that are equal in all columns
    are interchangeable.  Columns named shard or slot are replaced.  An empty table gives no rows.
    """
    total = documents.count()
    buckets = max(1, math.isqrt(total))
    hashed = [F.col(f"row.{f.name}") for f in documents.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    source = f"row.{source_col}"
    rows = (documents.select(F.struct("*").alias("row")).withColumn("draw", F.xxhash64(F.lit(seed), *hashed))
            .withColumn("source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
            .withColumn("bucket", F.pmod("draw", F.lit(buckets))))
    ranked = _number(rows, ["source"], "draw")
    # Each source starts at its own fraction of a step, or all small ones would meet in the middle.
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    mixed = (ranked.withColumn("fraction", (F.col("place") + start) / F.col("size"))
             .withColumn("bucket", F.least(F.floor(F.col("fraction") * buckets), F.lit(buckets - 1))).drop("place", "size"))
    placed = _number(mixed, [], "fraction", "draw")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    return placed.withColumn("shard", shard).select(
        *[F.col(f"row.{c}").alias(c) for c in documents.columns if c.lower() not in ("shard", "slot")],
        F.col("shard").cast("int").alias("shard"), F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot"))


def _number(rows: DataFrame, group: list[str], *order: str) -> DataFrame:
    """Add place, from 0 by bucket and ``order`` in each group, and the group's size."""
    sizes = rows.groupBy(*group, "bucket").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    inside = Window.partitionBy(*group, "bucket").orderBy(*order)
    return rows.join(starts, [*group, "bucket"]).withColumn("place", F.col("before") + F.row_number().over(inside) - 1).drop("before")
