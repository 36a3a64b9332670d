"""Order-dependent operators that stay parallel under a global order.

File order (``row_seq``) or score order decides "first", "last", "previous"
and "running total".  A window with no partition runs in a single task, and a
window partitioned by a hot key (one bank account, one label) nearly so.
These operators cut the order into blocks, work inside each block in
parallel, and carry across block edges through a small table with one row
per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(order_col: str, *values: str) -> Column:
    """Struct of ``values`` from the row with the smallest ``order_col``."""
    return F.min_by(F.struct(*values), F.col(order_col))


def last_by(order_col: str | Column, *values: str) -> Column:
    """Struct of ``values`` from the row with the greatest ``order_col``."""
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    return F.max_by(F.struct(*values), order)


def previous_in_order(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                      value_cols: Sequence[str], block_size: int = 1_000_000,
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` holding each value of the previous row in order.

    Rows are ordered by the integer ``order_col`` within ``partition_cols``.
    The first row of each partition gets nulls and ``prev_<order_col>`` null,
    which is how callers recognise it.  Work runs per (partition, block of
    ``block_size`` consecutive order values), so one huge partition still
    spreads over many tasks.
    """
    parts = list(partition_cols)
    values = list(value_cols)
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    w = Window.partitionBy(*parts, "_blk").orderBy(order_col)
    carried = [order_col] + [v for v in values if v != order_col]
    inside = blocked.select("*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in carried])

    ends = (blocked.groupBy(*parts, "_blk")
            .agg(F.max_by(F.struct(*carried), F.col(order_col)).alias("_end")))
    wb = Window.partitionBy(*parts).orderBy("_blk")
    edges = ends.select(*parts, "_blk", F.lag("_end").over(wb).alias("_edge"))

    joined = inside.join(edges, [*parts, "_blk"], "left")
    first_in_block = F.col(f"_in_{order_col}").isNull()
    out = joined.select(
        *df.columns,
        *[F.when(first_in_block, F.col("_edge").getField(c)).otherwise(F.col(f"_in_{c}"))
          .alias(f"{prefix}{c}") for c in carried])
    return out


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False,
                   blocks: int = 256, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``cum_<col>`` in the order of ``order_col``.

    ``df`` should hold one row per distinct ``order_col`` value (aggregate
    first).  Blocks are cut at approximate quantiles of the order column, sums
    run inside each block in parallel, and each block adds the total of the
    blocks before it from a table of at most ``blocks`` rows.
    """
    sums = list(sum_cols)
    probs = [i / blocks for i in range(1, blocks)]
    # The cut points are at most ``blocks - 1`` doubles, fetched once.
    found = df.select(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()[0]
    cuts = sorted(set(found or []))
    value = F.col(order_col).cast("double")
    bounds = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    blk = F.size(F.filter(bounds, lambda b: b < value))
    if descending:
        blk = F.lit(blocks) - blk
    blocked = df.withColumn("_blk", blk)

    totals = blocked.groupBy("_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in sums])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = blocked.join(F.broadcast(offsets), "_blk", "left")
    return joined.select(*df.columns,
                         *[(F.sum(c).over(w) + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in sums])


def max_before_in_order(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str,
                        block_size: int = 1_000_000, out_col: str | None = None) -> DataFrame:
    """Add the greatest ``value_col`` among rows strictly earlier in ``order_col``.

    Within ``partition_cols``, rows with a smaller integer ``order_col`` count
    as earlier; rows sharing an order value do not see each other, so the
    result does not depend on how ties happen to be sorted.  The first rows of
    a partition get null.  As in ``previous_in_order``, the order is cut into
    blocks of ``block_size`` values: each block takes a running maximum inside
    itself and the maximum of all earlier blocks from a table with one row per
    (partition, block), so a partition holding most rows still spreads over
    many tasks.
    """
    parts = list(partition_cols)
    out = out_col or f"max_before_{value_col}"
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    inside_w = (Window.partitionBy(*parts, "_blk").orderBy(order_col)
                .rangeBetween(Window.unboundedPreceding, -1))
    inside = blocked.withColumn("_in", F.max(value_col).over(inside_w))

    block_max = blocked.groupBy(*parts, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    edges = block_max.select(*parts, "_blk", F.max("_bmax").over(earlier_blocks).alias("_edge"))

    joined = inside.join(edges, [*parts, "_blk"], "left")
    return joined.select(*df.columns, F.greatest("_in", "_edge").alias(out))


def totals_before_in_order(df: DataFrame, partition_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                           max_cols: Sequence[str] = (), block_size: int = 1_000_000, prefix: str = "before_") -> DataFrame:
    """Add ``before_<col>``: sums and maxima over the rows strictly earlier in ``order_col``.

    Rows with an equal integer ``order_col`` do not see each other.  Without
    earlier rows, and where those are all null, a sum is 0 and a maximum null.
    The order is cut into blocks as in ``max_before_in_order``, so a partition
    that holds most rows still spreads over many tasks.
    """
    parts = list(partition_cols)
    measures = [(F.sum, c) for c in sum_cols] + [(F.max, c) for c in max_cols]
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    earlier = Window.partitionBy(*parts, "_blk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    inside = blocked.select("*", *[of(c).over(earlier).alias(f"_in_{c}") for of, c in measures])

    totals = blocked.groupBy(*parts, "_blk").agg(*[of(c).alias(f"_all_{c}") for of, c in measures])
    earlier_blocks = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    edges = totals.select(*parts, "_blk", *[of(f"_all_{c}").over(earlier_blocks).alias(f"_edge_{c}") for of, c in measures])

    both = lambda c: F.coalesce(f"_in_{c}", F.lit(0)) + F.coalesce(f"_edge_{c}", F.lit(0))
    return inside.join(edges, [*parts, "_blk"], "left").select(
        *df.columns, *[both(c).alias(f"{prefix}{c}") for c in sum_cols],
        *[F.greatest(f"_in_{c}", f"_edge_{c}").alias(f"{prefix}{c}") for c in max_cols])
