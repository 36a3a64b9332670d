"""Merge re-sent order versions into a current-orders table keyed by order_id.

The raw export re-sends an order whenever its status changes and sometimes
repeats a row exactly.  ``merge_order_versions`` folds a batch of such rows
into the stored state, which has two parts:

* ``current``   one row per order_id, the version with the greatest updated_at;
* ``versions``  the distinct (order_id, updated_at) pairs seen so far.

Both parts are merged with keyed aggregates over stored rows plus the batch
(a copy-on-write merge): the latest version per order, and a distinct over
version pairs.  The count of versions per order is a grouped count over the
pairs, so no step gathers an order's history into one list.  Merging is
commutative and idempotent -- any split of the input into batches, in any
order, and any rerun give the same tables -- and each merge is published as
a new snapshot version, so an interrupted merge leaves the previous one
current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.versions import latest_per_key
from tallyloom.sources.schemas import SHOP_SCHEMAS
from tallyloom.streaming.snapshots import latest_pointer, publish_parts, read_latest_part

ORDER_COLUMNS = [f.name for f in SHOP_SCHEMAS["shop_orders"].fields]


def merge_order_versions(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Fold ``batch`` (raw order rows) into the stored state and return the new current table."""
    rows = batch.select(*ORDER_COLUMNS)
    pairs = batch.select("order_id", "updated_at")
    ptr = latest_pointer(spark, table_dir)
    if ptr is not None:
        rows = read_latest_part(spark, table_dir, "current").select(*ORDER_COLUMNS).unionByName(rows)
        pairs = read_latest_part(spark, table_dir, "versions").unionByName(pairs)
    current = latest_per_key(rows, ["order_id"], "updated_at")
    versions = pairs.where(F.col("order_id").isNotNull()).distinct()
    publish_parts({"current": current, "versions": versions}, table_dir, 0 if ptr is None else ptr[0] + 1)
    return current_orders(spark, table_dir)


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current orders with ``versions``, the number of distinct versions seen."""
    current = read_latest_part(spark, table_dir, "current")
    counts = (read_latest_part(spark, table_dir, "versions").groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("versions")))
    return current.join(counts, "order_id", "left").select(
        *ORDER_COLUMNS, F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"))
