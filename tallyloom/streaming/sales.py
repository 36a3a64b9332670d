"""Daily sales by payment status, kept up to date from order versions read as a stream.

A version that is newer than all before it takes back what its order last added to the daily
table and adds its own row, so an order that changes status moves from one row to another.
Older versions and repeats change nothing, however late they come.

Every batch stores the versions that counted, each beside the one it replaced, and then a new
snapshot of the daily table.  A batch that runs again looks only at the batches before it, and
so gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.versions import latest_per_key
from tallyloom.sources.schemas import SHOP_SCHEMAS
from tallyloom.streaming.snapshots import publish, read_every, read_latest

DAILY_SCHEMA = "order_date date, financial_status string, orders bigint, revenue decimal(38,2), discounts decimal(38,2)"
VERSIONS = ("order_id long, updated_at timestamp, "
            "sale struct<order_date: date, financial_status: string, revenue: decimal(38,2), discounts: decimal(38,2)>")


def run_daily_sales(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Process every file of order versions available now and return the daily table.

    Days are those of UTC.  Rows that no order is left in disappear.
    """
    reader = spark.readStream.schema(SHOP_SCHEMAS["shop_orders"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    money = lambda c, name: F.col(c).cast("decimal(38,2)").alias(name)
    versions = reader.parquet(source_dir).select("order_id", "updated_at", F.struct(
        F.to_date("created_at").alias("order_date"), "financial_status", money("total_price", "revenue"), money("total_discounts", "discounts")).alias("sale"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = latest_per_key(batch, ["order_id"], "updated_at")
        known = read_every(session, f"{table_dir}/versions", VERSIONS, below=batch_id).join(newest.select("order_id"), "order_id", "left_semi")
        held = latest_per_key(known, ["order_id"], "updated_at").select("order_id", F.col("updated_at").alias("held_at"), F.col("sale").alias("held"))
        counted = newest.join(held, "order_id", "left").where("held_at is null or held_at < updated_at").drop("held_at")
        publish(counted, f"{table_dir}/versions", batch_id)

        sign = lambda sale, n: F.when(F.col(sale).isNotNull(), F.struct(F.lit(n).alias("n"), F.col(sale).alias("sale")))
        changes = (read_latest(session, f"{table_dir}/versions", below=batch_id + 1).select(F.explode(F.array_compact(F.array(sign("sale", 1), sign("held", -1)))).alias("c"))
                   .groupBy("c.sale.order_date", "c.sale.financial_status")
                   .agg(F.sum("c.n").alias("orders"), *[F.sum(F.col("c.n") * F.col(f"c.sale.{c}")).cast("decimal(38,2)").alias(c) for c in ("revenue", "discounts")]))
        before = read_latest(session, table_dir, DAILY_SCHEMA, below=batch_id)
        totals = ((changes if before is None else before.unionByName(changes)).groupBy("order_date", "financial_status")
                  .agg(F.sum("orders").alias("orders"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "discounts")]))
        publish(totals.where("orders > 0").coalesce(1), table_dir, batch_id)

    query = (versions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_latest(spark, table_dir, DAILY_SCHEMA)
    return spark.createDataFrame([], DAILY_SCHEMA) if latest is None else latest
