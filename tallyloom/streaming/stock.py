"""Current stock per variant and location from stock movements read as a stream.

The movements are read with Structured Streaming from Parquet files as they
land.  A stateful aggregation keyed by (variant_id, location_id) keeps the net
delta, row counts per movement type, the latest date, and the stated balance
of the last row (by date, then file position) that carries one.  No watermark
is set: late rows -- older dates arriving last -- still update their key, and
nothing is dropped for lateness.  The key space is the catalogue times the
stock locations, so the state stays bounded however long the stream runs.

Exactly once: the checkpoint records which files each micro-batch read and
the aggregation state after it; a restart resumes from there without counting
a row twice.  Each micro-batch publishes the complete aggregate as a new
snapshot version numbered by the batch id, so a replayed batch republishes
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ordered import max_before_in_order
from tallyloom.sources.schemas import SHOP_SCHEMAS
from tallyloom.streaming.snapshots import publish, read_latest

STOCK_SCHEMA = ("variant_id bigint, location_id bigint, net_delta bigint, movements bigint, sales bigint, "
                "returns bigint, receipts bigint, last_date date, stated_balance bigint")


def stock_aggregate(movements: DataFrame) -> DataFrame:
    """The per-(variant, location) stock aggregate; works on batch and streaming input."""
    has_balance = F.col("running_balance").isNotNull()
    return movements.groupBy("variant_id", "location_id").agg(
        F.sum("quantity_delta").cast("bigint").alias("net_delta"),
        F.count(F.lit(1)).alias("movements"),
        F.count_if(F.col("type") == "sale").alias("sales"),
        F.count_if(F.col("type") == "return").alias("returns"),
        F.count_if(F.col("type") == "po_receipt").alias("receipts"),
        F.max("date").alias("last_date"),
        F.max_by(F.when(has_balance, F.col("running_balance")),
                 F.when(has_balance, F.struct("date", "row_seq"))).alias("stated_balance"))


def late_movements(movements: DataFrame) -> DataFrame:
    """Movements that arrived after a later-dated movement of the same variant and location.

    Arrival order is file position (``row_seq``).  A row is late when some
    earlier-arriving row of its (variant, location) carries a later date;
    ``days_late`` is how far its date lies before the latest such date.
    These are the rows a stream without a watermark must still fold in.
    """
    m = movements.select("movement_id", "row_seq", "variant_id", "location_id", "date", "type", "quantity_delta")
    seen = max_before_in_order(m, ["variant_id", "location_id"], "row_seq", "date", out_col="latest_earlier_date")
    return (seen.where(F.col("latest_earlier_date") > F.col("date"))
            .withColumn("days_late", F.datediff("latest_earlier_date", "date")))


def movement_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Stock movements as a stream of Parquet files under ``source_dir``."""
    reader = (spark.readStream.schema(SHOP_SCHEMAS["stock_movements"]).option("pathGlobFilter", file_glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_stock_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Process every file available now, publish the aggregate, and return the latest table."""
    agg = stock_aggregate(movement_stream(spark, source_dir, file_glob, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(*[c.split()[0] for c in STOCK_SCHEMA.split(", ")]), table_dir, batch_id)

    query = (agg.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_latest(spark, table_dir, STOCK_SCHEMA)
    if latest is None:
        return spark.createDataFrame([], STOCK_SCHEMA)
    return latest
