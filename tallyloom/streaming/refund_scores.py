"""Refund risk of new orders, scored from a stream of order versions with a saved model.

Every batch appends the scores of its orders, each at its newest version, as a snapshot of its
own; nothing is rewritten.  Readers take each order's newest version over all batches, so the
result is the same in whatever order and batches the versions come.  A batch that runs again after
a failure counts once.
"""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.versions import latest_per_key
from tallyloom.plans.modeling.refund_risk import ORDER_COLUMNS, refund_probability
from tallyloom.sources.dataset import ShopDataset
from tallyloom.sources.schemas import SHOP_SCHEMAS
from tallyloom.streaming.snapshots import publish, read_every

SCORES = "order_id long, updated_at timestamp, probability double"


def run_refund_scores(ds: ShopDataset, model: PipelineModel, source_dir: str, table_dir: str, checkpoint_dir: str, since: datetime.date,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Score the orders placed from ``since`` on in every file available now; returns all scores so far.

    Lines, variants and customers come from ``ds``.  Older orders are noted without a score, in case
    a version that was scored turns out not to be the newest.
    """
    reader = ds.spark.readStream.schema(SHOP_SCHEMAS["shop_orders"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def score(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select("order_id", "updated_at", *ORDER_COLUMNS), ["order_id"], "updated_at")
        is_new = F.col("created_at") >= F.lit(since)
        scored = refund_probability(ds, model, newest.where(is_new)).select("order_id", "updated_at", "probability")
        others = newest.where(~is_new).select("order_id", "updated_at", F.lit(None).cast("double").alias("probability"))
        publish(scored.unionByName(others), table_dir, batch_id)

    query = (reader.parquet(source_dir).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_scores(ds.spark, table_dir)


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order_id and probability of every order scored so far."""
    every = read_every(spark, table_dir, SCORES)
    return latest_per_key(every, ["order_id"], "updated_at").where("probability is not null").select("order_id", "probability")
