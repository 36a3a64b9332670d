"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import shared_dir
from tallyloom.sources.dataset import ShopDataset

MEASURES = ("recency_days", "orders", "spend")


def customer_measures(ds: ShopDataset, as_of: datetime.date) -> DataFrame:
    """Days since the last order, number of orders and total spend of every customer with an order."""
    return (ds.orders("customer_id", "created_at", "total_price").where("customer_id is not null").groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.to_date(F.max("created_at"))).alias("recency_days"), F.count("*").alias("orders"),
                 F.sum("total_price").cast("decimal(38,2)").alias("spend")))


def segment_customers(ds: ShopDataset, as_of: datetime.date, segments: int = 5, starts: int = 4) -> DataFrame:
    """``customer_measures`` with a segment from 1, numbered by falling mean spend.

    K-means on the logarithms of the three measures, each scaled to mean 0 and deviation 1.  Logarithms keep
    a few very large customers from taking a segment for themselves.  Spark samples starting centres far apart
    and updates them over all customers; the best of several ``starts`` counts.
    """
    shared_dir(ds.spark)
    measures = customer_measures(ds, as_of).checkpoint(eager=True)
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in MEASURES]
    scale = measures.select(*logs).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    if scale["avg_orders"] is None:
        return measures.withColumn("segment", F.lit(None).cast("int"))
    scaled = [((log - scale[f"avg_{c}"]) / (scale[f"stddev_pop_{c}"] or 1.0)).alias(f"scaled_{c}") for c, log in zip(MEASURES, logs)]
    points = VectorAssembler(inputCols=[f"scaled_{c}" for c in MEASURES], outputCol="features").transform(measures.select("*", *scaled))
    points = points.select("customer_id", *MEASURES, "features").checkpoint(eager=True)
    fitted = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-5, predictionCol="cluster").fit(points) for seed in range(starts)]
    found = min(fitted, key=lambda model: model.summary.trainingCost).transform(points)
    order = Window.orderBy(F.col("mean_spend").desc(), "cluster")  # a row per segment
    names = found.groupBy("cluster").agg(F.avg("spend").alias("mean_spend")).select("cluster", F.row_number().over(order).alias("segment"))
    return found.join(F.broadcast(names), "cluster").select("customer_id", *MEASURES, "segment")
