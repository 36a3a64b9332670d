"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.joins import join_hot
from tallyloom.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns a, b) with the smallest node it can reach.

    Two steps alternate until the links stop changing.  First every node hands
    its larger neighbours to its smallest one, then it hands its smaller ones
    to the smallest.  Each component shrinks to a star around its smallest
    node in a number of turns that grows with the logarithm of its width.  The links of
    a node meet only in aggregates and joins, which Spark can split, so a node
    with very many links is no problem.  Every turn is written to the shared
    folder, which keeps plans short and survives lost executors.

    Returns node and component, without nodes that have no link.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, turn = None, 0
    while True:
        path = f"{folder}/turn={turn}"
        links.write.parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen, turn = state, turn + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = join_hot(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = join_hot(large, least, ["a"]).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(least).distinct()
