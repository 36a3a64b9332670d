"""Versioned table snapshots with an append-only pointer log.

A table lives in a folder: every publish writes a complete snapshot to
``data/v=<version>/run=<token>`` and then appends one row (version, token) to
``pointer``.  Readers take the pointer row with the greatest version.  A
writer that dies before appending its pointer row leaves an orphan folder no
reader looks at; a version written twice (a replayed stream batch) holds the
same rows under both tokens.  Nothing is ever overwritten or deleted, so the
publish is safe to repeat and to interrupt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_SCHEMA = "version long, token string"


def latest_pointer(spark: SparkSession, table_dir: str, below: int | None = None):
    """(version, token) of the newest published snapshot, or of the newest with a version below ``below``; None without one."""
    try:
        log = spark.read.schema(POINTER_SCHEMA).json(f"{table_dir}/pointer")
    except AnalysisException:
        return None
    if below is not None:
        log = log.where(F.col("version") < below)
    row = log.orderBy(F.col("version").desc(), F.col("token")).limit(1).collect()
    return (row[0]["version"], row[0]["token"]) if row else None


def read_latest(spark: SparkSession, table_dir: str, schema=None, below: int | None = None) -> DataFrame | None:
    ptr = latest_pointer(spark, table_dir, below)
    if ptr is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir}/data/v={ptr[0]}/run={ptr[1]}")


def _record(spark: SparkSession, table_dir: str, version: int, token: str) -> None:
    (spark.createDataFrame([(int(version), token)], POINTER_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{table_dir}/pointer"))


def publish_parts(parts: dict[str, DataFrame], table_dir: str, version: int) -> None:
    """Write several tables as one snapshot version, then record it once all are written."""
    token = uuid.uuid4().hex
    spark = None
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{table_dir}/data/v={version}/run={token}/{name}")
        spark = df.sparkSession
    _record(spark, table_dir, version, token)


def read_latest_part(spark: SparkSession, table_dir: str, name: str) -> DataFrame | None:
    ptr = latest_pointer(spark, table_dir)
    if ptr is None:
        return None
    return spark.read.parquet(f"{table_dir}/data/v={ptr[0]}/run={ptr[1]}/{name}")


def publish(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` and record it in the pointer log."""
    token = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table_dir}/data/v={version}/run={token}")
    _record(df.sparkSession, table_dir, version, token)


def read_every(spark: SparkSession, table_dir: str, schema: str, below: int | None = None) -> DataFrame:
    """The rows of all published versions (or those below ``below``) together, each version once; no rows before the first."""
    if latest_pointer(spark, table_dir, below) is None:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(POINTER_SCHEMA).json(f"{table_dir}/pointer")
    if below is not None:
        log = log.where(F.col("version") < below)
    published = log.groupBy(F.col("version").alias("v")).agg(F.min("token").alias("run"))
    rows = spark.read.schema(f"{schema}, v long, run string").parquet(f"{table_dir}/data")
    return rows.join(published, ["v", "run"], "left_semi").drop("v", "run")
