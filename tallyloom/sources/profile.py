"""Open-dataset report and the money-text quarantine job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import parse_money
from tallyloom.sources.dataset import ShopDataset
from tallyloom.sources.schemas import SHOP_TABLES

REPORT_SCHEMA = ("table_name string, present boolean, rows bigint, distinct_rows bigint, "
                 "null_keys bigint, repeated_keys bigint")


def table_health(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, rows after removing exact repeats, null and repeated first-column keys.

    The three measures come from three aggregates combined as scalar
    subqueries; each aggregate is partial per task before its shuffle.
    """
    key = df.columns[0]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"))
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
                .select(F.count(F.lit(1))).scalar())
    return counts.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows",
                         distinct_rows.alias("distinct_rows"), "null_keys", repeated.alias("repeated_keys"))


def open_shop_dataset(ds: ShopDataset) -> DataFrame:
    """Per expected table: present or not, with row, repeat and key-quality counts."""
    out = None
    for name in SHOP_TABLES:
        if ds.has(name):
            part = table_health(name, ds.table(name))
        else:
            part = ds.spark.createDataFrame([(name, False, 0, 0, 0, 0)], REPORT_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out


def typed_money_tables(ds: ShopDataset) -> dict[str, DataFrame]:
    """Refunds and bank rows with money text replaced by its exact value (junk as 0)."""
    r = ds.table("refunds")
    b = ds.table("bank_transactions")
    return {
        "refunds": r.withColumn("amount", parse_money("amount")),
        "bank_transactions": b.withColumn("amount_gbp", parse_money("amount_gbp"))
                              .withColumn("balance_gbp", parse_money("balance_gbp")),
    }


def write_money_quarantine(ds: ShopDataset, out_dir: str) -> DataFrame:
    """Write the quarantine of unreadable money text and the typed tables; return the quarantine."""
    from tallyloom.plans.finance.reports import money_text_quarantine

    quarantine = money_text_quarantine(ds)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    for name, df in typed_money_tables(ds).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/typed/{name}")
    return ds.spark.read.parquet(f"{out_dir}/quarantine")
