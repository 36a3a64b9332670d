"""Features of order lines as they stood when the order was placed.

A model trained on today's totals learns from what happened after the order.  Here every
feature counts only what happened strictly before it, so rows never change as data is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import totals_before_in_order
from tallyloom.sources.dataset import ShopDataset

NEVER = 999  # days since the last e-mail of a customer who got none
DAY = 86_400_000_000  # in microseconds
COUNTS = ("orders", "spend", "refunds", "opens", "clicks")


def customer_history(ds: ShopDataset) -> DataFrame:
    """Per order of a known customer, what that customer had done before it."""
    orders = ds.orders("customer_id", "created_at", "total_price").where("customer_id is not null")
    of_refunds = ds.table("refunds").select("order_id", F.col("created_at").alias("refunded_at")).join(orders.select("order_id", "customer_id"), "order_id")
    mails = ds.email_events().where("customer_id is not null")

    def events(rows: DataFrame, at: str, **given) -> DataFrame:
        """Rows on one time line; a measure that is not given is 0."""
        measures = [F.coalesce(given.get(c, F.lit(0)), F.lit(0)).cast("decimal(38,2)" if c == "spend" else "long").alias(c) for c in COUNTS]
        return rows.select("customer_id", F.unix_micros(at).alias("at"), given.get("order", F.lit(None)).cast("long").alias("order_id"),
                           given.get("mail", F.lit(None)).cast("long").alias("mail"), *measures)

    is_type = lambda name: (F.col("event_type") == name).cast("long")
    line = (events(orders, "created_at", order=F.col("order_id"), orders=F.lit(1), spend=F.col("total_price"))
            .unionByName(events(of_refunds, "refunded_at", refunds=F.lit(1)))
            .unionByName(events(mails, "timestamp", mail=F.unix_micros("timestamp"), opens=is_type("opened"), clicks=is_type("clicked"))))
    told = totals_before_in_order(line, ["customer_id"], "at", COUNTS, ["mail"], block_size=30 * DAY).where("order_id is not null")
    return told.select("order_id", *[f"before_{c}" for c in COUNTS], F.floor((F.col("at") - F.col("before_mail")) / DAY).alias("days"))


def variant_history(ds: ShopDataset, sold: DataFrame) -> DataFrame:
    """Share of returns to sales before each (variant_id, date) of ``sold``."""
    moves = ds.table("stock_movements").where(F.col("type").isin("sale", "return")).groupBy("variant_id", "date").agg(
        F.count_if(F.col("type") == "sale").alias("sales"), F.count_if(F.col("type") == "return").alias("returns"))
    asked = sold.select("variant_id", "date").distinct().select("*", F.lit(0).alias("sales"), F.lit(0).alias("returns"), F.lit(True).alias("asked"))
    days = moves.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("day", F.unix_date("date"))
    told = totals_before_in_order(days, ["variant_id"], "day", ["sales", "returns"], block_size=365).where("asked")
    rate = F.when(F.col("before_sales") > 0, F.bround(F.col("before_returns") / F.col("before_sales"), 4)).otherwise(0.0)
    return told.select("variant_id", "date", rate.alias("variant_return_rate"))


def line_history_features(ds: ShopDataset) -> DataFrame:
    """One row per order line whose order exists; guests have no history."""
    orders = ds.orders("created_at").select("order_id", F.to_date("created_at").alias("date"))
    lines = ds.lines().select("line_item_id", "order_id", "variant_id").join(orders, "order_id")
    count = lambda c: F.coalesce(f"before_{c}", F.lit(0))
    return (lines.join(customer_history(ds), "order_id", "left").join(variant_history(ds, lines), ["variant_id", "date"], "left")
            .select("line_item_id", count("orders").cast("long").alias("prior_orders"), count("spend").cast("decimal(38,2)").alias("prior_spend"),
                    count("refunds").cast("long").alias("prior_refunds"), count("opens").cast("long").alias("email_open_count"),
                    count("clicks").cast("long").alias("email_click_count"), F.coalesce("days", F.lit(NEVER)).cast("int").alias("days_since_last_email"),
                    F.coalesce("variant_return_rate", F.lit(0.0)).alias("variant_return_rate")))
