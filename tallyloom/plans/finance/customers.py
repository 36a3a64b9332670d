"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.dataset import ShopDataset


def customer_cohorts(ds: ShopDataset) -> DataFrame:
    """Retention and revenue by month of first order, acquisition source and months since."""
    monthly = (ds.orders("customer_id", "created_at", "total_price").where("customer_id is not null")
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    sources = ds.table("shop_customers").groupBy("customer_id").agg(F.min("acquisition_source").alias("acquisition_source"))
    since = F.months_between("month", "first").cast("int")
    cohort = ["cohort_month", "acquisition_source"]
    grouped = (monthly.withColumn("first", first).join(sources, "customer_id", "left")
               .groupBy(F.date_format("first", "yyyy-MM").alias("cohort_month"), "acquisition_source", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    # Every customer of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy(*cohort))
    return grouped.withColumn("cohort_customers", size).select(
        *cohort, "months_since", "cohort_customers", "active_customers", "orders", "revenue", (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def products_bought_together(ds: ShopDataset) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    An order's products meet in one join; both single and total counts come
    from aggregates of the catalogue's size.
    """
    held = ds.table("order_lines").select("order_id", "product_id").distinct()
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.countDistinct("order_id").alias("total"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    named = lambda side: counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    lift = F.col("orders_together") * F.col("total").cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return (pairs.join(named("a"), "product_a").join(named("b"), "product_b").crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
