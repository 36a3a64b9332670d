"""What winning customers costs, and when their orders have paid for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import parse_money
from tallyloom.functions.text import strip_ws, year_month
from tallyloom.plans.finance.reports import last_landed_cost
from tallyloom.sources.dataset import ShopDataset


def order_profits(ds: ShopDataset) -> DataFrame:
    """Gross profit per order of a known customer: discounted goods less refunds and the cost of its units."""
    refunds = ds.table("refunds").groupBy("order_id").agg(F.sum(parse_money("amount")).alias("refunded"))
    costs = (ds.lines().select("order_id", "variant_id", "quantity").join(last_landed_cost(ds.table("po_lines")), "variant_id")
             .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("cost")).alias("cost")))
    orders = ds.orders("customer_id", "created_at", "utm_campaign", "subtotal", "total_discounts").where("customer_id is not null")
    amount = lambda c: F.coalesce(F.col(c).cast("decimal(38,4)"), F.lit(0))
    profit = amount("subtotal") - amount("total_discounts") - amount("refunded") - amount("cost")
    return orders.join(refunds, "order_id", "left").join(costs, "order_id", "left").select(
        "order_id", "customer_id", "created_at", strip_ws("utm_campaign").alias("campaign_name"), profit.cast("decimal(38,4)").alias("profit"))


def acquisition_payback(ds: ShopDataset) -> DataFrame:
    """Per campaign and month of spending: customers won, their cost, their profit, and the day that covered it.

    The campaign and month of a customer's first order won them; the profit of all their orders
    counts, whatever brought those.  The running sum goes over days, not orders.
    """
    spend = (ds.table("ad_daily").where("campaign_name is not null").groupBy("campaign_name", year_month("date").alias("month"))
             .agg(F.sum("spend_gbp").cast("decimal(38,2)").alias("spend")))
    orders = order_profits(ds)
    won = orders.groupBy("customer_id").agg(F.min_by(F.struct("campaign_name", year_month("created_at").alias("month")), F.struct("created_at", "order_id")).alias("first"))
    cohort = ["campaign_name", "month"]
    of_customer = won.select("customer_id", "first.*").where("campaign_name is not null")
    customers = of_customer.groupBy(*cohort).agg(F.count(F.lit(1)).alias("new_customers"))
    daily = (orders.select("customer_id", F.to_date("created_at").alias("day"), "profit").join(of_customer, "customer_id")
             .groupBy(*cohort, "day").agg(F.sum("profit").alias("profit")))
    so_far = F.sum("profit").over(Window.partitionBy(*cohort).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    paid = (daily.withColumn("so_far", so_far).join(spend, cohort).groupBy(*cohort)
            .agg(F.sum("profit").alias("profit"), F.min(F.when(F.col("so_far") >= F.col("spend"), F.col("day"))).alias("paid_back_on")))
    return spend.join(customers, cohort, "left").join(paid, cohort, "left").select(
        *cohort, "spend", F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        (F.col("spend").cast("double") / F.col("new_customers")).alias("cost_per_customer"),
        F.coalesce("profit", F.lit(0)).cast("decimal(38,4)").alias("profit"), "paid_back_on")
