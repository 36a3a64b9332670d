"""What to reorder, and what being out of stock has cost."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.plans.features import parts
from tallyloom.plans.finance.demand import daily_units
from tallyloom.sources.dataset import ShopDataset

STOCK = ["variant_id", "location_id"]


def reorder_plan(ds: ShopDataset, last_day: datetime.date, days: int = 90) -> DataFrame:
    """Reorder, hold or clear each variant, by how long its stock lasts at the rate of the last ``days`` days.

    Stock includes what open purchase orders still bring.  A variant that runs out before its
    supplier could deliver is reordered, up to its sales in that time; one that doesn't sell is cleared.
    """
    first_day = last_day - datetime.timedelta(days=days - 1)
    sold = daily_units(ds).where(F.col("date").between(first_day, last_day)).groupBy("variant_id").agg(F.sum("units").alias("units"))
    opened = ds.table("purchase_orders").where("status = 'open'").select("po_id")
    coming = ds.table("po_lines").join(opened, "po_id", "left_semi").groupBy("variant_id").agg(F.sum("quantity_received").alias("coming"))
    lead = parts.supplier_features(ds).select("variant_id", F.col("lead_time_days").alias("lead"))
    plan = (ds.table("product_variants").select("variant_id", "status", "inventory_quantity").join(sold, "variant_id", "left")
            .join(coming, "variant_id", "left").join(lead, "variant_id", "left")
            .select("variant_id", "status", "inventory_quantity", F.coalesce("units", F.lit(0)).alias("units_90d"),
                    (F.greatest("inventory_quantity", F.lit(0)) + F.coalesce("coming", F.lit(0))).alias("available"),
                    F.coalesce(F.col("lead").cast("double"), F.lit(parts.lead_time_value(ds)).cast("double")).alias("lead_time_days"))
            .withColumn("days_of_cover", F.try_divide(days * F.col("available"), F.col("units_90d")).cast("double")))
    short = (F.col("status") == "active") & (F.col("days_of_cover") < F.col("lead_time_days"))
    decision = F.when(short, "reorder").when((F.col("inventory_quantity") > 0) & (F.col("units_90d") == 0), "clear").otherwise("hold")
    missing = F.ceil(F.col("units_90d") * F.col("lead_time_days") / days - F.col("available"))
    return plan.select("variant_id", "units_90d", "available", "lead_time_days", "days_of_cover", decision.alias("decision"),
                       F.when(short, missing).otherwise(0).cast("long").alias("reorder_units"))


def stockout_losses(ds: ShopDataset, last_day: datetime.date, usual_days: int = 28) -> DataFrame:
    """Each stretch of days without stock, and the sales missed at the rate of the ``usual_days`` days before.

    Movements become one row a day before any ordering, so a busy variant's history stays as short as the calendar.
    """
    moves = ds.table("stock_movements").where(F.col("date") <= F.lit(last_day))
    levels = (moves.where("running_balance is not null").groupBy(*STOCK, "date").agg(F.max_by("running_balance", "row_seq").alias("stock")))
    by_day = Window.partitionBy(*STOCK).orderBy("date")
    empty = F.col("stock") <= 0
    stretches = (levels.withColumn("next", F.lead("date").over(by_day)).withColumn("starts", (empty & ~F.coalesce(F.lag(empty).over(by_day), F.lit(False))).cast("int"))
                 .withColumn("stretch", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).where(empty)
                 .groupBy(*STOCK, "stretch").agg(F.min("date").alias("start_date"), F.max_by(F.coalesce(F.date_sub("next", 1), F.lit(last_day)), "date").alias("end_date")))
    sales = (moves.where("type = 'sale'").groupBy(*STOCK, "date").agg(F.sum(F.abs("quantity_delta")).alias("units"))
             .select(*[F.col(c).alias(f"sale_{c}") for c in (*STOCK, "date")], "units"))
    near = ((F.col("sale_variant_id") == F.col("variant_id")) & (F.col("sale_location_id") == F.col("location_id"))
            & F.col("sale_date").between(F.date_sub("start_date", usual_days), F.col("end_date")))
    before = F.col("sale_date") < F.col("start_date")
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0))
    found = (stretches.join(sales, near, "left").groupBy(*STOCK, "start_date", "end_date")
             .agg((units(before) / usual_days).alias("daily_units"), units(~before).alias("sold"))
             .withColumn("days", F.datediff("end_date", "start_date") + 1)
             .withColumn("missed_units", F.greatest(F.col("days") * F.col("daily_units") - F.col("sold"), F.lit(0.0))))
    prices = ds.table("product_variants").select("variant_id", F.col("price").cast("double").alias("price"))
    return found.join(prices, "variant_id", "left").select(*STOCK, "start_date", "days", "daily_units", "missed_units", (F.col("missed_units") * F.col("price")).alias("missed_revenue"))
