"""How soon purchase orders turn back into cash: first-in-first-out matching of units bought and sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.dataset import ShopDataset

STOCK = ["variant_id", "location_id"]


def purchase_order_payback(ds: ShopDataset) -> DataFrame:
    """Units sold, stock cost tied up and days from payment to sale, per purchase order with receipts.

    The units received of a variant at a location are numbered in order of arrival, and so are
    those sold from them, so a receipt and a day's sales are intervals of unit numbers.  Where they
    overlap, that day sold units of that receipt.  Sales beyond all stock received so far came from
    older stock and take no number: their total is the highest lead that sales ever had over receipts.

    Sales are summed by day first, so the busiest variant leaves one row a day.
    """
    moves = ds.table("stock_movements").where(F.col("type").isin("po_receipt", "sale")).select(
        *STOCK, "date", "row_seq", "reference_id", (F.col("type") == "sale").alias("sale"), F.abs("quantity_delta").alias("units"))
    so_far = Window.partitionBy(*STOCK).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda sold: F.sum(F.sum(F.when(F.col("sale") == sold, F.col("units")).otherwise(0))).over(so_far)
    days = (moves.groupBy(*STOCK, "date").agg(total(True).alias("asked"), total(False).alias("received"))
            .withColumn("older", F.greatest(F.max(F.col("asked") - F.col("received")).over(so_far), F.lit(0)))
            .withColumn("sold_to", F.col("asked") - F.col("older"))
            .withColumn("sold_from", F.lag("sold_to", 1, 0).over(Window.partitionBy(*STOCK).orderBy("date")))
            .where("sold_to > sold_from").select(*STOCK, F.unix_date("date").alias("day"), "sold_from", "sold_to"))

    arrival = Window.partitionBy(*STOCK).orderBy("date", "row_seq").rowsBetween(Window.unboundedPreceding, 0)
    receipts = (moves.where("not sale").withColumn("last", F.sum("units").over(arrival)).withColumn("first", F.col("last") - F.col("units"))
                .withColumnRenamed("reference_id", "po_id"))
    received = receipts.groupBy("po_id", "variant_id").agg(F.sum("units").alias("received"))
    matched = F.least("last", "sold_to") - F.greatest("first", "sold_from")
    sold = (receipts.join(days, STOCK).where("first < sold_to and sold_from < last").withColumn("matched", matched)
            .groupBy("po_id", "variant_id").agg(F.sum("matched").alias("sold"), F.sum(F.col("matched") * F.col("day")).alias("sold_days")))
    quantity = F.sum("quantity_received")
    cost = ds.table("po_lines").groupBy("po_id", "variant_id").agg(
        F.try_divide(F.sum(F.col("quantity_received") * F.col("landed_cost_per_unit_gbp").cast("double")), quantity).alias("cost"))

    unsold = F.col("received") - F.coalesce("sold", F.lit(0))
    orders = (received.join(sold, ["po_id", "variant_id"], "left").join(cost, ["po_id", "variant_id"], "left")
              .groupBy("po_id").agg(F.sum("received").alias("units_received"), F.coalesce(F.sum("sold"), F.lit(0)).alias("units_sold"),
                                    F.sum(unsold * F.coalesce("cost", F.lit(0.0))).alias("unsold_cost"), F.sum("sold_days").alias("sold_days")))
    paid = (F.unix_date("deposit_paid_at") + F.unix_date("balance_paid_at")) / 2
    return (orders.join(ds.table("purchase_orders"), "po_id")
            .select("po_id", "units_received", "units_sold", (F.col("units_received") - F.col("units_sold")).alias("units_unsold"), "unsold_cost",
                    (F.try_divide("sold_days", "units_sold") - paid).alias("cycle_days")))
