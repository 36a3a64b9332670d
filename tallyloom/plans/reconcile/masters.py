"""Checks of the small master tables against the orders and purchase orders that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import exceeds_tolerance
from tallyloom.functions.text import strip_ws
from tallyloom.plans.reconcile.summary import Rule
from tallyloom.sources.dataset import ShopDataset


def discount_code_breaks(ds: ShopDataset) -> DataFrame:
    """Discount codes whose stated usage differs from the number of orders that carry them."""
    used = (ds.orders("discount_code").groupBy(strip_ws("discount_code").alias("code")).agg(F.count(F.lit(1)).alias("n")).where("code is not null"))
    orders_using = F.coalesce("n", F.lit(0)).cast("bigint")
    return (ds.table("discount_codes").select("code", "usage_count").join(used, "code", "left")
            .select("code", "usage_count", orders_using.alias("orders_using"), (F.col("usage_count") - orders_using).alias("diff")).where("diff <> 0"))


def email_campaign_breaks(ds: ShopDataset) -> DataFrame:
    """Email campaigns whose stated orders or revenue differ from the orders tagged with them."""
    tagged = (ds.orders("utm_source", "utm_campaign", "total_price").where(F.lower(strip_ws("utm_source")) == "klaviyo")
              .groupBy(strip_ws("utm_campaign").alias("campaign_id")).agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue")))
    orders, revenue = F.coalesce("n", F.lit(0)).cast("bigint"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    return (ds.table("email_campaigns").join(tagged, "campaign_id", "left")
            .select("campaign_id", "attributed_orders", orders.alias("matched_orders"), "attributed_revenue_gbp", revenue.alias("matched_revenue"))
            .where((F.col("attributed_orders") != F.col("matched_orders")) | exceeds_tolerance(F.col("attributed_revenue_gbp"), F.col("matched_revenue"))))


def supplier_terms_breaks(ds: ShopDataset) -> DataFrame:
    """Purchase-order fields that differ from the supplier master, a row per field.

    A purchase order of an unknown supplier gives one row for ``supplier_id``.
    """
    fields = {"country": "supplier_country", "payment_terms": "payment_terms", "lead_time_days": "lead_time_days", "currency": "currency"}
    master = ds.table("suppliers").select(F.col("supplier_id").alias("known"), *[F.col(f).cast("string").alias(f"s_{f}") for f in fields])
    compared = [F.struct(F.lit(f).alias("field"), F.col(f"s_{f}").alias("expected"), F.col(of).cast("string").alias("actual")) for f, of in fields.items()]
    unknown = F.struct(F.lit("supplier_id").alias("field"), F.lit(None).cast("string").alias("expected"), F.col("supplier_id").alias("actual"))
    differing = F.filter(F.array(*compared), lambda x: ~x["expected"].eqNullSafe(x["actual"]))
    joined = ds.table("purchase_orders").join(master, F.col("supplier_id") == F.col("known"), "left")
    return (joined.select("po_id", F.explode(F.when(F.col("known").isNull(), F.array(unknown)).otherwise(differing)).alias("x"))
            .select("po_id", "x.*").distinct())


def order_discount_terms(ds: ShopDataset) -> DataFrame:
    """Type and value of each order's discount code, looked up exactly as stored; ``none`` and 0 without one."""
    codes = ds.table("discount_codes").select("code", "type", "value")
    return ds.orders("discount_code").join(codes, F.col("discount_code") == F.col("code"), "left").select(
        "order_id", F.coalesce("type", F.lit("none")).alias("discount_type"), F.coalesce("value", F.lit(0)).cast("decimal(18,2)").alias("discount_value"))


MASTER_RULES = (
    Rule("discount_code_breaks", discount_code_breaks, ("discount_codes", "shop_orders")),
    Rule("email_campaign_breaks", email_campaign_breaks, ("email_campaigns", "shop_orders")),
    Rule("supplier_terms_breaks", supplier_terms_breaks, ("suppliers", "purchase_orders")),
)
