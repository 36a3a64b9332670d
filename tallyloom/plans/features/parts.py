"""Feature parts: one small table per entity, joined later into the line table.

Each part is aggregated to its own grain first (order, variant, customer,
ticket), so the wide join meets at most one row per key and side.  Parts that
only reshape a row (ticket conversations, order calendar fields) are pure
projections with no shuffle: message arrays are read with higher-order
functions instead of being exploded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.money import parse_money
from tallyloom.functions.text import elapsed_seconds, postcode_district, whole_days_elapsed
from tallyloom.operators.quantiles import median_and_count
from tallyloom.plans.features.sentiment import customer_scores, score_summary
from tallyloom.plans.finance.reports import first_landed_cost
from tallyloom.sources.dataset import ShopDataset

# Recency of email engagement is measured from this instant (UTC).
AS_OF = dt.datetime(2026, 6, 4, 0, 0, 0)

# Refund reasons behind the two refund-derived flags.
DAMAGE_REASON = "damaged_in_transit"
SIZE_REASONS = ("size_too_small", "size_too_large")


def _as_of_col(as_of: dt.datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


# Refunds -------------------------------------------------------------------

def first_refund_per_order(ds: ShopDataset) -> DataFrame:
    """Refund features per order from its first refund in file order, not the sum."""
    r = ds.table("refunds")
    per = r.groupBy("order_id").agg(
        F.min_by(F.struct("reason", "amount"), "row_seq").alias("first"),
        F.count(F.lit(1)).alias("refund_count"))
    reason = F.col("first.reason")
    return per.select(
        "order_id", F.lit(1).alias("has_refund"),
        F.coalesce(reason, F.lit("none")).alias("refund_reason"),
        parse_money(F.col("first.amount")).cast("double").alias("refund_amount"),
        F.coalesce(reason == DAMAGE_REASON, F.lit(False)).cast("int").alias("damaged_in_transit"),
        F.coalesce(reason.isin(*SIZE_REASONS), F.lit(False)).cast("int").alias("size_issue"),
        "refund_count")


# Stock -------------------------------------------------------------------

def variant_stock_features(ds: ShopDataset) -> DataFrame:
    """Latest stated stock, return rate (rows) and restock count per variant."""
    m = ds.table("stock_movements")
    has_balance = F.col("running_balance").isNotNull()
    per = m.groupBy("variant_id").agg(
        F.max_by(F.when(has_balance, F.col("running_balance")),
                 F.when(has_balance, F.struct("date", "row_seq"))).alias("latest"),
        F.count_if(F.col("type") == "return").alias("returns"),
        F.count_if(F.col("type") == "sale").alias("sales"),
        F.count_if(F.col("type") == "po_receipt").alias("restocks"))
    rate = F.when(F.col("sales") > 0, F.bround(F.col("returns") / F.col("sales"), 4)).otherwise(F.lit(0.0))
    return per.select("variant_id", F.coalesce(F.col("latest"), F.lit(0)).cast("bigint").alias("variant_latest_stock"),
                      rate.cast("double").alias("variant_return_rate"),
                      F.col("restocks").alias("variant_restock_count"))


# Email ---------------------------------------------------------------------

def customer_email_features(ds: ShopDataset, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Opens, clicks, distinct campaigns and whole days since the last event, per customer."""
    e = (ds.email_events().where((F.col("event_type") != "converted") & F.col("customer_id").isNotNull()))
    per = e.groupBy("customer_id").agg(
        F.count_if(F.col("event_type") == "opened").alias("email_open_count"),
        F.count_if(F.col("event_type") == "clicked").alias("email_click_count"),
        F.count_distinct("campaign_id").alias("email_campaign_count"),
        F.max("timestamp").alias("_last"))
    return per.select("customer_id", "email_open_count", "email_click_count", "email_campaign_count",
                      whole_days_elapsed(F.col("_last"), _as_of_col(as_of)).alias("days_since_last_email"))


# Support -------------------------------------------------------------------

def conversation_columns(messages: Column) -> dict[str, Column]:
    """Message counts, customer message length, escalations and first response time of a message array."""
    msgs = messages
    customer = F.filter(msgs, lambda m: m["sender"] == "customer")
    n_customer = F.size(customer)
    total_len = F.aggregate(customer, F.lit(0).cast("bigint"),
                            lambda acc, m: acc + F.coalesce(F.length(m["body"]), F.lit(0)).cast("bigint"))
    avg_len = F.when(n_customer > 0, F.bround(total_len / n_customer, 1)).otherwise(F.lit(0.0))
    escalations = F.size(F.filter(
        msgs, lambda m, i: (i > 0) & (m["sender"] == "human") & (F.get(msgs, i - 1)["sender"] == "bot")))
    first_customer = F.get(customer, 0)["timestamp"]
    first_reply = F.get(F.filter(msgs, lambda m: m["sender"].isin("bot", "human")), 0)["timestamp"]
    response = F.coalesce(F.greatest(elapsed_seconds(first_customer, first_reply), F.lit(0.0)), F.lit(0.0))
    return {"msg_count": F.size(msgs).cast("int"), "customer_msg_count": n_customer.cast("int"),
            "avg_customer_msg_length": avg_len.cast("double"), "n_escalations": escalations.cast("int"),
            "response_time_first_seconds": response.cast("double")}


def ticket_conversation_features(ds: ShopDataset) -> DataFrame:
    """Message counts, customer message length, escalations and first response time per ticket."""
    t = ds.table("support_tickets").where(F.size("messages") > 0)
    return t.select("ticket_id", *[c.alias(n) for n, c in conversation_columns(F.col("messages")).items()])


def order_support_features(ds: ShopDataset) -> DataFrame:
    """Ticket features per order from its first linked ticket (smallest ticket_id)."""
    t = ds.table("support_tickets").where(F.col("related_order_id").isNotNull())
    per = t.groupBy(F.col("related_order_id").alias("order_id")).agg(
        F.min_by(F.struct("category", "channel", "resolved_by", "resolution_time_minutes",
                          "satisfaction_rating"), "ticket_id").alias("first"),
        F.count(F.lit(1)).alias("ticket_count"))
    return per.select(
        "order_id", F.lit(1).alias("has_ticket"), F.col("first.category").alias("ticket_category"),
        F.col("first.channel").alias("support_channel"),
        F.coalesce(F.col("first.resolved_by"), F.lit("none")).alias("resolved_by"),
        F.coalesce(F.col("first.resolution_time_minutes"), F.lit(0.0)).alias("resolution_time_minutes"),
        F.col("first.satisfaction_rating").alias("satisfaction_rating"), "ticket_count")


def order_ticket_features(ds: ShopDataset) -> DataFrame:
    """Everything an order carries from its first linked ticket (smallest ticket_id), in one pass.

    Each ticket row is projected once into its fields, conversation measures
    and sentiment (pure projections of the row's message array), and one
    aggregate per order keeps the first ticket's values.  The columns are
    those of ``order_support_features`` (without the count) plus the
    conversation and sentiment measures, null where the ticket has no
    messages or no customer messages.
    """
    t = ds.table("support_tickets").where(F.col("related_order_id").isNotNull())
    has_msgs = F.size("messages") > 0
    conversation = {n: F.when(has_msgs, c) for n, c in conversation_columns(F.col("messages")).items()}
    scored = t.select(F.col("related_order_id").alias("order_id"), "ticket_id", "category", "channel",
                      "resolved_by", "resolution_time_minutes", "satisfaction_rating",
                      *[c.alias(n) for n, c in conversation.items()],
                      customer_scores(F.col("messages")).alias("_scores"))
    has_scores = F.size("_scores") > 0
    sentiment = {n: F.when(has_scores, c) for n, c in score_summary(F.col("_scores")).items()}
    measures = [*conversation, *sentiment]
    per_ticket = scored.select(*[c for c in scored.columns if c != "_scores"],
                               *[c.alias(n) for n, c in sentiment.items()])
    fields = ["category", "channel", "resolved_by", "resolution_time_minutes", "satisfaction_rating", *measures]
    per = per_ticket.groupBy("order_id").agg(F.min_by(F.struct(*fields), "ticket_id").alias("first"))
    return per.select(
        "order_id", F.lit(1).alias("has_ticket"), F.col("first.category").alias("ticket_category"),
        F.col("first.channel").alias("support_channel"),
        F.coalesce(F.col("first.resolved_by"), F.lit("none")).alias("resolved_by"),
        F.coalesce(F.col("first.resolution_time_minutes"), F.lit(0.0)).alias("resolution_time_minutes"),
        F.col("first.satisfaction_rating").alias("satisfaction_rating"),
        *[F.col(f"first.{m}").alias(m) for m in measures])


def first_ticket_per_order(ds: ShopDataset) -> DataFrame:
    """Each linked order's first ticket id: the ticket whose features the order carries."""
    t = ds.table("support_tickets").where(F.col("related_order_id").isNotNull())
    return t.groupBy(F.col("related_order_id").alias("order_id")).agg(F.min("ticket_id").alias("ticket_id"))


# Customers -------------------------------------------------------------------

def address_columns() -> list[Column]:
    """City and postcode district of a customer row; no other address detail."""
    return [F.coalesce(F.col("city"), F.lit("unknown")).alias("city"),
            postcode_district("postcode").alias("postcode_district")]


def customer_address_features(ds: ShopDataset) -> DataFrame:
    """City and postcode district per customer; no other address detail."""
    return ds.table("shop_customers").select("customer_id", *address_columns())


# Orders ------------------------------------------------------------------------

def order_calendar_and_price(o: DataFrame) -> list[Column]:
    """Calendar, discount and price-component columns of an order row."""
    discount = F.least(F.greatest(F.try_divide(F.col("total_discounts"), F.col("subtotal")), F.lit(0)), F.lit(1))
    return [
        F.month("created_at").cast("int").alias("order_month"),
        F.weekday("created_at").cast("int").alias("order_dayofweek"),
        F.hour("created_at").cast("int").alias("order_hour"),
        F.coalesce(discount, F.lit(0)).cast("double").alias("discount_pct"),
        (F.col("subtotal") + F.col("total_shipping") + F.col("total_tax") - F.col("total_discounts"))
        .cast("double").alias("price_components_sum"),
        F.col("discount_code").isNotNull().cast("int").alias("is_discounted"),
    ]


def order_derived_features(ds: ShopDataset) -> DataFrame:
    """Calendar, discount and price-component features per current order."""
    o = ds.orders("created_at", "subtotal", "total_discounts", "total_shipping", "total_tax", "discount_code")
    return o.select("order_id", *order_calendar_and_price(o))


# Purchasing ---------------------------------------------------------------------

def latest_po_per_variant(ds: ShopDataset) -> DataFrame:
    """Each variant's latest purchase order: greatest po_id as text, ties by row_seq."""
    p = ds.table("po_lines")
    return p.groupBy("variant_id").agg(F.max_by("po_id", F.struct("po_id", "row_seq")).alias("po_id"))


def supplier_features(ds: ShopDataset) -> DataFrame:
    """Supplier country, lead time and delivery delay from each variant's latest PO."""
    pos = ds.table("purchase_orders").select(
        "po_id", "supplier_country", "lead_time_days",
        F.coalesce(F.datediff("actual_delivery", "expected_delivery"), F.lit(0)).cast("bigint").alias("delay"))
    j = latest_po_per_variant(ds).join(pos, "po_id", "left")
    return j.select("variant_id", "po_id", "supplier_country", "lead_time_days",
                    F.coalesce(F.col("delay"), F.lit(0)).cast("bigint").alias("delivery_delay_days"))


def lead_time_median_and_lines(ds: ShopDataset) -> tuple[float | None, int]:
    """Exact median lead time over order lines, and the number of lines it covers.

    A supplier counts once per line.  Lines are counted per variant first, so
    the median runs over (lead time, line count) pairs with weights, never
    over one row per line.
    """
    lines_per_variant = ds.lines().groupBy("variant_id").agg(F.count(F.lit(1)).alias("lines"))
    lead = supplier_features(ds).select("variant_id", "lead_time_days").where(F.col("lead_time_days").isNotNull())
    weighted = lines_per_variant.join(lead, "variant_id").select("lead_time_days", "lines")
    median, used = median_and_count(weighted, "lead_time_days", "lines")
    return median, int(used)


def lead_time_median(ds: ShopDataset) -> DataFrame:
    """The line-weighted median lead time as a one-row table (median and lines used)."""
    median, used = lead_time_median_and_lines(ds)
    return ds.spark.createDataFrame([(median, used)], "lead_time_median double, lines_used bigint")


def line_margin_features(ds: ShopDataset) -> DataFrame:
    """Landed cost (first PO line) and estimated gross margin per order line."""
    j = ds.lines().select("line_item_id", "variant_id", "price").join(
        first_landed_cost(ds.table("po_lines")), "variant_id", "left")
    cost = F.col("cost").cast("double")
    price = F.col("price").cast("double")
    margin = F.coalesce(F.try_divide(price - cost, F.when(price != 0, price)), F.lit(0.0))
    return j.select("line_item_id", cost.alias("landed_cost_per_unit_gbp"), margin.alias("gross_margin_est"))


# Ads ----------------------------------------------------------------------------

def ads_daily_by_campaign(ds: ShopDataset) -> DataFrame:
    """Daily ad totals per platform, campaign and day, merging split rows."""
    a = ds.table("ad_daily").where(F.col("campaign_name").isNotNull())
    return a.groupBy("platform", "campaign_name", "date").agg(
        F.sum("spend_gbp").cast("decimal(38,2)").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))


AD_METRICS = ("spend", "impressions", "clicks", "conversions")


def ads_by_campaign_day(ds: ShopDataset) -> DataFrame:
    """One row per (campaign, day) with Google and Meta metrics side by side."""
    a = ds.table("ad_daily").where(F.col("campaign_name").isNotNull())
    aggs = []
    for platform in ("google", "meta"):
        on = F.col("platform") == platform
        aggs.append(F.sum(F.when(on, F.col("spend_gbp"))).cast("double").alias(f"{platform}_spend"))
        for m in AD_METRICS[1:]:
            aggs.append(F.sum(F.when(on, F.col(m))).cast("bigint").alias(f"{platform}_{m}"))
    return a.groupBy("campaign_name", "date").agg(*aggs)


def left_join_non_null(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                       null_buckets: int = 256) -> DataFrame:
    """Left join in which rows with a null key are spread out instead of piling up.

    Null keys never match, but a mostly-null column (guest orders, untagged
    campaigns) would hash every such row to one partition.  An extra join key
    is 0 for rows with keys (and on every right row) and, for rows missing a
    key, a bucket in 1..``null_buckets`` taken from a hash of the row's plain
    columns -- deterministic, so a recomputed task sends each row where it
    went before.  The left side is read once; nothing is split and unioned.
    """
    has_keys = None
    for k in left_keys:
        cond = F.col(k).isNotNull()
        has_keys = cond if has_keys is None else has_keys & cond
    plain = [F.col(f.name) for f in left.schema.fields
             if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    bucket = F.pmod(F.xxhash64(*plain), F.lit(null_buckets)) + 1 if plain else F.lit(1)
    lhs = left.withColumn("_spread", F.when(has_keys, F.lit(0)).otherwise(bucket).cast("int"))
    rhs = right.withColumn("_spread_r", F.lit(0))
    cond = [lhs[lk] == rhs[rk] for lk, rk in zip(left_keys, right_keys)] + [lhs["_spread"] == rhs["_spread_r"]]
    return lhs.join(rhs, cond, "left").drop(*[rhs[rk] for rk in right_keys]).drop("_spread", "_spread_r")


def line_ad_features(ds: ShopDataset) -> DataFrame:
    """Each line's order-day ad metrics of its order's campaign, per platform."""
    o = ds.orders("utm_campaign", "created_at").select(
        "order_id", F.col("utm_campaign").alias("campaign_name"), F.to_date("created_at").alias("date"))
    lines = ds.lines().select("line_item_id", "order_id").join(o, "order_id")
    ads = ads_by_campaign_day(ds)
    j = left_join_non_null(lines, ads, ["campaign_name", "date"], ["campaign_name", "date"])
    out = j.select("line_item_id",
                   *[F.coalesce(F.col(f"{p}_{m}"), F.lit(0.0 if m == "spend" else 0))
                     .cast("double" if m == "spend" else "bigint").alias(f"{p}_{m}")
                     for p in ("google", "meta") for m in AD_METRICS])
    return out.select(
        "line_item_id", *[f"{p}_{m}" for p in ("google", "meta") for m in AD_METRICS],
        (F.col("google_spend") + F.col("meta_spend")).alias("total_ad_spend"),
        (F.col("google_conversions") + F.col("meta_conversions")).alias("total_ad_conversions"))


# Lines with catalogue and customer attributes --------------------------------------

VARIANT_ATTRS = ("weight_grams", "inventory_quantity", "option1_value", "option2_value",
                 "product_type", "gender_segment", "collection")


def line_catalog_features(ds: ShopDataset) -> DataFrame:
    """Variant, product and order attributes per line by left joins."""
    v = ds.table("product_variants").select("variant_id", F.col("price").cast("double").alias("variant_price"),
                                            *VARIANT_ATTRS)
    o = ds.orders("utm_source", "utm_medium", "financial_status")
    l = ds.lines().select("line_item_id", "order_id", "variant_id", "quantity", F.col("price").cast("double"))
    j = l.join(v, "variant_id", "left").join(o, "order_id", "left")
    return j.select("line_item_id", "quantity", "price", "variant_price", *VARIANT_ATTRS,
                    "utm_source", "utm_medium", "financial_status")


def line_customer_features(ds: ShopDataset, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Customer, email and geography features per line through its order's customer."""
    o = ds.orders("customer_id").select("order_id", "customer_id")
    lines = ds.lines().select("line_item_id", "order_id").join(o, "order_id")
    c = ds.table("shop_customers").select(
        "customer_id", "orders_count", F.col("total_spent").cast("double").alias("total_spent"),
        "acquisition_source", F.coalesce(F.col("city"), F.lit("unknown")).alias("city"),
        postcode_district("postcode").alias("postcode_district"))
    email = customer_email_features(ds, as_of)
    per_customer = c.join(email, "customer_id", "full")
    j = left_join_non_null(lines, per_customer, ["customer_id"], ["customer_id"])
    return j.select(
        "line_item_id", "orders_count", "total_spent", "acquisition_source",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
          for n in ("email_open_count", "email_click_count", "email_campaign_count")],
        F.coalesce(F.col("days_since_last_email"), F.lit(999)).cast("bigint").alias("days_since_last_email"),
        F.coalesce(F.col("city"), F.lit("unknown")).alias("city"),
        F.coalesce(F.col("postcode_district"), F.lit("unknown")).alias("postcode_district"))


def lead_time_value(ds: ShopDataset) -> float | None:
    """The imputation value for missing lead times (exact line-weighted median)."""
    return lead_time_median_and_lines(ds)[0]


__all__ = [
    "AS_OF", "first_refund_per_order", "variant_stock_features", "customer_email_features",
    "ticket_conversation_features", "order_support_features", "first_ticket_per_order",
    "conversation_columns", "order_ticket_features", "address_columns",
    "customer_address_features", "order_derived_features", "supplier_features", "lead_time_median",
    "lead_time_median_and_lines", "lead_time_value",
    "line_margin_features", "ads_daily_by_campaign", "line_ad_features", "line_catalog_features",
    "line_customer_features",
]
