"""Finance reports: revenue, cash and accrual P&L, fees, campaign return, costs.

Reports that combine several sources by month union their monthly partial
sums and group once; each source is aggregated map-side before the shuffle,
so the shuffle carries one row per month and task rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.money import is_plain_money, parse_money
from tallyloom.functions.text import bank_flag, bank_flags, clean_text, strip_ws, year_month
from tallyloom.operators.ordered import last_by
from tallyloom.sources.dataset import ShopDataset

D2 = T.DecimalType(38, 2)
D4 = T.DecimalType(38, 4)


def _zero(t=D4):
    return F.lit(0).cast(t)


def _month_union(*parts: DataFrame) -> DataFrame:
    """Union monthly partials that each carry every measure column (others 0)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_revenue(ds: ShopDataset) -> DataFrame:
    """Product revenue, units and distinct orders per order month.

    Lines count only when both their order and their variant exist.
    """
    o = ds.orders("created_at").select("order_id", year_month("created_at").alias("month"))
    v = ds.table("product_variants").select("variant_id")
    lines = ds.lines().select("order_id", "variant_id", "price", "quantity")
    j = lines.join(o, "order_id").join(v, "variant_id", "left_semi")
    return (j.groupBy("month")
            .agg(F.sum(F.col("price") * F.col("quantity")).cast(D2).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders")))


def cash_pnl_monthly(ds: ShopDataset) -> DataFrame:
    """Bank inflows and outflows per month and raw category."""
    b = ds.table("bank_transactions").select(year_month("date").alias("month"), "raw_category",
                                             parse_money("amount_gbp").alias("a"))
    g = b.groupBy("month", "raw_category").agg(
        F.sum(F.when(F.col("a") > 0, F.col("a")).otherwise(0)).alias("inflow"),
        F.sum(F.when(F.col("a") < 0, -F.col("a")).otherwise(0)).alias("outflow"),
        F.count(F.lit(1)).alias("rows"))
    return g.select("month", "raw_category", F.col("inflow").cast(D2).alias("inflow"),
                    F.col("outflow").cast(D2).alias("outflow"),
                    (F.col("inflow") - F.col("outflow")).cast(D2).alias("net"), "rows")


def last_landed_cost(po_lines: DataFrame) -> DataFrame:
    """Each variant's landed cost on its last purchase-order line in file order."""
    return (po_lines.groupBy("variant_id")
            .agg(F.max_by("landed_cost_per_unit_gbp", "row_seq").alias("cost")))


def first_landed_cost(po_lines: DataFrame) -> DataFrame:
    """Each variant's landed cost on its first purchase-order line in file order."""
    return (po_lines.groupBy("variant_id")
            .agg(F.min_by("landed_cost_per_unit_gbp", "row_seq").alias("cost")))


def accrual_pnl_monthly(ds: ShopDataset) -> DataFrame:
    """Net sales less refunds less cost of units sold (at last landed cost) per month."""
    o = ds.orders("created_at", "subtotal", "total_discounts")
    sales = o.select(year_month("created_at").alias("month"),
                     (F.col("subtotal") - F.col("total_discounts")).cast(D4).alias("net_sales"),
                     _zero().alias("refunds"), _zero().alias("cogs"))
    refunds = ds.table("refunds").select(year_month("created_at").alias("month"), _zero().alias("net_sales"),
                                         parse_money("amount").cast(D4).alias("refunds"), _zero().alias("cogs"))
    costed = (ds.lines().select("order_id", "variant_id", "quantity")
              .join(last_landed_cost(ds.table("po_lines")), "variant_id", "left")
              .join(o.select("order_id", year_month("created_at").alias("month")), "order_id"))
    cogs = costed.select("month", _zero().alias("net_sales"), _zero().alias("refunds"),
                         F.coalesce(F.col("quantity") * F.col("cost"), _zero()).cast(D4).alias("cogs"))
    m = _month_union(sales, refunds, cogs).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("net_sales", "refunds", "cogs")])
    return m.select("month", F.col("net_sales").cast(D2).alias("net_sales"),
                    F.col("refunds").cast(D2).alias("refunds"), F.col("cogs").cast(D4).alias("cogs"),
                    (F.col("net_sales") - F.col("refunds") - F.col("cogs")).cast(D4).alias("gross_profit"))


def implied_payment_fees(ds: ShopDataset) -> DataFrame:
    """Payment fees implied per month: order takings less refunds less payouts."""
    gross = ds.orders("created_at", "total_price").select(
        year_month("created_at").alias("month"), F.col("total_price").cast(D4).alias("gross"),
        _zero().alias("refunds"), _zero().alias("payouts"))
    refunds = ds.table("refunds").select(year_month("created_at").alias("month"), _zero().alias("gross"),
                                         parse_money("amount").cast(D4).alias("refunds"), _zero().alias("payouts"))
    payouts = (ds.table("bank_transactions").where(bank_flag("is_payout"))
               .select(year_month("date").alias("month"), _zero().alias("gross"), _zero().alias("refunds"),
                       parse_money("amount_gbp").cast(D4).alias("payouts")))
    m = _month_union(gross, refunds, payouts).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("gross", "refunds", "payouts")])
    return m.select("month", *[F.col(c).cast(D2).alias(c) for c in ("gross", "refunds", "payouts")],
                    (F.col("gross") - F.col("refunds") - F.col("payouts")).cast(D2).alias("fees"))


def campaign_return(ds: ShopDataset) -> DataFrame:
    """Ad spend per campaign against claimed conversions and orders tagged with it."""
    ads = ds.table("ad_daily").where(F.col("campaign_name").isNotNull())
    spend = ads.groupBy("platform", "campaign_name").agg(
        F.sum("spend_gbp").alias("spend"), F.sum("conversions").alias("claimed_conversions"),
        F.sum("conversion_value_gbp").alias("claimed_value"))
    tagged = (ds.orders("utm_campaign", "total_price")
              .select(strip_ws("utm_campaign").alias("campaign_name"), "total_price")
              .where(F.col("campaign_name").isNotNull())
              .groupBy("campaign_name").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")))
    j = spend.join(tagged, "campaign_name", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    return j.select("platform", "campaign_name", F.col("spend").cast(D2).alias("spend"),
                    F.col("claimed_conversions").cast("bigint").alias("claimed_conversions"),
                    F.col("claimed_value").cast(D2).alias("claimed_value"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    revenue.cast(D2).alias("revenue"),
                    F.try_divide(revenue.cast("double"), F.col("spend").cast("double")).alias("roas"))


def bank_category_flags(ds: ShopDataset) -> DataFrame:
    """Six independent category flags per bank row from its description."""
    return ds.table("bank_transactions").select("row_seq", *bank_flags("description"))


def known_campaigns(ds: ShopDataset) -> DataFrame:
    """Distinct campaign names known to the ad platforms and the email tool."""
    ads = ds.table("ad_daily").select(F.col("campaign_name").alias("campaign"),
                                      F.lit(True).alias("in_ads"), F.lit(False).alias("in_email"))
    email = ds.table("email_events").select(F.col("campaign_id").alias("campaign"),
                                            F.lit(False).alias("in_ads"), F.lit(True).alias("in_email"))
    return (ads.unionByName(email).where(F.col("campaign").isNotNull())
            .groupBy("campaign").agg(F.max("in_ads").alias("in_ads"), F.max("in_email").alias("in_email")))


def variant_landed_costs(ds: ShopDataset) -> DataFrame:
    """First and last landed cost per variant in purchase-order line file order."""
    p = ds.table("po_lines")
    return p.groupBy("variant_id").agg(
        F.min_by("landed_cost_per_unit_gbp", "row_seq").alias("first_cost"),
        F.max_by("landed_cost_per_unit_gbp", "row_seq").alias("last_cost"),
        F.count(F.lit(1)).alias("po_line_count"),
        F.count_distinct("landed_cost_per_unit_gbp").alias("distinct_costs"))


def approx_monthly_median_order(ds: ShopDataset, accuracy: int = 10_000) -> DataFrame:
    """Approximate median order total per month with an exact order count.

    ``percentile_approx`` keeps a bounded sketch per month, so a month of any
    size is summarised in fixed memory; its rank error is at most
    n / accuracy, within 1% of the month's orders at the default.
    """
    o = ds.orders("created_at", "total_price")
    return (o.groupBy(year_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.percentile_approx(F.col("total_price").cast("double"), 0.5, accuracy).alias("median_total")))


def discount_code_usage(ds: ShopDataset) -> DataFrame:
    """Orders and revenue per trimmed, case-sensitive discount code."""
    o = ds.orders("discount_code", "total_price").select(clean_text("discount_code").alias("code"), "total_price")
    return (o.where(F.col("code").isNotNull()).groupBy("code")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(D2).alias("revenue")))


def email_attributed_orders(ds: ShopDataset) -> DataFrame:
    """Orders and revenue per email campaign for orders whose source is the email tool."""
    o = ds.orders("utm_source", "utm_campaign", "total_price")
    email = o.where(F.lower(strip_ws("utm_source")) == "klaviyo")
    return (email.groupBy(clean_text("utm_campaign").alias("campaign"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(D2).alias("revenue")))


def cost_of_goods_sold(ds: ShopDataset) -> DataFrame:
    """Cost of units sold at last landed cost, with gross margin on discounted sales.

    Lines are summed per variant before the cost lookup, so a variant that sells a lot is one row there.
    """
    sold = ds.lines().groupBy("variant_id").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    costed = sold.join(last_landed_cost(ds.table("po_lines")), "variant_id", "left")
    line_side = costed.select((F.col("units") * F.col("cost")).cast(D4).alias("cogs"),
                              F.when(F.col("cost").isNull(), F.col("lines")).otherwise(0).alias("uncosted"), _zero().alias("sales"))
    order_side = ds.orders("subtotal", "total_discounts").select(
        _zero().alias("cogs"), F.lit(0).cast("bigint").alias("uncosted"),
        (F.col("subtotal") - F.col("total_discounts")).cast(D4).alias("sales"))
    t = line_side.unionByName(order_side).agg(
        F.coalesce(F.sum("cogs"), _zero()).alias("cogs"), F.coalesce(F.sum("uncosted"), F.lit(0)).alias("uncosted"),
        F.coalesce(F.sum("sales"), _zero()).alias("sales"))
    margin = F.when(F.col("sales") > 0,
                    F.bround((F.col("sales") - F.col("cogs")) / F.col("sales") * 100, 1))
    return t.select(F.col("cogs").cast(D4).alias("cogs"), F.col("uncosted").cast("bigint").alias("uncosted_lines"),
                    F.col("sales").cast(D2).alias("sales"), margin.cast(T.DecimalType(10, 1)).alias("margin_pct"))



def monthly_cogs_by_variant(ds: ShopDataset) -> DataFrame:
    """Units sold and their cost per order month and variant, at last landed cost.

    The detail behind the cost line of the accrual P&L: summing ``cogs`` over
    a month's variants gives that month's cost of units sold.  Lines count
    only when their order exists; a variant with no purchase-order line keeps
    its units with null ``unit_cost`` and ``cogs``.  Lines are summed per
    (month, variant) before the cost lookup, so the join carries one row per
    month and variant rather than one per line.
    """
    o = ds.orders("created_at").select("order_id", year_month("created_at").alias("month"))
    sold = (ds.lines().select("order_id", "variant_id", "quantity").join(o, "order_id")
            .groupBy("month", "variant_id").agg(F.sum("quantity").alias("units")))
    costed = sold.join(last_landed_cost(ds.table("po_lines")), "variant_id", "left")
    return costed.select("month", "variant_id", F.col("units").cast("bigint").alias("units"),
                         F.col("cost").alias("unit_cost"),
                         (F.col("units") * F.col("cost")).cast(D4).alias("cogs"))


def campaign_daily_attribution(ds: ShopDataset) -> DataFrame:
    """Ad spend per advertised campaign and day beside the orders tagged with it that day.

    Both sides are summed per (campaign, day) before they meet, then joined
    full outer: a day with spend but no orders, or orders but no spend, keeps
    its row, which is what shows attribution lag.  Only campaigns that an ad
    platform reports are kept; order tags are compared after stripping white
    space, and spend is summed over platforms.
    """
    ads = ds.table("ad_daily").where(F.col("campaign_name").isNotNull())
    spend = ads.groupBy("campaign_name", F.col("date").alias("day")).agg(
        F.sum("spend_gbp").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("claimed_conversions"))
    tagged = (ds.orders("utm_campaign", "created_at", "total_price")
              .select(strip_ws("utm_campaign").alias("campaign_name"), F.to_date("created_at").alias("day"),
                      "total_price")
              .where(F.col("campaign_name").isNotNull())
              .groupBy("campaign_name", "day")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")))
    advertised = ads.select("campaign_name").distinct()
    tagged = tagged.join(advertised, "campaign_name", "left_semi")
    j = spend.join(tagged, ["campaign_name", "day"], "full")
    return j.select("campaign_name", "day",
                    F.coalesce(F.col("spend"), F.lit(0)).cast(D2).alias("spend"),
                    F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                    F.coalesce(F.col("claimed_conversions"), F.lit(0)).cast("bigint").alias("claimed_conversions"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(D2).alias("revenue"))


def inventory_value(ds: ShopDataset) -> DataFrame:
    """Value of positive stated stock at each variant's last landed cost."""
    v = (ds.table("product_variants").where(F.col("inventory_quantity") > 0)
         .select("variant_id", "inventory_quantity")
         .join(last_landed_cost(ds.table("po_lines")), "variant_id", "left"))
    costed = F.col("cost").isNotNull()
    return v.agg(
        F.coalesce(F.sum(F.when(costed, F.col("inventory_quantity") * F.col("cost"))), _zero()).cast(D4).alias("value"),
        F.coalesce(F.sum(F.when(costed, F.col("inventory_quantity"))), F.lit(0)).cast("bigint").alias("units"),
        F.count_if(~costed).alias("uncosted_variants"))


def accounts_payable(ds: ShopDataset) -> DataFrame:
    """Amount still owed on purchase orders with no balance payment date."""
    p = ds.table("purchase_orders").where(F.col("balance_paid_at").isNull())
    owed = F.when(F.col("deposit_paid_at").isNotNull(), F.col("total_cost_gbp") / F.lit(2)).otherwise(
        F.col("total_cost_gbp"))
    return p.agg(F.coalesce(F.sum(owed), F.lit(0)).cast(T.DecimalType(38, 3)).alias("payable"),
                 F.count(F.lit(1)).alias("open_pos"),
                 F.count_if(F.col("deposit_paid_at").isNotNull()).alias("deposit_paid_pos"))


MONEY_TEXT_COLUMNS = (
    ("refunds", "amount", "refund_id"),
    ("bank_transactions", "amount_gbp", "row_seq"),
    ("bank_transactions", "balance_gbp", "row_seq"),
)


def money_text_quarantine(ds: ShopDataset) -> DataFrame:
    """Raw money values that do not read as plain numbers, with the 0 used instead."""
    out = None
    for table, column, row_id in MONEY_TEXT_COLUMNS:
        if not ds.has(table):
            continue
        t = ds.table(table)
        bad = t.where(~is_plain_money(column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(row_id).cast("bigint").alias("row_id"), F.col(column).alias("raw_text"),
            parse_money(column).alias("parsed_as"))
        out = bad if out is None else out.unionByName(bad)
    return out
