"""Reconciliation rules: cross-table accounting and integrity checks to the penny.

Each rule takes a ``ShopDataset`` and returns its violations as a DataFrame
(empty when the books agree).  Amounts are exact decimals; money text is
parsed with ``parse_money`` and compared with a one-penny tolerance, so a
difference of exactly 0.01 passes.

Plan shape: every rule aggregates each side by its key before joining, so the
join sees one row per key and side; "months on either side" comparisons union
the two monthly aggregates and group once instead of a full outer join.
Lookups that are a few rows per key (costs per variant, orders per campaign)
are left to adaptive execution, which broadcasts them when they are small at
run time and otherwise splits skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.money import exceeds_tolerance, half_even_pence, parse_money
from tallyloom.functions.text import bank_flag, clean_text, strip_ws, year_month
from tallyloom.operators.ordered import previous_in_order
from tallyloom.sources.dataset import ShopDataset

AMOUNT = T.DecimalType(38, 2)


def _zero():
    return F.lit(0).cast(T.DecimalType(18, 2))


def _dec(c, t=AMOUNT):
    return (F.col(c) if isinstance(c, str) else c).cast(t)


# Orders and lines ----------------------------------------------------------

def line_totals(lines: DataFrame) -> DataFrame:
    """Sum of price x quantity per order over its lines."""
    return lines.groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("computed"))


def order_subtotal_breaks(ds: ShopDataset) -> DataFrame:
    """Orders whose stated subtotal differs from their lines by more than a penny."""
    orders = ds.orders("subtotal")
    joined = orders.join(line_totals(ds.lines()), "order_id", "left")
    computed = F.coalesce(F.col("computed"), _zero())
    return (joined.where(exceeds_tolerance(F.col("subtotal"), computed))
            .select("order_id", _dec("subtotal").alias("stated"), _dec(computed).alias("computed"),
                    _dec(F.col("subtotal") - computed).alias("diff")))


def order_total_breaks(ds: ShopDataset) -> DataFrame:
    """Orders whose total is not subtotal - discounts + shipping + tax."""
    o = ds.orders("subtotal", "total_discounts", "total_shipping", "total_tax", "total_price")
    computed = F.col("subtotal") - F.col("total_discounts") + F.col("total_shipping") + F.col("total_tax")
    return (o.where(exceeds_tolerance(F.col("total_price"), computed))
            .select("order_id", _dec("total_price").alias("stated"), _dec(computed).alias("computed"),
                    _dec(F.col("total_price") - computed).alias("diff")))


def customer_total_breaks(ds: ShopDataset) -> DataFrame:
    """Customers whose stated order count or total spent disagrees with their orders."""
    per_customer = (ds.orders("customer_id", "total_price").where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("spent")))
    c = ds.table("shop_customers").select("customer_id", "orders_count", "total_spent")
    j = c.join(per_customer, "customer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    spent = F.coalesce(F.col("spent"), _zero())
    checks = F.array(
        F.struct(F.lit("orders_count").alias("check"), _dec("orders_count").alias("stated"),
                 _dec(n).alias("computed"), (F.col("orders_count") != n).alias("bad")),
        F.struct(F.lit("total_spent").alias("check"), _dec("total_spent").alias("stated"),
                 _dec(spent).alias("computed"), exceeds_tolerance(F.col("total_spent"), spent).alias("bad")))
    return (j.select("customer_id", F.explode(checks).alias("c"))
            .where(F.coalesce(F.col("c.bad"), F.lit(True)))
            .select("customer_id", "c.check", "c.stated", "c.computed"))


# Stock movements ----------------------------------------------------------

def _movement_totals(ds: ShopDataset, kind: str, value) -> DataFrame:
    m = ds.table("stock_movements").where(F.col("type") == kind)
    return (m.select(strip_ws("reference_id").alias("ref"), "variant_id", value.alias("q"))
            .groupBy("ref", "variant_id").agg(F.sum("q").alias("actual")))


def sale_movement_breaks(ds: ShopDataset) -> DataFrame:
    """(order, variant) pairs whose line quantity is not matched by sale movements."""
    expected = (ds.lines().groupBy("order_id", "variant_id").agg(F.sum("quantity").alias("expected"))
                .withColumn("ref", F.col("order_id").cast("string")))
    actual = _movement_totals(ds, "sale", F.abs(F.col("quantity_delta")))
    j = expected.join(actual, ["ref", "variant_id"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return (j.where(F.col("expected") != act)
            .select("order_id", "variant_id", F.col("expected").cast("bigint").alias("expected"), act.alias("actual")))


def receipt_movement_breaks(ds: ShopDataset) -> DataFrame:
    """(received PO, variant) pairs whose received quantity differs from receipt movements."""
    received = ds.table("purchase_orders").where(F.col("status") == "received").select("po_id")
    expected = (ds.table("po_lines").join(received, "po_id", "left_semi")
                .groupBy("po_id", "variant_id").agg(F.sum("quantity_received").alias("expected")))
    actual = _movement_totals(ds, "po_receipt", F.col("quantity_delta")).withColumnRenamed("ref", "po_id")
    j = expected.join(actual, ["po_id", "variant_id"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return (j.where(F.col("expected") != act)
            .select("po_id", "variant_id", F.col("expected").cast("bigint").alias("expected"), act.alias("actual")))


# A JSON array of strings and numbers, with nothing before or after it.  Possessive repeats keep long lists off the stack.
UNIT = r'(?:"(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
UNIT_LIST = rf"^\s*+\[\s*+(?:{UNIT}(?:\s*+,\s*+{UNIT})*+)?\s*+\]\s*+$"


def refund_units(refunds: DataFrame) -> DataFrame:
    """One row per returned unit listed in a refund's JSON array of variant ids.

    Elements may be strings or numbers; each is one unit, so a repeated id is
    two units.  Blank, malformed or non-array text lists no units.  Strings stay
    as they are; numbers are written in plain digits, without an exponent.
    """
    text = F.when(F.col("refund_line_items").rlike(UNIT_LIST), F.col("refund_line_items"))
    units = refunds.select("refund_id", "order_id", F.posexplode(F.arrays_zip(
        F.from_json(text, T.ArrayType(T.StringType())).alias("id"), F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)).alias("written"))).alias("pos", "unit"))
    number = ~F.col("unit.written").startswith('"') & F.col("unit.written").rlike(r"[eE]|\.0+$")
    plain = F.when(number, F.col("unit.written").try_cast("decimal(38,0)").cast("string"))
    return units.select("refund_id", (F.col("pos") + 1).cast("int").alias("unit_no"), "order_id", F.coalesce(plain, F.col("unit.id")).alias("variant_id"))


def return_movement_breaks(ds: ShopDataset) -> DataFrame:
    """(order, variant) pairs whose refunded units differ from return movements."""
    expected = (refund_units(ds.table("refunds")).groupBy("order_id", "variant_id")
                .agg(F.count(F.lit(1)).alias("expected"))
                .withColumn("ref", F.col("order_id").cast("string")))
    actual = (_movement_totals(ds, "return", F.col("quantity_delta"))
              .withColumn("variant_id", F.col("variant_id").cast("string")))
    j = expected.join(actual, ["ref", "variant_id"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return (j.where(F.col("expected") != act)
            .select("order_id", "variant_id", F.col("expected").cast("bigint").alias("expected"), act.alias("actual")))


def stock_level_breaks(ds: ShopDataset) -> DataFrame:
    """Variants whose stated inventory is not the signed sum of their movements."""
    moved = ds.table("stock_movements").groupBy("variant_id").agg(F.sum("quantity_delta").alias("computed"))
    v = ds.table("product_variants").select("variant_id", "inventory_quantity")
    j = v.join(moved, "variant_id", "left")
    computed = F.coalesce(F.col("computed"), F.lit(0)).cast("bigint")
    return (j.where(~F.col("inventory_quantity").eqNullSafe(computed))
            .select("variant_id", F.col("inventory_quantity").alias("stated"), computed.alias("computed")))


# Bank against the books ---------------------------------------------------

def bank_with_amounts(ds: ShopDataset) -> DataFrame:
    """Bank rows with parsed amount and balance."""
    return ds.table("bank_transactions").select(
        "row_seq", "account_id", "date", "description", "raw_category",
        parse_money("amount_gbp").alias("amount"), parse_money("balance_gbp").alias("balance"))


def _monthly_compare(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Months present on either side, absent = 0; rows where the sides differ by over a penny."""
    both = (left.select("month", F.col("v").alias("a"), F.lit(None).cast("decimal(38,4)").alias("b"))
            .unionByName(right.select("month", F.lit(None).cast("decimal(38,4)").alias("a"), F.col("v").alias("b"))))
    m = both.groupBy("month").agg(F.coalesce(F.sum("a"), F.lit(0)).alias("a"),
                                  F.coalesce(F.sum("b"), F.lit(0)).alias("b"))
    return (m.where(exceeds_tolerance(F.col("a"), F.col("b")))
            .select("month", _dec("a").alias(left_name), _dec("b").alias(right_name)))


def _bank_monthly_abs(ds: ShopDataset, flag: str) -> DataFrame:
    b = bank_with_amounts(ds).where(bank_flag(flag))
    return b.groupBy(year_month("date").alias("month")).agg(F.sum(F.abs("amount")).cast("decimal(38,4)").alias("v"))


def refunds_vs_bank_monthly(ds: ShopDataset) -> DataFrame:
    """Months where refunds issued differ from refund outflows on the statement."""
    r = (ds.table("refunds").groupBy(year_month("created_at").alias("month"))
         .agg(F.sum(parse_money("amount")).cast("decimal(38,4)").alias("v")))
    return _monthly_compare(r, _bank_monthly_abs(ds, "is_refund"), "refunds_total", "bank_total")


def _ad_spend_monthly(ds: ShopDataset, platform: str) -> DataFrame:
    a = ds.table("ad_daily").where(F.col("platform") == platform)
    return a.groupBy(year_month("date").alias("month")).agg(F.sum("spend_gbp").cast("decimal(38,4)").alias("v"))


def google_spend_vs_bank(ds: ShopDataset) -> DataFrame:
    """Months where Google ad spend differs from Google ad charges on the statement."""
    return _monthly_compare(_ad_spend_monthly(ds, "google"), _bank_monthly_abs(ds, "is_google_ads"),
                            "spend_total", "bank_total")


def meta_spend_vs_bank(ds: ShopDataset) -> DataFrame:
    """Months where Meta ad spend differs from Meta ad charges on the statement."""
    return _monthly_compare(_ad_spend_monthly(ds, "meta"), _bank_monthly_abs(ds, "is_meta_ads"),
                            "spend_total", "bank_total")


def refunds_before_order(ds: ShopDataset) -> DataFrame:
    """Refunds dated strictly before the order they refund."""
    o = ds.orders("created_at").select("order_id", F.col("created_at").alias("order_at"))
    r = ds.table("refunds").select("refund_id", "order_id", F.col("created_at").alias("refund_at"))
    return (r.join(o, "order_id").where(F.col("refund_at") < F.col("order_at"))
            .select("refund_id", "order_id", "refund_at", "order_at"))


# Campaigns ------------------------------------------------------------------

def known_campaign_names(ds: ShopDataset) -> DataFrame:
    """Distinct campaign names known to the ad platforms and the email tool, as stored.

    An absent source counts as knowing no names.
    """
    parts = []
    if ds.has("ad_daily"):
        parts.append(ds.table("ad_daily").select(F.col("campaign_name").alias("campaign")))
    if ds.has("email_events"):
        parts.append(ds.table("email_events").select(F.col("campaign_id").alias("campaign")))
    if not parts:
        return ds.spark.createDataFrame([], "campaign string")
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return names.where(F.col("campaign").isNotNull()).distinct()


def order_campaigns(ds: ShopDataset) -> DataFrame:
    """Trimmed, non-blank order campaigns with the number of orders carrying each."""
    o = ds.orders("utm_campaign").select(clean_text("utm_campaign").alias("campaign"))
    return o.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(F.count(F.lit(1)).alias("orders"))


def utm_orphan_campaigns(ds: ShopDataset) -> DataFrame:
    """Order campaign names that no ad platform or email campaign knows."""
    return order_campaigns(ds).join(known_campaign_names(ds), "campaign", "left_anti").select("campaign", "orders")


def converting_campaigns_without_orders(ds: ShopDataset) -> DataFrame:
    """Ad campaigns claiming conversions that no order carries, awareness campaigns excluded."""
    ads = ds.table("ad_daily").where(F.col("campaign_name").isNotNull())
    per = (ads.groupBy(F.col("campaign_name").alias("campaign"))
           .agg(F.sum("conversions").alias("conversions"),
                F.max(F.coalesce(F.lower(F.col("campaign_objective")) == "awareness", F.lit(False)))
                .alias("awareness")))
    converting = per.where((F.col("conversions") > 0) & ~F.col("awareness"))
    ordered = order_campaigns(ds).select("campaign")
    return converting.join(ordered, "campaign", "left_anti").select("campaign", F.col("conversions").cast("bigint"))


def months_without_subscription(ds: ShopDataset) -> DataFrame:
    """Months with orders but no email-tool subscription charge on the statement."""
    order_months = ds.orders("created_at").select(year_month("created_at").alias("month")).distinct()
    charged = (ds.table("bank_transactions").where(bank_flag("is_email_tool"))
               .select(year_month("date").alias("month")).distinct())
    return order_months.join(charged, "month", "left_anti")


# Purchasing and the ledger ---------------------------------------------------

def po_payments_vs_bank(ds: ShopDataset) -> DataFrame:
    """Supplier deposits and balances due in the statement period against supplier payments.

    Deposits are half the PO cost rounded half-to-even to pence; the balance is
    the rest.  The tolerance grows with the number of contributing POs.  The
    statement period comes from two scalar subqueries over the bank table.
    """
    bank = bank_with_amounts(ds)
    first_day = bank.select(F.min("date")).scalar()
    last_day = bank.select(F.max("date")).scalar()
    pos = ds.table("purchase_orders")
    deposit = half_even_pence(F.col("total_cost_gbp") / F.lit(2))
    balance = F.col("total_cost_gbp") - deposit
    dep_in = F.col("deposit_paid_at").between(first_day, last_day)
    bal_in = F.col("balance_paid_at").between(first_day, last_day)
    exp = pos.agg(
        F.coalesce(F.sum(F.when(dep_in, deposit).otherwise(0)) + F.sum(F.when(bal_in, balance).otherwise(0)),
                   F.lit(0)).alias("expected"),
        F.count_if(F.coalesce(dep_in, F.lit(False)) | F.coalesce(bal_in, F.lit(False))).alias("contributing"))
    actual = bank.where(bank_flag("is_supplier")).select(F.coalesce(F.sum(F.abs("amount")), F.lit(0))).scalar()
    allowed = F.lit(0.01).cast("decimal(10,2)") * F.greatest(F.col("contributing"), F.lit(1))
    out = exp.select(_dec("expected").alias("expected"), _dec(actual).alias("actual"),
                     F.col("contributing").cast("bigint").alias("contributing"), _dec(allowed).alias("allowed"))
    return out.where(F.abs(F.col("expected") - F.col("actual")) > F.col("allowed")).where(first_day.isNotNull())


def bank_rows_with_previous(ds: ShopDataset) -> DataFrame:
    """Bank rows with the previous row's stated balance within the account."""
    b = bank_with_amounts(ds).select("account_id", "row_seq", "amount", "balance")
    return previous_in_order(b, ["account_id"], "row_seq", ["balance"])


def bank_balance_breaks(ds: ShopDataset) -> DataFrame:
    """Rows whose stated balance is not the previous stated balance plus the amount."""
    b = bank_rows_with_previous(ds).where(F.col("prev_row_seq").isNotNull())
    expected = F.col("prev_balance") + F.col("amount")
    return (b.where(exceeds_tolerance(F.col("balance"), expected))
            .select("account_id", "row_seq", _dec(expected).alias("expected"), _dec("balance").alias("stated")))


def bank_closing_check(ds: ShopDataset) -> DataFrame:
    """For accounts with no row breaks: closing against opening plus all amounts."""
    b = bank_with_amounts(ds)
    per = b.groupBy("account_id").agg(
        F.min_by(F.struct("balance", "amount"), "row_seq").alias("first"),
        F.max_by(F.col("balance"), F.col("row_seq")).alias("closing"),
        F.sum("amount").alias("movement"))
    broken = bank_balance_breaks(ds).select("account_id").distinct()
    opening = F.col("first.balance") - F.col("first.amount")
    checked = per.join(broken, "account_id", "left_anti")
    return (checked.where(exceeds_tolerance(opening + F.col("movement"), F.col("closing")))
            .select("account_id", _dec(opening).alias("opening"), _dec("movement").alias("movement"),
                    _dec("closing").alias("closing")))


def net_sales_check(ds: ShopDataset) -> DataFrame:
    """Gross sales less discounts less refunds; passes when net is positive.

    Both sides are unioned and summed once, so the single output row needs no join.
    """
    o = ds.orders("subtotal", "total_discounts").select(
        F.col("subtotal").cast("decimal(18,4)").alias("g"), F.col("total_discounts").cast("decimal(18,4)").alias("d"),
        F.lit(0).cast("decimal(18,4)").alias("r"))
    r = ds.table("refunds").select(F.lit(0).cast("decimal(18,4)").alias("g"),
                                   F.lit(0).cast("decimal(18,4)").alias("d"), parse_money("amount").alias("r"))
    t = o.unionByName(r).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("g", "d", "r")])
    net = F.col("g") - F.col("d") - F.col("r")
    return t.select(_dec("g").alias("gross"), _dec("d").alias("discounts"), _dec("r").alias("refunds"),
                    _dec(net).alias("net"), (net > 0).alias("passed"))


def cogs_missing_cost(ds: ShopDataset) -> DataFrame:
    """Sold variants with no landed cost on any purchase-order line."""
    costed = ds.table("po_lines").select("variant_id")
    return (ds.lines().join(costed, "variant_id", "left_anti")
            .groupBy("variant_id").agg(F.sum("quantity").cast("bigint").alias("units")))


def inventory_value_missing_cost(ds: ShopDataset) -> DataFrame:
    """Variants with positive stated stock but no landed cost."""
    costed = ds.table("po_lines").select("variant_id")
    return (ds.table("product_variants").where(F.col("inventory_quantity") > 0)
            .join(costed, "variant_id", "left_anti")
            .select("variant_id", F.col("inventory_quantity").alias("units")))


TICKET_LINKS = (
    ("order", "related_order_id", "shop_orders", "order_id"),
    ("customer", "customer_id", "shop_customers", "customer_id"),
    ("product", "related_product_id", "product_variants", "product_id"),
)


def ticket_orphan_keys(ds: ShopDataset) -> DataFrame:
    """Tickets whose linked order, customer or product does not exist.

    A parent table that is absent skips its link; an empty one fails every
    non-null link to it.
    """
    t = ds.table("support_tickets")
    out = None
    for link, col, parent, key in TICKET_LINKS:
        if not ds.has(parent):
            continue
        ids = ds.table(parent).select(F.col(key).alias("_id"))
        part = (t.where(F.col(col).isNotNull()).select("ticket_id", F.col(col).alias("_id"))
                .join(ids, "_id", "left_anti")
                .select("ticket_id", F.lit(link).alias("link"), F.col("_id").alias("missing_id")))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return ds.spark.createDataFrame([], "ticket_id bigint, link string, missing_id bigint")
    return out


def violation_examples(violations: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The ``n`` violations with the smallest key, each with the count of the rest.

    The examples are a top-n (no full sort); the total is a scalar subquery.
    """
    total = violations.select(F.count(F.lit(1))).scalar()
    shown = violations.orderBy(key).limit(n)
    return shown.withColumn("rest", (total - F.least(total, F.lit(n))).cast("bigint"))


def subtotal_break_examples(ds: ShopDataset, n: int = 3) -> DataFrame:
    """Three example subtotal violations and the count of the rest, for the report."""
    v = order_subtotal_breaks(ds).select("order_id", "stated", "computed")
    return violation_examples(v, "order_id", n)
