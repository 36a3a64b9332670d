"""Declared schemas of the shop's raw exports.

Reading never infers types: every table is read with the schema below, so a
file that drifts fails loudly instead of silently changing a column's type.
Money columns that arrive as raw text (refund amounts, bank amounts and
balances) stay strings here and are parsed by ``functions.money``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
DB = T.DoubleType()
MONEY = T.DecimalType(18, 2)
COST = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


MESSAGE = _struct(("sender", S), ("body", S), ("timestamp", TS))

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", L), ("order_name", S), ("customer_id", L), ("created_at", TS),
        ("updated_at", TS), ("subtotal", MONEY), ("total_discounts", MONEY),
        ("total_shipping", MONEY), ("total_tax", MONEY), ("total_price", MONEY),
        ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("discount_code", S),
        ("financial_status", S)),
    "order_lines": _struct(
        ("line_item_id", L), ("order_id", L), ("variant_id", L), ("product_id", L),
        ("quantity", L), ("price", MONEY), ("total_discount", MONEY)),
    "product_variants": _struct(
        ("variant_id", L), ("product_id", L), ("sku", S), ("product_title", S),
        ("product_type", S), ("gender_segment", S), ("collection", S), ("status", S),
        ("price", MONEY), ("weight_grams", L), ("inventory_quantity", L),
        ("option1_value", S), ("option2_value", S), ("created_at", TS)),
    "shop_customers": _struct(
        ("customer_id", L), ("created_at", TS), ("orders_count", L), ("total_spent", MONEY),
        ("acquisition_source", S), ("default_country", S), ("gender_segment_affinity", S),
        ("accepts_marketing", T.BooleanType()), ("city", S), ("postcode", S)),
    "refunds": _struct(
        ("refund_id", L), ("row_seq", L), ("order_id", L), ("created_at", TS),
        ("amount", S), ("reason", S), ("refund_line_items", S)),
    "stock_movements": _struct(
        ("movement_id", L), ("row_seq", L), ("location_id", L), ("variant_id", L),
        ("date", D), ("type", S), ("quantity_delta", L), ("running_balance", L),
        ("reference_id", S)),
    "purchase_orders": _struct(
        ("po_id", S), ("supplier_id", S), ("supplier_country", S), ("lead_time_days", L),
        ("payment_terms", S), ("currency", S), ("created_at", D), ("expected_delivery", D),
        ("actual_delivery", D), ("status", S), ("total_cost_gbp", MONEY),
        ("deposit_paid_at", D), ("balance_paid_at", D)),
    "po_lines": _struct(
        ("row_seq", L), ("po_id", S), ("variant_id", L), ("quantity_received", L),
        ("landed_cost_per_unit_gbp", COST)),
    "ad_daily": _struct(
        ("platform", S), ("date", D), ("campaign_name", S), ("campaign_objective", S),
        ("spend_gbp", MONEY), ("impressions", L), ("clicks", L), ("conversions", L),
        ("conversion_value_gbp", MONEY)),
    "email_events": _struct(
        ("event_id", L), ("campaign_id", S), ("customer_id", L), ("event_type", S),
        ("timestamp", TS)),
    "support_tickets": _struct(
        ("ticket_id", L), ("created_at", TS), ("customer_id", L), ("related_order_id", L),
        ("related_product_id", L), ("category", S), ("channel", S), ("resolved_by", S),
        ("resolution_time_minutes", DB), ("satisfaction_rating", DB),
        ("messages", T.ArrayType(MESSAGE))),
    "bank_transactions": _struct(
        ("transaction_id", S), ("row_seq", L), ("account_id", L), ("date", D),
        ("description", S), ("amount_gbp", S), ("balance_gbp", S), ("counterparty", S),
        ("raw_category", S), ("category", S)),
}

# Tables whose file order carries meaning (first refund, last landed cost,
# previous bank balance); they carry an explicit ``row_seq``.
ORDERED_TABLES = ("refunds", "stock_movements", "po_lines", "bank_transactions")

SHOP_TABLES = tuple(SHOP_SCHEMAS)
