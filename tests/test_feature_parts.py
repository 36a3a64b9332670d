"""Feature parts against their DuckDB reference SQL on the shop tables."""

import pytest
from tallyloom.plans.features import parts

PARTS = [
    "first_refund_per_order", "variant_stock_features", "customer_email_features",
    "ticket_conversation_features", "order_support_features", "customer_address_features",
    "order_derived_features", "supplier_features", "lead_time_median", "line_margin_features",
    "ads_daily_by_campaign", "line_ad_features", "line_catalog_features", "line_customer_features",
]


def test_left_join_non_null_keeps_every_left_row_once(spark):
    # Mostly-null composite keys, a repeated left row and a right row that must not match a null.
    left_rows = [(i, None if i % 3 else f"c{i % 2}", None if i % 5 == 0 else i % 4) for i in range(60)]
    left_rows += [left_rows[1], left_rows[3]]
    right_rows = [("c0", 0, 1.5), ("c0", 2, 2.5), ("c1", 1, 3.5), (None, 1, 9.9), ("c1", None, 8.8)]
    left = spark.createDataFrame(left_rows, "id long, camp string, day long").repartition(4)
    right = spark.createDataFrame(right_rows, "camp string, day long, v double")
    joined = parts.left_join_non_null(left, right, ["camp", "day"], ["camp", "day"])
    got = sorted((tuple(r) for r in joined.select("id", "camp", "day", "v").collect()), key=str)
    lookup = {(c, d): v for c, d, v in right_rows if c is not None and d is not None}
    want = sorted(((i, c, d, lookup.get((c, d)) if c is not None and d is not None else None)
                   for i, c, d in left_rows), key=str)
    assert joined.columns == ["id", "camp", "day", "v"]
    assert got == want
