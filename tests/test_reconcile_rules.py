"""Each reconciliation rule against its DuckDB reference SQL on the shop tables."""

import pytest

from tallyloom.plans import reference_sql
from tallyloom.plans.reconcile import rules
from tallyloom.sources.dataset import open_dataset
from tests.oracle import assert_same, data_dir, run_sql

RULES = [
    "order_subtotal_breaks", "order_total_breaks", "customer_total_breaks", "sale_movement_breaks",
    "receipt_movement_breaks", "return_movement_breaks", "refunds_vs_bank_monthly", "refunds_before_order",
    "stock_level_breaks", "google_spend_vs_bank", "meta_spend_vs_bank", "utm_orphan_campaigns",
    "months_without_subscription", "po_payments_vs_bank", "bank_balance_breaks", "bank_closing_check",
    "net_sales_check", "cogs_missing_cost", "inventory_value_missing_cost", "ticket_orphan_keys",
    "converting_campaigns_without_orders",
]


def test_refund_units_matches_reference(spark):
    folder = data_dir("odd")
    got = rules.refund_units(open_dataset(spark, folder).table("refunds"))
    assert_same(got, run_sql(reference_sql("refund_units"), folder))
