"""Finance reports against their DuckDB reference SQL, plus the approximate median bound."""

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import reference_sql
from tallyloom.plans.finance import reports
from tallyloom.plans.reconcile import rules
from tallyloom.sources.dataset import ShopDataset, open_dataset
from tests.oracle import assert_same, data_dir, run_sql

REPORTS = [
    "monthly_revenue", "cash_pnl_monthly", "accrual_pnl_monthly", "implied_payment_fees", "campaign_return",
    "bank_category_flags", "known_campaigns", "variant_landed_costs", "discount_code_usage",
    "email_attributed_orders", "cost_of_goods_sold", "inventory_value", "accounts_payable",
    "money_text_quarantine", "monthly_cogs_by_variant", "campaign_daily_attribution",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(reports, name)(open_dataset(spark, folder))
    assert_same(got, run_sql(reference_sql(name), folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subtotal_examples(spark, scale):
    folder = data_dir(scale)
    got = rules.subtotal_break_examples(open_dataset(spark, folder))
    assert_same(got, run_sql(reference_sql("subtotal_break_examples"), folder))


def test_approx_median_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    got = {r["month"]: r for r in reports.approx_monthly_median_order(open_dataset(spark, folder)).collect()}
    exact = run_sql("""
        WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
        SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, list(CAST(total_price AS DOUBLE)) AS v
        FROM o GROUP BY 1""", folder)
    assert len(got) == len(exact)
    for month, values in zip(exact["month"], exact["v"]):
        values = sorted(values)
        n = len(values)
        row = got[month]
        assert row["orders"] == n
        m = row["median_total"]
        assert m in values
        lo = sum(1 for x in values if x < m) + 1
        hi = sum(1 for x in values if x <= m)
        assert min(abs(r - n / 2) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_variant_cogs_add_up_to_accrual_cogs(spark):
    ds = open_dataset(spark, data_dir("sf0.01"))
    detail = {r["month"]: float(r["c"]) for r in reports.monthly_cogs_by_variant(ds)
              .groupBy("month").agg(F.sum(F.coalesce("cogs", F.lit(0))).alias("c")).collect()}
    accrual = {r["month"]: float(r["cogs"]) for r in reports.accrual_pnl_monthly(ds).collect()}
    assert {m: round(v, 4) for m, v in detail.items() if v} == {m: round(v, 4) for m, v in accrual.items() if v}


def test_costs_are_looked_up_once_per_variant(spark):
    # Made-up lines: variant 1 sells a lot, variant 2 has no cost, and line 1 comes twice.
    lines = spark.createDataFrame([(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 3), (3, 1, 2, 1), (4, 1, 2, 5)], "line_item_id long, order_id long, variant_id long, quantity long")
    costs = spark.sql("select 1L variant_id, 1L row_seq, 4.0000BD landed_cost_per_unit_gbp union all select 1L, 2L, 2.5000BD")
    orders = spark.sql("select 1L order_id, timestamp'2026-01-01' updated_at, 30.00BD subtotal, 5.00BD total_discounts")
    found = reports.cost_of_goods_sold(ShopDataset.from_frames(spark, {"order_lines": lines, "po_lines": costs, "shop_orders": orders}))
    assert [float(x) for x in found.first()] == [12.5, 2.0, 25.0, 50.0]
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    join = next(i for i, node in enumerate(plan) if "Join LeftOuter" in node)
    assert "Aggregate [variant_id" in plan[join + 1]
