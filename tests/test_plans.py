"""Plan shape and invariance: relational queries stay in the JVM, ordered work is split by
key and block, and results are the same however the input is partitioned or ordered."""

import pytest

from tallyloom import jobs
from tallyloom.plans.reconcile import rules
from tallyloom.plans.features import parts
from tallyloom.plans.finance import reports
from tallyloom.sources.dataset import ShopDataset, open_dataset
from tallyloom.sources.schemas import SHOP_TABLES
from tests.oracle import data_dir, rows_of

RELATIONAL = [
    "order_subtotal_breaks", "customer_total_breaks", "sale_movement_breaks", "return_movement_breaks",
    "bank_balance_breaks", "bank_closing_check", "po_payments_vs_bank", "utm_orphan_campaigns",
    "monthly_revenue", "accrual_pnl_monthly", "campaign_return", "cost_of_goods_sold",
    "variant_stock_features", "customer_email_features", "ticket_conversation_features", "line_ad_features",
    "line_customer_features", "ticket_sentiment_features", "order_derived_features",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_plans_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_ledger_window_is_partitioned_by_account_and_block(spark):
    plan = _plan(jobs.bank_balance_breaks(spark, data_dir("sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("account_id" in w and "_blk" in w for w in windows)


def _shuffled(spark, folder, seed):
    base = open_dataset(spark, folder)
    tables = {}
    for n in SHOP_TABLES:
        if base.has(n):
            df = base.table(n)
            tables[n] = df.repartition(7).orderBy(df.columns[-1]).repartition(5) if seed else df
    return ShopDataset.from_frames(spark, tables)


@pytest.mark.parametrize("fn", [rules.order_subtotal_breaks, rules.bank_balance_breaks, rules.return_movement_breaks,
                                reports.accrual_pnl_monthly, parts.first_refund_per_order,
                                parts.variant_stock_features, parts.supplier_features, parts.line_ad_features])
def test_results_ignore_partitioning_and_row_order(spark, fn):
    folder = data_dir("odd")
    a = fn(_shuffled(spark, folder, 0)).toPandas()
    b = fn(_shuffled(spark, folder, 1)).toPandas()
    cols = list(a.columns)
    assert rows_of(a, cols) == rows_of(b, cols)
