"""Run every reconciliation rule and report PASS, FAIL or SKIP per rule.

Each rule runs as its own Spark job: its violations are written once to the
violations table (one partition folder per rule, each row kept as JSON text
so rules with different columns share one table) and counted from what was
written.  An error inside a rule marks that rule FAIL and the run goes on.
A rule whose required table is absent, or empty where the rule says an
empty input cannot be judged, is SKIP with 0 violations.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.reconcile import rules
from tallyloom.session import build_session
from tallyloom.sources.dataset import ShopDataset, open_dataset


@dataclass(frozen=True)
class Rule:
    rule_id: str
    check: Callable[[ShopDataset], DataFrame]
    needs: tuple[str, ...]
    skip_when_empty: tuple[str, ...] = field(default=())
    passed_flag: bool = False


CATALOGUE: tuple[Rule, ...] = (
    Rule("order_subtotal_breaks", rules.order_subtotal_breaks, ("shop_orders", "order_lines")),
    Rule("order_total_breaks", rules.order_total_breaks, ("shop_orders",)),
    Rule("customer_total_breaks", rules.customer_total_breaks, ("shop_customers", "shop_orders")),
    Rule("sale_movement_breaks", rules.sale_movement_breaks, ("order_lines", "stock_movements")),
    Rule("receipt_movement_breaks", rules.receipt_movement_breaks,
         ("po_lines", "purchase_orders", "stock_movements")),
    Rule("return_movement_breaks", rules.return_movement_breaks, ("refunds", "stock_movements")),
    Rule("refunds_vs_bank_monthly", rules.refunds_vs_bank_monthly, ("refunds", "bank_transactions")),
    Rule("refunds_before_order", rules.refunds_before_order, ("refunds", "shop_orders")),
    Rule("stock_level_breaks", rules.stock_level_breaks, ("product_variants", "stock_movements")),
    Rule("google_spend_vs_bank", rules.google_spend_vs_bank, ("ad_daily", "bank_transactions")),
    Rule("meta_spend_vs_bank", rules.meta_spend_vs_bank, ("ad_daily", "bank_transactions")),
    Rule("utm_orphan_campaigns", rules.utm_orphan_campaigns, ("shop_orders",)),
    Rule("months_without_subscription", rules.months_without_subscription,
         ("shop_orders", "bank_transactions"), ("shop_orders",)),
    Rule("po_payments_vs_bank", rules.po_payments_vs_bank, ("purchase_orders", "bank_transactions"),
         ("bank_transactions",)),
    Rule("bank_balance_breaks", rules.bank_balance_breaks, ("bank_transactions",), ("bank_transactions",)),
    Rule("bank_closing_check", rules.bank_closing_check, ("bank_transactions",), ("bank_transactions",)),
    Rule("net_sales_check", rules.net_sales_check, ("shop_orders", "refunds"), passed_flag=True),
    Rule("cogs_missing_cost", rules.cogs_missing_cost, ("order_lines", "po_lines")),
    Rule("inventory_value_missing_cost", rules.inventory_value_missing_cost, ("product_variants", "po_lines")),
    Rule("ticket_orphan_keys", rules.ticket_orphan_keys, ("support_tickets",)),
    Rule("converting_campaigns_without_orders", rules.converting_campaigns_without_orders,
         ("ad_daily", "shop_orders"), ("shop_orders",)),
)

SUMMARY_SCHEMA = "rule_id string, status string, violations bigint, overall_pass boolean"


def _run_rule(ds: ShopDataset, rule: Rule, violations_dir: str) -> tuple[str, int, str | None]:
    """Status, number of violations, and the text of an error that the rule or its tables raised."""
    try:
        if ds.missing(rule.needs) or any(ds.table(name).isEmpty() for name in rule.skip_when_empty):
            return "SKIP", 0, None
        result = rule.check(ds)
        if rule.passed_flag:
            result = result.where(~F.col("passed"))
        path = f"{violations_dir}/rule_id={rule.rule_id}"
        (result.select(F.to_json(F.struct(*result.columns)).alias("detail"))
         .write.mode("errorifexists").parquet(path))
        count = ds.spark.read.parquet(path).count()
    except Exception as err:
        return "FAIL", 0, str(err)
    return ("FAIL" if count > 0 else "PASS"), count, None


def reconcile(ds: ShopDataset, out_dir: str, parallel_rules: int = 8, added: Sequence[Rule] = ()) -> DataFrame:
    """Run the catalogue and ``added`` rules; write ``violations``, ``summary`` and ``errors`` under ``out_dir``.

    An added rule is a ``Rule`` with a name of its own, the function that
    returns its violating rows, and the tables it needs.

    Rules are independent Spark jobs; up to ``parallel_rules`` of them are
    submitted at once from driver threads so that small rules fill the
    cluster while large ones run.  Returns the summary table as written:
    rule_id, status, violations and overall_pass (true on every row when no
    rule fails).
    """
    rules_to_run = [*CATALOGUE, *added]
    taken = [name for name, n in Counter(r.rule_id for r in rules_to_run).items() if n > 1]
    if taken:
        raise ValueError(f"rule names already taken: {', '.join(taken)}")
    violations_dir = f"{out_dir}/violations"
    with ThreadPoolExecutor(max_workers=max(1, parallel_rules)) as pool:
        outcomes = list(pool.map(lambda r: _run_rule(ds, r, violations_dir), rules_to_run))
    results = [(r.rule_id, *o) for r, o in zip(rules_to_run, outcomes)]
    overall = all(status != "FAIL" for _, status, _, _ in results)
    rows = [(rid, status, int(n), overall) for rid, status, n, _ in results]
    errors = [(rid, error) for rid, _, _, error in results if error]
    ds.spark.createDataFrame(errors, "rule_id string, error string").coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/errors")
    summary = ds.spark.createDataFrame(rows, SUMMARY_SCHEMA)
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return ds.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out_dir}/summary")


def main(argv: list[str] | None = None) -> int:
    """``python -m tallyloom.plans.reconcile.summary DATA_DIR OUT_DIR``; exit 0 only if all pass."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: summary DATA_DIR OUT_DIR", file=sys.stderr)
        return 2
    spark = build_session()
    summary = reconcile(open_dataset(spark, args[0]), args[1]).orderBy("rule_id").collect()
    for row in summary:
        print(f"{row['status']:4}  {row['rule_id']}  {row['violations']}")
    return 0 if summary and summary[0]["overall_pass"] else 1


if __name__ == "__main__":
    raise SystemExit(main())
