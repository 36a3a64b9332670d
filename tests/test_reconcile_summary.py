"""The reconciliation run: statuses, counts matching each rule, SKIP on absent tables, isolation."""

from pyspark.sql import functions as F

from tallyloom.plans.reconcile import rules, summary
from tallyloom.sources.dataset import ShopDataset, open_dataset
from tests.oracle import data_dir


def test_summary_counts_match_rules(spark, tmp_path):
    ds = open_dataset(spark, data_dir("sf0.01"))
    got = {r["rule_id"]: r for r in summary.reconcile(ds, str(tmp_path / "run")).collect()}
    assert len(got) == 21
    for rule in summary.CATALOGUE:
        expected = rule.check(ds)
        if rule.passed_flag:
            expected = expected.where(~F.col("passed"))
        n = expected.count()
        assert got[rule.rule_id]["violations"] == n, rule.rule_id
        assert got[rule.rule_id]["status"] == ("FAIL" if n else "PASS")
    overall = all(r["status"] != "FAIL" for r in got.values())
    assert all(r["overall_pass"] == overall for r in got.values())
    written = spark.read.parquet(str(tmp_path / "run" / "violations"))
    assert written.count() == sum(r["violations"] for r in got.values())


def test_absent_tables_skip_and_errors_fail(spark, tmp_path):
    full = open_dataset(spark, data_dir("sf0.001"))
    tables = {n: full.table(n) for n in ("shop_orders", "order_lines", "refunds")}
    # A refunds table whose amount column is missing makes the rules reading it error out.
    tables["refunds"] = tables["refunds"].drop("amount")
    ds = ShopDataset.from_frames(spark, tables)
    got = {r["rule_id"]: r["status"] for r in summary.reconcile(ds, str(tmp_path / "run")).collect()}
    assert got["bank_balance_breaks"] == "SKIP" and got["stock_level_breaks"] == "SKIP"
    assert got["net_sales_check"] == "FAIL"
    assert got["order_subtotal_breaks"] in ("PASS", "FAIL")
    assert got["utm_orphan_campaigns"] in ("PASS", "FAIL")


def test_ticket_orphans_skip_absent_parents(spark):
    tickets = spark.createDataFrame([(1, 5, 6, 7)], "ticket_id long, customer_id long, related_order_id long, "
                                                    "related_product_id long")
    orders = spark.createDataFrame([], "order_id long")
    ds = ShopDataset.from_frames(spark, {"support_tickets": tickets, "shop_orders": orders})
    got = {(r["link"], r["missing_id"]) for r in rules.ticket_orphan_keys(ds).collect()}
    assert got == {("order", 6)}
