"""Master-table checks, cohorts and product pairs against DuckDB; added rules, parsing and order-level splits."""

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.functions.money import is_plain_money
from tallyloom.plans import reference_sql
from tallyloom.plans.reconcile import rules
from tallyloom.plans.reconcile.summary import CATALOGUE, Rule, reconcile
from tallyloom.session import run_folder
from tallyloom.sources.dataset import open_dataset
from tests.oracle import assert_same, data_dir, run_sql

QUERIES = ["discount_code_breaks", "email_campaign_breaks", "supplier_terms_breaks", "order_discount_terms", "customer_cohorts", "products_bought_together"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, name, scale):
    assert_same(getattr(jobs, name)(spark, data_dir(scale)), run_sql(reference_sql(name), data_dir(scale)))


def test_added_rules_run_beside_the_catalogue(spark):
    ds = open_dataset(spark, data_dir("sf0.001"))

    def broken(_):
        raise RuntimeError("made to fail")

    out = run_folder(spark, "added-rules")
    summary = {r.rule_id: r for r in reconcile(ds, out, added=[Rule("broken", broken, ()), Rule("absent", broken, ("no_such_table",))]).collect()}
    assert len(summary) == len(CATALOGUE) + 2
    assert summary["broken"].status == "FAIL" and summary["absent"].status == "SKIP"
    assert [tuple(r) for r in spark.read.parquet(f"{out}/errors").collect()] == [("broken", "made to fail")]
    with pytest.raises(ValueError, match="already taken"):
        reconcile(ds, out, added=[CATALOGUE[0]])


def test_orders_are_held_out_whole(spark):
    split = jobs.split_lines_by_order(spark, data_dir("sf0.01"))
    orders = split.groupBy("order_id").agg(F.min("holdout").alias("least"), F.max("holdout").alias("most"), F.max("label").alias("label")).toPandas()
    assert (orders.least == orders.most).all()
    assert orders.least.sum() == -(-len(orders) // 5)
    for _, label in orders.groupby("label"):
        assert label.least.sum() - len(label) // 5 in (0, 1)


def test_strict_parsing(spark):
    money = spark.createDataFrame([("1e15",), ("1e3",), ("12.5",), ("x",)], "t string")
    assert [r[0] for r in money.select(is_plain_money("t")).collect()] == [False, True, True, False]
    texts = ['["5", 6]', "[5] x", "['5']", "[1e3]", "[]", "", None, '{"a": 1}', '["7","7"]']
    refunds = spark.createDataFrame(list(enumerate(texts)), "refund_id long, refund_line_items string").withColumn("order_id", F.lit(1))
    found = sorted((r.refund_id, r.unit_no, r.variant_id) for r in rules.refund_units(refunds).collect())
    assert found == [(0, 1, "5"), (0, 2, "6"), (3, 1, "1000"), (8, 1, "7"), (8, 2, "7")]


def test_refunds_list_any_number_of_units(spark):
    texts = ["[" + ", ".join(["12", '"7"', "3e2"] * 33_334) + "]", '["' + "x" * 300_000 + '"]', '["1e3", "5.0", 5.0, 2.5, "a\\"b, 9"]', "[" + "1," * 100_000]
    refunds = spark.createDataFrame(list(enumerate(texts)), "refund_id long, refund_line_items string").withColumn("order_id", F.lit(1))
    units = rules.refund_units(refunds)
    found = {(r["refund_id"], r["variant_id"]): r["count"] for r in units.where("length(variant_id) < 99").groupBy("refund_id", "variant_id").count().collect()}
    assert found == {(0, "12"): 33_334, (0, "7"): 33_334, (0, "300"): 33_334,
                     (2, "1e3"): 1, (2, "5.0"): 1, (2, "5"): 1, (2, "2.5"): 1, (2, 'a"b, 9'): 1}
    assert units.where("refund_id = 1").select(F.length("variant_id")).first()[0] == 300_000


def test_months_are_utc_in_any_session_zone(spark):
    expected = sorted(map(tuple, jobs.monthly_revenue(spark, data_dir("sf0.001")).collect()))
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert sorted(map(tuple, jobs.monthly_revenue(other, data_dir("sf0.001")).collect())) == expected


def test_conversations_load_from_either_json_layout(spark, tmp_path):
    # Made-up tickets, written as one array and as an object per line.
    one = '{"ticket_id": 1, "category": "fit", "messages": [{"sender": "customer", "body": "Hi é", "timestamp": "2026-01-01T00:00:00Z"}]}'
    for layout, text in {"array": f"[\n{one},\n{one}\n]", "lines": f"{one}\n{one}\n"}.items():
        folder = tmp_path / layout
        folder.mkdir()
        (folder / "support_tickets.json").write_text(text)
        rows = open_dataset(spark, str(folder)).table("support_tickets").collect()
        assert [(r.ticket_id, r.messages[0].body) for r in rows] == [(1, "Hi é")] * 2


def test_stock_stream_reads_files_and_folders(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/stock_movements.parquet")
    expected = jobs.stream_variant_stock(spark, data_dir("sf0.001")).count()
    for name in ("stock_movements.parquet", "stock_movements"):
        source.repartition(2).write.parquet(str(tmp_path / name[-3:] / name))
        assert jobs.stream_variant_stock(spark, f"file://{tmp_path / name[-3:]}").count() == expected > 0
