"""Features as of an order, payback of campaigns, suggestions, cash forecasts and support tickets."""

import datetime
import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.operators.ordered import totals_before_in_order
from tallyloom.plans import reference_sql
from tallyloom.plans.finance.cash import forecast_cash
from tallyloom.plans.finance.recommendations import recommend_products
from tallyloom.plans.modeling import refund_risk
from tallyloom.sources.dataset import ShopDataset, open_dataset
from tallyloom.streaming.refund_scores import run_refund_scores
from tests.oracle import assert_same, data_dir, run_sql

QUERIES = ["line_history_features", "acquisition_payback", "recommend_products", "bot_ready_tickets"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), run_sql(reference_sql(name), folder), abs_tol=1e-6)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_totals_before_match_brute_force(spark, block_size):
    draw = random.Random(block_size)
    rows = [(draw.choice("aab"), draw.randrange(30), draw.choice([None, 1, 2, 5]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, x long, id long")
    found = totals_before_in_order(df, ["k"], "t", ["x"], ["id"], block_size=block_size)
    for row in found.collect():
        earlier = [r for r in rows if r[0] == row.k and r[1] < row.t]
        assert row.before_x == sum(r[2] or 0 for r in earlier)
        assert row.before_id == max((r[3] for r in earlier), default=None)


def test_cash_forecast_beats_repeating_last_month_and_ignores_the_future(spark):
    ds = open_dataset(spark, data_dir("sf0.01"))
    first, last = datetime.date(2025, 6, 1), datetime.date(2026, 5, 31)
    wider = forecast_cash(ds, datetime.date(2025, 5, 1), last).toPandas().sort_values(["account_id", "month"])
    actual = wider.actual_net.astype(float)
    before = actual.groupby(wider.account_id).shift(1)
    counted = wider.month >= "2025-06"
    assert (wider.predicted_net - actual)[counted].abs().sum() < (before - actual)[counted].abs().sum()

    bank = ds.table("bank_transactions")
    changed = bank.withColumn("amount_gbp", F.when(F.col("date") >= "2026-02-01", "-99999").otherwise(F.col("amount_gbp")))
    again = forecast_cash(ShopDataset.from_frames(spark, {"bank_transactions": changed}), first, last)
    early = lambda rows: {(r["account_id"], r["month"]): r["predicted_net"] for r in rows if "2025-06" <= r["month"] <= "2026-02"}
    assert early(again.collect()) == early(wider.to_dict("records"))


def test_orders_are_scored_once_in_any_order_and_after_a_restart(spark):
    ds = open_dataset(spark, data_dir("sf0.01"))
    since = datetime.date(2026, 1, 1)
    folder = tempfile.mkdtemp(prefix="refund-scores-")
    refund_risk.train_refund_risk(ds, since).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    versions = ds.table("shop_orders")
    half = F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(2)) == 0
    for part in (half, ~half):  # the second run finds new files and the first one's checkpoint
        versions.where(part).repartition(2).write.mode("append").parquet(f"{folder}/orders")
        found = run_refund_scores(ds, model, f"{folder}/orders", f"{folder}/scores", f"{folder}/checkpoint", since, files_per_batch=1)
    new_orders = ds.orders(*refund_risk.ORDER_COLUMNS).where(F.col("created_at") >= F.lit(since))
    at_once = refund_risk.refund_probability(ds, model, new_orders).select("order_id", "probability").collect()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, at_once))
    assert run_refund_scores(ds, model, f"{folder}/orders", f"{folder}/scores", f"{folder}/checkpoint", since).count() == len(at_once)


def test_suggestions_pass_over_own_and_inactive_products_and_break_ties_by_id(spark):
    baskets = {1: (10, 20), 2: (10, 20, 30, 40), 3: (10, 50), 4: (60,), None: (10, 60)}
    lines = [(customer or 9, product) for customer, basket in baskets.items() for product in basket]
    ds = ShopDataset.from_frames(spark, {
        "shop_orders": spark.createDataFrame([(c or 9, c, datetime.datetime(2026, 1, 1)) for c in baskets], "order_id long, customer_id long, updated_at timestamp"),
        "order_lines": spark.createDataFrame(lines + lines[:3], "order_id long, product_id long"),
        "product_variants": spark.createDataFrame([(p, "draft" if p == 50 else "active") for p in (10, 20, 30, 40, 50, 60, 70)], "product_id long, status string"),
    })
    found = recommend_products(ds)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 30, 2.0), (1, 2, 40, 2.0), (3, 1, 20, 1.0), (3, 2, 30, 1.0), (3, 3, 40, 1.0)]
    # A row per customer and product would be shuffled; what is left is a step within each customer's row.
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_are_described_where_their_order_is(spark):
    ds = open_dataset(spark, data_dir("sf0.001"))
    described = refund_risk.describe_orders(ds, ds.orders(*refund_risk.ORDER_COLUMNS))
    plan = described._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(line_item_id" not in plan
