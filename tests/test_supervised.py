"""Supervised jobs: holdout quality against the required bars, and split integrity."""

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans.evaluation import metrics
from tests.oracle import data_dir


def _auc(df):
    scored = df.select("label", F.col("probability").alias("score"))
    return metrics.roc_auc(scored).first()["auc"]


def test_has_refund_auc(spark):
    out = jobs.predict_has_refund(spark, data_dir("sf0.01")).cache()
    assert out.columns == ["line_item_id", "label", "probability", "predicted"]
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).isEmpty()
    auc = _auc(out)
    assert auc >= 0.60, auc


def test_size_issue_auc(spark):
    out = jobs.predict_size_issue(spark, data_dir("sf0.01"))
    assert _auc(out) >= 0.60


def test_order_total_r2(spark):
    out = jobs.predict_order_total(spark, data_dir("sf0.01"))
    r = metrics.regression_metrics(out.select("actual", "predicted")).first()
    assert r["r2"] >= 0.8, r["r2"]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_order_totals_learn_from_stored_examples(spark):
    assert "Join" not in _plan(jobs.predict_order_total(spark, data_dir("sf0.001")))


def test_refunds_are_learned_from_stored_examples(spark):
    assert "Join" not in _plan(jobs.predict_has_refund(spark, data_dir("sf0.001")))
