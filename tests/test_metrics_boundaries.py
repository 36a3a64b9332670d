"""Metric boundary cases on small hand-made scored rows with known answers."""

import math

from tallyloom.plans.evaluation import metrics


def _binary(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 0), (3, 0.8, 1), (4, 0.5, 0), (5, 0.3, 1), (6, 0.1, 0)]
    return spark.createDataFrame(rows, "id long, score double, label int")


def test_binary_threshold_metrics(spark):
    r = metrics.binary_threshold_metrics(_binary(spark)).first()
    assert math.isclose(r["precision"], 1 / 2) and math.isclose(r["recall"], 2 / 3)
    assert math.isclose(r["accuracy"], 3 / 6) and r["rows"] == 6


def test_auc_and_average_precision_with_ties(spark):
    auc = metrics.roc_auc(_binary(spark)).first()
    assert math.isclose(auc["auc"], 13 / 18)
    assert (auc["positives"], auc["negatives"]) == (3, 3)
    ap = metrics.average_precision(_binary(spark)).first()["ap"]
    assert math.isclose(ap, 34 / 45)


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(1, 0.4, 1), (2, 0.7, 1)], "id long, score double, label int")
    assert metrics.roc_auc(df).first()["auc"] is None
    assert metrics.average_precision(df.where("label = 0")).first()["ap"] is None


def test_roc_curve_points(spark):
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in metrics.roc_curve(_binary(spark)).collect()}
    assert pts[0.8] == (1 / 3, 2 / 3) and pts[0.1] == (1.0, 1.0) and len(pts) == 5


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.05), (10.0, 12.0), (20.0, 19.0), (30.0, 21.0)], "actual double, predicted double")
    r = metrics.regression_metrics(df).first()
    assert math.isclose(r["rmse"], 4.636877, rel_tol=1e-6)
    assert math.isclose(r["mae"], 3.0125)
    assert math.isclose(r["r2"], 0.827995, rel_tol=1e-5)
    assert math.isclose(r["median_abs_error"], 1.5)
    assert r["within_10_pct"] == 50.0 and r["within_20_pct"] == 75.0


def test_classification_metrics(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "c"), ("b", "b")], "actual string, predicted string")
    r = metrics.classification_metrics(df).first()
    assert math.isclose(r["accuracy"], 2 / 3)
    assert math.isclose(r["macro_f1"], 5 / 9)
    assert math.isclose(r["weighted_f1"], 7 / 9)
    assert r["n_classes"] == 2
    grid = {(x["actual"], x["predicted"]): x["count"] for x in metrics.class_confusion(df).collect()}
    assert grid == {("a", "a"): 1, ("a", "b"): 0, ("b", "a"): 0, ("b", "b"): 1}


def test_score_histogram_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1, 1.0, 1), (2, 0.0, 0), (3, 0.5, 1)], "id long, score double, label int")
    bins = {(r["label"], r["bin"]): r["count"] for r in metrics.score_histogram(df).collect()}
    assert bins == {(1, 41): 1, (0, 1): 1, (1, 21): 1}
