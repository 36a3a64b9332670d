"""Evaluation metrics over scored tables, computed as distributed aggregates.

Scored tables are plain DataFrames:

* binary:      ``label`` (0/1) and ``score`` (higher means more likely 1);
* regression:  ``actual`` and ``predicted`` (doubles);
* multiclass:  ``actual`` and ``predicted`` labels (strings).

Threshold metrics are one aggregate.  Curve metrics (ROC, precision-recall,
exact AUC, average precision) first collapse rows to one per distinct score,
then take running sums in descending score order with the blocked
``running_totals`` operator, so no step orders all rows in one task.  Class
metrics work on the (actual, predicted) count table, whose size is bounded
by the number of labels squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import running_totals
from tallyloom.operators.quantiles import exact_median
from tallyloom.operators.ranking import seeded_hash


def _ratio(num, den):
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


# Binary ------------------------------------------------------------------------

def binary_threshold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and positive rates at a threshold (one row)."""
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    c = scored.agg(F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
                   F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"),
                   F.count(F.lit(1)).alias("rows"))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = _ratio(2 * precision * recall, precision + recall)
    return c.select(_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    _ratio(F.col("tp") + F.col("fn"), F.col("rows")).alias("positive_rate"),
                    _ratio(F.col("tp") + F.col("fp"), F.col("rows")).alias("predicted_positive_rate"),
                    F.col("rows"))


def binary_confusion(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts per (actual, predicted) in {0,1} x {0,1}, zero counts included."""
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    c = scored.agg(F.count_if(~pos & ~pred).alias("c00"), F.count_if(~pos & pred).alias("c01"),
                   F.count_if(pos & ~pred).alias("c10"), F.count_if(pos & pred).alias("c11"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("count"))
                      for a in (0, 1) for p in (0, 1)])
    return c.select(F.explode(cells).alias("x")).select("x.actual", "x.predicted", "x.count")


def score_counts(scored: DataFrame) -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    return scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                       F.count_if(F.col("label") != 1).alias("neg"))


def cumulative_by_score(scored: DataFrame) -> DataFrame:
    """Distinct scores with TP and FP counted at or above each one."""
    return running_totals(score_counts(scored), "score", ["pos", "neg"], descending=True)


def _class_totals(scored: DataFrame):
    return scored.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") != 1).alias("N"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """False and true positive rate at each distinct score used as threshold."""
    totals = _class_totals(scored)
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    cum = cumulative_by_score(scored)
    return cum.select(F.col("score").alias("threshold"), _ratio(F.col("cum_neg"), N).alias("fpr"),
                      _ratio(F.col("cum_pos"), P).alias("tpr"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score used as threshold."""
    P = _class_totals(scored).select("P").scalar()
    cum = cumulative_by_score(scored)
    return cum.select(F.col("score").alias("threshold"),
                      _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                      _ratio(F.col("cum_pos"), P).alias("recall"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve, ties counting half (one row).

    Each distinct score contributes neg(s) x (positives above s + pos(s)/2).
    """
    cum = cumulative_by_score(scored)
    above = F.col("cum_pos") - F.col("pos")
    t = cum.agg(F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("area"),
                F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return t.select(auc.alias("auc"), F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision: sum of recall steps times precision (one row)."""
    cum = cumulative_by_score(scored)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    t = cum.agg(F.sum(F.col("pos") * precision).alias("s"), F.sum("pos").alias("P"))
    return t.select(F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("ap"))


def score_histogram(scored: DataFrame, bins: int = 41) -> DataFrame:
    """Rows per (label, bin) over ``bins`` equal bins on [0, 1]; 1.0 falls in the last bin."""
    b = F.least(F.greatest(F.floor(F.col("score") * bins) + 1, F.lit(1)), F.lit(bins)).cast("int")
    return scored.groupBy(F.col("label").cast("int").alias("label"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))


# Regression ------------------------------------------------------------------------

def regression_metrics(scored: DataFrame) -> DataFrame:
    """RMSE, MAE, R-squared, median and max error, within-10/20% shares and spreads."""
    e = F.col("predicted") - F.col("actual")
    base = scored.select("actual", "predicted", e.alias("e"), F.abs(e).alias("ae"))
    tol = F.greatest(F.abs(F.col("actual")), F.lit(1.0))
    t = base.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg("ae").alias("mae"),
        F.max("ae").alias("max_abs_error"), F.avg("e").alias("residual_mean"),
        F.stddev_pop("e").alias("residual_std"), F.avg("actual").alias("target_mean"),
        F.stddev_pop("actual").alias("target_std"), F.var_pop("actual").alias("target_var"),
        F.avg((F.col("ae") <= 0.1 * tol).cast("double")).alias("w10"),
        F.avg((F.col("ae") <= 0.2 * tol).cast("double")).alias("w20"))
    median = exact_median(base, "ae")
    rmse = F.sqrt("mse")
    r2 = F.when(F.col("target_var") > 0, 1 - F.col("mse") / F.col("target_var"))
    lift = F.when(F.col("target_std") > 0, (1 - rmse / F.col("target_std")) * 100)
    return t.select(rmse.alias("rmse"), F.col("mae"), r2.alias("r2"), F.lit(median).cast("double").alias("median_abs_error"),
                    F.col("max_abs_error"), (F.col("w10") * 100).alias("within_10_pct"),
                    (F.col("w20") * 100).alias("within_20_pct"), "residual_mean", "residual_std",
                    "target_mean", "target_std", lift.alias("lift_pct"))


def residuals(scored: DataFrame, key: str | None = None) -> DataFrame:
    """Per row: actual, predicted, residual (predicted - actual) and absolute error."""
    keep = [key] if key else []
    e = F.col("predicted") - F.col("actual")
    return scored.select(*keep, "actual", "predicted", e.alias("residual"), F.abs(e).alias("abs_error"))


def residual_histograms(scored: DataFrame, bins: int = 60) -> DataFrame:
    """Residual and absolute-error histograms in equal bins between each kind's min and max."""
    e = F.col("predicted") - F.col("actual")
    kinds = scored.select(F.explode(F.array(
        F.struct(F.lit("residual").alias("kind"), e.alias("v")),
        F.struct(F.lit("abs_error").alias("kind"), F.abs(e).alias("v")))).alias("x")).select("x.kind", "x.v")
    ranges = kinds.groupBy("kind").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    j = kinds.join(F.broadcast(ranges), "kind")
    g = j.groupBy("kind", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"),
                                              F.first("hi").alias("hi"))
    lower = F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins
    return g.select("kind", "bin", lower.alias("lower"), "count")


# Multiclass ------------------------------------------------------------------------

def pair_counts(scored: DataFrame) -> DataFrame:
    """Rows per (actual, predicted) label pair."""
    return scored.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def label_stats(scored: DataFrame) -> DataFrame:
    """Per label: support (actual), predicted count and correct count, for labels on either side."""
    pc = pair_counts(scored)
    as_actual = pc.select(F.col("actual").alias("label"), F.col("n").alias("support"), F.lit(0).alias("pred"),
                          F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = pc.select(F.col("predicted").alias("label"), F.lit(0).alias("support"), F.col("n").alias("pred"),
                        F.lit(0).alias("tp"))
    return (as_actual.unionByName(as_pred).groupBy("label")
            .agg(F.sum("support").alias("support"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp")))


def _f1_columns():
    precision = _ratio(F.col("tp"), F.col("pred"))
    recall = _ratio(F.col("tp"), F.col("support"))
    return precision, recall, _ratio(2 * precision * recall, precision + recall)


def per_class_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label occurring as actual."""
    precision, recall, f1 = _f1_columns()
    return (label_stats(scored).where(F.col("support") > 0)
            .select("label", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    F.col("support").cast("bigint").alias("support")))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, macro and weighted F1, class count, majority share and lift (one row)."""
    _, _, f1 = _f1_columns()
    s = label_stats(scored).select("*", f1.alias("f1"))
    t = s.agg(F.sum("support").alias("rows"), F.sum("tp").alias("correct"), F.avg("f1").alias("macro_f1"),
              F.sum(F.col("f1") * F.col("support")).alias("wf1"), F.count_if(F.col("support") > 0).alias("n_classes"),
              F.max("support").alias("majority"))
    accuracy = _ratio(F.col("correct"), F.col("rows"))
    majority = _ratio(F.col("majority"), F.col("rows"))
    return t.select(accuracy.alias("accuracy"), F.col("macro_f1").cast("double").alias("macro_f1"),
                    _ratio(F.col("wf1"), F.col("rows")).alias("weighted_f1"),
                    F.col("n_classes").cast("bigint").alias("n_classes"), majority.alias("majority_share"),
                    ((accuracy - majority) * 100).alias("lift_points"))


def class_confusion(scored: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) over the actual labels x actual labels grid.

    The grid's label list is one array (its length is the number of classes);
    pairs whose prediction is not an actual label are left out.
    """
    pc = pair_counts(scored)
    labels = pc.select(F.array_sort(F.collect_set("actual"))).scalar()
    grid = (pc.select("actual").distinct()
            .select("actual", F.explode(labels).alias("predicted")))
    return (grid.join(pc, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).alias("count")))


def class_distribution(scored: DataFrame) -> DataFrame:
    """Actual and predicted row counts per label, 0 where a side lacks it."""
    s = label_stats(scored)
    return s.select("label", F.col("support").cast("bigint").alias("actual_count"),
                    F.col("pred").cast("bigint").alias("predicted_count"))


def sample_rows(scored: DataFrame, key: str, n: int = 5, seed: int = 7) -> DataFrame:
    """A seeded sample of ``n`` rows without replacement, independent of partitioning.

    Rows are ranked by a hash of (seed, key) and the lowest ``n`` kept, which
    Spark runs as a top-n per partition and a final merge of ``n`` rows each.
    """
    return scored.orderBy(seeded_hash(key, seed), F.col(key)).limit(n)

