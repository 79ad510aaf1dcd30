"""Scoring of predictions: confusion counts, precision/F1, ROC curves, AUC and thresholds.

Predictions are one long table ``(fold, model, customer_id, label, score, prediction)``.
Every metric is an aggregation grouped by (fold, model); curves are built from counts per
distinct score, and the ordered running sums come from
:func:`basketlens.operators.ordered.running_sums`, so no (fold, model) group is ever
sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.ordered import running_sums

GROUP = ["fold", "model"]
THRESHOLD_STEP = 0.005
THRESHOLD_COUNT = 200


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(predictions: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """True negatives, false positives, false negatives and true positives per group."""
    y, p = F.col("label"), F.col("prediction")
    return predictions.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def score_matrix(confusion: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Positive-class precision and F1 from confusion counts; 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion.select(
        *group,
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp * 2, tp * 2 + fp + fn).alias("f1"),
    )


def mean_fold_scores(scores: DataFrame) -> DataFrame:
    """Plain mean of per-fold precision and F1 per model (counts are not pooled)."""
    return scores.groupBy("model").agg(
        F.avg("precision").alias("mean_precision"),
        F.avg("f1").alias("mean_f1"),
        F.count(F.lit(1)).alias("folds"),
    )


def roc_curve_hard(predictions: DataFrame) -> DataFrame:
    """ROC points of 0/1 predictions: (0, 0), the single operating point if any, (1, 1)."""
    return roc_points(confusion_matrix(predictions))


def roc_points(confusion: DataFrame) -> DataFrame:
    """The points of :func:`roc_curve_hard` from confusion counts."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    fpr = F.try_divide(F.col("fp").cast("double"), neg.cast("double"))
    tpr = F.try_divide(F.col("tp").cast("double"), pos.cast("double"))
    mixed = ((F.col("tp") + F.col("fp")) > 0) & ((F.col("tn") + F.col("fn")) > 0)

    def one_if_defined(den: Column) -> Column:
        return F.when(den > 0, F.lit(1.0))

    points = F.when(
        mixed,
        F.array(
            F.struct(F.lit(0).alias("point"), F.when(neg > 0, F.lit(0.0)).alias("fpr"),
                     F.when(pos > 0, F.lit(0.0)).alias("tpr")),
            F.struct(F.lit(1).alias("point"), fpr.alias("fpr"), tpr.alias("tpr")),
            F.struct(F.lit(2).alias("point"), one_if_defined(neg).alias("fpr"),
                     one_if_defined(pos).alias("tpr")),
        ),
    ).otherwise(
        F.array(
            F.struct(F.lit(0).alias("point"), F.when(neg > 0, F.lit(0.0)).alias("fpr"),
                     F.when(pos > 0, F.lit(0.0)).alias("tpr")),
            F.struct(F.lit(1).alias("point"), one_if_defined(neg).alias("fpr"),
                     one_if_defined(pos).alias("tpr")),
        )
    )
    return confusion.select(*GROUP, F.inline(points))


def _score_counts(predictions: DataFrame) -> DataFrame:
    """Per (fold, model, distinct score): positives and negatives at that score, plus totals."""
    per = predictions.groupBy(*GROUP, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    totals = predictions.groupBy(*GROUP).agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")
    )
    # One row per (fold, model): broadcast, so the per-score rows are not shuffled onto
    # one task per model and fold.
    return per.join(F.broadcast(totals), GROUP)


def roc_curve_scores(predictions: DataFrame) -> DataFrame:
    """ROC points of raw scores: one per distinct score (descending), collinear ones dropped.

    A point is collinear with its neighbours exactly when the step into it equals the step
    out of it, i.e. its (neg, pos) counts equal the next score's; the first and last
    points are always kept, and (0, 0) is prepended.
    """
    counted = _score_counts(predictions)
    ordered = running_sums(
        counted, GROUP, "score", descending=True, sum_cols=["pos", "neg"],
        next_cols=["pos", "neg"],
    )
    is_last = F.col("next_pos").isNull()
    middle_collinear = (
        (F.col("_pos") > 0) & ~is_last
        & (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    )
    kept = ordered.where(~middle_collinear).select(*GROUP, "score", "cum_pos", "cum_neg", "P", "N")
    numbered = running_sums(kept, GROUP, "score", descending=True)
    points = numbered.select(
        *GROUP,
        (F.col("_pos") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = counted.select(*GROUP, "P", "N").distinct().select(
        *GROUP,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def auc_from_points(points: DataFrame) -> DataFrame:
    """Trapezoid area under each (fold, model) curve of numbered points; null if a rate is."""
    w = Window.partitionBy(*GROUP).orderBy("point")
    steps = points.select(
        *GROUP,
        "fpr",
        "tpr",
        ((F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2)
        .alias("_area"),
    )
    return steps.groupBy(*GROUP).agg(
        F.when(F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull()) == 0,
               F.coalesce(F.sum("_area"), F.lit(0.0))).alias("auc")
    )


def auc_from_scores(predictions: DataFrame) -> DataFrame:
    """Trapezoid AUC of the raw-score curve from per-score counts, without the curve's order.

    Collinear points do not change a trapezoid sum, so every distinct score contributes
    ``neg/N * (2 * tp_before + pos) / (2P)`` with ``tp_before`` its running count.
    """
    counted = _score_counts(predictions)
    ordered = running_sums(counted, GROUP, "score", descending=True, sum_cols=["pos"])
    tp_before = F.col("cum_pos") - F.col("pos")
    area = F.try_divide(
        F.col("neg").cast("double") * (tp_before * 2 + F.col("pos")).cast("double"),
        (F.col("N") * F.col("P") * 2).cast("double"),
    )
    return ordered.groupBy(*GROUP).agg(
        F.when((F.first("N") > 0) & (F.first("P") > 0), F.sum(area)).alias("auc")
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """AUC per (fold, model) of the hard-prediction curve and of the raw-score curve."""
    hard = auc_from_points(roc_curve_hard(predictions)).withColumn("curve", F.lit("hard"))
    score = auc_from_scores(predictions).withColumn("curve", F.lit("score"))
    return hard.unionByName(score).select(*GROUP, "curve", "auc")


def mean_roc(points: DataFrame, aucs: DataFrame) -> DataFrame:
    """Per model: curves padded with (1, 1) to the longest fold's length, averaged by position."""
    lengths = points.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_len"))
    longest = lengths.groupBy("model").agg(F.max("_len").alias("_L"))
    grid = lengths.join(longest, "model").select(
        "fold", "model", F.explode(F.sequence(F.lit(0), F.col("_L") - 1)).alias("point")
    )
    # Only absent points are padded: a rate that a fold leaves undefined stays out of the mean.
    present = points.withColumn("_present", F.lit(True))
    padded = grid.join(present, [*GROUP, "point"], "left").select(
        *GROUP, "point",
        F.when(F.col("_present"), F.col("fpr")).otherwise(1.0).alias("fpr"),
        F.when(F.col("_present"), F.col("tpr")).otherwise(1.0).alias("tpr"),
    )
    per_point = padded.groupBy("model", "point").agg(
        F.avg("fpr").alias("mean_fpr"), F.avg("tpr").alias("mean_tpr")
    )
    mean_auc = aucs.groupBy("model").agg(F.avg("auc").alias("mean_auc"))
    return per_point.join(mean_auc, "model").select(
        "model", F.col("point").cast("int").alias("point"), "mean_fpr", "mean_tpr", "mean_auc"
    )


def _threshold_index(score: Column) -> Column:
    """Largest i in [-1, 199] with ``i * 0.005 < score`` (thresholds computed in doubles)."""
    k0 = F.floor(score / THRESHOLD_STEP).cast("int")

    def t(i: Column) -> Column:
        return i.cast("double") * THRESHOLD_STEP

    m = (
        F.when(t(k0 + 1) < score, k0 + 1)
        .when(t(k0) < score, k0)
        .otherwise(k0 - 1)
    )
    return F.least(F.greatest(m, F.lit(-1)), F.lit(THRESHOLD_COUNT - 1))


def _counts_by_threshold(predictions: DataFrame) -> DataFrame:
    """``i``, ``tp``, ``fp`` and ``fn`` at the 200 cut-offs ``i * 0.005``, per fold and model.

    Rows are reduced to counts per (group, highest cut-off below the score); each cut-off's
    true and false positives are then sums over at most 201 such counts.
    """
    idx = predictions.groupBy(*GROUP, _threshold_index(F.col("score")).alias("_m")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    totals = idx.groupBy(*GROUP).agg(F.sum("_pos").alias("P"))
    grid = totals.select(
        *GROUP, "P", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_COUNT - 1))).alias("i")
    )
    above = grid.join(idx, GROUP).where(F.col("_m") >= F.col("i")).groupBy(*GROUP, "i").agg(
        F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp")
    )
    swept = grid.join(above, [*GROUP, "i"], "left").select(
        *GROUP, "i", "P",
        F.coalesce(F.col("tp"), F.lit(0)).alias("tp"), F.coalesce(F.col("fp"), F.lit(0)).alias("fp"),
    )
    return swept.withColumn("fn", F.col("P") - F.col("tp"))


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """F1 at the 200 cut-offs ``i * 0.005`` (predict 1 when score > cut-off), per fold and model."""
    scores = score_matrix(_counts_by_threshold(predictions), [*GROUP, "i"])
    return scores.select(
        *GROUP,
        F.col("i").cast("int").alias("threshold_index"),
        (F.col("i").cast("double") * THRESHOLD_STEP).alias("threshold"),
        "f1",
    )


def train_tuned_threshold(scored: DataFrame) -> DataFrame:
    """Per fold: the cut-off with the best F1 on training customers, judged on the test customers.

    ``scored`` has ``(fold, is_test, label, score)`` for both sides of each fold.  Beside it stand
    the cut-off and F1 that the test customers would choose for themselves; equal F1 goes to the
    largest cut-off.
    """
    sides = scored.withColumn("model", F.when(F.col("is_test"), "test").otherwise("train"))
    by_cut = score_matrix(_counts_by_threshold(sides), [*GROUP, "i"]).groupBy("fold", "i").agg(*[
        F.max(F.when(F.col("model") == side, F.col(c))).alias(f"{side}_{c}")
        for side in ("train", "test") for c in ("precision", "f1")])

    def best(side: str) -> Column:
        columns = ["i", "train_f1", "test_precision", "test_f1"]
        return F.max_by(F.struct(*columns), F.struct(F.coalesce(f"{side}_f1", F.lit(0.0)), F.col("i"))).alias(side)

    chosen = by_cut.groupBy("fold").agg(best("train"), best("test"))
    return chosen.select(
        "fold", (F.col("train.i") * THRESHOLD_STEP).alias("threshold"), "train.train_f1", "train.test_precision",
        "train.test_f1", (F.col("test.i") * THRESHOLD_STEP).alias("test_tuned_threshold"),
        F.col("test.test_f1").alias("test_tuned_f1"))


def best_thresholds(predictions: DataFrame) -> DataFrame:
    """Per (fold, model): the largest cut-off reaching the best F1; null when scores are 0/1."""
    binary = predictions.groupBy(*GROUP).agg(
        F.bool_and(F.col("score").isin(0.0, 1.0)).alias("_binary")
    )
    sweep = threshold_sweep(predictions)
    best = sweep.groupBy(*GROUP).agg(
        F.max_by(F.col("threshold"), F.struct(F.col("f1"), F.col("threshold"))).alias("_best")
    )
    return binary.join(best, GROUP).select(
        *GROUP, F.when(~F.col("_binary"), F.col("_best")).alias("threshold")
    )


def apply_best_threshold(predictions: DataFrame) -> DataFrame:
    """Hard predictions at each model's best F1 cut-off; 0/1-only models keep their scores."""
    chosen = best_thresholds(predictions)
    # One threshold per (fold, model): broadcast instead of partitioning customers by model.
    joined = predictions.join(F.broadcast(chosen), GROUP)
    prediction = F.when(F.col("threshold").isNull(), F.col("score").cast("int")).otherwise(
        (F.col("score") > F.col("threshold")).cast("int")
    )
    return joined.select(
        *GROUP, "customer_id", "label", "score", prediction.alias("prediction"), "threshold"
    )
