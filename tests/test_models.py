"""Product modelling jobs: tree structure, tree predictions and the eight-model comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import evaluate as ev
from basketlens.operators import features as fe
from basketlens.operators import models as md
from basketlens.plans import models as jobs
from basketlens.plans.common import customer_table, stored_table


def test_tree_structure_is_a_tree(spark, small_dir):
    nodes = jobs.tree_structure(spark, small_dir).collect()
    for fold in {n.fold for n in nodes}:
        mine = {n.node_id: n for n in nodes if n.fold == fold}
        assert 0 in mine and mine[0].depth == 0
        for n in mine.values():
            if n.is_leaf:
                assert n.left_child is None and n.right_child is None
            else:
                assert mine[n.left_child].depth == n.depth + 1
                assert mine[n.right_child].depth == n.depth + 1
                assert n.feature is not None
            assert n.depth <= jobs.DEFAULT_TREE_DEPTH


def test_decision_tree_predicts_every_test_customer(spark, small_dir):
    preds = jobs.decision_tree(spark, small_dir)
    folds = jobs.kfold_assignment(spark, small_dir)
    assert preds.count() == folds.count()
    assert preds.where(~F.col("prediction").isin(0, 1)).count() == 0


def test_cross_validation_compares_eight_models(spark, small_dir):
    summary = {r.model: r for r in jobs.churn_cross_validation(spark, small_dir).collect()}
    assert set(summary) == {"random", "all_zeros", "all_ones", "logistic", "lasso",
                            "naive_bayes", "knn", "tree"}
    for r in summary.values():
        assert 0 <= r.mean_precision <= 1 and 0 <= r.mean_f1 <= 1 and r.folds == 3
        assert r.mean_auc is None or 0 <= r.mean_auc <= 1
    assert summary["logistic"].mean_auc > summary["all_ones"].mean_auc


def test_prepared_folds_are_kept_as_files(spark, small_dir):
    labelled = jobs.labelled_customers(spark, small_dir)
    prepared = jobs.prepared_folds(labelled, 3)
    assert prepared.inputFiles() and prepared.count() == 3 * labelled.count()


def test_unconverged_fits_raise(spark):
    # Made-up, correlated features: one sweep or step cannot reach the optimum.
    x = np.array([[0.0, 0.1], [1.0, 0.8], [2.0, 2.3], [3.0, 2.9]])
    y = np.array([0.0, 1.0, 0.0, 1.0])
    stats = {"n": 4, "sx": x.sum(axis=0), "sy": y.sum(), "sxx": x.T @ x, "sxy": x.T @ y, "syy": y @ y}
    with pytest.raises(RuntimeError, match="lasso did not converge"):
        md._lasso_fit(stats, 0.001, max_sweeps=1)
    rows = [(0, i, False, int(y[i]), x[i].tolist()) for i in range(4)]
    scaled = spark.createDataFrame(
        rows, "fold int, customer_id long, is_test boolean, label int, features array<double>")
    assert md.fit_logistic(scaled)[0].iterations < 20
    with pytest.raises(RuntimeError, match="logistic regression did not converge"):
        md.fit_logistic(scaled, max_iter=1)


def test_penalty_path_equals_coordinate_descent():
    # Made-up features: shares that add up to one, near copies, a constant and an exact copy.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 9))
    x[:, :3] = rng.dirichlet(np.ones(3), 300)
    x[:, 4] = 0.9 * x[:, 3] + 0.1 * x[:, 4]
    x[:, 5] = 2.0
    x[:, 6] = x[:, 7]
    y = (x[:, 0] + x[:, 3] - x[:, 7] + rng.normal(size=300) > 0).astype(float)
    stats = {"n": 300, "sx": x.sum(axis=0), "sy": y.sum(), "sxx": x.T @ x, "sxy": x.T @ y, "syy": y @ y}
    alphas = md._alpha_grid(stats, 40, 1e-3)
    for alpha, (w, b) in zip(alphas, md.lasso_path(stats, alphas)):
        slow, intercept = md._lasso_fit(stats, alpha)
        assert np.allclose(x @ w + b, x @ slow + intercept, atol=1e-7)
    level = stats | {"sy": 300.0, "sxy": x.sum(axis=0), "syy": 300.0}
    w, b = md.lasso_path(level, md._alpha_grid(level, 40, 1e-3))[-1]
    assert np.allclose(x @ w + b, 1.0)


def test_threshold_from_training_customers(spark):
    # Made-up scores: the best cut-off of the training side differs from that of the test side.
    scored = [(0, i % 3 == 0, int(i % 7 < 3), (i * 37 % 100) / 90 - (i % 3 == 0) * 0.2 + (i % 7 < 3) * 0.2)
              for i in range(120)]
    got = ev.train_tuned_threshold(spark.createDataFrame(
        scored, "fold int, is_test boolean, label int, score double")).collect()

    def figures(test: bool, cut: float) -> tuple[float, float]:
        rows = [(y, s > cut) for _, side, y, s in scored if side == test]
        tp, fp = sum(y and p for y, p in rows), sum(p and not y for y, p in rows)
        fn = sum(y and not p for y, p in rows)
        return (tp / (tp + fp) if tp + fp else 0.0), (2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)

    cuts = [i * 0.005 for i in range(200)]
    cut = max(cuts, key=lambda c: (figures(False, c)[1], c))
    own = max(cuts, key=lambda c: (figures(True, c)[1], c))
    assert [tuple(r) for r in got] == [
        (0, cut, figures(False, cut)[1], *figures(True, cut), own, figures(True, own)[1])]


def test_refreshed_customers_are_scored_with_the_stored_model(spark, small_dir):
    scores = {r.customer_id: r for r in jobs.score_refreshed_customers(spark, small_dir).collect()}
    before = {r.customer_id: r.features for r in fe.model_features(customer_table(spark, small_dir)).collect()}
    table = stored_table(spark, small_dir, "customer_features").read()
    after = {r.customer_id: r.features for r in fe.model_features(table).collect()}
    model = stored_table(spark, small_dir, "churn_model").read().first()
    assert scores.keys() == after.keys()

    def score(features):
        std = np.where(np.array(model.std) == 0, 1, model.std)
        z = (np.array(features) - model.mean) / std @ np.array(model.weights) + model.intercept
        return 1 / (1 + np.exp(-z))

    for customer, row in scores.items():
        assert row.score == pytest.approx(score(after[customer]), abs=1e-9)
        assert row.prediction == int(row.score > 0.5)
        if customer in before:
            assert row.previous_score == pytest.approx(score(before[customer]), abs=1e-9)
        else:
            assert row.previous_score is None


def _separable(spark):
    """Made-up customers of one fold: the label is 1 where the second feature exceeds 3."""
    rows = [(0, i, i % 4 == 0, int(i % 7 > 3), [float(i % 5), float(i % 7)]) for i in range(280)]
    return spark.createDataFrame(rows, "fold int, customer_id long, is_test boolean, label int, features array<double>")


def test_a_tree_finds_the_feature_that_decides(spark):
    rows = _separable(spark)
    found = md.decision_tree(rows, md.fit_trees(rows, 2)).collect()
    assert len(found) == 70 and all(r.prediction == r.label for r in found)


def test_random_baseline_can_use_the_training_rate(spark):
    rows = _separable(spark).withColumn("label", F.when(F.col("is_test"), 1).otherwise(0))
    assert {r.prediction for r in md.random_baseline(rows).collect()} == {1}
    assert {r.prediction for r in md.random_baseline(rows, rate_of="train").collect()} == {0}
