"""Named modelling jobs, ``(spark, data_dir)``: folds, trees and the eight-model comparisons.

The comparison works as follows: customers are split into shuffled outer folds
(or an 80/20 hold-out); features are standardised with training statistics; three
baselines and five models (logistic regression, lasso, Gaussian naive Bayes, kNN with
tuned k, and a decision tree with tuned depth) predict the held-out customers; score
models are cut at their best-F1 threshold; and precision, F1, confusion counts and ROC
curves are reported per fold and averaged.  Detailed tables are written below the
session's shared folder; the jobs return the per-model summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import evaluate as ev
from basketlens.operators import features as fe
from basketlens.operators import models as md
from basketlens.operators import splits as sp
from basketlens.operators import trees as tr
from basketlens.operators.distributions import distribution_gaps
from basketlens.plans.common import customer_table, stored_table
from basketlens.plans.features import customer_features
from basketlens.plans.history import lapsed_customers
from basketlens.plans.merges import refresh_customer_features
from basketlens.session import materialize, run_dir, stored
from basketlens.sources.results import save_predictions

FOLDS = 3
SEED = 123
KNN_RANGE = 25
DEFAULT_TREE_DEPTH = 5


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id, label and model features, with the seeded outer fold."""
    return sp.assign_folds(fe.model_features(customer_table(spark, data_dir)), FOLDS, SEED)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled, unstratified assignment of customers to three outer folds."""
    return sp.assign_folds(customer_table(spark, data_dir), FOLDS, SEED).select("customer_id", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, unstratified 80/20 split of customers."""
    return sp.holdout_split(customer_table(spark, data_dir), 0.2, SEED).select("customer_id", "is_train")


def _with_inner(scaled: DataFrame, inner: DataFrame) -> DataFrame:
    return scaled.join(
        inner.select(F.col("outer_fold").alias("fold"), "customer_id", "inner_fold"),
        ["fold", "customer_id"], "left",
    )


def prepared_folds(labelled: DataFrame, k: int) -> DataFrame:
    """Standardised features per fold with stratified inner folds, stored once for all models."""
    scaled = sp.standard_scale(labelled, k)
    inner = sp.stratified_inner_folds(labelled, k, 3, SEED)
    return stored(_with_inner(scaled, inner), "prepared_folds")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions of a depth-5 Gini tree per outer fold."""
    scaled = sp.standard_scale(labelled_customers(spark, data_dir), FOLDS)
    return md.decision_tree(scaled, md.fit_trees(scaled, DEFAULT_TREE_DEPTH))


def refitted_trees(prepared: DataFrame, depths: DataFrame) -> DataFrame:
    """Labels predicted for each fold's test customers by its tree of the depth ``refit_depth``."""
    deepest = depths.agg(F.max("refit_depth")).first()[0]
    grown = tr.tree_classes(prepared.withColumnRenamed("fold", "tree"), deepest)
    # One depth per fold.
    return grown.withColumnRenamed("tree", "fold").join(F.broadcast(depths), "fold").select(
        "fold", "customer_id", "label", F.element_at("classes", F.col("refit_depth") + 1).alias("prediction"))


def tree_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean inner-CV F1 for depths 1 to 35 per outer fold, the chosen depth, and the refitted tree's F1.

    The tree is refitted on the whole training set, two levels deeper than the chosen depth
    (``refit_depth``), and scored on the held-out fold (``refit_f1``).
    """
    prepared = prepared_folds(labelled_customers(spark, data_dir), FOLDS)
    tuned = materialize(tr.tune_depth(prepared))
    refitted = refitted_trees(prepared, tuned.where("is_best").select("fold", "refit_depth"))
    scores = ev.score_matrix(ev.confusion_matrix(refitted, ["fold"]), ["fold"])
    return tuned.join(F.broadcast(scores.select("fold", F.col("f1").alias("refit_f1"))), "fold")


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the depth-5 tree fitted on each outer fold's training customers."""
    scaled = materialize(sp.standard_scale(labelled_customers(spark, data_dir), FOLDS))
    return node_table(spark, md.fit_trees(scaled, DEFAULT_TREE_DEPTH), run_dir(spark, "tree_structure"))


def node_table(spark: SparkSession, trees: dict, model_dir: str) -> DataFrame:
    """The nodes of each fold's fitted tree; the trees are saved below ``model_dir``."""
    rows = []
    for fold, model in trees.items():
        nodes = md.tree_nodes(model, fe.MODEL_FEATURES, f"{model_dir}/{fold}")
        rows += [(int(fold), n["node_id"], n["depth"], n["is_leaf"], n["feature"], n["threshold"],
                  n["left"], n["right"], n["prediction"], n["impurity"]) for n in nodes]
    return spark.createDataFrame(
        rows,
        "fold int, node_id int, depth int, is_leaf boolean, feature string, threshold double, "
        "left_child int, right_child int, prediction int, impurity double",
    )


def tuned_tree_nodes(plain: DataFrame, depths: DataFrame) -> DataFrame:
    """The nodes of each fold's tree, cut off at the fold's ``refit_depth``."""
    deepest = depths.agg(F.max("refit_depth")).first()[0]
    nodes = tr.tree_nodes(plain.withColumnRenamed("fold", "tree"), deepest).withColumnRenamed("tree", "fold")
    depth = F.length(F.bin("node")) - 1
    names = F.array(*[F.lit(c) for c in fe.MODEL_FEATURES])
    inner = depth < F.col("refit_depth")
    return nodes.join(F.broadcast(depths), "fold").where(depth <= F.col("refit_depth")).select(
        "fold", "node", depth.alias("depth"), F.when(inner, F.get(names, F.col("feature"))).alias("feature"),
        F.when(inner, F.col("threshold")).alias("threshold"), "customers", "churned", "prediction")


def compare_models(prepared: DataFrame, out_dir: str) -> DataFrame:
    """All eight predictors on every fold of ``prepared``, with trees of up to 35 levels and two more.

    Neighbours are searched in the nearest lists only, so the work grows with the customers.

    Models that give labels keep them; the lasso, which gives scores only, is cut at its best
    threshold.  Returns the long prediction table with hard predictions for every model.  For
    inspection, the logistic weights are written to ``coefficients`` and the nodes of the tuned
    trees to ``tree_nodes`` below ``out_dir``.
    """
    spark = prepared.sparkSession
    plain = prepared.drop("inner_fold")
    logistic_models = md.fit_logistic(plain)
    md.model_coefficients(spark, logistic_models, fe.MODEL_FEATURES).write.parquet(f"{out_dir}/coefficients")
    knn_choice = md.knn_tune(prepared, KNN_RANGE, exact=False).where("is_best").collect()
    depths = materialize(tr.tune_depth(prepared).where("is_best").select("fold", "refit_depth"))
    parts = [
        md.random_baseline(plain, SEED),
        md.constant_baselines(plain),
        md.logistic_regression(plain, logistic_models),
        md.lasso_cv(prepared).select(*md.PREDICTION_COLUMNS[:-1], F.lit(None).cast("int").alias("prediction")),
        md.gaussian_nb(plain),
    ]
    knn_parts = []
    for row in knn_choice:
        knn_parts.append(md.knn_classify(plain.where(F.col("fold") == row.fold), int(row.k), exact=False))
    tuned_tree_nodes(plain, depths).write.parquet(f"{out_dir}/tree_nodes")
    tree = refitted_trees(plain, depths).select(
        "fold", F.lit("tree").alias("model"), "customer_id", "label",
        F.col("prediction").cast("double").alias("score"), "prediction")
    # Each model's predictions (one row per test customer) are stored before the union, so
    # the comparison's plan stays one small scan per model rather than eight fits' lineage.
    tables = [stored(p, "model_predictions") for p in parts + knn_parts + [tree]]
    predictions = tables[0]
    for part in tables[1:]:
        predictions = predictions.unionByName(part)
    labelled = predictions.where(F.col("prediction").isNotNull())
    thresholded = ev.apply_best_threshold(predictions.where(F.col("prediction").isNull()))
    return labelled.select(*md.PREDICTION_COLUMNS).unionByName(
        thresholded.select(*md.PREDICTION_COLUMNS))


def compare_fold_by_fold(prepared: DataFrame, penalty_folds: DataFrame, draw: Column | None = None) -> DataFrame:
    """Precision, F1 and AUC of the eight predictors in every fold, with exact trees up to depth 35.

    The inner folds of ``prepared`` tune kNN and the trees, those of ``penalty_folds`` the lasso.
    Only the lasso's scores are cut at a threshold.  ``draw`` gives the random baseline's numbers.
    """
    plain = prepared.drop("inner_fold")
    neighbours = md.knn_tune(prepared, KNN_RANGE).where("is_best").collect()
    depths = materialize(tr.tune_depth(prepared).where("is_best").select("fold", "refit_depth"))
    trees = refitted_trees(plain, depths).withColumn("model", F.lit("decision_tree"))
    lasso = materialize(md.lasso_cv(penalty_folds))
    labelled = [
        md.random_baseline(plain, draw=draw), md.constant_baselines(plain), md.logistic_regression(plain),
        ev.apply_best_threshold(lasso), md.gaussian_nb(plain), trees,
        *[md.knn_classify(plain.where(F.col("fold") == r.fold), int(r.k)) for r in neighbours]]
    # Four counts per fold and model are all that the scores need.
    counts = None
    for part in labelled:
        one = ev.confusion_matrix(part)
        counts = one if counts is None else counts.unionByName(one)
    counts = materialize(counts)
    aucs = ev.auc_from_points(ev.roc_points(counts))
    return ev.score_matrix(counts).join(aucs, ev.GROUP)


def inspect_models(scaled: DataFrame, out_dir: str, depth: int = 3) -> DataFrame:
    """Weights of the logistic model and nodes of a shallow tree, written to ``inspection``.

    ``scaled`` holds one fold.  Weights are numbered 0 (intercept) and on in feature order; tree
    nodes 1 for the root, ``2 i`` and ``2 i + 1`` for the children of node ``i``.
    """
    fit = next(iter(md.fit_logistic(scaled).values()))
    weights = [("logistic", 0, "intercept", fit.intercept)] + [
        ("logistic", i, name, float(w)) for i, (name, w) in enumerate(zip(fe.MODEL_FEATURES, fit.weights), 1)]
    names = F.array(*[F.lit(c) for c in fe.MODEL_FEATURES])
    nodes = tr.tree_nodes(scaled.withColumnRenamed("fold", "tree"), depth).select(
        F.lit("tree").alias("model"), F.col("node").cast("int").alias("item"),
        F.get(names, F.col("feature")).alias("term"), F.col("threshold").alias("value"),
        "customers", "churned", "prediction")
    logistic = scaled.sparkSession.createDataFrame(weights, "model string, item int, term string, value double")
    path = f"{out_dir}/inspection"
    logistic.unionByName(nodes, allowMissingColumns=True).write.parquet(path)
    return scaled.sparkSession.read.parquet(path)


def score_refreshed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of the customers as they stand after new deliveries and return updates.

    The model is trained on the stored customer table and stored with its scaling figures; both
    the refreshed and the earlier rows are scored with what was stored.
    """
    before = fe.model_features(customer_features(spark, data_dir))
    model = stored_table(spark, data_dir, "churn_model").commit(md.fit_scoring_model(before))
    after = fe.model_features(refresh_customer_features(spark, data_dir))
    previous = md.churn_scores(before, model).withColumnRenamed("score", "previous_score")
    scores = md.churn_scores(after, model).join(previous, "customer_id", "left").select(
        "customer_id", "score", (F.col("score") > 0.5).cast("int").alias("prediction"), "previous_score")
    return stored_table(spark, data_dir, "customer_scores").commit(scores)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has moved since the churn model was trained.

    Compares the customers of the export, on which :func:`score_refreshed_customers` trains, with those
    after new deliveries and return updates.
    """
    return distribution_gaps(fe.model_features(customer_table(spark, data_dir)),
                             fe.model_features(refresh_customer_features(spark, data_dir)), fe.MODEL_FEATURES)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on one quarter's customers would have told who stops buying in the next.

    For each snapshot after the first: the logistic model of the snapshot before, and a random baseline at
    that one's rate.  Quarters in which all customers, or none, stopped buying are passed over.
    """
    labelled = materialize(lapsed_customers(spark, data_dir))
    rates = labelled.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("label").alias("rate")).orderBy("snapshot_date").collect()
    # One row per quarter; ``fold`` numbers the tests.
    tests = [(i, before.snapshot_date, before.rate, test.snapshot_date, test.customers, test.rate)
             for i, (before, test) in enumerate(zip(rates, rates[1:])) if 0 < before.rate < 1 and 0 < test.rate < 1]
    plan = F.broadcast(spark.createDataFrame(
        tests, "fold int, train_date date, train_rate double, test_date date, customers long, lapsed_rate double"))
    if not tests:
        return plan.select("test_date", F.lit("").alias("model"), "customers", "lapsed_rate",
                           *[F.lit(0.0).alias(c) for c in ("precision", "f1", "auc")])
    moments = F.broadcast(materialize(sp.feature_moments(labelled, ["snapshot_date"])).withColumnRenamed(
        "snapshot_date", "train_date"))
    sides = [labelled.join(plan.withColumn("snapshot_date", F.col(day)), "snapshot_date").withColumn(
        "is_test", F.lit(day == "test_date")) for day in ("train_date", "test_date")]
    scaled = materialize(sides[0].unionByName(sides[1]).join(moments, "train_date").select(
        "fold", "customer_id", "is_test", "label", "train_rate",
        sp.scale_array(F.col("features"), F.col("mean"), F.col("std")).alias("features")))
    chosen = F.pmod(F.col("customer_id"), F.lit(10_000)) < F.bround(F.col("train_rate") * 10_000)
    random = scaled.where("is_test").select(
        "fold", F.lit("random").alias("model"), "customer_id", "label", chosen.cast("double").alias("score"),
        chosen.cast("int").alias("prediction"))
    predictions = materialize(md.logistic_regression(scaled).unionByName(random))
    scores = ev.score_matrix(ev.confusion_matrix(predictions)).join(ev.auc_from_scores(predictions), ["fold", "model"])
    return scores.join(plan, "fold").select(
        "test_date", "model", "customers", "lapsed_rate", "precision", "f1", "auc")


def _report(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Write per-fold tables and return the per-model summary."""
    predictions = stored(predictions, "model_predictions")
    save_predictions(predictions, f"{out_dir}/predictions")
    confusion = ev.confusion_matrix(predictions)
    scores = ev.score_matrix(confusion)
    curves = ev.roc_curve_hard(predictions)
    aucs = ev.auc_from_points(curves)
    confusion.write.mode("errorifexists").parquet(f"{out_dir}/confusion")
    scores.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    ev.mean_roc(curves, aucs).write.mode("errorifexists").parquet(f"{out_dir}/mean_roc")
    mean_auc = aucs.groupBy("model").agg(F.avg("auc").alias("mean_auc"))
    return ev.mean_fold_scores(scores).join(mean_auc, "model")


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold comparison of eight churn predictors with nested tuning; per-model summary."""
    prepared = prepared_folds(labelled_customers(spark, data_dir), FOLDS)
    out_dir = run_dir(spark, "churn_cross_validation")
    return _report(compare_models(prepared, out_dir), out_dir)


def churn_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out comparison of the eight predictors; per-model summary.

    The hold-out is expressed as two folds: fold 0 is the test share, fold 1 the rest, and
    only fold 0's predictions are scored.
    """
    customers = fe.model_features(customer_table(spark, data_dir))
    split = sp.holdout_split(customers, 0.2, SEED).withColumn(
        "fold", F.when(F.col("is_train"), F.lit(1)).otherwise(F.lit(0))
    )
    prepared = prepared_folds(split.drop("is_train"), 2).where(F.col("fold") == 0)
    out_dir = run_dir(spark, "churn_holdout_comparison")
    return _report(compare_models(prepared, out_dir), out_dir)
