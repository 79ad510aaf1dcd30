"""Churn predictors over standardised features, one prediction table per model.

Input everywhere is the output of :func:`basketlens.operators.splits.standard_scale`:
``(fold, customer_id, is_test, label, features)`` with one row per customer and fold.
Output is the long prediction table ``(fold, model, customer_id, label, score, prediction)``.

How each model uses the cluster:

* baselines and Gaussian naive Bayes are column expressions plus per-fold statistics
  (a few rows per fold, joined by broadcast);
* logistic regression is fitted by Newton steps whose gradient and Hessian are summed on
  the executors for all folds in one pass per step; decision trees are Spark ML fits;
* lasso aggregates sufficient statistics (X'X, X'y, ...) per (fold, inner fold) with an
  Arrow-batched pass; the penalty path of each (fold, inner fold) is then searched in its
  own task from those fixed-size matrices -- the rows never leave the executors;
* kNN looks for neighbours in lists of similar training customers
  (:mod:`basketlens.operators.neighbours`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.features import whole_table
from basketlens.operators.neighbours import neighbour_lists
from basketlens.operators.splits import feature_moments, scale_array, unit_hash
from basketlens.session import materialize

PREDICTION_COLUMNS = ["fold", "model", "customer_id", "label", "score", "prediction"]


def _predictions(df: DataFrame, model: str, score: Column, prediction: Column) -> DataFrame:
    return df.select(
        F.col("fold").cast("int").alias("fold"),
        F.lit(model).alias("model"),
        "customer_id",
        F.col("label").cast("int").alias("label"),
        score.cast("double").alias("score"),
        prediction.cast("int").alias("prediction"),
    )


def _folds(scaled: DataFrame) -> list[int]:
    """The fold numbers present (a handful of values)."""
    return sorted(r[0] for r in scaled.select("fold").distinct().collect())


# --- baselines ---------------------------------------------------------------------------

def random_baseline(scaled: DataFrame, seed: int = 123, decimals: int = 4,
                    draw: Column | None = None, rate_of: str = "test") -> DataFrame:
    """Predict 1 with probability equal to the test fold's churn rate (rounded), repeatably.

    With ``rate_of="train"`` it is the training customers' rate, so that no test label is used.
    ``draw`` gives each customer's number in [0, 1); by default it is a seeded hash.
    """
    test = scaled.where(F.col("is_test"))
    rates = (scaled.where(~F.col("is_test")) if rate_of == "train" else test).groupBy("fold").agg(F.bround(F.avg("label"), decimals).alias("_rate"))
    joined = test.join(F.broadcast(rates), "fold")
    draw = unit_hash(F.col("customer_id"), seed, salt=F.col("fold")) if draw is None else draw
    hit = (draw < F.col("_rate")).cast("int")
    return _predictions(joined, "random", hit, hit)


def constant_baselines(scaled: DataFrame) -> DataFrame:
    """Always 0 ('all_zeros') and always 1 ('all_ones') for every test customer."""
    test = scaled.where(F.col("is_test"))
    zeros = _predictions(test, "all_zeros", F.lit(0.0), F.lit(0))
    ones = _predictions(test, "all_ones", F.lit(1.0), F.lit(1))
    return zeros.unionByName(ones)


# --- Gaussian naive Bayes ------------------------------------------------------------------

def gaussian_nb(scaled: DataFrame, smoothing: float = 1e-9) -> DataFrame:
    """Gaussian naive Bayes per fold: class priors, means and population variances.

    Every variance is increased by ``smoothing`` times the largest feature variance of the
    fold's training rows.  The score is the posterior probability of class 1; the
    prediction is the more probable class, 0 on a tie.
    """
    train = scaled.where(~F.col("is_test"))
    per_class = feature_moments(train, ["fold", "label"]).join(
        train.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("_n")), ["fold", "label"]
    )
    overall = feature_moments(train, ["fold"]).select(
        "fold",
        (F.array_max(F.transform("std", lambda s: s * s)) * smoothing).alias("_eps"),
    )
    stats = (
        per_class.join(overall, "fold")
        .withColumn("_prior", F.col("_n") / F.sum("_n").over(Window.partitionBy("fold")))
        .groupBy("fold")
        .agg(
            *[
                F.max(F.when(F.col("label") == c, F.struct(
                    F.log(F.col("_prior")).alias("lp"),
                    F.col("mean").alias("mu"),
                    F.zip_with(
                        F.transform("std", lambda s: s * s),
                        F.array_repeat(F.col("_eps"), F.size("std")),
                        lambda v, e: v + e,
                    ).alias("var"),
                ))).alias(f"c{c}")
                for c in (0, 1)
            ]
        )
    )
    test = scaled.where(F.col("is_test")).join(F.broadcast(stats), "fold")

    def log_joint(c: str) -> Column:
        terms = F.zip_with(
            F.arrays_zip(F.col(f"{c}.mu").alias("mu"), F.col(f"{c}.var").alias("var")),
            F.col("features"),
            lambda mv, x: -0.5 * F.log(2 * np.pi * mv["var"]) - (x - mv["mu"]) ** 2 / (2 * mv["var"]),
        )
        return F.col(f"{c}.lp") + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    lj0 = F.coalesce(log_joint("c0"), F.lit(float("-inf")))
    lj1 = F.coalesce(log_joint("c1"), F.lit(float("-inf")))
    staged = test.withColumn("_l0", lj0).withColumn("_l1", lj1)
    score = F.when(F.col("_l1") == float("-inf"), F.lit(0.0)).when(
        F.col("_l0") == float("-inf"), F.lit(1.0)
    ).otherwise(1.0 / (1.0 + F.exp(F.col("_l0") - F.col("_l1"))))
    return _predictions(staged, "naive_bayes", score, (F.col("_l1") > F.col("_l0")).cast("int"))


# --- logistic regression -------------------------------------------------------------------

class LogisticFit:
    """Weights and intercept of one fold's fitted logistic model."""

    def __init__(self, weights: np.ndarray, intercept: float, iterations: int):
        self.weights = weights
        self.intercept = intercept
        self.iterations = iterations


def _newton_kernel(params: dict[int, np.ndarray], c: float):
    """Per partition and fold: loss, gradient and Hessian of C*logloss at the current point."""
    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for fold, grp in pdf.groupby("fold"):
                if int(fold) not in params:
                    continue
                theta = params[int(fold)]
                x = np.column_stack([np.stack(grp["features"].to_numpy()), np.ones(len(grp))])
                y = grp["label"].to_numpy(dtype=float)
                z = x @ theta
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                loss = np.sum(np.logaddexp(0.0, z) - y * z)
                grad = x.T @ (p - y)
                hess = (x * (p * (1 - p))[:, None]).T @ x
                vec = c * np.concatenate([[loss], grad, hess.ravel()])
                acc[int(fold)] = acc.get(int(fold), 0) + vec
        for fold, vec in acc.items():
            yield pd.DataFrame({"fold": fold, "i": np.arange(len(vec), dtype=np.int32), "value": vec})
    return kernel


def fit_logistic(scaled: DataFrame, c: float = 1.0, max_iter: int = 100,
                 tol: float = 1e-12) -> dict[int, LogisticFit]:
    """Fit, per fold, ``min 0.5 |w|^2 + C * sum(logloss)`` (intercept unpenalised) by Newton.

    Each iteration is one pass over the training rows of all folds that sums the loss,
    gradient and Hessian per fold on the executors (d + 1 numbers squared per fold reach
    the driver); the driver solves the (d + 1)-dimensional Newton system, halving the step
    if the objective would rise.  The objective is strictly convex, so this converges to
    its unique minimiser in a handful of passes.  A fold is done after a step that promised to
    lower the objective by ``tol`` at most; a fold that is not done after ``max_iter`` steps
    raises an error.
    """
    train = scaled.where(~F.col("is_test")).select(
        F.col("fold").cast("int").alias("fold"), "features", F.col("label").cast("double").alias("label")
    )
    d = len(train.select("features").first()[0])
    folds = _folds(scaled)
    theta = {f: np.zeros(d + 1) for f in folds}
    penalty = np.eye(d + 1)
    penalty[d, d] = 0.0
    done = {f: False for f in folds}
    iterations = {f: 0 for f in folds}

    def evaluate(point: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        rows = (
            train.mapInPandas(_newton_kernel(point, c), "fold int, i int, value double")
            .groupBy("fold", "i").agg(F.sum("value").alias("value")).collect()
        )
        flat: dict[int, np.ndarray] = {f: np.zeros(1 + (d + 1) + (d + 1) ** 2) for f in point}
        for r in rows:
            flat[r.fold][r.i] = r.value
        out = {}
        for f, vec in flat.items():
            w = point[f]
            reg = 0.5 * float(w[:d] @ w[:d])
            out[f] = (vec[0] + reg, vec[1:d + 2] + penalty @ w,
                      vec[d + 2:].reshape(d + 1, d + 1) + penalty)
        return out

    current = evaluate(theta)
    for _ in range(max_iter):
        active = [f for f in folds if not done[f]]
        if not active:
            break
        step = {f: np.linalg.solve(current[f][2], current[f][1]) for f in active}
        scale = {f: 1.0 for f in active}
        while True:
            trial = {f: theta[f] - scale[f] * step[f] for f in active}
            trial_eval = evaluate(trial)
            worse = [f for f in active if trial_eval[f][0] > current[f][0] + 1e-12 * abs(current[f][0])
                     and scale[f] > 1e-6]
            if not worse:
                break
            for f in worse:
                scale[f] /= 2
        for f in active:
            done[f] = float(current[f][1] @ step[f]) <= tol
            theta[f] = trial[f]
            current[f] = trial_eval[f]
            iterations[f] += 1
    if not all(done.values()):
        raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    return {f: LogisticFit(theta[f][:d], float(theta[f][d]), iterations[f]) for f in folds}


def logistic_regression(scaled: DataFrame, models: dict[int, LogisticFit] | None = None) -> DataFrame:
    """Fitted churn probability and the 0.5-threshold label for each test customer."""
    models = models or fit_logistic(scaled)
    spark = scaled.sparkSession
    params = spark.createDataFrame(
        [(int(f), m.weights.tolist(), m.intercept) for f, m in models.items()],
        "fold int, _w array<double>, _b double",
    )
    test = scaled.where(F.col("is_test")).join(F.broadcast(params), "fold")
    z = F.aggregate(F.zip_with("features", "_w", lambda x, w: x * w), F.lit(0.0),
                    lambda a, t: a + t) + F.col("_b")
    p = 1.0 / (1.0 + F.exp(-z))
    return _predictions(test, "logistic", p, (p > 0.5).cast("int"))


def fit_scoring_model(labelled: DataFrame) -> DataFrame:
    """One row with the logistic model of all given customers and the figures that scale features.

    Columns: ``mean`` and ``std`` (population) per feature, ``weights`` and ``intercept``.
    """
    one_fold = labelled.select(F.lit(0).alias("fold"), F.lit(False).alias("is_test"), "label", "features")
    moments = materialize(feature_moments(one_fold, ["fold"]))
    scaled = materialize(one_fold.join(F.broadcast(moments), "fold").select(
        "fold", "is_test", "label", scale_array(F.col("features"), F.col("mean"), F.col("std")).alias("features")))
    fit = fit_logistic(scaled)[0]
    return moments.select("mean", "std", F.lit(fit.weights.tolist()).alias("weights"),
                          F.lit(fit.intercept).alias("intercept"))


def churn_scores(customers: DataFrame, model: DataFrame) -> DataFrame:
    """``(customer_id, score)``: churn probability by a stored :func:`fit_scoring_model`."""
    stored = whole_table(model, **{c: F.first(c) for c in ("mean", "std", "weights", "intercept")})
    scaled = scale_array(F.col("features"), F.col("_model.mean"), F.col("_model.std"))
    z = F.aggregate(F.zip_with(scaled, F.col("_model.weights"), lambda x, w: x * w), F.lit(0.0),
                    lambda a, t: a + t) + F.col("_model.intercept")
    return customers.withColumn("_model", stored).select("customer_id", (1.0 / (1.0 + F.exp(-z))).alias("score"))


def model_coefficients(spark, models, feature_names: Sequence[str]) -> DataFrame:
    """(fold, term, weight) for every feature and the intercept of each fitted fold model."""
    rows = []
    for fold, model in models.items():
        rows += [(int(fold), name, float(w)) for name, w in zip(feature_names, model.weights)]
        rows.append((int(fold), "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "fold int, term string, weight double")


# --- lasso with inner cross-validation -------------------------------------------------------

def _stats_schema() -> T.StructType:
    return T.StructType([
        T.StructField("fold", T.IntegerType()),
        T.StructField("inner_fold", T.IntegerType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ])


def _partial_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: n, sum x, sum y, X'X, X'y, y'y for each (fold, inner fold), flattened."""
    acc: dict[tuple[int, int], np.ndarray] = {}
    for pdf in batches:
        for (fold, inner), grp in pdf.groupby(["fold", "inner_fold"]):
            x = np.stack(grp["features"].to_numpy())
            y = grp["label"].to_numpy(dtype=float)
            vec = np.concatenate([
                [len(y)], x.sum(axis=0), [y.sum()], (x.T @ x).ravel(), x.T @ y, [y @ y]
            ])
            key = (int(fold), int(inner))
            acc[key] = acc.get(key, 0) + vec
    for (fold, inner), vec in acc.items():
        yield pd.DataFrame({"fold": fold, "inner_fold": inner,
                            "i": np.arange(len(vec), dtype=np.int32), "value": vec})


def sufficient_statistics(train: DataFrame) -> dict[tuple[int, int], dict[str, np.ndarray]]:
    """Exact least-squares statistics per (fold, inner fold), aggregated on the executors.

    The driver receives folds x inner folds x (d^2 + 2d + 3) numbers, independent of rows.
    """
    flat = (
        train.select(F.col("fold").cast("int"), F.col("inner_fold").cast("int"), "features", "label")
        .mapInPandas(_partial_stats, _stats_schema())
        .groupBy("fold", "inner_fold", "i")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    raw: dict[tuple[int, int], dict[int, float]] = {}
    for r in flat:
        raw.setdefault((r.fold, r.inner_fold), {})[r.i] = r.value
    out = {}
    for key, values in raw.items():
        vec = np.array([values[i] for i in range(len(values))])
        d = int(round((-3 + np.sqrt(9 - 4 * (3 - len(vec)))) / 2))
        pos = 0

        def take(size: int):
            nonlocal pos
            part = vec[pos:pos + size]
            pos += size
            return part

        n = take(1)[0]
        sx = take(d)
        sy = take(1)[0]
        sxx = take(d * d).reshape(d, d)
        sxy = take(d)
        syy = take(1)[0]
        out[key] = {"n": n, "sx": sx, "sy": sy, "sxx": sxx, "sxy": sxy, "syy": syy}
    return out


def _add(stats: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: sum(s[k] for s in stats) for k in stats[0]}


def _lasso_fit(s: dict, alpha: float, w0: np.ndarray | None = None,
               tol: float = 1e-10, max_sweeps: int = 50_000) -> tuple[np.ndarray, float]:
    """Coordinate descent for (1/2n)|y - Xw - b|^2 + alpha |w|_1 from sufficient statistics.

    Works on the centred Gram matrix, keeping the gradient ``cov - G w`` up to date after
    each coordinate step; stops when no coefficient moves by more than ``tol`` (relative
    to the largest coefficient) in a sweep.  The matrices are d x d (d = number of
    features), so the loop runs on plain floats.
    """
    n = s["n"]
    mx, my = s["sx"] / n, s["sy"] / n
    gram_np = s["sxx"] / n - np.outer(mx, mx)
    cov = s["sxy"] / n - mx * my
    d = len(cov)
    w = [0.0] * d if w0 is None else [float(v) for v in w0]
    gram = gram_np.tolist()
    diag = [gram[j][j] for j in range(d)]
    active = [j for j in range(d) if diag[j] > 0]
    for j in range(d):
        if diag[j] <= 0:
            w[j] = 0.0
    residual = (cov - gram_np @ np.array(w)).tolist()
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in active:
            wj = w[j]
            rho = residual[j] + diag[j] * wj
            if rho > alpha:
                new = (rho - alpha) / diag[j]
            elif rho < -alpha:
                new = (rho + alpha) / diag[j]
            else:
                new = 0.0
            step = new - wj
            if step != 0.0:
                col = gram[j]
                for i in range(d):
                    residual[i] -= col[i] * step
                w[j] = new
                if abs(step) > biggest:
                    biggest = abs(step)
        if biggest <= tol * max(1.0, max(abs(v) for v in w)):
            break
    else:
        raise RuntimeError(f"lasso did not converge in {max_sweeps} sweeps at alpha {alpha}")
    w_arr = np.array(w)
    return w_arr, float(my - mx @ w_arr)


def _mse(s: dict, w: np.ndarray, b: float) -> float:
    """Mean squared error of ``Xw + b`` on the rows summarised by ``s``."""
    sse = (s["syy"] - 2 * w @ s["sxy"] - 2 * b * s["sy"] + w @ s["sxx"] @ w
           + 2 * b * w @ s["sx"] + s["n"] * b * b)
    return float(sse / s["n"])


def _alpha_grid(full: dict, n_alphas: int, ratio: float) -> np.ndarray:
    n = full["n"]
    cov = full["sxy"] / n - (full["sx"] / n) * (full["sy"] / n)
    a_max = float(np.max(np.abs(cov)))
    if a_max <= 0:
        return np.zeros(1)
    return np.logspace(np.log10(a_max), np.log10(a_max * ratio), n_alphas)


def lasso_path(s: dict, alphas: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Coefficients and intercept at each of the descending penalties ``alphas``.

    The coefficients are linear in the penalty as long as the same features are active, so the path is
    followed from one change of the active features to the next.  A point that fails the optimality
    conditions (possible when features tie exactly) is solved by coordinate descent instead.
    """
    mx, my = s["sx"] / s["n"], s["sy"] / s["n"]
    gram = s["sxx"] / s["n"] - np.outer(mx, mx)
    cov = s["sxy"] / s["n"] - mx * my
    knots, weights = _path_knots(gram, cov, float(alphas[-1]))
    fits, w = [], np.zeros(len(cov))
    for alpha in alphas:
        w = np.array([np.interp(alpha, knots[::-1], column[::-1]) for column in weights.T])
        gradient = cov - gram @ w
        slack = 1e-9 * max(1.0, float(np.max(np.abs(cov))))
        active = w != 0
        if (np.all(np.abs(gradient) <= alpha + slack)
                and np.all(np.abs(gradient[active] - alpha * np.sign(w[active])) <= slack)):
            fits.append((w, float(my - mx @ w)))
        else:
            fits.append(_lasso_fit(s, float(alpha), w))
    return fits


def _path_knots(gram: np.ndarray, cov: np.ndarray, end: float) -> tuple[np.ndarray, np.ndarray]:
    """Penalties at which a feature enters or leaves, from the largest down to ``end``, and the weights there."""
    alpha, w = float(np.max(np.abs(cov))), np.zeros(len(cov))
    active = [int(np.argmax(np.abs(cov)))]
    signs = {active[0]: np.sign(cov[active[0]])}
    knots, weights, left = [alpha], [w], None
    # Far more changes than real paths have; what lies beyond is left to coordinate descent.
    for _ in range(50 * len(cov)):
        if alpha <= end or not active:
            break
        direction = np.zeros(len(cov))
        direction[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)], np.array([signs[j] for j in active]), rcond=None)[0]
        slope, gradient = gram @ direction, cov - gram @ w
        step, change = alpha - end, None
        for j in range(len(cov)):
            if j in signs:
                if w[j] * direction[j] < 0 and -w[j] / direction[j] < step:
                    step, change = -w[j] / direction[j], (j, 0.0)
                continue
            for sign in (1.0, -1.0):
                closing = 1 - sign * slope[j]
                if closing > 1e-9 and (j, sign) != left:
                    reach = max(0.0, (alpha - sign * gradient[j]) / closing)
                    if reach < step:
                        step, change = reach, (j, sign)
        w, alpha, left = w + step * direction, alpha - step, None
        if change and change[1] == 0:
            j = change[0]
            w[j], left = 0.0, (j, signs.pop(j))
            active.remove(j)
        elif change:
            active.append(change[0])
            signs[change[0]] = change[1]
        knots.append(alpha)
        weights.append(w)
    return np.array(knots), np.array(weights)


def lasso_path_choice(stats: dict[tuple[int, int], dict], n_alphas: int = 100,
                      ratio: float = 1e-3) -> dict[int, tuple[float, np.ndarray, float]]:
    """Per outer fold: alpha with the lowest mean inner MSE (ties: larger alpha) and its refit.

    Works on the summed statistics alone, a few small matrices per fold whatever the number of rows.
    """
    chosen = {}
    for fold in sorted({f for f, _ in stats}):
        inner = {j: s for (f, j), s in stats.items() if f == fold}
        full = _add(list(inner.values()))
        alphas = _alpha_grid(full, n_alphas, ratio)
        errors = np.zeros(len(alphas))
        for j, held in inner.items():
            rest = _add([s for jj, s in inner.items() if jj != j])
            errors += [_mse(held, w, b) for w, b in lasso_path(rest, alphas)]
        best = int(np.argmin(errors))
        chosen[fold] = (float(alphas[best]), *lasso_path(full, alphas[:best + 1])[-1])
    return chosen


def lasso_scores(scaled_with_inner: DataFrame, n_alphas: int = 100) -> DataFrame:
    """L1 least squares on the 0/1 label with the penalty chosen by inner CV; unbounded scores.

    ``scaled_with_inner`` carries ``inner_fold`` on the training rows.  Each fold's refitted model
    scores both its training and its test customers (``is_test``).
    """
    train = scaled_with_inner.where(~F.col("is_test"))
    spark = scaled_with_inner.sparkSession
    chosen = lasso_path_choice(sufficient_statistics(train), n_alphas)
    params = spark.createDataFrame(
        [(int(f), a, [float(x) for x in w], b) for f, (a, w, b) in chosen.items()],
        "fold int, alpha double, _w array<double>, _b double",
    )
    joined = scaled_with_inner.join(F.broadcast(params), "fold")
    dot = F.aggregate(F.zip_with("features", "_w", lambda x, w: x * w), F.lit(0.0), lambda a, t: a + t)
    return joined.select(
        F.col("fold").cast("int").alias("fold"),
        F.lit("lasso").alias("model"),
        "customer_id",
        F.col("label").cast("int").alias("label"),
        (dot + F.col("_b")).alias("score"),
        "alpha",
        "is_test",
    )


def lasso_cv(scaled_with_inner: DataFrame, n_alphas: int = 100) -> DataFrame:
    """The test customers' :func:`lasso_scores`, to be cut at a threshold later."""
    return lasso_scores(scaled_with_inner, n_alphas).where(F.col("is_test")).drop("is_test")


# --- k nearest neighbours ------------------------------------------------------------------

def _vote(neighbours: DataFrame) -> DataFrame:
    ones = F.aggregate("near", F.lit(0), lambda total, one: total + one["ref_label"])
    return neighbours.select("grp", "query_id", (ones / F.size("near")).alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))


def knn_classify(scaled: DataFrame, k: int = 5, model: str = "knn", exact: bool = True) -> DataFrame:
    """Majority label of the k nearest training customers of the same fold (tie gives 0).

    See :func:`~basketlens.operators.neighbours.neighbour_lists` for what ``exact`` costs.
    """
    grp = F.col("fold").cast("string")
    queries = scaled.where(F.col("is_test")).withColumn("grp", grp)
    refs = scaled.where(~F.col("is_test")).withColumn("grp", grp)
    voted = _vote(neighbour_lists(queries, refs, k, exact))
    joined = queries.join(voted, (queries.grp == voted.grp) & (queries.customer_id == voted.query_id))
    return _predictions(joined, model, F.col("score"), F.col("prediction"))


def knn_tune(scaled_with_inner: DataFrame, k_max: int = 25, exact: bool = True) -> DataFrame:
    """Mean inner-CV F1 for k = 1..k_max per outer fold, and the best k (ties: smallest).

    Neighbours are found once with ``k_max``; the vote for every smaller k counts the first of
    them, so the search costs one neighbour pass per inner fold.
    """
    train = scaled_with_inner.where(~F.col("is_test"))
    inner_ids = sorted(r[0] for r in train.select("inner_fold").distinct().collect())
    grp = F.concat_ws(":", F.col("fold").cast("string"), F.col("_j").cast("string"))
    queries = train.withColumn("_j", F.col("inner_fold")).withColumn("grp", grp)
    refs = train.withColumn(
        "_j", F.explode(F.array_remove(F.array(*[F.lit(j) for j in inner_ids]), F.col("inner_fold")))
    ).withColumn("grp", grp)
    found = neighbour_lists(queries, refs, k_max, exact)
    labelled = found.join(
        queries.select("grp", F.col("customer_id").alias("query_id"), "label", "fold", "_j"), ["grp", "query_id"])
    # Labels of the nearest 1, 2, ... customers; each k is counted where its query's row is.
    votes = labelled.select("fold", "_j", "label", F.posexplode("near.ref_label").alias("_at", "_one"), "near").select(
        "fold", "_j", "label", (F.col("_at") + 1).alias("k"),
        F.aggregate(F.slice("near.ref_label", F.lit(1), F.col("_at") + 1), F.lit(0), lambda a, x: a + x).alias("_ones"))
    labelled = votes.withColumn("prediction", (F.col("_ones") * 2 > F.col("k")).cast("int"))
    y, p = F.col("label"), F.col("prediction")
    per_inner = labelled.groupBy("fold", "_j", "k").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    ).withColumn(
        "f1",
        F.coalesce(F.try_divide((F.col("tp") * 2).cast("double"),
                                (F.col("tp") * 2 + F.col("fp") + F.col("fn")).cast("double")),
                   F.lit(0.0)),
    )
    mean = per_inner.groupBy("fold", "k").agg(F.avg("f1").alias("mean_f1"))
    best = Window.partitionBy("fold").orderBy(F.col("mean_f1").desc(), F.col("k").asc())
    return mean.select(
        F.col("fold").cast("int").alias("fold"), F.col("k").cast("int").alias("k"), "mean_f1",
        (F.row_number().over(best) == 1).alias("is_best"),
    )


# --- decision trees ------------------------------------------------------------------------

# The deepest tree that Spark ML fits.
MAX_TREE_DEPTH = 30


def fit_tree(train: DataFrame, depth: int, seed: int = 123):
    """Gini tree of at most ``depth`` levels; Spark ML raises an error beyond :data:`MAX_TREE_DEPTH`."""
    data = train.select(array_to_vector("features").alias("features"),
                        F.col("label").cast("double").alias("label"))
    est = DecisionTreeClassifier(maxDepth=depth, impurity="gini", seed=seed)
    return est.fit(data)


def fit_trees(scaled: DataFrame, depth: int = 5) -> dict:
    """The tree of every fold, fitted on its training customers."""
    return {
        fold: fit_tree(scaled.where((F.col("fold") == fold) & ~F.col("is_test")), depth)
        for fold in _folds(scaled)
    }


def decision_tree(scaled: DataFrame, models: dict) -> DataFrame:
    """Hard predictions of each fold's tree, as fitted by :func:`fit_trees`, for its test customers."""
    out = None
    for fold, model in models.items():
        test = scaled.where((F.col("fold") == fold) & F.col("is_test")).withColumn(
            "features", array_to_vector("features"))
        scored = model.transform(test)
        part = _predictions(scored, "tree", vector_to_array("probability")[1], F.col("prediction"))
        out = part if out is None else out.unionByName(part)
    return out


def tree_nodes(model, feature_names: Sequence[str], path: str, spark=None) -> list[dict]:
    """Node table of a fitted tree from its saved Parquet data (written to the new ``path``).

    One dict per node: id, depth, split feature and threshold, children, predicted class.
    The table is as large as the tree (bounded by its depth limit), not by the data.
    """
    model.write().save(path)
    spark = spark or _active_session()
    raw = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "impurity", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("feature_index"),
        F.col("split.leftCategoriesOrThreshold").alias("thresholds"),
    ).collect()
    by_id = {r.id: r for r in raw}
    depth = {0: 0}
    rows = []
    for node_id in sorted(by_id):
        r = by_id[node_id]
        leaf = r.leftChild < 0
        if not leaf:
            depth[r.leftChild] = depth[node_id] + 1
            depth[r.rightChild] = depth[node_id] + 1
        rows.append({
            "node_id": int(node_id), "depth": depth.get(node_id, 0),
            "prediction": int(r.prediction), "impurity": float(r.impurity), "is_leaf": leaf,
            "feature": None if leaf else feature_names[r.feature_index],
            "threshold": None if leaf else float(r.thresholds[0]),
            "left": None if leaf else int(r.leftChild), "right": None if leaf else int(r.rightChild),
        })
    return rows


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()
