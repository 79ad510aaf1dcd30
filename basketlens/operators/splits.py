"""Train/test splits, cross-validation folds and feature standardisation.

Assignments come from a seeded hash of the customer id, so they depend only on the id
and the seed -- not on row order, partitioning or the label -- and a customer keeps its
side when others are added.  Balanced (stratified, contiguous) folds need exact ranks;
those come from :func:`basketlens.operators.ordered.positions`, which never gathers a
whole fold into one task.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.ordered import positions

HASH_RESOLUTION = 1 << 40


def unit_hash(key: Column, seed: int, salt: int = 0) -> Column:
    """A repeatable pseudo-uniform number in [0, 1) from a key and a seed."""
    h = F.xxhash64(key, F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(HASH_RESOLUTION)).cast("double") / float(HASH_RESOLUTION)


def assign_folds(customers: DataFrame, k: int = 3, seed: int = 123, key: str = "customer_id") -> DataFrame:
    """Add ``fold`` in 0..k-1: shuffled, unstratified, from the seeded hash of the key."""
    return customers.withColumn("fold", F.floor(unit_hash(F.col(key), seed) * k).cast("int"))


def holdout_split(customers: DataFrame, test_share: float = 0.2, seed: int = 123,
                  key: str = "customer_id") -> DataFrame:
    """Add ``is_train``: a seeded, unstratified split with about ``test_share`` held out."""
    return customers.withColumn("is_train", unit_hash(F.col(key), seed, salt=1) >= test_share)


def split_balance(customers: DataFrame, side: Column, label: str = "churn") -> DataFrame:
    """Customers, share of all customers and label rate on each side of a split."""
    per = customers.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(label).alias("churn_rate")
    )
    # The window spans the per-side rows only (one per side), not the customers.
    total = F.sum("customers").over(Window.partitionBy())
    return per.select("side", "customers", (F.col("customers") / total).alias("share"), "churn_rate")


def training_sets(labelled: DataFrame, k: int, fold: str = "fold") -> DataFrame:
    """Each row once per outer fold it trains for: adds ``outer_fold`` (every fold but its own)."""
    others = F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), F.col(fold))
    return labelled.withColumn("outer_fold", F.explode(others))


def stratified_inner_folds(labelled: DataFrame, k: int = 3, inner_k: int = 3, seed: int = 123,
                           fold: str = "fold", label: str = "label") -> DataFrame:
    """Inner folds inside each outer training set, balanced within each label value.

    Within (outer fold, label) customers are put in a seeded shuffled order and dealt
    round-robin into ``inner_k`` folds, so fold sizes per label differ by at most one.
    """
    train = training_sets(labelled, k, fold).withColumn(
        "_shuffle", F.xxhash64(F.col("customer_id"), F.lit(seed), F.lit(2))
    )
    ranked = positions(train, ["outer_fold", label], "_shuffle")
    return ranked.select(
        F.col("outer_fold").cast("int").alias("outer_fold"),
        "customer_id",
        label,
        F.pmod(F.col("_pos"), F.lit(inner_k)).cast("int").alias("inner_fold"),
    )


def contiguous_inner_folds(train: DataFrame, group: str = "outer_fold", inner_k: int = 3,
                           key: str = "customer_id") -> DataFrame:
    """Inner folds as contiguous blocks of ascending ``key``; the first n mod k blocks are larger."""
    ranked = positions(train, [group], key)
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group (outer fold): broadcast rather than partition rows by fold.
    with_n = ranked.join(F.broadcast(sizes), group)
    base = F.floor(F.col("_n") / inner_k)
    extra = F.pmod(F.col("_n"), F.lit(inner_k))
    big = (base + 1) * extra
    block = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (base + 1))).otherwise(
        extra + F.floor((F.col("_pos") - big) / F.greatest(base, F.lit(1)))
    )
    return with_n.withColumn("inner_fold", block.cast("int")).drop("_pos", "_n")


def _summaries(df: DataFrame, group_cols: list[str], features: str = "features") -> DataFrame:
    """Per group: row count ``_n`` and, as arrays, each element's mean ``_m`` and squared deviations ``_ss``."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(array_to_vector(F.col(features)))
    rows = df.groupBy(*group_cols).agg(summary.alias("_s"))
    return rows.select(
        *group_cols, F.col("_s.count").alias("_n"), vector_to_array(F.col("_s.mean")).alias("_m"),
        F.transform(vector_to_array(F.col("_s.variance")), lambda v: v * (F.col("_s.count") - 1)).alias("_ss"))


def _mean_and_deviation(n: Column, mean: Column, squares: Column) -> list[Column]:
    return [mean.alias("mean"), F.transform(squares, lambda v: F.sqrt(v / n)).alias("std")]


def feature_moments(train: DataFrame, group_cols: list[str], features: str = "features") -> DataFrame:
    """Per group: mean and population standard deviation of each array element."""
    return _summaries(train, group_cols, features).select(
        *group_cols, *_mean_and_deviation(F.col("_n"), F.col("_m"), F.col("_ss")))


def training_moments(labelled: DataFrame, k: int, fold: str = "fold") -> DataFrame:
    """:func:`feature_moments` of each ``outer_fold``'s training set, merged from one summary per fold."""
    def merged(a: Column, b: Column) -> Column:
        n = a["_n"] + b["_n"]
        gap = F.zip_with(a["_m"], b["_m"], lambda x, y: y - x)
        return F.struct(
            n.alias("_n"),
            F.zip_with(a["_m"], gap, lambda x, g: x + g * b["_n"] / n).alias("_m"),
            F.zip_with(F.zip_with(a["_ss"], b["_ss"], lambda x, y: x + y), gap,
                       lambda x, g: x + g * g * a["_n"] * b["_n"] / n).alias("_ss"))

    per_fold = training_sets(_summaries(labelled, [fold]), k, fold)
    parts = per_fold.groupBy("outer_fold").agg(
        F.array_sort(F.collect_list(F.struct(fold, "_n", "_m", "_ss"))).alias("_parts"))
    rest = F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0)))
    first = F.col("_parts")[0]
    start = F.struct(first["_n"].alias("_n"), first["_m"].alias("_m"), first["_ss"].alias("_ss"))
    total = parts.select("outer_fold", F.aggregate(rest, start, merged).alias("_t"))
    return total.select("outer_fold", *_mean_and_deviation(F.col("_t._n"), F.col("_t._m"), F.col("_t._ss")))


def scale_array(x: Column, mean: Column, std: Column) -> Column:
    """Element-wise ``(x - mean) / std``, or ``x - mean`` where ``std`` is 0."""
    centred = F.zip_with(x, mean, lambda a, m: a - m)
    return F.zip_with(centred, std, lambda c, s: F.when(s == 0, c).otherwise(c / s))


def standard_scale(labelled: DataFrame, k: int = 3, fold: str = "fold") -> DataFrame:
    """Per test fold: features standardised with the other folds' mean and population std.

    Each fold is summarised once, and a training set's statistics are merged from those of its
    folds; that table has k rows of two arrays and is joined to every customer once per fold.
    Output: one row per (fold, customer).
    """
    moments = training_moments(labelled, k, fold)
    per_fold = labelled.withColumn("_for", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    joined = per_fold.join(
        F.broadcast(moments.withColumnRenamed("outer_fold", "_for")), "_for"
    )
    return joined.select(
        F.col("_for").cast("int").alias("fold"),
        "customer_id",
        (F.col(fold) == F.col("_for")).alias("is_test"),
        "label",
        scale_array(F.col("features"), F.col("mean"), F.col("std")).alias("features"),
    )
