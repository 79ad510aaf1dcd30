"""Data-quality and distribution profiles of a table, as generic DataFrame operators.

Every profile is one pass that aggregates map-side before its shuffle; wide per-column
statistics are computed in a single ``agg`` and then unpivoted into long rows, so a
profile of many columns is still one scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, mul

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.distributions import column_distributions, per_column, summarize
from basketlens.operators.distributions import value_counts as counts_per_value
from basketlens.operators.features import whole_table
from basketlens.session import materialize


def long_rows(df: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn one wide row into several long rows: one struct per entry of ``rows``."""
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return df.select(F.inline(F.array(*structs)))


def unpivot_as_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Long rows ``(keep..., column_name, value)`` with every value cast to text (nulls kept)."""
    cast = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), name, value)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type, non-null count, and the table's row count."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    return long_rows(
        wide,
        [
            {
                "position": F.lit(i + 1),
                "column_name": F.lit(f.name),
                "data_type": F.lit(f.dataType.simpleString()),
                "non_null": F.col(f"_nn{i}"),
                "rows": F.col("_rows"),
            }
            for i, f in enumerate(fields)
        ],
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Numeric (integer or floating) columns in table order, less the excluded names."""
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]
    spark = df.sparkSession
    schema = "position int, column_name string"
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    figures = summarize(materialize(counts_per_value(df, columns)))
    return per_column(df, columns, figures).select(
        "column_name", F.coalesce("rows", F.lit(0)).alias("n"), "mean", "std", F.col("lo").alias("min"),
        F.col("q1").alias("p25"), F.col("median").alias("p50"), F.col("q3").alias("p75"), F.col("hi").alias("max"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch) per column; rank error about 1/accuracy."""
    probs = list(probabilities)
    wide = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)
        ]
    )
    return long_rows(
        wide,
        [
            {"column_name": F.lit(c), "p": F.lit(float(p)), "value": F.col(f"q{i}")[j]}
            for i, c in enumerate(columns)
            for j, p in enumerate(probs)
        ],
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column, a null counting as one value.

    Each column is read and reduced on its own, so no row is copied for every column and the shuffle
    holds distinct values only.
    """
    counts = [
        df.groupBy(F.col(c).alias("value")).agg(F.lit(1).alias("_one"))
        .agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"))
        for c in columns
    ]
    return reduce(DataFrame.unionByName, counts)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column, values as text."""
    long = unpivot_as_text(df, columns)
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def value_shares(df: DataFrame, columns: Sequence[str], decimals: int = 2) -> DataFrame:
    """Percentage of each value among the column's non-null rows, half-even rounded."""
    counts = value_counts(df, columns)
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "value", F.bround(F.col("n") * 100.0 / total, decimals).alias("pct")
    )


def null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null rows and their percentage of all rows, per column."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(columns)],
    )
    return long_rows(
        wide,
        [
            {
                "column_name": F.lit(c),
                "null_rows": F.col(f"z{i}"),
                "pct_null": F.try_divide(F.col(f"z{i}") * 100.0, F.col("_rows")),
            }
            for i, c in enumerate(columns)
        ],
    )


def column_equality(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns agree, differ, or cannot be compared (either null)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(a) == F.col(b)).alias("equal_rows"),
        F.count_if(F.col(a) != F.col(b)).alias("differ_rows"),
        F.count_if(F.col(a).isNull() | F.col(b).isNull()).alias("null_rows"),
    )


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in key groups of two or more (every copy counted) and the number of such groups."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("duplicate_keys"),
    )


def attribute_consistency(df: DataFrame, key: str, attributes: Sequence[str],
                          min_rows: int = 2) -> DataFrame:
    """Per attribute: rows whose value is unique within their key, and keys with several values.

    Only keys with at least ``min_rows`` rows take part; null is a value like any other.
    The work is two aggregations over (key, attribute, value) counts, so no key's rows
    are ever gathered into one list.
    """
    long = unpivot_as_text(df, attributes, keep=[key], name="attribute")
    per_value = long.groupBy(key, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy(key, "attribute").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )
    return (
        per_key.where(F.col("rows") >= min_rows)
        .groupBy("attribute")
        .agg(
            F.sum("singletons").cast("bigint").alias("singleton_rows"),
            F.count_if(F.col("values") > 1).alias("varying_customers"),
        )
    )


def group_value_set(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key: sorted distinct values of ``column`` (null last when present) and a null flag."""
    grouped = df.groupBy(key).agg(
        F.array_sort(F.collect_set(F.col(column))).alias("_set"),
        F.max(F.col(column).isNull()).alias("has_null"),
    )
    null_tail = F.array(F.lit(None).cast(df.schema[column].dataType))
    return grouped.select(
        key,
        F.when(F.col("has_null"), F.concat(F.col("_set"), null_tail)).otherwise(F.col("_set"))
        .alias(f"{column}_values"),
        "has_null",
    )


def two_way_counts(df: DataFrame, by: str, attributes: Sequence[str]) -> DataFrame:
    """Long two-way frequencies ``(attribute, by, value, n)``, null values left out."""
    long = unpivot_as_text(df, attributes, keep=[by], name="attribute")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("attribute", by, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[str]) -> DataFrame:
    """Wide counts of ``row`` by ``column``; a pair that never occurs is null."""
    names = {v: v.lower() for v in values}
    pivoted = (
        df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
        .groupBy(row)
        .pivot(column, list(values))
        .count()
    )
    return pivoted.select(row, *[F.col(v).alias(names[v]) for v in values])


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest value within 1.5 IQR, and outlier counts."""
    return column_distributions(df, columns).select(
        "column_name", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        "lower_whisker", "upper_whisker", "outliers")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 15) -> DataFrame:
    """Equal-width bins over each column's range with counts; every bin is present.

    Bin b covers ``[lo + b w, lo + (b + 1) w)``, the last also holding the maximum; a
    constant column puts everything in bin 0.  Ranges come from a scalar subquery, counts
    from one aggregation, and empty bins from a generated ``sequence`` per column.
    """
    rng = whole_table(
        df,
        **{f"lo{i}": F.min(F.col(c).cast("double")) for i, c in enumerate(columns)},
        **{f"hi{i}": F.max(F.col(c).cast("double")) for i, c in enumerate(columns)},
    )
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("x"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("e")
    ).select("e.k", "e.x").where(F.col("x").isNotNull())
    lo = F.element_at(F.array(*[rng.getField(f"lo{i}") for i in range(len(columns))]), F.col("k") + 1)
    hi = F.element_at(F.array(*[rng.getField(f"hi{i}") for i in range(len(columns))]), F.col("k") + 1)
    width = (hi - lo) / bins
    bin_no = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width).cast("int"), F.lit(bins - 1))
    )
    counts = long.groupBy("k", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(c) for c in columns])
    grid = (
        df.sparkSession.range(len(columns))
        .select(F.col("id").cast("int").alias("k"))
        .select("k", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    return (
        grid.join(counts, ["k", "bin"], "left")
        .select(
            F.element_at(names, F.col("k") + 1).alias("column_name"),
            "bin",
            (lo + F.col("bin") * width).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        )
    )


# Bins of a quarter bandwidth and twelve series terms: what is left out is below
# 0.125**12 / sqrt(12!), about 1e-15 of the kernel's height per value.
KERNEL_BIN = 0.25
KERNEL_TERMS = 12


def _hermite(t: Column, terms: int) -> list[Column]:
    """The first ``terms`` Hermite polynomials of ``t``, each divided by its index's factorial."""
    out = [F.lit(1.0), t]
    for j in range(1, terms - 1):
        out.append((t * out[j] - out[j - 1]) / (j + 1))
    return out[:terms]


def kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott bandwidth ``s * n^(-1/5)``.

    Values are summed into bins of a quarter bandwidth as powers of their distance from the bin's
    centre.  A bin's share of the density at a grid point then is a short series in these sums, so only
    bins meet the grid, however many values there are.
    """
    x = F.col(column).cast("double")
    stats = whole_table(df, n=F.count(x), s=F.stddev_samp(x), lo=F.min(x), hi=F.max(x))
    n = stats.getField("n")
    h = F.nullif(stats.getField("s"), F.lit(0.0)) * F.pow(n.cast("double"), -0.2)
    start = stats.getField("lo") - h * 3
    step = (stats.getField("hi") + h * 3 - start) / (points - 1)
    scaled = df.where(x.isNotNull()).select(((x - stats.getField("lo")) / h).alias("_u"))
    placed = scaled.withColumn("_bin", F.floor(F.col("_u") / KERNEL_BIN))
    centre = (F.col("_bin") + 0.5) * KERNEL_BIN
    sums = placed.withColumn("_d", F.col("_u") - centre).groupBy("_bin").agg(
        *[F.sum(reduce(mul, [F.col("_d")] * j, F.lit(1.0))).alias(f"_p{j}") for j in range(KERNEL_TERMS)])
    fanned = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = start + F.col("point") * step
    fanned = fanned.withColumn("_t", (g - stats.getField("lo")) / h - centre)
    series = reduce(add, [F.col(f"_p{j}") * F.col(f"_h{j}") for j in range(KERNEL_TERMS)])
    for j, polynomial in enumerate(_hermite(F.col("_t"), KERNEL_TERMS)):
        fanned = fanned.withColumn(f"_h{j}", polynomial)
    kernel = F.exp(-F.col("_t") * F.col("_t") / 2) / math.sqrt(2 * math.pi) * series
    return fanned.groupBy("point").agg(F.sum(kernel).alias("_k")).select(
        F.col("point").cast("int").alias("point"),
        g.alias("x"),
        (F.col("_k") / (n * h)).alias("density"),
    )


def _null_if_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def pearson(a: str, b: str) -> Column:
    """Pearson r over rows where both are present; null when either is constant there."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    r = F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb))
    constant = (F.var_pop(xa) == 0) | (F.var_pop(xb) == 0)
    return F.when(~constant, _null_if_nan(r))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r for the given column pairs, all in one aggregation."""
    wide = df.agg(*[pearson(a, b).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    return long_rows(
        wide,
        [
            {"col_a": F.lit(a), "col_b": F.lit(b), "r": F.col(f"r{i}")}
            for i, (a, b) in enumerate(pairs)
        ],
    )


def _moment_kernel(columns: list[str], shift: list[float]):
    """Per partition: pairwise-complete counts, sums, squares and cross products, flattened."""
    centre = np.array(shift, dtype=float)

    def kernel(batches):
        total = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            x0 = np.where(present, x - centre, 0.0)
            m = present.astype(float)
            part = np.stack([m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0])
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": np.arange(total.size, dtype=np.int32), "value": total.ravel()})
    return kernel


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair of columns (with itself), pairwise complete, as long rows.

    One Arrow-batched pass accumulates, per partition, the four d x d moment matrices of
    pairwise-complete rows (values shifted by the column means for numerical stability);
    they are summed by one small aggregation.  r is null for a constant column or fewer
    than two complete rows.
    """
    cols = list(columns)
    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    summed = (
        numeric.mapInPandas(_moment_kernel(cols, shift), "i int, value double")
        .groupBy("i").agg(F.sum("value").alias("value"))
        .collect()
    )
    flat = np.zeros(4 * d * d)
    for row in summed:
        flat[row.i] = row.value
    n, sa, saa, sab = flat.reshape(4, d, d)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            cnt = n[i, j]
            num = cnt * sab[i, j] - sa[i, j] * sa[j, i]
            var_a = cnt * saa[i, j] - sa[i, j] ** 2
            var_b = cnt * saa[j, i] - sa[j, i] ** 2
            r = None
            if cnt >= 2 and var_a > 0 and var_b > 0:
                r = float(max(-1.0, min(1.0, num / np.sqrt(var_a * var_b))))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def joint_label_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Customers per (feature, value, label): the numbers behind feature-vs-label scatters."""
    long = df.select(
        F.col(label).alias(label),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in features
                ]
            )
        ).alias("e"),
    ).select("e.feature", "e.value", label)
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("feature", "value", label)
        .agg(F.count(F.lit(1)).alias("n"))
    )
