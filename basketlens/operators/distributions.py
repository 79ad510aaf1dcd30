"""Exact quantiles, box-plot figures and histograms of numeric columns, from counts per value.

Rows are first counted per column and distinct value, with partial counts before the shuffle.
Everything else is computed from those counts, and the running counts that quantiles need come
from :func:`basketlens.operators.ordered.running_sums`; no column is gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ordered import running_sums
from basketlens.session import materialize

# Values this close to a limit, as a share of the column's range, count as on it.
EDGE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, x, n)``: rows per column and distinct value; nulls are left out."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull()).groupBy("column_name", "x").agg(
        F.count(F.lit(1)).alias("n"))


def summarize(counts: DataFrame) -> DataFrame:
    """Per column: ``rows``, ``mean``, ``std`` (sample), ``lo``, ``hi`` and the exact quartiles.

    A quantile lies at position ``p (rows - 1)`` of the sorted values, interpolated linearly.
    """
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    ordered = running_sums(counts, ["column_name"], "x", sum_cols=["n"], next_cols=["x"])
    # One row per column.
    joined = ordered.join(F.broadcast(totals), "column_name")

    def quantile(p: float) -> Column:
        position = (F.col("rows") - 1) * p
        index = F.floor(position)
        above = F.when(index + 1 < F.col("cum_n"), F.col("x")).otherwise(F.coalesce("next_x", "x"))
        here = (F.col("cum_n") - F.col("n") <= index) & (index < F.col("cum_n"))
        return F.max(F.when(here, F.col("x") + (position - index) * (above - F.col("x"))))

    squares = F.sum(F.col("n") * (F.col("x") - F.col("mean")) * (F.col("x") - F.col("mean")))
    return joined.groupBy("column_name", "rows", "mean", "lo", "hi").agg(
        F.sqrt(F.try_divide(squares, (F.col("rows") - 1).cast("double"))).alias("std"),
        quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of ``x``; a value on an inner edge is in the upper bin, the maximum in the last."""
    place = F.coalesce(F.try_divide(x - lo, hi - lo), F.lit(0.0)) + EDGE_TOLERANCE
    return F.least(F.floor(place * bins).cast("int"), F.lit(bins - 1))


def column_distributions(df: DataFrame, columns: Sequence[str], bins: int = 15) -> DataFrame:
    """Per column: count, extremes, quartiles, whiskers within 1.5 IQR, outliers and bin counts.

    A column without values has a row with counts of 0 and nulls.
    """
    counts = materialize(value_counts(df, columns))
    joined = counts.join(F.broadcast(summarize(counts)), "column_name")
    x, n, lo, hi = (F.col(c) for c in ("x", "n", "lo", "hi"))
    reach = (F.col("q3") - F.col("q1")) * 1.5 + (hi - lo) * EDGE_TOLERANCE
    low, high = x < F.col("q1") - reach, x > F.col("q3") + reach
    figures = joined.groupBy("column_name", "rows", "lo", "q1", "median", "q3", "hi").agg(
        F.min(F.when(~low, x)).alias("lower_whisker"), F.max(F.when(~high, x)).alias("upper_whisker"),
        F.sum(F.when(low | high, n).otherwise(0)).alias("outliers"),
        F.array(*[F.sum(F.when(_bin(x, lo, hi, bins) == b, n).otherwise(0)) for b in range(bins)])
        .alias("bin_counts"))
    return per_column(df, columns, figures).select(
        "column_name", F.coalesce("rows", F.lit(0)).alias("n"), F.col("lo").alias("min_value"), "q1", "median",
        "q3", F.col("hi").alias("max_value"), "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).alias("outliers"),
        F.coalesce("bin_counts", F.array_repeat(F.lit(0).cast("long"), bins)).alias("bin_counts"))


def grouped_densities(df: DataFrame, columns: Sequence[str], groups: Mapping[str, Column], bins: int = 15) -> DataFrame:
    """Histogram and smoothed density of every column for several overlapping groups of rows.

    ``groups`` gives a condition for each group.  Its bins are equally wide between its own extremes, and
    the density (Gaussian kernel, Scott bandwidth) is that at the middle of the bin; it is null if all
    values are equal.  Groups without values have no rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    flags = [F.when(condition, 1).otherwise(0).alias(f"g{i}") for i, condition in enumerate(groups.values())]
    wide = df.select(F.inline(pairs), *flags).where(F.col("x").isNotNull()).groupBy("column_name", "x").agg(
        *[F.sum(f"g{i}").alias(f"g{i}") for i in range(len(groups))])
    by_group = F.array(*[F.struct(F.lit(name).alias("grp"), F.col(f"g{i}").alias("n")) for i, name in enumerate(groups)])
    counts = materialize(wide.select("column_name", "x", F.inline(by_group)).where("n > 0"))
    key, x, n = ["column_name", "grp"], F.col("x"), F.col("n")
    means = counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.min("x").alias("lo"), F.max("x").alias("hi"), (F.sum(x * n) / F.sum("n")).alias("mean"))
    # One row per column and group.
    joined = counts.join(F.broadcast(means), key)
    squares = joined.groupBy(*key).agg(F.sum(n * (x - F.col("mean")) ** 2).alias("squares"))
    joined = joined.join(F.broadcast(squares), key)
    lo, hi, rows = F.col("lo"), F.col("hi"), F.col("rows")
    width = (hi - lo) / bins
    bandwidth = F.sqrt(F.try_divide(F.col("squares"), rows - 1)) * F.pow(rows.cast("double"), -0.2)

    def near(bin_: int) -> Column:
        """What each value adds to the density at the middle of a bin."""
        away = F.try_divide(lo + (bin_ + 0.5) * width - x, F.col("bandwidth"))
        return n * F.exp(-(away * away) / 2) / math.sqrt(2 * math.pi)

    return joined.withColumn("bandwidth", bandwidth).groupBy(*key, "lo", "hi", "rows", "bandwidth").agg(F.array(*[
        F.struct(F.sum(F.when(_bin(x, lo, hi, bins) == i, n).otherwise(0)).alias("n"), F.sum(near(i)).alias("near"))
        for i in range(bins)]).alias("found")
    ).select("*", F.posexplode("found").alias("bin", "own")).select(
        *key, "bin", (lo + F.col("bin") * width).alias("bin_lo"), (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.col("own.n").alias("n"),
        F.when(hi > lo, F.col("own.near") / (rows * F.col("bandwidth"))).alias("density"))


def per_column(df: DataFrame, columns: Sequence[str], figures: DataFrame) -> DataFrame:
    """``figures`` with a row for every column, also those without values."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(figures, "column_name", "left")


def shared_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts of several columns over one set of equal-width bins, empty bins included.

    The bins cover the pooled values.  Their width follows the interquartile range
    (Freedman and Diaconis) or the number of values (Sturges), whichever is narrower.
    """
    counts = materialize(value_counts(df, columns))
    pooled = counts.groupBy("x").agg(F.sum("n").alias("n")).withColumn("column_name", F.lit("all"))
    all_values = summarize(materialize(pooled)).first()
    schema = "component string, bin int, bin_lo double, bin_hi double, n long"
    if all_values is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, size, spread = all_values.lo, all_values.hi - all_values.lo, all_values.q3 - all_values.q1
    bins = 1
    if size > 0:
        widths = [size / (math.log2(all_values.rows) + 1)]
        if spread > 0:
            widths.append(2 * spread / all_values.rows ** (1 / 3))
        bins = math.ceil(size / min(widths))
    placed = counts.groupBy(
        "column_name", _bin(F.col("x"), F.lit(lo), F.lit(all_values.hi), bins).alias("bin")
    ).agg(F.sum("n").alias("n"))
    grid = df.sparkSession.range(bins).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), F.col("id").cast("int").alias("bin"))
    return grid.join(placed, ["column_name", "bin"], "left").select(
        F.col("column_name").alias("component"), "bin", (F.col("bin") * (size / bins) + lo).alias("bin_lo"),
        ((F.col("bin") + 1) * (size / bins) + lo).alias("bin_hi"), F.coalesce("n", F.lit(0)).alias("n"))


def distribution_gaps(before: DataFrame, after: DataFrame, names: Sequence[str]) -> DataFrame:
    """How far each element of the array column ``features`` has moved between two sets of rows.

    Per name: both means, and ``max_gap``, the largest difference between the shares of rows at or below
    one value (the Kolmogorov-Smirnov distance).  Values that differ by rounding alone count as equal.
    """
    def counts(rows: DataFrame, own: str) -> DataFrame:
        values = rows.select(F.posexplode("features").alias("i", "x")).groupBy("i", "x").agg(
            F.count(F.lit(1)).alias("n"))
        return values.select("i", "x", *[(F.col("n") if side == own else F.lit(0).cast("long")).alias(side)
                                         for side in ("before", "after")])

    merged = materialize(counts(before, "before").unionByName(counts(after, "after")).groupBy("i", "x").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")))
    ranked = running_sums(merged, ["i"], "x", sum_cols=["before", "after"], next_cols=["x"])
    x, following = F.col("x"), F.col("next_x")
    last_of_equals = following.isNull() | (following - x > F.greatest(F.abs(x), F.abs(following)) * 1e-12)
    totals = merged.groupBy("i").agg(*[
        figure for side in ("before", "after") for figure in (
            F.sum(side).alias(f"rows_{side}"),
            F.try_divide(F.sum(x * F.col(side)), F.sum(side)).alias(f"mean_{side}"))])
    share = [F.try_divide(F.col(f"cum_{side}").cast("double"), F.col(f"rows_{side}")) for side in ("before", "after")]
    # One row of totals per feature.
    gaps = ranked.where(last_of_equals).join(F.broadcast(totals), "i").groupBy("i", "mean_before", "mean_after").agg(
        F.max(F.abs(share[0] - share[1])).alias("max_gap"))
    return gaps.select(F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("feature"),
                       "mean_before", "mean_after", "max_gap")
