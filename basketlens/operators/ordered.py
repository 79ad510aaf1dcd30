"""Exact running sums and positions within groups, without one task per group.

A window ``partitionBy(group).orderBy(key)`` puts every row of a group into one task.
When a group is a third of all customers that task is the whole job.  Here rows are
first cut into range buckets of the order key (bounds from an approximate-quantile
sketch; only the bucket *boundaries* are approximate, every result is exact):

1. within (group, bucket) -- a bounded slice -- an ordinary window gives local running
   sums, the local position and the next row's values;
2. a per-(group, bucket) summary table (at most groups x buckets rows) gives each
   bucket's offsets and the first row of the following bucket;
3. the summary is joined back on (group, bucket) and added to the local values.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64
# Distinguishes the helper columns of nested calls within one plan.
_CALLS = itertools.count()


def _quantiles(df: DataFrame, key: Column, buckets: int) -> list[float]:
    """The ``buckets - 1`` approximate quantiles of ``key``; a frequent value appears repeatedly."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(key.cast("double"), probs, 1000).alias("q")).first()
    return [float(v) for v in row["q"] or [] if v is not None]


def _bucket_of(key: Column, bounds: list[float]) -> Column:
    """Index of the range bucket holding ``key``: the number of bounds below it."""
    x = key.cast("double")
    out = F.when(F.lit(False), F.lit(0))
    for i, b in enumerate(bounds):
        out = out.when(x <= F.lit(b), F.lit(i))
    return out.otherwise(F.lit(len(bounds)))


def range_bucket(df: DataFrame, key: str, descending: bool = False, tiebreak: Sequence[str] = (),
                 buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of each row, rising in the order of ``key`` and then ``tiebreak``.

    A value frequent enough to fill a bucket gets buckets of its own, cut by the first
    tie-break column if that is numeric.  Long and decimal keys are left whole, as two of them
    may be equal as doubles.
    """
    x = F.col(key).cast("double") * (-1.0 if descending else 1.0)
    found = _quantiles(df, x, buckets)
    bounds = sorted(set(found))
    frequent = [b for b in bounds if found.count(b) > 1]
    exact = isinstance(df.schema[key].dataType, (T.DoubleType, T.FloatType, T.IntegerType))
    if not (frequent and exact and tiebreak and isinstance(df.schema[tiebreak[0]].dataType, T.NumericType)):
        return _bucket_of(x, bounds)
    cuts = sorted(set(_quantiles(df, F.col(tiebreak[0]), buckets)))
    part = F.when(F.col(tiebreak[0]).isNull(), F.lit(0)).otherwise(_bucket_of(F.col(tiebreak[0]), cuts))
    # Rows below a frequent value share its index and come before all of its own parts.
    inside = F.when(x.isin(frequent), part + 1).otherwise(F.lit(0))
    return _bucket_of(x, bounds) * (len(cuts) + 2) + inside


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``_pos`` (0-based position), ``cum_<c>`` (inclusive running sum) and ``next_<c>``.

    Rows are ordered within each group by the numeric column ``key`` (descending if asked),
    then by ``tiebreak`` columns ascending; together they must make the order total.
    ``next_<c>`` is the value of ``c`` on the following row of the group (null on the last).
    """
    group_cols = list(group_cols)
    t = f"_rs{next(_CALLS)}"
    staged = df.withColumn(f"{t}_b", range_bucket(df, key, descending, tiebreak, buckets))
    order = [F.col(key).desc() if descending else F.col(key).asc()]
    order += [F.col(c).asc() for c in tiebreak]
    local = Window.partitionBy(*group_cols, f"{t}_b").orderBy(*order)
    cum_all = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn(f"{t}_lpos", F.row_number().over(local) - 1)
    for c in sum_cols:
        staged = staged.withColumn(f"{t}_lcum_{c}", F.sum(c).over(cum_all))
    for c in next_cols:
        staged = staged.withColumn(f"{t}_lnext_{c}", F.lead(c).over(local))

    summary = staged.groupBy(*group_cols, f"{t}_b").agg(
        F.count(F.lit(1)).alias(f"{t}_n"),
        *[F.sum(c).alias(f"{t}_tot_{c}") for c in sum_cols],
        *[F.min_by(F.col(c), F.col(f"{t}_lpos")).alias(f"{t}_first_{c}") for c in next_cols],
    )
    across = Window.partitionBy(*group_cols).orderBy(f"{t}_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *group_cols,
        f"{t}_b",
        F.coalesce(F.sum(f"{t}_n").over(before), F.lit(0)).alias(f"{t}_rowoffset"),
        *[F.coalesce(F.sum(f"{t}_tot_{c}").over(before), F.lit(0)).alias(f"{t}_off_{c}")
          for c in sum_cols],
        *[F.lead(f"{t}_first_{c}").over(across).alias(f"{t}_nb_{c}") for c in next_cols],
    )
    keys = [*group_cols, f"{t}_b"]
    left, right = staged.alias(f"{t}l"), summary.alias(f"{t}r")
    cond = [F.col(f"{t}l.{k}").eqNullSafe(F.col(f"{t}r.{k}")) for k in keys]
    joined = left.join(right, cond, "inner").select(
        f"{t}l.*", *[F.col(f"{t}r.{c}") for c in summary.columns if c not in keys]
    )
    out = joined.withColumn("_pos", F.col(f"{t}_rowoffset") + F.col(f"{t}_lpos"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"{t}_off_{c}") + F.col(f"{t}_lcum_{c}"))
    for c in next_cols:
        out = out.withColumn(
            f"next_{c}", F.coalesce(F.col(f"{t}_lnext_{c}"), F.col(f"{t}_nb_{c}"))
        )
    return out.drop(*[c for c in out.columns if c.startswith(f"{t}_")])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``_pos``: exact 0-based position of each row within its group, ascending ``key``.

    ``key`` must be numeric and unique within a group.
    """
    return running_sums(df, group_cols, key, buckets=buckets)
