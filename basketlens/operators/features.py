"""Per-customer features: aggregates, purchase timing, bands, shares, loyalty and lifetime value.

The plan of the full feature table is deliberately small:

* one ``groupBy(customer_id)`` computes every aggregate and every share column at once
  (partial aggregation runs map-side, so a guest account holding a large share of the rows
  is combined before the shuffle);
* the mean gap between purchases comes from rows collapsed to (customer, calendar day):
  two purchases on the same day are less than a day apart, so their floored gap is 0 and
  only the day-to-day steps matter.  The ordered window then sees at most one row per
  day of history for any customer, however many purchases it holds;
* whole-table quantities (latest purchase, longest mean gap, minima and maxima for scaling)
  are scalar subqueries: one partial-then-final aggregate each, evaluated once and inlined
  as a value, so no join and no broadcast of data is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import (
    months_apart,
    weekend_flag,
    whole_days_between,
)
from basketlens.functions.text import CATEGORY_VALUES, PAYMENT_VALUES, column_suffix
from basketlens.session import materialize

DEFAULT_AGE_EDGES = (18, 30, 70)
# Edges of the feature class's own default age classes, used by the churn-by-age report.
REPORT_AGE_EDGES = (18, 25, 35, 50, 60, 70)
# Fill for the loyalty gap when a mean gap is missing.
MISSING_GAP_FILL = 0.1
# Added to purchase life before scaling, so a one-month life does not scale to zero weight.
LIFE_OFFSET = 0.1

AGGREGATE_COLUMNS = [
    "customer_id",
    "total_purchase",
    "mean_purchase",
    "median_price",
    "total_quantity",
    "mean_quantity",
    "return_rate",
    "num_orders",
    "last_purchase_ts",
    "first_purchase_ts",
    "weekend_share",
    "is_male",
    "churn",
    "age",
]
TIMING_COLUMNS = ["mean_gap_days", "life_months", "recency_days"]
# Purchase columns the customer features read.
FEATURE_INPUT_COLUMNS = (
    "purchase_id", "customer_id", "purchase_ts", "product_category", "product_price",
    "quantity", "total_amount", "payment_method", "customer_age", "returns", "gender", "churn",
)


def clean_transactions(base: DataFrame) -> DataFrame:
    """Cleaned rows: base rows with a known return flag, ``age`` dropped, weekend flag added."""
    return (
        base.where(F.col("returns").isNotNull())
        .drop("age")
        .withColumn("is_weekend", weekend_flag(F.col("purchase_ts")))
    )


def _aggregate_exprs() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_purchase"),
        F.avg("total_amount").alias("mean_purchase"),
        F.median("product_price").cast("double").alias("median_price"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("quantity").alias("mean_quantity"),
        F.avg("returns").alias("return_rate"),
        F.count(F.lit(1)).alias("num_orders"),
        F.max("purchase_ts").alias("last_purchase_ts"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.avg("is_weekend").alias("weekend_share"),
        F.max(F.when(F.col("gender") == "Male", 1).otherwise(0)).alias("is_male"),
        F.min("churn").alias("churn"),
        F.min("customer_age").alias("age"),
    ]


def share_exprs(column: str, values: Sequence[str], prefix: str) -> list[Column]:
    """Aggregate expressions: share of the group's non-null ``column`` rows equal to each value.

    All shares of a group are null when every value of ``column`` is null.
    """
    present = F.count(F.col(column))
    return [
        F.try_divide(F.count_if(F.col(column) == F.lit(v)), present).alias(
            f"{prefix}_{column_suffix(v)}"
        )
        for v in values
    ]


def customer_aggregates(cleaned: DataFrame) -> DataFrame:
    """The thirteen named per-customer aggregates, one row per customer."""
    return cleaned.groupBy("customer_id").agg(*_aggregate_exprs()).select(*AGGREGATE_COLUMNS)


def purchase_gap_sums(cleaned: DataFrame) -> DataFrame:
    """Per customer, the sum of floored day gaps between consecutive purchases.

    Purchases are first reduced to the first and last time of each (customer, day); the
    gap that crosses from one purchase day to the next is the only one that can be a
    whole day or more.  Customers with purchases on one day only get 0.
    """
    day = F.unix_date(F.to_date("purchase_ts"))
    per_day = cleaned.groupBy("customer_id", day.alias("day")).agg(
        F.min("purchase_ts").alias("day_first"), F.max("purchase_ts").alias("day_last")
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    steps = per_day.select(
        "customer_id",
        whole_days_between(F.lag("day_last").over(order), F.col("day_first")).alias("gap"),
    )
    return steps.groupBy("customer_id").agg(F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_sum"))


def with_local_timing(aggregates: DataFrame, gap_sums: DataFrame) -> DataFrame:
    """Mean gap (half-even rounded, 0 for one purchase) and purchase life in months."""
    joined = aggregates.join(gap_sums, "customer_id", "left")
    mean_gap = F.when(F.col("num_orders") <= 1, F.lit(0.0)).otherwise(
        F.bround(F.coalesce(F.col("gap_sum"), F.lit(0)) / (F.col("num_orders") - 1), 0)
    )
    return joined.withColumn("mean_gap_days", mean_gap.cast("double")).withColumn(
        "life_months", months_apart(F.col("first_purchase_ts"), F.col("last_purchase_ts"))
    ).drop("gap_sum")


def whole_table(df: DataFrame, **exprs: Column) -> Column:
    """A struct of whole-table aggregates as a scalar subquery (computed once, inlined).

    Fields are read with ``.getField(name)``; all of them come from one pass over ``df``.
    """
    fields = [expr.alias(name) for name, expr in exprs.items()]
    return df.agg(F.struct(*fields).alias("stats")).scalar()


def with_recency(customers: DataFrame) -> DataFrame:
    """Whole days from each customer's last purchase to the latest purchase of any customer."""
    latest = whole_table(customers, latest=F.max("last_purchase_ts")).getField("latest")
    return customers.withColumn(
        "recency_days", whole_days_between(F.col("last_purchase_ts"), latest)
    )


def age_band_columns(
    age: Column, edges: Sequence[int] = DEFAULT_AGE_EDGES, prefix: str = "age_class"
) -> list[Column]:
    """One 0/1 column per right-closed band ``lo < age <= hi``; out of range or null gives 0."""
    edges = list(edges)
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("age edges must be at least two ascending numbers")
    return [
        F.when((age > F.lit(lo)) & (age <= F.lit(hi)), 1).otherwise(0).alias(f"{prefix}_{lo}_{hi}")
        for lo, hi in zip(edges, edges[1:])
    ]


def age_band_label(age: Column, edges: Sequence[int] = REPORT_AGE_EDGES) -> Column:
    """Text label ``lo-hi`` of the right-closed band holding ``age``, or ``none``."""
    edges = list(edges)
    out = None
    for lo, hi in zip(edges, edges[1:]):
        cond = (age > F.lit(lo)) & (age <= F.lit(hi))
        label = F.lit(f"{lo}-{hi}")
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit("none"))


def age_band_flags(aggregates: DataFrame, edges: Sequence[int] = DEFAULT_AGE_EDGES) -> DataFrame:
    """Customer id plus one 0/1 column per age band."""
    return aggregates.select("customer_id", *age_band_columns(F.col("age"), edges))


def category_frequency_map(cleaned: DataFrame, categories: Sequence[str] = CATEGORY_VALUES) -> DataFrame:
    """Map from category to the customer's row count in it; categories not bought are absent.

    The categories are the known normalised values, so the map is built from conditional
    counts inside one aggregate: no second shuffle and no per-customer list collection.
    """
    pairs = []
    for v in categories:
        pairs += [F.lit(v), F.count_if(F.col("product_category") == F.lit(v))]
    return (
        cleaned.groupBy("customer_id")
        .agg(
            F.map_filter(F.create_map(*pairs), lambda k, n: n > 0).alias("category_counts"),
            F.count("product_category").alias("_known"),
        )
        .where(F.col("_known") > 0)
        .drop("_known")
    )


def category_shares(cleaned: DataFrame, categories: Sequence[str] = CATEGORY_VALUES) -> DataFrame:
    """Share of each customer's purchases in each product category (absent is 0)."""
    return cleaned.groupBy("customer_id").agg(*share_exprs("product_category", categories, "category"))


def payment_shares(cleaned: DataFrame, methods: Sequence[str] = PAYMENT_VALUES) -> DataFrame:
    """Share of each customer's purchases paid by each payment method (absent is 0)."""
    return cleaned.groupBy("customer_id").agg(*share_exprs("payment_method", methods, "payment"))


def with_loyalty(customers: DataFrame) -> DataFrame:
    """Add ``pf`` (longest mean gap minus own mean gap, 0.1 when missing) and ``fidelity``."""
    longest = whole_table(customers, max_gap=F.max("mean_gap_days")).getField("max_gap")
    pf = F.coalesce(longest - F.col("mean_gap_days"), F.lit(MISSING_GAP_FILL))
    return customers.withColumn("pf", pf.cast("double")).withColumn(
        "fidelity", F.col("num_orders") * F.col("pf")
    )


def minmax_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0 when the column is constant (``hi == lo``)."""
    return F.when(hi == lo, F.lit(0.0)).otherwise(F.try_divide(x - lo, hi - lo))


def minmax_scale(df: DataFrame, columns: Sequence[str], prefix: str = "scaled_") -> DataFrame:
    """Add ``<prefix><c>`` for each column, scaled by its whole-table minimum and maximum.

    Nulls stay null and are ignored by the minimum and maximum.  All minima and maxima
    come from one scalar subquery.
    """
    bounds = {}
    for i, c in enumerate(columns):
        bounds[f"lo{i}"] = F.min(F.col(c).cast("double"))
        bounds[f"hi{i}"] = F.max(F.col(c).cast("double"))
    stats = whole_table(df, **bounds)
    return df.withColumns(
        {
            f"{prefix}{c}": minmax_scaled(
                F.col(c).cast("double"), stats.getField(f"lo{i}"), stats.getField(f"hi{i}")
            )
            for i, c in enumerate(columns)
        }
    )


def _with_value_components(customers: DataFrame) -> DataFrame:
    """Add the factors of lifetime value: mean purchase, fidelity and life span, scaled to [0, 1]."""
    staged = customers.withColumn("_life", F.col("life_months") + F.lit(LIFE_OFFSET))
    return minmax_scale(staged, ["mean_purchase", "fidelity", "_life"], prefix="_mm")


def with_cltv(customers: DataFrame) -> DataFrame:
    """Lifetime value: mm(mean_purchase) * mm(fidelity) * mm(life_months + 0.1)."""
    scaled = _with_value_components(customers)
    cltv = F.col("_mmmean_purchase") * F.col("_mmfidelity") * F.col("_mm_life")
    return scaled.withColumn("cltv", cltv).drop("_life", "_mmmean_purchase", "_mmfidelity", "_mm_life")


def customer_base(
    cleaned: DataFrame,
    categories: Sequence[str] = CATEGORY_VALUES,
    payments: Sequence[str] = PAYMENT_VALUES,
) -> DataFrame:
    """Aggregates, share columns and per-customer timing, from one customer-keyed aggregate."""
    aggregates = cleaned.groupBy("customer_id").agg(
        *_aggregate_exprs(),
        *share_exprs("product_category", categories, "category"),
        *share_exprs("payment_method", payments, "payment"),
    )
    return with_local_timing(aggregates, purchase_gap_sums(cleaned))


def _timing_base(cleaned: DataFrame) -> DataFrame:
    """Order count, mean purchase, first/last purchase and timing per customer, stored once."""
    aggregates = cleaned.groupBy("customer_id").agg(
        F.avg("total_amount").alias("mean_purchase"),
        F.count(F.lit(1)).alias("num_orders"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.max("purchase_ts").alias("last_purchase_ts"),
    )
    return materialize(with_local_timing(aggregates, purchase_gap_sums(cleaned)))


def customer_timing(cleaned: DataFrame) -> DataFrame:
    """Mean purchase gap in whole days, purchase life in months and recency in days."""
    return with_recency(_timing_base(cleaned)).select("customer_id", *TIMING_COLUMNS)


def customer_features(
    cleaned: DataFrame,
    age_edges: Sequence[int] = DEFAULT_AGE_EDGES,
    categories: Sequence[str] = CATEGORY_VALUES,
    payments: Sequence[str] = PAYMENT_VALUES,
) -> DataFrame:
    """The customer table: aggregates, timing, age bands, shares and lifetime value.

    The customer-level aggregate (the only pass over transactions, and the only shuffle of
    them) is materialised once; the whole-table statistics that recency, loyalty and
    lifetime value need are then cheap one-row passes over customer rows.
    """
    return _with_whole_table_features(customer_base(cleaned, categories, payments), age_edges)


def _with_whole_table_features(base: DataFrame, age_edges: Sequence[int] = DEFAULT_AGE_EDGES) -> DataFrame:
    """The customer table from each customer's own figures (:func:`customer_base`)."""
    shares = [c for c in base.columns if c.startswith(("category_", "payment_"))]
    scored = with_cltv(with_loyalty(with_recency(materialize(base))))
    return scored.select(
        *AGGREGATE_COLUMNS,
        *TIMING_COLUMNS,
        *age_band_columns(F.col("age"), age_edges),
        *shares,
        "cltv",
    )


def refreshed_features(previous: DataFrame, changed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The customer table after the purchases of some customers have changed.

    ``changed`` names these customers and ``cleaned`` holds all their purchases as they are now; a customer
    without any is left out.  All others keep their own figures from the ``previous`` table, so only
    what depends on the whole table (recency, loyalty, lifetime value) is computed for everyone.
    """
    base = customer_base(cleaned)
    kept = previous.join(changed, "customer_id", "left_anti").select(*base.columns)
    return _with_whole_table_features(kept.unionByName(base))


def loyalty_score(cleaned: DataFrame) -> DataFrame:
    """Per customer ``pf`` and ``fidelity`` (order count times pf)."""
    return with_loyalty(_timing_base(cleaned)).select("customer_id", "pf", "fidelity")


def cltv_score(cleaned: DataFrame) -> DataFrame:
    """Customer id and lifetime value."""
    return with_cltv(with_loyalty(_timing_base(cleaned))).select("customer_id", "cltv")


def value_components(cleaned: DataFrame) -> DataFrame:
    """Per customer the three factors of lifetime value, each scaled to [0, 1]."""
    return _with_value_components(with_loyalty(_timing_base(cleaned))).select(
        F.col("_mmmean_purchase").alias("order_value"), F.col("_mmfidelity").alias("fidelity"),
        F.col("_mm_life").alias("lifespan"))


# Model features in model order (the label and both timestamps are not features).
MODEL_FEATURES = [
    "total_purchase",
    "mean_purchase",
    "median_price",
    "total_quantity",
    "mean_quantity",
    "return_rate",
    "num_orders",
    "weekend_share",
    "is_male",
    "age",
    "mean_gap_days",
    "life_months",
    "recency_days",
    "age_class_18_30",
    "age_class_30_70",
    "category_books",
    "category_garden",
    "category_music",
    "category_toys",
    "payment_card",
    "payment_cash",
    "payment_wallet",
    "cltv",
]


def feature_vector(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """The named columns as an array of doubles (null as 0)."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])


def model_features(customers: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Customer id, label (churn) and the model features as an array of doubles (null as 0)."""
    return customers.select("customer_id", F.col("churn").alias("label"), feature_vector(features).alias("features"))
