"""Named jobs of the exploratory profile and the sales trends, each ``(spark, data_dir)``.

The profile reads the base rows (null returns kept) unless a job says otherwise; customer
reports read the customer table.  ``*_SQL`` constants are DuckDB statements of the same
results over views of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import microseconds, month_key, nearest_second
from basketlens.functions.text import CATEGORY_VALUES, fold_name
from basketlens.operators import features as fe
from basketlens.operators import profile as prof
from basketlens.operators import trends
from basketlens.operators.distributions import column_distributions, shared_histogram
from basketlens.operators.ordered import running_sums
from basketlens.plans.common import base_rows, cleaned_rows, customer_table, raw_purchases
from basketlens.plans.features import CLEANED_ROWS_SQL, CUSTOMER_TABLE_SQL, VALUE_COMPONENTS_SQL
from basketlens.session import materialize
from basketlens.sources.purchases import BASE_ROWS_SQL, RAW_COLUMNS, valid_purchases

DESCRIBED_COLUMNS = ["product_price", "quantity", "total_amount", "customer_age", "returns", "age", "churn"]
CODED_COLUMNS = ["product_category", "payment_method", "gender", "returns", "churn"]
AMOUNT_COLUMNS = ["product_price", "quantity", "total_amount"]
HISTOGRAM_COLUMNS = ["product_price", "total_amount", "customer_age"]
CONSISTENCY_ATTRIBUTES = ["churn", "gender", "customer_name", "customer_age"]
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
CORRELATION_COLUMNS = [
    "total_purchase", "mean_purchase", "median_price", "total_quantity", "mean_quantity",
    "return_rate", "num_orders", "weekend_share", "is_male", "churn", "age", "mean_gap_days",
    "life_months", "recency_days", "age_class_18_30", "age_class_30_70", "category_books",
    "category_garden", "category_music", "category_toys", "payment_card", "payment_cash",
    "payment_wallet", "cltv",
]
SCATTER_FEATURES = [c for c in CORRELATION_COLUMNS if c not in ("is_male", "churn")]
# Features whose distribution over customers is worth a look; the age bands are 0/1 flags.
DISTRIBUTION_FEATURES = [c for c in SCATTER_FEATURES if not c.startswith("age_class")]
PURCHASE_TIMES = ["first_purchase_ts", "last_purchase_ts"]
CLTV_INGREDIENTS = ["mean_purchase", "num_orders", "life_months", "mean_gap_days"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column inventory of the raw export, copies included."""
    return prof.table_profile(raw_purchases(spark, data_dir))


def describe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the numeric purchase columns."""
    return prof.describe(base_rows(spark, data_dir, tuple(DESCRIBED_COLUMNS)), DESCRIBED_COLUMNS)


def purchase_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, quartiles and extremes of purchase times, their dates and clock times, and arrivals.

    Clock times stand on 1900-01-01.  Everything is rounded to seconds.
    """
    base = base_rows(spark, data_dir, ("purchase_ts", "loaded_at"))
    day = F.date_trunc("day", "purchase_ts").cast("timestamp_ntz")
    clock = microseconds(F.col("purchase_ts")) - microseconds(day)
    times = base.select(
        microseconds(F.col("purchase_ts")).alias("purchase_ts"), microseconds(day).alias("purchase_date"),
        (clock + microseconds(F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))).alias("time_of_day"),
        microseconds(F.col("loaded_at")).alias("loaded_at"))
    figures = prof.describe(times, times.columns)
    return figures.select("column_name", "n", *[
        nearest_second(F.col(c)).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")])


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of price, quantity and amount, for exports too big for exact ones."""
    return prof.approx_quantiles(
        base_rows(spark, data_dir, tuple(AMOUNT_COLUMNS)), AMOUNT_COLUMNS, QUANTILE_PROBABILITIES
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per base-row column, a null counting as one value."""
    return prof.distinct_counts(base_rows(spark, data_dir), RAW_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the coded columns."""
    return prof.value_counts(base_rows(spark, data_dir, tuple(CODED_COLUMNS)), CODED_COLUMNS)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each value of the coded columns among non-null rows."""
    return prof.value_shares(base_rows(spark, data_dir, tuple(CODED_COLUMNS)), CODED_COLUMNS)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rows and percentage per base-row column."""
    return prof.null_rates(base_rows(spark, data_dir), RAW_COLUMNS)


def column_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the second age column duplicate the buyer's age?"""
    return prof.column_equality(base_rows(spark, data_dir, ("age", "customer_age")), "age", "customer_age")


def duplicate_purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and groups sharing (customer, purchase time)."""
    return prof.duplicate_key_count(
        base_rows(spark, data_dir, ("customer_id", "purchase_ts")), ["customer_id", "purchase_ts"]
    )


def attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and customers whose buyer attributes vary, among repeat customers' cleaned rows."""
    return prof.attribute_consistency(
        cleaned_rows(spark, data_dir), "customer_id", CONSISTENCY_ATTRIBUTES
    )


def customer_return_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct return-flag values per customer, null kept (last)."""
    out = prof.group_value_set(
        base_rows(spark, data_dir, ("customer_id", "returns")), "customer_id", "returns"
    )
    return out.withColumnRenamed("returns_values", "return_values")


def churn_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way frequencies of churn with category, payment method and gender."""
    attrs = ["product_category", "payment_method", "gender"]
    return prof.two_way_counts(base_rows(spark, data_dir, ("churn", *attrs)), "churn", attrs)


def gender_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by gender and category, wide; absent pairs are null."""
    return prof.crosstab(
        base_rows(spark, data_dir, ("gender", "product_category")), "gender", "product_category",
        CATEGORY_VALUES,
    )


def missing_returns_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value shares and amounts of rows missing the return flag, beside all rows."""
    base = base_rows(spark, data_dir)
    attrs = {
        "product_category": F.col("product_category"),
        "payment_method": F.col("payment_method"),
        "gender": F.col("gender"),
        "churn": F.col("churn").cast("string"),
        "month": month_key(F.col("purchase_ts")),
    }
    groups = F.array(
        F.lit("all"), F.when(F.col("returns").isNull(), F.lit("missing"))
    )
    long = base.select(
        F.explode(F.array(*[F.named_struct(F.lit("attribute"), F.lit(k), F.lit("value"), v)
                            for k, v in attrs.items()])).alias("a"),
        F.explode(groups).alias("grp"),
        "total_amount",
    ).where(F.col("grp").isNotNull() & F.col("a.value").isNotNull())
    per = long.groupBy(F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value"), "grp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    share = F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("attribute", "grp"))
    return per.select("attribute", "value", "grp", "n", share.alias("pct"), "amount")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price, quantity and amount."""
    return prof.box_stats(base_rows(spark, data_dir, tuple(AMOUNT_COLUMNS)), AMOUNT_COLUMNS)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width bins of price, amount and age."""
    return prof.histogram(base_rows(spark, data_dir, tuple(HISTOGRAM_COLUMNS)), HISTOGRAM_COLUMNS, bins=15)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of purchase amounts on a 200-point grid."""
    return prof.kde(base_rows(spark, data_dir, ("total_amount",)), "total_amount", points=200)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of lifetime value with each of its ingredients."""
    pairs = [("cltv", c) for c in CLTV_INGREDIENTS]
    return prof.correlation_pairs(customer_table(spark, data_dir), pairs)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every ordered pair of numeric customer features."""
    return prof.correlation_matrix(customer_table(spark, data_dir), CORRELATION_COLUMNS)


def label_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (feature value, churn label)."""
    return prof.joint_label_counts(customer_table(spark, data_dir), SCATTER_FEATURES, "churn")


def customer_feature_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the customer features, to see outliers before modelling."""
    customers = materialize(customer_table(spark, data_dir).select(*DISTRIBUTION_FEATURES))
    return prof.box_stats(customers, DISTRIBUTION_FEATURES)


def customer_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width bins of each customer feature."""
    customers = materialize(customer_table(spark, data_dir).select(*DISTRIBUTION_FEATURES))
    return prof.histogram(customers, DISTRIBUTION_FEATURES, bins=15)


def customer_feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures and fifteen bin counts of each customer feature, purchase times included.

    Times are seconds since 1970 of the written clock time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    customers = customer_table(spark, data_dir).select(
        *DISTRIBUTION_FEATURES,
        *[F.timestamp_diff("SECOND", epoch, F.col(c)).alias(c) for c in PURCHASE_TIMES])
    return column_distributions(customers, DISTRIBUTION_FEATURES + PURCHASE_TIMES).withColumnRenamed(
        "column_name", "feature")


def value_component_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three factors of lifetime value over one set of bins, to see which one dominates."""
    components = fe.value_components(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))
    return shared_histogram(components, components.columns)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in every later month, and their revenue."""
    return trends.cohort_retention(base_rows(spark, data_dir, ("customer_id", "purchase_ts", "total_amount")))


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the customer table, less customer_id and churn, in table order."""
    return prof.numeric_columns(customer_table(spark, data_dir), exclude=["customer_id", "churn"])


def weekday_gender_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per weekday averaged over genders."""
    return trends.weekday_segment_mean(base_rows(spark, data_dir, ("purchase_ts", "gender", "total_amount")), "gender")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month before the unfinished last month."""
    return trends.monthly_sales(base_rows(spark, data_dir, ("purchase_ts", "total_amount")))


def monthly_sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per gender before the unfinished last month."""
    return trends.monthly_sales_by(base_rows(spark, data_dir, ("purchase_ts", "gender", "total_amount")), "gender")


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per category before the unfinished last month."""
    return trends.monthly_category_sales(
        base_rows(spark, data_dir, ("purchase_ts", "product_category", "total_amount", "quantity"))
    )


def year_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year and weekday."""
    return trends.year_weekday_sales(base_rows(spark, data_dir, ("purchase_ts", "total_amount")))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per hour of day."""
    return trends.hourly_activity(base_rows(spark, data_dir, ("purchase_ts", "total_amount")))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday orders beside revenue per weekday and gender."""
    return trends.weekday_activity(base_rows(spark, data_dir, ("purchase_ts", "gender", "total_amount")))


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every purchase."""
    return trends.purchase_calendar(base_rows(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than a day after purchase, per month of arrival."""
    return trends.late_arrivals(base_rows(spark, data_dir, ("purchase_ts", "loaded_at")))


def first_and_last_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest and five latest purchases."""
    return trends.first_and_last(base_rows(spark, data_dir), n=5)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month.

    Copies of a purchase do not change a distinct count, so nothing is de-duplicated first.  The
    sketch (2**14 registers) is all but exact for months of a few thousand customers.
    """
    rows = valid_purchases(raw_purchases(spark, data_dir), columns=("customer_id", "purchase_ts"))
    return rows.groupBy(month_key(F.col("purchase_ts")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).alias("customers")
    )


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several spellings of their name, raw and after folding case and spaces.

    Names are first reduced to distinct (customer, name) pairs, so the per-customer
    distinct count of folded names runs over spellings, not purchases.
    """
    names = (
        base_rows(spark, data_dir)
        .where(F.col("customer_name").isNotNull())
        .select("customer_id", "customer_name")
        .distinct()
    )
    return (
        names.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("raw_variants"),
            F.count_distinct(fold_name(F.col("customer_name"))).alias("folded_variants"),
        )
        .where(F.col("raw_variants") >= 2)
    )


def churn_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per right-closed age band (18, 25, 35, 50, 60, 70)."""
    customers = customer_table(spark, data_dir)
    band = fe.age_band_label(F.col("age"), fe.REPORT_AGE_EDGES)
    return customers.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        (F.count_if(F.col("churn") == 1) / F.count(F.lit(1))).alias("churn_rate"),
    )


def high_value_churners(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The churned customers with the highest lifetime value (top n, ranked)."""
    order = [F.col("cltv").desc(), F.col("total_purchase").desc(), F.col("customer_id").asc()]
    top = customer_table(spark, data_dir).where(F.col("churn") == 1).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id", "cltv", "total_purchase", "num_orders", "recency_days",
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate, mean spend and mean lifetime value per age band and gender."""
    customers = customer_table(spark, data_dir)
    band = (
        F.when(F.col("age_class_18_30") == 1, F.lit("18-30"))
        .when(F.col("age_class_30_70") == 1, F.lit("30-70"))
        .otherwise(F.lit("none"))
    )
    gender = F.when(F.col("is_male") == 1, F.lit("Male")).otherwise(F.lit("Other"))
    return customers.groupBy(band.alias("age_band"), gender.alias("gender")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn").alias("churn_rate"),
        F.avg("total_purchase").alias("mean_total_purchase"),
        F.avg("cltv").alias("mean_cltv"),
    )


def above_mean_value_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among customers above the mean lifetime value, how many churned and how many stayed."""
    customers = customer_table(spark, data_dir)
    mean = fe.whole_table(customers, m=F.avg("cltv")).getField("m")
    return customers.where(F.col("cltv") > mean).groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate, spend and value range per lifetime-value decile (1 = lowest).

    Deciles come from exact positions in (cltv, customer_id) order, computed with range
    buckets rather than one window over all customers.
    """
    customers = customer_table(spark, data_dir).select("customer_id", "cltv", "churn", "total_purchase")
    ranked = running_sums(customers, [], "cltv", tiebreak=["customer_id"])
    n = fe.whole_table(customers, n=F.count(F.lit(1))).getField("n")
    decile = (F.floor(F.col("_pos") * 10 / n) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn").alias("churn_rate"),
        F.avg("total_purchase").alias("mean_total_purchase"),
        F.min("cltv").alias("min_cltv"),
        F.max("cltv").alias("max_cltv"),
    )


def purchase_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile in one long table: section, item, key and value.

    Sections: table shape, null rates, numeric summaries, value shares, monthly revenue,
    hourly and weekday activity, missing-returns comparison and the cltv correlations.
    Each section is its own aggregation; the union is evaluated as independent jobs.
    """
    def part(df: DataFrame, section: str, item, key, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            key.cast("string").alias("key"),
            value.cast("double").alias("value"),
        )

    base = base_rows(spark, data_dir)
    pieces = [
        part(prof.table_profile(raw_purchases(spark, data_dir)), "shape", F.col("column_name"),
             F.lit("non_null"), F.col("non_null")),
        part(prof.null_rates(base, RAW_COLUMNS), "null_rates", F.col("column_name"),
             F.lit("pct_null"), F.col("pct_null")),
    ]
    summary = prof.describe(base, DESCRIBED_COLUMNS)
    for stat in ("n", "mean", "std", "min", "p25", "p50", "p75", "max"):
        pieces.append(part(summary, "describe", F.col("column_name"), F.lit(stat), F.col(stat)))
    pieces += [
        part(prof.value_shares(base, CODED_COLUMNS), "value_shares", F.col("column_name"),
             F.col("value"), F.col("pct")),
        part(trends.monthly_sales(base), "monthly_sales", F.lit("revenue"), F.col("month"),
             F.col("revenue")),
        part(trends.hourly_activity(base), "hourly_activity", F.lit("orders"), F.col("hour"),
             F.col("orders")),
        part(trends.weekday_activity(base), "weekday_activity", F.col("gender"),
             F.col("weekday"), F.col("revenue")),
        part(missing_returns_profile(spark, data_dir), "missing_returns",
             F.concat_ws(":", "attribute", "grp"), F.col("value"), F.col("pct")),
        part(pair_correlation(spark, data_dir), "cltv_correlation", F.col("col_a"),
             F.col("col_b"), F.col("r")),
    ]
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


# ---------------------------------------------------------------------------------------
# DuckDB statements.

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_BASE = f"WITH base AS ({BASE_ROWS_SQL})"
# Raw export columns and the type names the profile reports for them.
_RAW_TYPES = [
    ("purchase_id", "bigint"), ("customer_id", "bigint"), ("purchase_ts", "string"),
    ("product_category", "string"), ("product_price", "bigint"), ("quantity", "bigint"),
    ("total_amount", "bigint"), ("payment_method", "string"), ("customer_age", "int"),
    ("returns", "double"), ("customer_name", "string"), ("age", "int"), ("gender", "string"),
    ("churn", "int"), ("loaded_at", "timestamp_ntz"),
]

TABLE_PROFILE_SQL = _union([
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM purchases"
    for i, (c, t) in enumerate(_RAW_TYPES)
])

DESCRIBE_PURCHASES_SQL = _BASE + "\n" + _union([
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM base"
    for c in DESCRIBED_COLUMNS
])

_TIMES = {
    "purchase_ts": "purchase_ts", "purchase_date": "date_trunc('day', purchase_ts)",
    "time_of_day": "TIMESTAMP '1900-01-01' + (purchase_ts - date_trunc('day', purchase_ts))", "loaded_at": "loaded_at",
}

PURCHASE_TIME_SUMMARY_SQL = _BASE + "\n" + _union([
    f"SELECT '{c}' AS column_name, count(*) AS n, " + ", ".join(
        f"make_timestamp(CAST(floor({figure} / 1e6 + 0.5) AS BIGINT) * 1000000) AS {name}" for name, figure in {
            "mean": "avg(t)", "min": "min(t)", "p25": "quantile_cont(t, 0.25)", "p50": "quantile_cont(t, 0.5)",
            "p75": "quantile_cont(t, 0.75)", "max": "max(t)"}.items())
    + f" FROM (SELECT CAST(epoch_us({x}) AS DOUBLE) AS t FROM base) AS {c}_times"
    for c, x in _TIMES.items()
])

DISTINCT_COUNTS_SQL = _BASE + "\n" + _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) "
    f"+ CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS distinct_values FROM base"
    for c in RAW_COLUMNS
])

VALUE_COUNTS_SQL = _BASE + "\n" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
    f"FROM base WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CODED_COLUMNS
])

VALUE_SHARES_SQL = f"""WITH counts AS ({VALUE_COUNTS_SQL})
SELECT column_name, value,
       round_even(n * 100.0 / sum(n) OVER (PARTITION BY column_name), 2) AS pct
FROM counts"""

NULL_RATES_SQL = _BASE + "\n" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS pct_null FROM base"
    for c in RAW_COLUMNS
])

COLUMN_EQUALITY_SQL = f"""{_BASE}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE age = customer_age) AS equal_rows,
       count(*) FILTER (WHERE age <> customer_age) AS differ_rows,
       count(*) FILTER (WHERE age IS NULL OR customer_age IS NULL) AS null_rows
FROM base"""

DUPLICATE_PURCHASE_KEYS_SQL = f"""{_BASE}
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows, count(*) AS duplicate_keys
FROM (SELECT customer_id, purchase_ts, count(*) AS n FROM base
      GROUP BY customer_id, purchase_ts HAVING count(*) >= 2) AS g"""

ATTRIBUTE_CONSISTENCY_SQL = f"""WITH cleaned AS ({CLEANED_ROWS_SQL}),
long AS ({_union([f"SELECT customer_id, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM cleaned"
                  for a in CONSISTENCY_ATTRIBUTES])}),
per_value AS (SELECT customer_id, attribute, value, count(*) AS n FROM long
              GROUP BY customer_id, attribute, value),
per_key AS (SELECT customer_id, attribute, sum(n) AS rows, count(*) AS vals,
                   count(*) FILTER (WHERE n = 1) AS singletons
            FROM per_value GROUP BY customer_id, attribute)
SELECT attribute, CAST(sum(singletons) AS BIGINT) AS singleton_rows,
       count(*) FILTER (WHERE vals > 1) AS varying_customers
FROM per_key WHERE rows >= 2 GROUP BY attribute"""

CUSTOMER_RETURN_VALUES_SQL = f"""{_BASE}
SELECT customer_id, list(DISTINCT returns ORDER BY returns NULLS LAST) AS return_values,
       bool_or(returns IS NULL) AS has_null
FROM base GROUP BY customer_id"""

CHURN_VALUE_COUNTS_SQL = _BASE + "\n" + _union([
    f"SELECT '{a}' AS attribute, churn, {a} AS value, count(*) AS n FROM base "
    f"WHERE {a} IS NOT NULL GROUP BY churn, {a}"
    for a in ("product_category", "payment_method", "gender")
])

GENDER_CATEGORY_CROSSTAB_SQL = f"""{_BASE}
SELECT gender,
       nullif(count(*) FILTER (WHERE product_category = 'Books'), 0) AS books,
       nullif(count(*) FILTER (WHERE product_category = 'Garden'), 0) AS garden,
       nullif(count(*) FILTER (WHERE product_category = 'Music'), 0) AS music,
       nullif(count(*) FILTER (WHERE product_category = 'Toys'), 0) AS toys
FROM base WHERE gender IS NOT NULL AND product_category IS NOT NULL GROUP BY gender"""

_MISSING_LONG = _union([
    f"SELECT '{a}' AS attribute, {expr} AS value, grp, total_amount FROM base, "
    f"(SELECT 'all' AS grp UNION ALL SELECT 'missing') AS g "
    f"WHERE (grp = 'all' OR returns IS NULL) AND {expr} IS NOT NULL"
    for a, expr in [
        ("product_category", "product_category"), ("payment_method", "payment_method"),
        ("gender", "gender"), ("churn", "CAST(churn AS VARCHAR)"),
        ("month", "strftime(purchase_ts, '%Y-%m')"),
    ]
])

MISSING_RETURNS_PROFILE_SQL = f"""{_BASE},
long AS ({_MISSING_LONG}),
per AS (SELECT attribute, value, grp, count(*) AS n, CAST(sum(total_amount) AS BIGINT) AS amount
        FROM long GROUP BY attribute, value, grp)
SELECT attribute, value, grp, n, n * 100.0 / sum(n) OVER (PARTITION BY attribute, grp) AS pct,
       amount
FROM per"""



def _box_sql(columns: list[str]) -> str:
    """Box-plot numbers of the columns of a relation ``base``; rounding does not push a value off a limit."""
    return _union([f"""SELECT '{c}' AS column_name, q1, median, q3, q3 - q1 AS iqr,
        (SELECT CAST(min({c}) AS DOUBLE) FROM base WHERE {c} >= q1 - reach) AS lower_whisker,
        (SELECT CAST(max({c}) AS DOUBLE) FROM base WHERE {c} <= q3 + reach) AS upper_whisker,
        (SELECT count(*) FROM base WHERE {c} < q1 - reach OR {c} > q3 + reach) AS outliers
    FROM (SELECT *, 1.5 * (q3 - q1) + 1e-9 * size AS reach
          FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                       quantile_cont({c}, 0.75) AS q3, max({c}) - min({c}) AS size FROM base)) AS q""" for c in columns])


def _histogram_sql(columns: list[str]) -> str:
    """Further CTEs and the query for 15 bins of the columns of a CTE ``base``."""
    return f""",
vals AS ({_union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM base WHERE {c} IS NOT NULL"
                  for c in columns])}),
rng AS (SELECT column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 15 AS w
        FROM vals GROUP BY column_name),
binned AS (
    SELECT v.column_name,
           CASE WHEN r.w = 0 THEN 0 ELSE CAST(least(floor((v.x - r.lo) / r.w), 14) AS INTEGER) END
               AS bin
    FROM vals v JOIN rng r USING (column_name)
),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY column_name, bin)
SELECT r.column_name, CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * r.w AS bin_lo,
       r.lo + (b.bin + 1) * r.w AS bin_hi, coalesce(c.n, 0) AS n
FROM rng r CROSS JOIN range(15) AS b(bin)
LEFT JOIN counts c ON c.column_name = r.column_name AND c.bin = b.bin"""


_CUSTOMER_DOUBLES = "WITH base AS MATERIALIZED (SELECT {} FROM ({}))".format(
    ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DISTRIBUTION_FEATURES), CUSTOMER_TABLE_SQL)

BOX_STATS_SQL = _BASE + "\n" + _box_sql(AMOUNT_COLUMNS)
CUSTOMER_FEATURE_BOXES_SQL = _CUSTOMER_DOUBLES + "\n" + _box_sql(DISTRIBUTION_FEATURES)
VALUE_HISTOGRAM_SQL = _BASE + _histogram_sql(HISTOGRAM_COLUMNS)
CUSTOMER_FEATURE_HISTOGRAMS_SQL = _CUSTOMER_DOUBLES + _histogram_sql(DISTRIBUTION_FEATURES)

_FEATURE_VALUES = _union(
    [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM c WHERE {c} IS NOT NULL" for c in DISTRIBUTION_FEATURES]
    + [f"SELECT '{c}', epoch({c}) FROM c" for c in PURCHASE_TIMES])
_BIN_COUNTS = ", ".join(f"count(*) FILTER (WHERE bin = {b})" for b in range(15))

CUSTOMER_FEATURE_DISTRIBUTIONS_SQL = f"""WITH c AS MATERIALIZED ({CUSTOMER_TABLE_SQL}),
vals AS ({_FEATURE_VALUES}),
q AS (SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM vals GROUP BY feature),
placed AS (SELECT *, 1.5 * (q3 - q1) + 1e-9 * (hi - lo) AS reach,
                  CASE WHEN hi = lo THEN 0 ELSE least(floor(((x - lo) / (hi - lo) + 1e-9) * 15), 14) END AS bin
           FROM vals JOIN q USING (feature))
SELECT feature, n, lo AS min_value, q1, median, q3, hi AS max_value,
       min(x) FILTER (WHERE x >= q1 - reach) AS lower_whisker, max(x) FILTER (WHERE x <= q3 + reach) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - reach OR x > q3 + reach) AS outliers, [{_BIN_COUNTS}] AS bin_counts
FROM placed GROUP BY feature, n, lo, q1, median, q3, hi"""

VALUE_COMPONENT_HISTOGRAM_SQL = f"""WITH c AS MATERIALIZED ({VALUE_COMPONENTS_SQL}),
vals AS (UNPIVOT c ON order_value, fidelity, lifespan INTO NAME component VALUE x),
q AS (SELECT count(*) AS rows, min(x) AS lo, max(x) - min(x) AS r,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM vals),
b AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE CAST(ceil(r / least(r / (log2(rows) + 1),
                  CASE WHEN iqr > 0 THEN 2 * iqr / pow(rows, 1 / 3) ELSE r END)) AS INTEGER) END AS bins FROM q),
placed AS (SELECT component, CASE WHEN r = 0 THEN 0
                  ELSE least(floor(((x - lo) / r + 1e-9) * bins), bins - 1) END AS bin FROM vals CROSS JOIN b),
grid AS (SELECT component, unnest(range(bins)) AS bin, lo, r / bins AS w
         FROM b CROSS JOIN (SELECT DISTINCT component FROM vals))
SELECT component, CAST(bin AS INTEGER) AS bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi,
       count(placed.component) AS n
FROM grid LEFT JOIN placed USING (component, bin) GROUP BY component, bin, lo, w"""

AMOUNT_DENSITY_SQL = f"""{_BASE},
vals AS (SELECT CAST(total_amount AS DOUBLE) AS x FROM base WHERE total_amount IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
       FROM vals),
grid AS (SELECT CAST(p AS INTEGER) AS point, st.lo - 3 * st.h + p * ((st.hi + 3 * st.h) - (st.lo - 3 * st.h)) / 199 AS g,
                st.h, st.n
         FROM st CROSS JOIN range(200) AS r(p))
SELECT point, g AS x,
       sum(exp(-((g - x) / h) * ((g - x) / h) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM grid CROSS JOIN vals GROUP BY point, g, h, n"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"CASE WHEN var_pop({a}) FILTER (WHERE {both}) = 0 "
            f"OR var_pop({b}) FILTER (WHERE {both}) = 0 THEN NULL "
            f"ELSE corr({a}, {b}) FILTER (WHERE {both}) END")


_CUSTOMERS = f"WITH c AS ({CUSTOMER_TABLE_SQL})"

PAIR_CORRELATION_SQL = _CUSTOMERS + "\n" + _union([
    f"SELECT 'cltv' AS col_a, '{b}' AS col_b, {_corr_sql('cltv', b)} AS r FROM c"
    for b in CLTV_INGREDIENTS
])

FEATURE_CORRELATION_MATRIX_SQL = _CUSTOMERS + "\n" + _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS r FROM c"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
])

LABEL_SCATTER_SQL = _CUSTOMERS + "\n" + _union([
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, churn, count(*) AS n FROM c "
    f"WHERE {f} IS NOT NULL GROUP BY {f}, churn"
    for f in SCATTER_FEATURES
])

NUMERIC_FEATURE_COLUMNS_SQL = _union([
    f"SELECT {i + 1} AS position, '{c}' AS column_name"
    for i, c in enumerate([
        "total_purchase", "mean_purchase", "median_price", "total_quantity", "mean_quantity",
        "return_rate", "num_orders", "weekend_share", "is_male", "age", "mean_gap_days",
        "life_months", "recency_days", "age_class_18_30", "age_class_30_70", "category_books",
        "category_garden", "category_music", "category_toys", "payment_card", "payment_cash",
        "payment_wallet", "cltv",
    ])
])

WEEKDAY_GENDER_MEAN_SQL = f"""{_BASE}
SELECT weekday, avg(revenue) AS mean_revenue, count(*) AS genders FROM (
    SELECT isodow(purchase_ts) AS weekday, gender, sum(total_amount) AS revenue
    FROM base WHERE gender IS NOT NULL GROUP BY 1, 2) AS g
GROUP BY weekday"""

_CUTOFF = "(SELECT date_trunc('month', max(purchase_ts)) FROM base)"

MONTHLY_SALES_SQL = f"""{_BASE}
SELECT strftime(purchase_ts, '%Y-%m') AS month, CAST(sum(total_amount) AS BIGINT) AS revenue,
       sum(total_amount) / 1000000 AS revenue_millions, count(*) AS orders
FROM base WHERE purchase_ts < {_CUTOFF} GROUP BY 1"""

COHORT_RETENTION_SQL = f"""{_BASE},
kept AS (SELECT customer_id, date_trunc('month', purchase_ts) AS month, total_amount FROM base
         WHERE purchase_ts < {_CUTOFF}),
firsts AS (SELECT customer_id, min(month) AS cohort FROM kept GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
seen AS (SELECT cohort, month, count(DISTINCT customer_id) AS active, sum(total_amount) AS revenue
         FROM kept JOIN firsts USING (customer_id) GROUP BY cohort, month),
grid AS (SELECT cohort, customers,
                unnest(generate_series(cohort, (SELECT max(month) FROM kept), INTERVAL 1 MONTH)) AS month FROM sizes)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       customers AS cohort_customers, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / customers AS retention, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM grid LEFT JOIN seen USING (cohort, month)"""

MONTHLY_SALES_BY_GENDER_SQL = f"""{_BASE}
SELECT strftime(purchase_ts, '%Y-%m') AS month, gender,
       CAST(sum(total_amount) AS BIGINT) AS revenue, count(*) AS orders
FROM base WHERE purchase_ts < {_CUTOFF} AND gender IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CATEGORY_SALES_SQL = f"""{_BASE}
SELECT strftime(purchase_ts, '%Y-%m') AS month, product_category,
       CAST(sum(total_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS orders
FROM base WHERE purchase_ts < {_CUTOFF} AND product_category IS NOT NULL GROUP BY 1, 2"""

YEAR_WEEKDAY_SALES_SQL = f"""{_BASE}
SELECT CAST(year(purchase_ts) AS INTEGER) AS year, CAST(isodow(purchase_ts) AS INTEGER) AS weekday,
       year(purchase_ts) || '-' || isodow(purchase_ts) AS year_weekday,
       CAST(sum(total_amount) AS BIGINT) AS revenue
FROM base GROUP BY 1, 2, 3"""

HOURLY_ACTIVITY_SQL = f"""{_BASE}
SELECT CAST(hour(purchase_ts) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(total_amount) AS BIGINT) AS revenue
FROM base GROUP BY 1"""

WEEKDAY_ACTIVITY_SQL = f"""{_BASE},
per AS (SELECT CAST(isodow(purchase_ts) AS INTEGER) AS weekday, gender, count(*) AS n,
               CAST(sum(total_amount) AS BIGINT) AS revenue
        FROM base GROUP BY 1, 2)
SELECT weekday, gender, sum(n) OVER (PARTITION BY weekday) AS orders, revenue
FROM per QUALIFY gender IS NOT NULL"""

PURCHASE_CALENDAR_SQL = f"""{_BASE}
SELECT purchase_id, CAST(purchase_ts AS DATE) AS purchase_date,
       strftime(purchase_ts, '%H:%M:%S') AS time_of_day,
       CAST(year(purchase_ts) AS INTEGER) AS year, CAST(month(purchase_ts) AS INTEGER) AS month,
       CAST(hour(purchase_ts) AS INTEGER) AS hour, CAST(isodow(purchase_ts) AS INTEGER) AS weekday,
       CASE WHEN isodow(purchase_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       strftime(purchase_ts, '%Y-%m') AS month_key,
       year(purchase_ts) || '-' || isodow(purchase_ts) AS year_weekday
FROM base"""

LATE_ARRIVALS_SQL = f"""{_BASE},
d AS (SELECT strftime(loaded_at, '%Y-%m') AS load_month,
             epoch_us(loaded_at) - epoch_us(purchase_ts) AS delay_us FROM base)
SELECT load_month, count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       CAST(max(floor(delay_us / 3600000000)) FILTER (WHERE delay_us > 86400000000) AS BIGINT)
           AS max_delay_hours,
       count(*) FILTER (WHERE delay_us > 86400000000) / count(*) AS late_share
FROM d GROUP BY load_month HAVING count(*) FILTER (WHERE delay_us > 86400000000) > 0"""

FIRST_AND_LAST_PURCHASES_SQL = f"""{_BASE}
SELECT 'first' AS "end", CAST(rank AS INTEGER) AS rank, purchase_id, customer_id, purchase_ts,
       total_amount FROM (
    SELECT *, row_number() OVER (ORDER BY purchase_ts, purchase_id) AS rank FROM base)
WHERE rank <= 5
UNION ALL
SELECT 'last' AS "end", CAST(rank AS INTEGER) AS rank, purchase_id, customer_id, purchase_ts,
       total_amount FROM (
    SELECT *, row_number() OVER (ORDER BY purchase_ts DESC, purchase_id DESC) AS rank FROM base)
WHERE rank <= 5"""

CUSTOMER_NAME_VARIANTS_SQL = f"""{_BASE}
SELECT customer_id, count(DISTINCT customer_name) AS raw_variants,
       count(DISTINCT lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))))
           AS folded_variants
FROM base WHERE customer_name IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2"""

CHURN_RATE_BY_AGE_BAND_SQL = f"""{_CUSTOMERS}
SELECT band, count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM (SELECT churn, CASE WHEN age > 18 AND age <= 25 THEN '18-25'
                         WHEN age > 25 AND age <= 35 THEN '25-35'
                         WHEN age > 35 AND age <= 50 THEN '35-50'
                         WHEN age > 50 AND age <= 60 THEN '50-60'
                         WHEN age > 60 AND age <= 70 THEN '60-70'
                         ELSE 'none' END AS band FROM c) AS b
GROUP BY band"""

HIGH_VALUE_CHURNERS_SQL = f"""{_CUSTOMERS}
SELECT CAST(rank AS INTEGER) AS rank, customer_id, cltv, total_purchase, num_orders, recency_days
FROM (SELECT *, row_number() OVER (ORDER BY cltv DESC, total_purchase DESC, customer_id) AS rank
      FROM c WHERE churn = 1)
WHERE rank <= 100"""

SEGMENT_SUMMARY_SQL = f"""{_CUSTOMERS}
SELECT CASE WHEN age_class_18_30 = 1 THEN '18-30' WHEN age_class_30_70 = 1 THEN '30-70'
            ELSE 'none' END AS age_band,
       CASE WHEN is_male = 1 THEN 'Male' ELSE 'Other' END AS gender,
       count(*) AS customers, avg(churn) AS churn_rate, avg(total_purchase) AS mean_total_purchase,
       avg(cltv) AS mean_cltv
FROM c GROUP BY 1, 2"""

ABOVE_MEAN_VALUE_BY_CHURN_SQL = f"""{_CUSTOMERS}
SELECT churn, count(*) AS customers FROM c WHERE cltv > (SELECT avg(cltv) FROM c) GROUP BY churn"""

CUSTOMER_VALUE_DECILES_SQL = f"""{_CUSTOMERS},
r AS (SELECT *, row_number() OVER (ORDER BY cltv, customer_id) - 1 AS pos, count(*) OVER () AS n FROM c)
SELECT CAST(floor(pos * 10 / n) + 1 AS INTEGER) AS decile, count(*) AS customers,
       avg(churn) AS churn_rate, avg(total_purchase) AS mean_total_purchase,
       min(cltv) AS min_cltv, max(cltv) AS max_cltv
FROM r GROUP BY 1"""
