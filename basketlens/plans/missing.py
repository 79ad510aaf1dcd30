"""Named jobs about purchases without a return flag, ``(spark, data_dir)``: are they like the others, and what were they?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.calendar import weekend_flag
from basketlens.operators.distributions import grouped_densities
from basketlens.plans.common import base_rows
from basketlens.sources.purchases import BASE_ROWS_SQL, RAW_COLUMNS

NUMERIC_COLUMNS = ["product_price", "quantity", "total_amount", "customer_age", "churn"]


def missing_returns_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of each numeric column for purchases without a return flag and for all.

    If flags are missing at random, both look alike.
    """
    base = base_rows(spark, data_dir, (*NUMERIC_COLUMNS, "returns"))
    groups = {"all": F.lit(True), "missing": F.col("returns").isNull()}
    return grouped_densities(base, NUMERIC_COLUMNS, groups)


def fill_missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchases with a return flag: the customer's usual one where it is missing, else a drawn one.

    ``returns_source`` says where the flag comes from: ``known``, ``customer`` or ``random``.  A
    purchase's id stands in for the draw, so that a repeated run fills in the same flags.
    """
    base = base_rows(spark, data_dir)
    # Flags are counted before they are shuffled, and the purchases of one very large customer are
    # joined with its single row wherever they are.
    usual = base.groupBy("customer_id").agg(
        F.sign(F.count_if(F.col("returns") == 1) - F.count_if(F.col("returns") == 0)).cast("int").alias("_usual")
    ).where("_usual <> 0")
    joined = base.join(usual, "customer_id", "left")
    known, usually = F.col("returns").isNotNull(), F.col("_usual").isNotNull()
    filled = F.when(known, F.col("returns")).when(usually, (F.col("_usual") > 0).cast("int")).otherwise(
        F.pmod("purchase_id", F.lit(2)).cast("int"))
    return joined.select(
        *[filled.alias(c) if c == "returns" else c for c in RAW_COLUMNS if c != "age"],
        weekend_flag(F.col("purchase_ts")).alias("is_weekend"),
        F.when(known, "known").when(usually, "customer").otherwise("random").alias("returns_source"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results.

MISSING_RETURNS_DISTRIBUTIONS_SQL = f"""
WITH base AS ({BASE_ROWS_SQL}),
long AS (
    {' UNION ALL '.join(
        f"SELECT '{c}' AS column_name, grp, CAST({c} AS DOUBLE) AS x "
        f"FROM base, (VALUES ('all'), ('missing')) AS g(grp) WHERE grp = 'all' OR returns IS NULL"
        for c in NUMERIC_COLUMNS)}
),
stats AS (
    SELECT column_name, grp, count(*) AS rows, min(x) AS lo, max(x) AS hi,
           stddev_samp(x) * power(count(*), -0.2) AS h FROM long GROUP BY ALL
),
grid AS (SELECT *, (hi - lo) / 15 AS width FROM stats, range(15) AS b(bin)),
binned AS (
    SELECT column_name, grp, count(*) AS n,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(((x - lo) / (hi - lo) + 1e-9) * 15), 14) END AS bin
    FROM long JOIN stats USING (column_name, grp) GROUP BY ALL
),
smooth AS (
    SELECT column_name, grp, bin,
           sum(exp(-power((lo + (bin + 0.5) * width - x) / h, 2) / 2)) / sqrt(2 * pi()) / any_value(rows * h) AS density
    FROM grid JOIN long USING (column_name, grp) WHERE hi > lo GROUP BY ALL
)
SELECT column_name, grp, CAST(bin AS INTEGER) AS bin, lo + bin * width AS bin_lo, lo + (bin + 1) * width AS bin_hi,
       coalesce(n, 0) AS n, density
FROM grid LEFT JOIN binned USING (column_name, grp, bin) LEFT JOIN smooth USING (column_name, grp, bin)
"""

FILL_MISSING_RETURNS_SQL = f"""
WITH base AS ({BASE_ROWS_SQL}),
usual AS (
    SELECT customer_id, count(*) FILTER (WHERE returns = 1) - count(*) FILTER (WHERE returns = 0) AS more
    FROM base GROUP BY customer_id
)
SELECT purchase_id, customer_id, purchase_ts, product_category, product_price, quantity, total_amount, payment_method,
       customer_age,
       CAST(CASE WHEN returns IS NOT NULL THEN returns WHEN more <> 0 THEN (more > 0)::INTEGER
                 ELSE purchase_id % 2 END AS INTEGER) AS returns,
       customer_name, gender, churn, loaded_at, CASE WHEN isodow(purchase_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN returns IS NOT NULL THEN 'known' WHEN more <> 0 THEN 'customer' ELSE 'random' END AS returns_source
FROM base JOIN usual USING (customer_id)
"""
