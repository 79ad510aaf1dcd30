"""Named jobs of the ingest and customer-feature path, each a function of ``(spark, data_dir)``.

Each job reads the exported tables below ``data_dir`` and returns a DataFrame.  Jobs whose
purpose is to store a table (the typed purchase table, its quarantine, the customer table)
write it below the session's shared checkpoint folder and return what was written.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
raw tables; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import features as fe
from basketlens.operators.skew import salted_semi_join
from basketlens.plans.common import checked_purchases, cleaned_rows, customer_table, stored_table
from basketlens.sources import purchases as src


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchase table and its quarantine; return the typed table.

    The counts of rows read, kept, duplicated and quarantined are written beside them
    (``ingest_report``), so every load leaves an audit trail.  An export whose files have not
    changed since the last load is not read again.
    """
    return _ingested(spark, data_dir, checked_purchases(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, checked: DataFrame) -> DataFrame:
    """Write quarantine and report of the stored ``checked`` purchases and return the kept ones."""
    stored_table(spark, data_dir, "rejected_purchase_rows").commit(src.rejected_purchases(checked))
    stored_table(spark, data_dir, "ingest_report").commit(src.ingest_report(checked))
    return src.kept_purchases(checked)


def ingest_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Load an export in comma-separated files: write its typed purchase table and its quarantine."""
    checked = src.checked_purchases(src.read_purchases_csv(spark, path))
    return _ingested(spark, path, stored_table(spark, path, "checked_purchases").commit(checked, ["outcome"]))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows read, purchases kept, re-delivered copies and quarantined purchases."""
    return src.ingest_report(checked_purchases(spark, data_dir))


def rejected_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine of rows with a missing or invalid purchase time."""
    return stored_table(spark, data_dir, "rejected_purchase_rows").commit(
        src.rejected_purchases(checked_purchases(spark, data_dir)))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows: known return flag, duplicate age column dropped, weekend flag added."""
    return cleaned_rows(spark, data_dir)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen named per-customer aggregates."""
    return fe.customer_aggregates(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def customer_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase gap, purchase life in months and recency per customer."""
    return fe.customer_timing(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def age_band_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 column per right-closed age band (edges 18, 30, 70)."""
    return fe.age_band_flags(
        fe.customer_aggregates(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))
    )


def category_frequency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, a map from product category to purchase count."""
    return fe.category_frequency_map(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, share of purchases in each product category."""
    return fe.category_shares(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, share of purchases paid by each method."""
    return fe.payment_shares(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def loyalty_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer pf and fidelity."""
    return fe.loyalty_score(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected customer columns rescaled to [0, 1] over all customers."""
    columns = ["mean_purchase", "num_orders", "life_months", "recency_days"]
    scaled = fe.minmax_scale(customer_table(spark, data_dir), columns)
    return scaled.select("customer_id", *[f"scaled_{c}" for c in columns])


def cltv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer lifetime value."""
    return fe.cltv_score(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: build the customer table, replace the stored one, return it."""
    return stored_table(spark, data_dir, "customer_features").commit(
        customer_table(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 23 model features per customer."""
    return fe.model_features(customer_table(spark, data_dir))


def repeat_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row of a customer with at least two cleaned rows.

    Row counts per customer come from a partially aggregated ``groupBy``; the rows are
    then kept with a salted semi-join, so the rows of one very large customer are spread
    over many tasks instead of landing in a single window partition.
    """
    cleaned = cleaned_rows(spark, data_dir)
    repeat = (
        cleaned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= 2).select("customer_id")
    )
    return salted_semi_join(cleaned, repeat, "customer_id", "purchase_id")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named purchases, purchase_feed and
# return_updates holding the raw tables.

def cleaned_rows_sql(source: str = "purchases") -> str:
    """Cleaned rows over a relation ``source`` in the raw export layout."""
    return f"""
SELECT purchase_id, customer_id, purchase_ts, product_category, product_price, quantity,
       total_amount, payment_method, customer_age, returns, customer_name, gender, churn,
       loaded_at, CASE WHEN isodow(purchase_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM ({src.base_rows_sql(source)}) AS base
WHERE returns IS NOT NULL
"""


CLEANED_ROWS_SQL = cleaned_rows_sql()

CLEAN_TRANSACTIONS_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) AS cleaned"

# Customer-level CTEs shared by the feature statements: per-customer aggregates and
# shares (agg), summed floored gaps from a plain lag (gaps), timing (timed), loyalty
# and recency against the whole-table maxima (loyal), and lifetime value (scored).
def _customer_ctes(source: str = "purchases") -> str:
    return f"""
WITH cleaned AS ({cleaned_rows_sql(source)}),
steps AS (
    SELECT customer_id, purchase_ts,
           lag(purchase_ts) OVER (PARTITION BY customer_id ORDER BY purchase_ts) AS prev_ts
    FROM cleaned
),
gaps AS (
    SELECT customer_id,
           coalesce(sum(floor((epoch(purchase_ts) - epoch(prev_ts)) / 86400)), 0) AS gap_sum
    FROM steps GROUP BY customer_id
),
agg AS (
    SELECT customer_id,
        CAST(sum(total_amount) AS BIGINT) AS total_purchase,
        avg(total_amount) AS mean_purchase,
        CAST(quantile_cont(product_price, 0.5) AS DOUBLE) AS median_price,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        avg(quantity) AS mean_quantity,
        avg(returns) AS return_rate,
        count(*) AS num_orders,
        max(purchase_ts) AS last_purchase_ts,
        min(purchase_ts) AS first_purchase_ts,
        avg(is_weekend) AS weekend_share,
        max(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END) AS is_male,
        min(churn) AS churn,
        min(customer_age) AS age,
        count(product_category) AS n_cat,
        count(*) FILTER (WHERE product_category = 'Books') AS n_books,
        count(*) FILTER (WHERE product_category = 'Garden') AS n_garden,
        count(*) FILTER (WHERE product_category = 'Music') AS n_music,
        count(*) FILTER (WHERE product_category = 'Toys') AS n_toys,
        count(payment_method) AS n_pay,
        count(*) FILTER (WHERE payment_method = 'Card') AS n_card,
        count(*) FILTER (WHERE payment_method = 'Cash') AS n_cash,
        count(*) FILTER (WHERE payment_method = 'Wallet') AS n_wallet
    FROM cleaned GROUP BY customer_id
),
timed AS (
    SELECT agg.*,
        CASE WHEN num_orders <= 1 THEN 0.0
             ELSE CAST(round_even(gap_sum / (num_orders - 1), 0) AS DOUBLE) END AS mean_gap_days,
        CAST((year(last_purchase_ts) - year(first_purchase_ts)) * 12
             + month(last_purchase_ts) - month(first_purchase_ts) AS INTEGER) AS life_months
    FROM agg LEFT JOIN gaps USING (customer_id)
),
top AS (SELECT max(last_purchase_ts) AS latest, max(mean_gap_days) AS max_gap FROM timed),
loyal AS (
    SELECT timed.*,
        CAST(floor((epoch(top.latest) - epoch(last_purchase_ts)) / 86400) AS BIGINT)
            AS recency_days,
        coalesce(top.max_gap - mean_gap_days, 0.1) AS pf,
        num_orders * coalesce(top.max_gap - mean_gap_days, 0.1) AS fidelity,
        life_months + 0.1 AS life
    FROM timed CROSS JOIN top
),
bounds AS (
    SELECT min(mean_purchase) AS a0, max(mean_purchase) AS a1, min(fidelity) AS f0,
           max(fidelity) AS f1, min(life) AS l0, max(life) AS l1
    FROM loyal
),
scored AS (
    SELECT loyal.*,
        (CASE WHEN a1 = a0 THEN 0.0 ELSE (mean_purchase - a0) / (a1 - a0) END)
        * (CASE WHEN f1 = f0 THEN 0.0 ELSE (fidelity - f0) / (f1 - f0) END)
        * (CASE WHEN l1 = l0 THEN 0.0 ELSE (life - l0) / (l1 - l0) END) AS cltv
    FROM loyal CROSS JOIN bounds
)
"""


_CUSTOMER_CTES = _customer_ctes()

CUSTOMER_AGGREGATES_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id, total_purchase, mean_purchase, median_price, total_quantity, mean_quantity,
       return_rate, num_orders, last_purchase_ts, first_purchase_ts, weekend_share, is_male,
       churn, age
FROM agg
"""

CUSTOMER_TIMING_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id, mean_gap_days, life_months, recency_days FROM loyal
"""

AGE_BAND_FLAGS_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id,
       CASE WHEN age > 18 AND age <= 30 THEN 1 ELSE 0 END AS age_class_18_30,
       CASE WHEN age > 30 AND age <= 70 THEN 1 ELSE 0 END AS age_class_30_70
FROM agg
"""

CATEGORY_SHARES_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_books / n_cat END AS category_books,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_garden / n_cat END AS category_garden,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_music / n_cat END AS category_music,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_toys / n_cat END AS category_toys
FROM agg
"""

PAYMENT_SHARES_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_card / n_pay END AS payment_card,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_cash / n_pay END AS payment_cash,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_wallet / n_pay END AS payment_wallet
FROM agg
"""

LOYALTY_SCORE_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id, pf, fidelity FROM loyal
"""

CLTV_SCORE_SQL = f"""{_CUSTOMER_CTES}
SELECT customer_id, cltv FROM scored
"""

def customer_table_sql(source: str = "purchases") -> str:
    """The customer table over a relation ``source`` in the raw export layout."""
    return f"""{_customer_ctes(source)}
SELECT customer_id, total_purchase, mean_purchase, median_price, total_quantity, mean_quantity,
       return_rate, num_orders, last_purchase_ts, first_purchase_ts, weekend_share, is_male,
       churn, age, mean_gap_days, life_months, recency_days,
       CASE WHEN age > 18 AND age <= 30 THEN 1 ELSE 0 END AS age_class_18_30,
       CASE WHEN age > 30 AND age <= 70 THEN 1 ELSE 0 END AS age_class_30_70,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_books / n_cat END AS category_books,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_garden / n_cat END AS category_garden,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_music / n_cat END AS category_music,
       CASE WHEN n_cat = 0 THEN NULL ELSE n_toys / n_cat END AS category_toys,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_card / n_pay END AS payment_card,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_cash / n_pay END AS payment_cash,
       CASE WHEN n_pay = 0 THEN NULL ELSE n_wallet / n_pay END AS payment_wallet,
       cltv
FROM scored
"""


# The customer table as a named statement, reused by the reports built on it.
CUSTOMER_TABLE_SQL = customer_table_sql()

CUSTOMER_FEATURES_SQL = f"SELECT * FROM ({CUSTOMER_TABLE_SQL}) AS customers"

VALUE_COMPONENTS_SQL = f"""{_CUSTOMER_CTES}
SELECT CASE WHEN a1 = a0 THEN 0.0 ELSE (mean_purchase - a0) / (a1 - a0) END AS order_value,
       CASE WHEN f1 = f0 THEN 0.0 ELSE (fidelity - f0) / (f1 - f0) END AS fidelity,
       CASE WHEN l1 = l0 THEN 0.0 ELSE (life - l0) / (l1 - l0) END AS lifespan
FROM loyal CROSS JOIN bounds
"""

MINMAX_SCALED_FEATURES_SQL = f"""
WITH c AS ({CUSTOMER_TABLE_SQL}),
b AS (SELECT min(mean_purchase) AS mp0, max(mean_purchase) AS mp1, min(num_orders) AS no0,
             max(num_orders) AS no1, min(life_months) AS lm0, max(life_months) AS lm1,
             min(recency_days) AS rd0, max(recency_days) AS rd1 FROM c)
SELECT customer_id,
    CASE WHEN mp1 = mp0 THEN 0.0 ELSE (mean_purchase - mp0) / (mp1 - mp0) END
        AS scaled_mean_purchase,
    CASE WHEN no1 = no0 THEN 0.0 ELSE (num_orders - no0) / (no1 - no0) END AS scaled_num_orders,
    CASE WHEN lm1 = lm0 THEN 0.0 ELSE (life_months - lm0) / (lm1 - lm0) END AS scaled_life_months,
    CASE WHEN rd1 = rd0 THEN 0.0 ELSE (recency_days - rd0) / (rd1 - rd0) END
        AS scaled_recency_days
FROM c CROSS JOIN b
"""

CATEGORY_FREQUENCY_MAP_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}),
counts AS (
    SELECT customer_id, product_category, count(*) AS n FROM cleaned
    WHERE product_category IS NOT NULL GROUP BY customer_id, product_category
)
SELECT customer_id, map_from_entries(list((product_category, n) ORDER BY product_category))
       AS category_counts
FROM counts GROUP BY customer_id
"""

REPEAT_CUSTOMER_ROWS_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL})
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM cleaned)
WHERE n >= 2
"""

MODEL_FEATURES_SQL = f"""
WITH c AS ({CUSTOMER_TABLE_SQL})
SELECT customer_id, churn AS label,
    [coalesce(CAST(total_purchase AS DOUBLE), 0), coalesce(mean_purchase, 0),
     coalesce(median_price, 0), coalesce(CAST(total_quantity AS DOUBLE), 0),
     coalesce(mean_quantity, 0), coalesce(return_rate, 0),
     coalesce(CAST(num_orders AS DOUBLE), 0), coalesce(weekend_share, 0),
     coalesce(CAST(is_male AS DOUBLE), 0), coalesce(CAST(age AS DOUBLE), 0),
     coalesce(mean_gap_days, 0), coalesce(CAST(life_months AS DOUBLE), 0),
     coalesce(CAST(recency_days AS DOUBLE), 0), coalesce(CAST(age_class_18_30 AS DOUBLE), 0),
     coalesce(CAST(age_class_30_70 AS DOUBLE), 0), coalesce(category_books, 0),
     coalesce(category_garden, 0), coalesce(category_music, 0), coalesce(category_toys, 0),
     coalesce(payment_card, 0), coalesce(payment_cash, 0), coalesce(payment_wallet, 0),
     coalesce(cltv, 0)] AS features
FROM c
"""

INGEST_REPORT_SQL = f"""
WITH per_id AS (
    SELECT purchase_id, count(*) AS copies,
           max(CASE WHEN regexp_full_match(purchase_ts,
                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     AND try_strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                    THEN 1 ELSE 0 END) AS valid
    FROM purchases GROUP BY purchase_id)
SELECT CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(valid) AS BIGINT) AS rows_kept,
       CAST(sum(copies) - count(*) AS BIGINT) AS rows_duplicated,
       CAST(sum(1 - valid) AS BIGINT) AS rows_quarantined
FROM per_id"""
