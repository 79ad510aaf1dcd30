"""Profile, trend and customer-report jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.plans import profile as jobs
from tests.conftest import assert_matches_sql, duckdb_result

CASES = [
    (jobs.table_profile, jobs.TABLE_PROFILE_SQL, ["column_name"]),
    (jobs.describe_purchases, jobs.DESCRIBE_PURCHASES_SQL, ["column_name"]),
    (jobs.distinct_counts, jobs.DISTINCT_COUNTS_SQL, ["column_name"]),
    (jobs.value_counts, jobs.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (jobs.value_shares, jobs.VALUE_SHARES_SQL, ["column_name", "value"]),
    (jobs.null_rates, jobs.NULL_RATES_SQL, ["column_name"]),
    (jobs.column_equality, jobs.COLUMN_EQUALITY_SQL, ["rows"]),
    (jobs.duplicate_purchase_keys, jobs.DUPLICATE_PURCHASE_KEYS_SQL, ["duplicate_rows"]),
    (jobs.attribute_consistency, jobs.ATTRIBUTE_CONSISTENCY_SQL, ["attribute"]),
    (jobs.customer_return_values, jobs.CUSTOMER_RETURN_VALUES_SQL, ["customer_id"]),
    (jobs.churn_value_counts, jobs.CHURN_VALUE_COUNTS_SQL, ["attribute", "churn", "value"]),
    (jobs.gender_category_crosstab, jobs.GENDER_CATEGORY_CROSSTAB_SQL, ["gender"]),
    (jobs.missing_returns_profile, jobs.MISSING_RETURNS_PROFILE_SQL, ["attribute", "value", "grp"]),
    (jobs.box_stats, jobs.BOX_STATS_SQL, ["column_name"]),
    (jobs.value_histogram, jobs.VALUE_HISTOGRAM_SQL, ["column_name", "bin"]),
    (jobs.amount_density, jobs.AMOUNT_DENSITY_SQL, ["point"]),
    (jobs.pair_correlation, jobs.PAIR_CORRELATION_SQL, ["col_a", "col_b"]),
    (jobs.feature_correlation_matrix, jobs.FEATURE_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (jobs.label_scatter, jobs.LABEL_SCATTER_SQL, ["feature", "value", "churn"]),
    (jobs.customer_feature_boxes, jobs.CUSTOMER_FEATURE_BOXES_SQL, ["column_name"]),
    (jobs.customer_feature_histograms, jobs.CUSTOMER_FEATURE_HISTOGRAMS_SQL, ["column_name", "bin"]),
    (jobs.customer_feature_distributions, jobs.CUSTOMER_FEATURE_DISTRIBUTIONS_SQL, ["feature"]),
    (jobs.value_component_histogram, jobs.VALUE_COMPONENT_HISTOGRAM_SQL, ["component", "bin"]),
    (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL, ["cohort", "months_since"]),
    (jobs.numeric_feature_columns, jobs.NUMERIC_FEATURE_COLUMNS_SQL, ["position"]),
    (jobs.weekday_gender_mean, jobs.WEEKDAY_GENDER_MEAN_SQL, ["weekday"]),
    (jobs.monthly_sales, jobs.MONTHLY_SALES_SQL, ["month"]),
    (jobs.monthly_sales_by_gender, jobs.MONTHLY_SALES_BY_GENDER_SQL, ["month", "gender"]),
    (jobs.monthly_category_sales, jobs.MONTHLY_CATEGORY_SALES_SQL, ["month", "product_category"]),
    (jobs.year_weekday_sales, jobs.YEAR_WEEKDAY_SALES_SQL, ["year", "weekday"]),
    (jobs.hourly_activity, jobs.HOURLY_ACTIVITY_SQL, ["hour"]),
    (jobs.weekday_activity, jobs.WEEKDAY_ACTIVITY_SQL, ["weekday", "gender"]),
    (jobs.purchase_calendar, jobs.PURCHASE_CALENDAR_SQL, ["purchase_id"]),
    (jobs.late_arrivals, jobs.LATE_ARRIVALS_SQL, ["load_month"]),
    (jobs.first_and_last_purchases, jobs.FIRST_AND_LAST_PURCHASES_SQL, ["end", "rank"]),
    (jobs.customer_name_variants, jobs.CUSTOMER_NAME_VARIANTS_SQL, ["customer_id"]),
    (jobs.churn_rate_by_age_band, jobs.CHURN_RATE_BY_AGE_BAND_SQL, ["band"]),
    (jobs.high_value_churners, jobs.HIGH_VALUE_CHURNERS_SQL, ["rank"]),
    (jobs.segment_summary, jobs.SEGMENT_SUMMARY_SQL, ["age_band", "gender"]),
    (jobs.above_mean_value_by_churn, jobs.ABOVE_MEAN_VALUE_BY_CHURN_SQL, ["churn"]),
    (jobs.customer_value_deciles, jobs.CUSTOMER_VALUE_DECILES_SQL, ["decile"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key, rel=1e-7, abs_=1e-9)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = jobs.approx_quantiles(spark, odd_dir).collect()
    base = duckdb_result(f"SELECT * FROM ({jobs.BASE_ROWS_SQL})", odd_dir)
    for row in got:
        values = base[row.column_name].dropna()
        n = len(values)
        # With tied values, some rank inside the value's tie range must meet the bound.
        at_most = (values <= row.value).sum()
        below = (values < row.value).sum()
        assert at_most >= (row.p - 0.01) * n - 1 and below <= (row.p + 0.01) * n + 1, row
        assert row.value in set(values.astype(float))
    by_col = {}
    for row in sorted(got, key=lambda r: (r.column_name, r.p)):
        assert row.value >= by_col.get(row.column_name, float("-inf"))
        by_col[row.column_name] = row.value


def test_approx_monthly_customers_close_to_exact(spark, small_dir):
    got = {r.month: r.customers for r in jobs.approx_monthly_customers(spark, small_dir).collect()}
    exact = duckdb_result(
        f"SELECT strftime(purchase_ts, '%Y-%m') AS month, count(DISTINCT customer_id) AS c "
        f"FROM ({jobs.BASE_ROWS_SQL}) GROUP BY 1", small_dir)
    assert set(got) == set(exact["month"])
    for month, c in zip(exact["month"], exact["c"]):
        assert abs(got[month] - c) <= (0.05 * c if c >= 1000 else 2), (month, got[month], c)


def test_profile_report_has_every_section(spark, small_dir):
    sections = {r.section for r in jobs.purchase_profile_report(spark, small_dir)
                .select("section").distinct().collect()}
    assert {"shape", "null_rates", "describe", "value_shares", "monthly_sales",
            "hourly_activity", "weekday_activity", "missing_returns", "cltv_correlation"} <= sections


def test_histogram_counts_every_value(spark, odd_dir):
    hist = jobs.value_histogram(spark, odd_dir)
    sums = {r.column_name: r.n for r in hist.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    base = duckdb_result(f"SELECT * FROM ({jobs.BASE_ROWS_SQL})", odd_dir)
    for c in jobs.HISTOGRAM_COLUMNS:
        assert sums[c] == base[c].notna().sum()
    assert hist.count() == 15 * len(jobs.HISTOGRAM_COLUMNS)
