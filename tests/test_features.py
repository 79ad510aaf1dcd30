"""Ingest and customer features against their DuckDB statements, on the small and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.plans import features as jobs
from basketlens.sources import purchases as src
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.ingest_purchases, src.INGEST_PURCHASES_SQL, ["purchase_id"]),
    (jobs.ingest_report, jobs.INGEST_REPORT_SQL, ["rows_read"]),
    (jobs.rejected_purchase_rows, src.REJECTED_PURCHASE_ROWS_SQL, ["purchase_id"]),
    (jobs.clean_transactions, jobs.CLEAN_TRANSACTIONS_SQL, ["purchase_id"]),
    (jobs.customer_aggregates, jobs.CUSTOMER_AGGREGATES_SQL, ["customer_id"]),
    (jobs.customer_timing, jobs.CUSTOMER_TIMING_SQL, ["customer_id"]),
    (jobs.age_band_flags, jobs.AGE_BAND_FLAGS_SQL, ["customer_id"]),
    (jobs.category_shares, jobs.CATEGORY_SHARES_SQL, ["customer_id"]),
    (jobs.payment_shares, jobs.PAYMENT_SHARES_SQL, ["customer_id"]),
    (jobs.loyalty_score, jobs.LOYALTY_SCORE_SQL, ["customer_id"]),
    (jobs.cltv_score, jobs.CLTV_SCORE_SQL, ["customer_id"]),
    (jobs.customer_features, jobs.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    (jobs.minmax_scaled_features, jobs.MINMAX_SCALED_FEATURES_SQL, ["customer_id"]),
    (jobs.category_frequency_map, jobs.CATEGORY_FREQUENCY_MAP_SQL, ["customer_id"]),
    (jobs.repeat_customer_rows, jobs.REPEAT_CUSTOMER_ROWS_SQL, ["purchase_id"]),
    (jobs.model_features, jobs.MODEL_FEATURES_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_feature_laws(spark, odd_dir):
    table = jobs.customer_features(spark, odd_dir)
    bad = table.where(
        (F.col("cltv") < 0)
        | (F.col("cltv") > 1)
        | (F.col("first_purchase_ts") > F.col("last_purchase_ts"))
        | (F.abs(
            F.col("category_books") + F.col("category_garden") + F.col("category_music")
            + F.col("category_toys") - 1
        ) > 1e-9)
        | (F.col("age_class_18_30") + F.col("age_class_30_70") > 1)
    )
    assert bad.count() == 0
    assert table.count() == table.select("customer_id").distinct().count()


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    from basketlens.operators import features as fe
    from basketlens.plans.common import cleaned_rows

    cleaned = cleaned_rows(spark, small_dir)
    one = fe.customer_features(cleaned).orderBy("customer_id").collect()
    many = fe.customer_features(cleaned.repartition(7, "purchase_id")).orderBy("customer_id").collect()
    assert one == many


def test_ingest_covers_every_purchase(spark, odd_dir):
    raw = src.read_purchases(spark, f"{odd_dir}/purchases.parquet")
    checked = src.checked_purchases(raw)
    kept, rejected = (x.select("purchase_id") for x in (src.kept_purchases(checked), src.rejected_purchases(checked)))
    assert kept.join(rejected, "purchase_id").count() == 0
    assert kept.union(rejected).distinct().count() == raw.select("purchase_id").distinct().count()


def test_feature_plan_stays_in_the_jvm(spark, small_dir):
    from basketlens.operators import features as fe
    from basketlens.plans.common import cleaned_rows

    import contextlib
    import io

    cleaned = cleaned_rows(spark, small_dir, fe.FEATURE_INPUT_COLUMNS)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fe.customer_base(cleaned).explain(mode="formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "customer_name" not in plan
