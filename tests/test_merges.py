"""Feed upserts, late return statuses and the refreshed customer table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.plans import merges as jobs
from basketlens.sources import merges
from basketlens.sources.store import DeliveryTable, VersionedTable
from basketlens.sources.purchases import RAW_PURCHASE_SCHEMA, RETURN_UPDATE_SCHEMA
from basketlens.plans import features
from basketlens.plans.common import stored_table
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.upsert_purchase_feed, jobs.UPSERT_PURCHASE_FEED_SQL, ["purchase_id"]),
    (jobs.apply_return_updates, jobs.APPLY_RETURN_UPDATES_SQL, ["purchase_id"]),
    (jobs.orphan_return_updates, jobs.ORPHAN_RETURN_UPDATES_SQL, ["update_id"]),
    (jobs.return_rate_by_category, jobs.RETURN_RATE_BY_CATEGORY_SQL, ["product_category"]),
    (jobs.return_reason_counts, jobs.RETURN_REASON_COUNTS_SQL, ["reason"]),
    (jobs.refresh_customer_features, jobs.REFRESH_CUSTOMER_FEATURES_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, key, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_upsert_is_idempotent(spark, odd_dir):
    first = jobs.upsert_purchase_feed(spark, odd_dir)
    again = jobs.upsert_purchase_feed(spark, odd_dir)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_feed_row_wins_a_tie_and_older_loses(spark):
    cols = "purchase_id long, customer_id long, purchase_ts string, product_category string, " \
           "product_price long, quantity long, total_amount long, payment_method string, " \
           "customer_age int, returns double, customer_name string, age int, gender string, " \
           "churn int, loaded_at timestamp_ntz"
    # Made-up purchase rows for the test.
    t0, t1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    row = lambda pid, qty, loaded: (pid, 1, "2023-01-01 10:00:00", "Books", 10, qty, 10 * qty,
                                    "Card", 30, 0.0, "Ann", 30, "Male", 0, loaded)
    stored = spark.createDataFrame([row(1, 3, t0), row(2, 3, t1), row(3, 3, t0)], cols)
    feed = spark.createDataFrame([row(1, 2, t0), row(2, 1, t0), row(4, 1, t0), row(4, 1, t0)], cols)
    got = {r.purchase_id: r.quantity for r in merges.latest_version(stored, feed).collect()}
    assert got == {1: 2, 2: 3, 3: 3, 4: 1}


def test_versioned_table_keeps_last_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.current_version() is None
    table.commit(spark.range(3))
    first = table.current_version()
    table.commit(spark.range(5))
    assert table.current_version() > first and table.read().count() == 5


def test_updated_rows_have_returns(spark, odd_dir):
    applied = jobs.apply_return_updates(spark, odd_dir)
    assert applied.where(F.col("updated_at").isNotNull() & F.col("returns").isNull()).count() == 0


def _purchase(pid: int, quantity: int, loaded: dt.datetime) -> tuple:
    """A made-up purchase row for the test."""
    return (pid, 1, "2023-01-01 10:00:00", "Books", 10, quantity, 10 * quantity, "Card", 30, 0.0,
            "Ann", 30, "Male", 0, loaded)


def test_deliveries_are_appended_and_resolved(spark, tmp_path, monkeypatch):
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    frame = lambda *rows: spark.createDataFrame(list(rows), RAW_PURCHASE_SCHEMA)
    files = lambda: {p for p in (tmp_path / "t").rglob("*.parquet")}
    table = DeliveryTable(spark, str(tmp_path / "t"))
    export = frame(_purchase(1, 3, early), _purchase(1, 3, early), _purchase(2, 3, late))
    table.add(export, jobs.EXPORT, "export-1")
    first = files()
    with monkeypatch.context() as unread:
        # Adding a delivery must not look at stored purchases.
        unread.setattr(DeliveryTable, "read", None)
        table.add(frame(_purchase(1, 2, early), _purchase(2, 1, early), _purchase(3, 1, early)), jobs.FEED, "feed-0")
    table.add(export.union(frame(_purchase(4, 5, early))), jobs.EXPORT, "export-2")
    assert first <= files()
    expected = {1: 2, 2: 3, 3: 1, 4: 5}
    assert {r.purchase_id: r.quantity for r in table.read().collect()} == expected
    assert {r.purchase_id for r in table.read(jobs.EXPORT).collect()} == {1, 2, 4}
    stored = files()
    table.add(export, jobs.EXPORT, "export-1")
    assert files() == stored and {r.purchase_id: r.quantity for r in table.read().collect()} == expected


def test_return_flags_reach_the_stored_purchases(spark, tmp_path):
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    table = DeliveryTable(spark, str(tmp_path / "t"))
    table.add(spark.createDataFrame([_purchase(1, 3, early), _purchase(2, 3, early)], RAW_PURCHASE_SCHEMA), jobs.EXPORT, "export")
    assert {r.returns for r in table.read_with_returns().collect()} == {0.0}
    # Made-up return statuses for the test.
    updates = [(1, 1, 0, None, early), (2, 1, 1, "broken", late), (3, 9, 1, None, late)]
    table.add_return_updates(spark.createDataFrame(updates, RETURN_UPDATE_SCHEMA), "updates")
    found = {r.purchase_id: (r.returns, r.return_reason) for r in table.read_with_returns().collect()}
    assert found == {1: (1.0, "broken"), 2: (0.0, None)}
    assert {r.returns for r in table.read().collect()} == {0.0}


def test_unreadable_table_is_no_empty_table(spark, tmp_path):
    (tmp_path / "t" / "purchases").mkdir(parents=True)
    (tmp_path / "t" / "purchases" / "part-0.parquet").write_text("made up: no Parquet file")
    with pytest.raises(Exception):
        DeliveryTable(spark, str(tmp_path / "t")).read().count()


def test_refresh_replaces_the_stored_customers(spark, odd_dir):
    features.customer_features(spark, odd_dir)
    refreshed = jobs.refresh_customer_features(spark, odd_dir)
    stored = stored_table(spark, odd_dir, "customer_features").read()
    assert stored.exceptAll(refreshed).isEmpty() and stored.count() == refreshed.count()
