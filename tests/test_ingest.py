"""Checks of the export on made-up rows, and stored tables that follow the export's files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.plans import common, features, profile
from basketlens.plans.features import ingest_csv_export
from basketlens.sources.purchases import (
    RAW_COLUMNS, RAW_PURCHASE_SCHEMA, checked_purchases, read_purchases, rejected_purchases, table_path,
)

LOADED = dt.datetime(2023, 3, 1)


def _purchase(purchase_id: int, time: str | None, customer: int = 1, returns: float | None = 0.0) -> tuple:
    """A made-up purchase row for the test."""
    return (purchase_id, customer, time, "Books", 10, 1, 10, "Card", 30, returns, "Ann", 30, "Male", 0, LOADED)


@pytest.mark.parametrize("time,reason", [
    ("2023-01-01 10:00:00", None), (None, "missing"), ("NaT", "missing"), (" NaT\n", "missing"), ("", "bad_format"),
    ("2023-01-1 10:00:00\n", "bad_format"), ("2023-01-01 10:00:00\n", "bad_format"), ("2023-01-01", "bad_format"),
    ("2023-02-30 10:00:00", "bad_value"), ("2023-01-01 24:00:00", "bad_value"), ("2023-001-1 10:00:00", "bad_value"),
])
def test_purchase_times(spark, time, reason):
    rows = spark.createDataFrame([_purchase(1, time)] * 2, RAW_PURCHASE_SCHEMA)
    found = rejected_purchases(checked_purchases(rows)).collect()
    assert [(r.raw_ts, r.reason) for r in found] == ([(time, reason)] if reason else [])


def test_csv_keeps_empty_text(spark, tmp_path):
    header = [c for c in RAW_COLUMNS if c != "customer_name"] + ["customer_name"]
    times = {"purchase_ts": '"2023-01-01 10:00:00"', "loaded_at": "2023-03-01 00:00:00.000000"}
    lines = [",".join(header)]
    for i, name in enumerate(['""', "", '"NA"', '" a ""b"", c\nd"'], 1):
        values = {"purchase_id": str(i), "customer_id": "1", **times, "product_category": '""', "customer_name": name}
        lines.append(",".join(values.get(c, "") for c in header))
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part.csv").write_text("\n".join(lines) + "\n")
    found = {r.purchase_id: r for r in ingest_csv_export(spark, str(tmp_path / "export")).collect()}
    assert [found[i].customer_name for i in range(1, 5)] == ["", None, "NA", ' a "b", c\nd']
    assert found[1].product_category is None and found[1].quantity is None and found[1].loaded_at == LOADED


def test_a_changed_export_is_read_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "purchases.parquet")
    frame = lambda *rows: spark.createDataFrame(list(rows), RAW_PURCHASE_SCHEMA).coalesce(1)
    frame(_purchase(1, "2023-01-01 10:00:00"), _purchase(1, "2023-01-01 10:00:00"), _purchase(2, "?")).write.parquet(path)
    assert features.ingest_purchases(spark, str(tmp_path)).count() == 1
    assert tuple(features.ingest_report(spark, str(tmp_path)).first()) == (3, 1, 1, 1)
    assert common.customer_table(spark, str(tmp_path)).count() == 1
    with monkeypatch.context() as unread:
        # Nothing has changed, so nothing may be read anew.
        unread.setattr(common.src, "checked_purchases", None)
        assert profile.null_rates(spark, str(tmp_path)).count() == 15
        assert features.ingest_purchases(spark, str(tmp_path)).count() == 1
    frame(_purchase(3, "2023-01-02 10:00:00", customer=2)).write.mode("append").parquet(path)
    assert features.clean_transactions(spark, str(tmp_path)).count() == 2
    assert common.customer_table(spark, str(tmp_path)).count() == 2
    assert features.ingest_purchases(spark, str(tmp_path)).agg(F.max("purchase_id")).first()[0] == 3


def test_other_categories_can_be_named(spark):
    rows = spark.createDataFrame([_purchase(1, "2023-01-01 10:00:00")], RAW_PURCHASE_SCHEMA).withColumn(
        "product_category", F.lit(" GAMES"))
    assert checked_purchases(rows).first().product_category is None
    assert checked_purchases(rows, categories=("Games", "Books")).first().product_category == "Games"


def test_purchases_are_shuffled_before_copies_are_combined(spark, small_dir):
    checked = checked_purchases(read_purchases(spark, table_path(small_dir, "purchases")))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    # Children are printed below their parents.
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
