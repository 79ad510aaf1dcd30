"""Streams over made-up deliveries: what a watermark leaves out, and statuses before and after their purchase."""

from __future__ import annotations

import datetime as dt

from basketlens.sources.purchases import RAW_PURCHASE_SCHEMA, RETURN_UPDATE_SCHEMA
from basketlens.streaming.purchases import (
    returned_revenue_table, start_returned_revenue, start_watermarked_sales,
)


def test_only_rows_behind_the_watermark_are_left_out(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up deliveries, one file each: two days late in the fourth one, and half an hour late.
    deliveries = [
        ["2023-01-10 10:00:00"], ["2023-01-20 10:00:00"], ["2023-01-20 11:00:00"],
        ["2023-01-18 09:00:00", "2023-01-20 10:30:00"], ["2023-02-10 10:00:00"], ["2023-02-12 10:00:00"],
    ]
    number = 0
    for times in deliveries:
        rows = []
        for time in times:
            number += 1
            rows.append((number, 1, time, "Books", 10, 1, 10, "Card", 30, 0.0, "Ann", 30, "Male", 0, dt.datetime(2023, 3, 1)))
        spark.createDataFrame(rows, RAW_PURCHASE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_watermarked_sales(spark, landing, str(tmp_path / "hourly"), str(tmp_path / "state"), "1 day", 1)
    found = {str(r.hour_start)[:13]: r.orders for r in spark.read.parquet(str(tmp_path / "hourly")).collect()}
    assert "2023-01-18 09" not in found
    assert found["2023-01-20 10"] == 2 and found["2023-01-10 10"] == found["2023-01-20 11"] == 1


def test_returned_revenue_follows_the_latest_status(spark, tmp_path):
    landing, updates, months, state = (str(tmp_path / name) for name in ("sold", "updates", "months", "state"))

    def deliver(purchases: list[tuple], statuses: list[tuple]) -> dict:
        """Made-up purchases (id, time, amount, flag) and statuses (id, flag, day) of one delivery."""
        spark.createDataFrame([
            (i, 1, time, "Books", 10, 1, amount, "Card", 30, flag, "Ann", 30, "Male", 0, dt.datetime(2023, 3, 1))
            for i, time, amount, flag in purchases], RAW_PURCHASE_SCHEMA).write.mode("append").parquet(landing)
        spark.createDataFrame([(n, i, flag, None, dt.datetime(2023, 2, day)) for n, (i, flag, day) in enumerate(statuses)],
                              RETURN_UPDATE_SCHEMA).write.mode("append").parquet(updates)
        start_returned_revenue(spark, landing, updates, months, state)
        return {r.month: tuple(r)[1:] for r in returned_revenue_table(spark, months).collect()}

    # The status of purchase 3 comes before its purchase, and purchase 9 never comes.
    first = deliver([(1, "2023-01-05 10:00:00", 50, 1.0), (2, "2023-01-06 10:00:00", 70, None), (4, "NaT", 9, 1.0)],
                    [(3, 1, 5), (9, 1, 5)])
    assert first == {"2023-01": (2, 1, 50)}
    # Purchase 1 is delivered again and turns out to be kept; an older status of it changes nothing.
    second = deliver([(1, "2023-01-05 10:00:00", 50, 1.0), (3, "2023-02-01 10:00:00", -20, 0.0)],
                     [(1, 0, 9), (1, 1, 8), (2, 1, 7)])
    assert second == {"2023-01": (2, 1, 70), "2023-02": (1, 1, -20)}


def test_returned_revenue_runs_no_python_function_per_purchase(spark, tmp_path):
    landing, updates = str(tmp_path / "purchases"), str(tmp_path / "updates")
    # A made-up status of a purchase that has not come yet.
    spark.createDataFrame([], RAW_PURCHASE_SCHEMA).write.parquet(landing)
    spark.createDataFrame([(1, 7, 1, "late", dt.datetime(2024, 5, 1))], RETURN_UPDATE_SCHEMA).write.parquet(updates)
    query = start_returned_revenue(spark, landing, updates, str(tmp_path / "months"), str(tmp_path / "state"))
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
