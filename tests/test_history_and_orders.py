"""Missing return flags, restated months, purchase times and order-system features against their SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from basketlens.operators.distributions import distribution_gaps
from basketlens.plans import  orders
from tests.conftest import RAW_TABLES


def _tables_by(day: str, data_dir: str, out_dir) -> str:
    """A copy of the tables with only the rows that had arrived before ``day``."""
    out_dir.mkdir()
    for name in RAW_TABLES:
        arrived = {"return_updates": "updated_at", "purchases": "loaded_at", "purchase_feed": "loaded_at"}.get(name)
        rows = f"SELECT * FROM '{data_dir}/{name}.parquet'" + (f" WHERE {arrived} < '{day}'" if arrived else "")
        duckdb.sql(f"COPY ({rows}) TO '{out_dir}/{name}.parquet'")
    return str(out_dir)


def test_drift_is_the_largest_gap_between_shares(spark):
    # Made-up features; 0.1 + 0.2 and 0.3 are the same value but for rounding.
    before = [[0.3, 1.0], [0.3, 2.0], [1.0, 3.0], [2.0, 4.0]]
    after = [[0.1 + 0.2, 3.0], [0.1 + 0.2, 3.0], [1.0, 5.0], [2.0, 2.0]]
    sides = [spark.createDataFrame([(row,) for row in rows], "features array<double>") for rows in (before, after)]
    got = {r.feature: tuple(r)[1:] for r in distribution_gaps(*sides, ["same", "moved"]).collect()}
    assert np.allclose(got["same"], (0.9, 0.9, 0.0)) and np.allclose(got["moved"], (2.5, 3.25, 0.25))


# Per snapshot: its customers, and those who bought in the following quarter by what was known at its end.
LAPSED_SQL = """
WITH versions AS (
    SELECT *, 0 AS source FROM purchases UNION ALL SELECT *, 1 AS source FROM purchase_feed
),
days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (
        SELECT DISTINCT date_trunc('quarter', t) + INTERVAL 3 MONTH AS day
        FROM (SELECT loaded_at AS t FROM versions UNION ALL SELECT updated_at FROM return_updates))
),
bought AS (
    SELECT DISTINCT day, customer_id FROM (
        SELECT day, next_day, v.*, row_number() OVER (
            PARTITION BY day, purchase_id ORDER BY loaded_at DESC, source DESC) AS rank
        FROM days JOIN versions AS v ON loaded_at < next_day)
    WHERE rank = 1 AND try_strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') >= day
      AND try_strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') < next_day
)
SELECT CAST(day AS DATE) AS snapshot_date, customer_id, 0 AS label FROM bought"""
