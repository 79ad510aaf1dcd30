"""Named jobs that merge later deliveries into the stored purchase table, ``(spark, data_dir)``.

The stored tables live below the session's shared checkpoint folder, one set per data
folder (named by a digest of its path), as :class:`~basketlens.sources.store.VersionedTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import features as fe
from basketlens.functions.text import stripped
from basketlens.operators.skew import rows_of_keys
from basketlens.plans.common import (
    customer_table, raw_feed, raw_purchases, raw_return_updates, stored_location, stored_table,
)
from basketlens.plans.features import customer_table_sql
from basketlens.session import materialize
from basketlens.sources import merges
from basketlens.sources import purchases as src
from basketlens.sources.store import DeliveryTable, source_state

# Which delivery of a purchase counts when both were loaded at the same time.
EXPORT, FEED = 0, 1


def purchase_store(spark: SparkSession, data_dir: str) -> DeliveryTable:
    """The stored purchase table of a data folder, up to date with its export.

    Deliveries are named by the state of their files: one that has changed is stored beside the earlier
    one, and one that has not is not read again.
    """
    store = DeliveryTable(spark, stored_location(spark, data_dir, "purchase_deliveries"))
    store.add(raw_purchases(spark, data_dir), EXPORT, _delivery(spark, data_dir, "purchases"))
    return store


def _delivery(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{name}-{source_state(spark, src.table_path(data_dir, name))}"


def upsert_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored purchase table up to date with export and feed, and return it.

    Per purchase the latest load wins, and the feed on equal times.
    """
    store = purchase_store(spark, data_dir)
    store.add(raw_feed(spark, data_dir), FEED, _delivery(spark, data_dir, "purchase_feed"))
    return store.read()


def apply_return_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late return statuses into the stored purchase table and return the export's purchases.

    Updates for purchases that the export lacks are set aside in a side table.
    """
    updates = raw_return_updates(spark, data_dir)
    store = purchase_store(spark, data_dir)
    store.add_return_updates(updates, _delivery(spark, data_dir, "return_updates"))
    orphans = merges.orphan_updates(updates, raw_purchases(spark, data_dir))
    stored_table(spark, data_dir, "orphan_return_updates").commit(orphans)
    return store.read_with_returns(EXPORT)


def orphan_return_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates naming a purchase that neither the export nor the feed contains."""
    return merges.orphan_updates(
        raw_return_updates(spark, data_dir), raw_purchases(spark, data_dir), raw_feed(spark, data_dir)
    )


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate per category after late statuses, with how many flags updates filled in."""
    applied = merges.apply_return_updates(
        raw_purchases(spark, data_dir), raw_return_updates(spark, data_dir)
    )
    base = src.ingest_purchases(applied, extra=("updated_at", "_returns_before"))
    filled = F.col("_returns_before").isNull() & F.col("updated_at").isNotNull()
    return (
        base.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            F.count(F.col("returns")).alias("known"),
            F.count_if(F.col("returns") == 1).alias("returned"),
            F.try_divide(F.count_if(F.col("returns") == 1), F.count(F.col("returns")))
            .alias("return_rate"),
            F.count_if(filled).alias("filled"),
        )
    )


def return_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned purchases per stated reason, from each known purchase's latest status."""
    known = raw_purchases(spark, data_dir).select("purchase_id").distinct()
    updates = raw_return_updates(spark, data_dir).join(known, "purchase_id", "left_semi")
    latest = merges.latest_return_status(updates).where(F.col("returns") == 1)
    reason = F.coalesce(stripped(F.col("reason")), F.lit("unknown"))
    return latest.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("purchases"))


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the customer table up to date with the feed and the return updates, and store it.

    Only customers with a new, corrected or updated purchase have their purchases aggregated again; the others'
    own figures come from the stored table.  What depends on all customers (latest purchase, longest
    gap, scaling bounds) is computed anew for everyone, so the result equals a full rebuild.
    """
    purchases, feed = raw_purchases(spark, data_dir), raw_feed(spark, data_dir)
    updates = raw_return_updates(spark, data_dir)
    touched = feed.select("purchase_id").unionByName(updates.select("purchase_id")).distinct()
    # A correction can move a purchase to another customer: both have changed.
    holders = purchases.select("purchase_id", "customer_id").join(touched, "purchase_id", "left_semi")
    changed = materialize(holders.select("customer_id").unionByName(feed.select("customer_id")).distinct())
    merged = merges.latest_version(rows_of_keys(purchases, changed, "customer_id", "purchase_id"), feed)
    current = merges.drop_audit(merges.apply_return_updates(merged, updates))
    cleaned = fe.clean_transactions(src.ingest_purchases(current, columns=fe.FEATURE_INPUT_COLUMNS))
    table = fe.refreshed_features(customer_table(spark, data_dir), changed, cleaned)
    return stored_table(spark, data_dir, "customer_features").commit(table)


# ---------------------------------------------------------------------------------------
# DuckDB statements.

_RAW = ", ".join(src.RAW_COLUMNS)

UPSERT_PURCHASE_FEED_SQL = f"""
SELECT {_RAW} FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC, src DESC) AS rk
    FROM (SELECT {_RAW}, 0 AS src FROM purchases UNION ALL SELECT {_RAW}, 1 AS src FROM purchase_feed)
) AS ranked WHERE rk = 1"""

_LATEST_UPDATES = """
SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id
                                 ORDER BY updated_at DESC, returns DESC, update_id DESC) AS rk
    FROM (SELECT DISTINCT * FROM return_updates) AS u
) AS ranked WHERE rk = 1"""


def _applied_sql(source: str) -> str:
    cols = ", ".join(
        "CASE WHEN u.updated_at IS NOT NULL THEN CAST(u.returns AS DOUBLE) ELSE p.returns END "
        "AS returns" if c == "returns" else f"p.{c}"
        for c in src.RAW_COLUMNS
    )
    return f"""
SELECT {cols}, u.reason AS return_reason, u.updated_at
FROM (SELECT DISTINCT {_RAW} FROM {source}) AS p
LEFT JOIN ({_LATEST_UPDATES}) AS u USING (purchase_id)"""


APPLY_RETURN_UPDATES_SQL = _applied_sql("purchases")

ORPHAN_RETURN_UPDATES_SQL = """
SELECT DISTINCT update_id, purchase_id, returns, updated_at FROM return_updates
WHERE purchase_id NOT IN (SELECT purchase_id FROM purchases UNION SELECT purchase_id FROM purchase_feed)"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH applied AS ({APPLY_RETURN_UPDATES_SQL}),
before AS (SELECT DISTINCT purchase_id, returns AS returns_before FROM purchases),
base AS (SELECT b.*, a.updated_at, bf.returns_before
         FROM ({src.base_rows_sql('applied')}) AS b
         JOIN applied AS a USING (purchase_id) JOIN before AS bf USING (purchase_id))
SELECT product_category, count(returns) AS known, count(*) FILTER (WHERE returns = 1) AS returned,
       CASE WHEN count(returns) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE returns = 1) / count(returns) END AS return_rate,
       count(*) FILTER (WHERE returns_before IS NULL AND updated_at IS NOT NULL) AS filled
FROM base WHERE product_category IS NOT NULL GROUP BY product_category"""

RETURN_REASON_COUNTS_SQL = f"""
WITH latest AS ({_LATEST_UPDATES.replace('FROM return_updates', 'FROM return_updates WHERE purchase_id IN (SELECT purchase_id FROM purchases)')})
SELECT coalesce(trim(reason), 'unknown') AS reason, count(*) AS purchases
FROM latest WHERE returns = 1 GROUP BY 1"""

_REFRESHED = _applied_sql(f"({UPSERT_PURCHASE_FEED_SQL}) AS merged")

REFRESH_CUSTOMER_FEATURES_SQL = (
    f"WITH refreshed AS ({_REFRESHED})\n"
    f"SELECT * FROM ({customer_table_sql('refreshed')}) AS customers"
)
