"""Merging later deliveries: feed upserts and late return statuses.

Both merges are keyed on ``purchase_id``, which is spread evenly (a customer that owns a
large share of the purchases still has one id per purchase), so the shuffles they need
are balanced.  Neither side is broadcast by force: the update and feed tables grow with
the export, and Spark's adaptive execution picks a broadcast only when the measured size
of a side is below its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.purchases import RAW_COLUMNS


def latest_version(purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per purchase_id: the version with the latest ``loaded_at``.

    On equal ``loaded_at`` a feed row beats a purchases row.  Copies within one table
    (same id and load time) are identical, so whichever survives is the same row; the
    result is therefore the same however often one feed is applied.
    """
    tagged = purchases.select(*RAW_COLUMNS, F.lit(0).alias("_source")).unionByName(
        feed.select(*RAW_COLUMNS, F.lit(1).alias("_source"))
    )
    order = Window.partitionBy("purchase_id").orderBy(
        F.col("loaded_at").desc(), F.col("_source").desc()
    )
    return (
        tagged.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(*RAW_COLUMNS)
    )


def latest_return_status(updates: DataFrame) -> DataFrame:
    """Per purchase, its most recent update (ties: returned first, then the larger update id)."""
    order = Window.partitionBy("purchase_id").orderBy(
        F.col("updated_at").desc(), F.col("returns").desc(), F.col("update_id").desc()
    )
    return (
        updates.distinct()
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def apply_return_updates(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Purchases (copies collapsed) with the latest update's flag, reason and time applied.

    Adds ``return_reason`` and ``updated_at`` (null without update) and keeps the flag as
    delivered in ``_returns_before`` for callers that report how many flags were filled;
    use :func:`drop_audit` to remove it.
    """
    latest = latest_return_status(updates).select(
        "purchase_id",
        F.col("returns").cast("double").alias("_update_returns"),
        F.col("reason").alias("return_reason"),
        "updated_at",
    )
    merged = purchases.select(*RAW_COLUMNS).distinct().join(latest, "purchase_id", "left")
    has_update = F.col("updated_at").isNotNull()
    cols = [
        F.when(has_update, F.col("_update_returns")).otherwise(F.col("returns")).alias("returns")
        if c == "returns" else F.col(c)
        for c in RAW_COLUMNS
    ]
    return merged.select(
        *cols, "return_reason", "updated_at", F.col("returns").alias("_returns_before")
    )


def drop_audit(df: DataFrame) -> DataFrame:
    """Remove the bookkeeping column added by :func:`apply_return_updates`."""
    return df.drop("_returns_before")


def orphan_updates(updates: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Updates (copies collapsed) whose purchase_id appears in none of the deliveries."""
    known = None
    for d in deliveries:
        ids = d.select("purchase_id")
        known = ids if known is None else known.unionByName(ids)
    return (
        updates.distinct()
        .join(known.distinct(), "purchase_id", "left_anti")
        .select("update_id", "purchase_id", "returns", "updated_at")
    )
