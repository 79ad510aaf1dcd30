"""Shared inputs of the named jobs: the raw tables, base rows, cleaned rows, customer table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens import __version__
from basketlens.operators import features as fe
from basketlens.session import checkpoint_location, shared_dir
from basketlens.sources import purchases as src
from basketlens.sources.store import VersionedTable, source_state


def stored_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the jobs over one data folder keep a stored table."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, f"{name}/{digest}")


def stored_table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """A stored table that every job over the same data folder shares."""
    return VersionedTable(spark, stored_location(spark, data_dir, name))


def raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase export as delivered."""
    return src.read_purchases(spark, src.table_path(data_dir, "purchases"))


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries of the purchase export."""
    return src.read_purchases(spark, src.table_path(data_dir, "purchase_feed"))


def raw_return_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses recorded after the sale."""
    return src.read_return_updates(spark, src.table_path(data_dir, "return_updates"))


def _kept_up_to_date(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame],
                     partition_by: list[str] | None = None) -> DataFrame:
    """The stored table ``name``, built anew if the purchase export has changed since."""
    table = stored_table(spark, data_dir, name)
    # Taken before the export is read: a change during the build is noticed next time.
    state = f"{__version__} {source_state(spark, src.table_path(data_dir, 'purchases'))}"
    found = table.read_if_made_from(state)
    return table.commit(build(), partition_by, state) if found is None else found


def checked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase of the export once, typed and checked, from the stored table.

    The export is read only when its files have changed since they were last ingested.  Without a shared
    folder to store tables in, it is read every time.
    """
    raw = raw_purchases(spark, data_dir)
    if not checkpoint_location(spark):
        return src.checked_purchases(raw)
    return _kept_up_to_date(spark, data_dir, "checked_purchases", lambda: src.checked_purchases(raw), ["outcome"])


def base_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed, validated, de-duplicated purchases (null returns kept), optionally narrowed."""
    kept = src.kept_purchases(checked_purchases(spark, data_dir))
    return kept if columns is None else kept.select("purchase_id", *[c for c in columns if c != "purchase_id"])


def cleaned_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Base rows with a known return flag, the input of every customer feature."""
    return fe.clean_transactions(base_rows(spark, data_dir, columns))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table of the export, stored and built anew when the export has changed."""
    def build() -> DataFrame:
        return fe.customer_features(cleaned_rows(spark, data_dir, fe.FEATURE_INPUT_COLUMNS))

    return _kept_up_to_date(spark, data_dir, "export_customers", build) if checkpoint_location(spark) else build()
