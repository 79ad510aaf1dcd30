"""The purchase export: schemas, readers, ingest into the typed purchase table, quarantine.

``ingest_purchases`` is the entry point of every downstream job.  It validates the purchase
time strictly, normalises the coded text columns, types the return flag and drops
re-delivered copies (rows of one ``purchase_id`` are identical).  Rows whose time fails
the check go to ``rejected_purchase_rows`` with a reason instead of being silently lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.text import (
    CATEGORY_VALUES,
    GENDER_VALUES,
    PAYMENT_VALUES,
    canonical_code,
)
from basketlens.functions.timestamps import parse_strict_ntz, rejection_reason

# Columns of the purchase export as delivered (also the layout of later feed deliveries).
RAW_PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_ts", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_price", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("returns", T.DoubleType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RETURN_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("returns", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_PURCHASE_SCHEMA.fields]

# What the CSV reader puts for a quoted empty field, to tell it from an unquoted one (null).
EMPTY_TEXT = "\ue000empty text\ue000"


def table_path(data_dir: str, name: str) -> str:
    """Location of one exported table (a Parquet file or folder) inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read a purchase export (or feed delivery) with the explicit export schema."""
    return spark.read.schema(RAW_PURCHASE_SCHEMA).parquet(path)


def read_return_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read the late return-status updates with their explicit schema."""
    return spark.read.schema(RETURN_UPDATE_SCHEMA).parquet(path)


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated export whose header line names the columns, in any order.

    Types come from the export schema.  Quoted fields may hold commas, line breaks and doubled
    quotes; an empty field is null and a quoted empty one is empty text.  As line breaks can be
    part of a field, a file is read by one task: deliver large exports as many files, all with
    the same header.
    """
    reader = spark.read.options(
        header=True, quote='"', escape='"', multiLine=True, enforceSchema=False, emptyValue=EMPTY_TEXT)
    # Without a schema only the first line is read, for the names.
    names = reader.csv(path).columns
    schema = T.StructType([RAW_PURCHASE_SCHEMA[name] for name in names])
    rows = reader.schema(schema).csv(path)
    return rows.select(*[
        F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == T.StringType() else f.name
        for f in RAW_PURCHASE_SCHEMA])


def typed_columns(raw: DataFrame, categories: Sequence[str] = CATEGORY_VALUES,
                  payments: Sequence[str] = PAYMENT_VALUES) -> list[Column]:
    """Projection from the raw export layout to the typed purchase layout.

    Product categories and payment methods other than those given become null.
    """
    return [
        F.col("purchase_id"),
        F.col("customer_id"),
        parse_strict_ntz(F.col("purchase_ts")).alias("purchase_ts"),
        canonical_code(F.col("product_category"), categories).alias("product_category"),
        F.col("product_price"),
        F.col("quantity"),
        F.col("total_amount"),
        canonical_code(F.col("payment_method"), payments).alias("payment_method"),
        F.col("customer_age"),
        F.col("returns").cast("int").alias("returns"),
        F.col("customer_name"),
        F.col("age"),
        canonical_code(F.col("gender"), GENDER_VALUES).alias("gender"),
        F.col("churn"),
        F.col("loaded_at"),
    ]


def valid_purchases(raw: DataFrame, extra: tuple[str, ...] = (),
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed rows with a valid purchase time, re-delivered copies included.

    ``extra`` names columns beyond the export layout to carry along; ``columns`` restricts the
    output to those a job needs (``purchase_id`` is always kept).
    """
    valid = raw.where(parse_strict_ntz(F.col("purchase_ts")).isNotNull())
    typed = valid.select(*typed_columns(valid), *extra)
    if columns is None:
        return typed
    return typed.select("purchase_id", *[c for c in columns if c != "purchase_id"])


def ingest_purchases(raw: DataFrame, extra: tuple[str, ...] = (),
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed purchase table ("base rows"): valid times only, coded text normalised, one row per id.

    The validity filter is a narrow projection evaluated before the de-duplication shuffle,
    so rejected rows never cross the network.  The export guarantees that rows sharing a
    ``purchase_id`` are identical copies, so a whole-row ``distinct`` gives one row per id;
    it runs as a hash aggregate (a keyed first-value de-duplication would need a sort) and
    its shuffle is spread by purchase, not by customer, so a dominant account does not skew it.
    ``extra`` names columns beyond the export layout (such as merge bookkeeping) to carry along.
    ``columns`` restricts the output to the columns a job needs (``purchase_id`` is always
    kept): copies are identical, so de-duplicating the narrower rows gives the same rows,
    and the scan and the shuffle carry only those columns.
    """
    return valid_purchases(raw, extra, columns).distinct()


def checked_purchases(raw: DataFrame, categories: Sequence[str] = CATEGORY_VALUES,
                      payments: Sequence[str] = PAYMENT_VALUES) -> DataFrame:
    """Every purchase of the export once: typed, and with the outcome of the check of its time.

    ``outcome`` is ``kept`` or ``rejected``; a rejected purchase also has the time as delivered
    (``raw_ts``) and the ``reason``.  ``copies`` counts how often the purchase was delivered.  All that
    an ingest stores and reports comes from this one pass over the export.  A shop with other product
    ``categories`` or ``payments`` names them here.
    """
    reason = rejection_reason(F.col("purchase_ts"))
    rows = raw.select(
        *typed_columns(raw, categories, payments), F.when(reason.isNotNull(), F.col("purchase_ts")).alias("raw_ts"), reason.alias("reason"))
    # Shuffled before they are combined: few rows are copies, so combining them first would only hold
    # a task's whole input in memory.
    return rows.repartition("purchase_id").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "kept").otherwise("rejected"))


def kept_purchases(checked: DataFrame) -> DataFrame:
    """The typed purchase table within :func:`checked_purchases`."""
    return checked.where("outcome = 'kept'").select(*RAW_COLUMNS)


def rejected_purchases(checked: DataFrame) -> DataFrame:
    """The quarantine within :func:`checked_purchases`: purchases without a valid time, with the reason."""
    return checked.where("outcome = 'rejected'").select(
        "purchase_id", "customer_id", "raw_ts", "reason", "loaded_at")


def ingest_report(checked: DataFrame) -> DataFrame:
    """One row of ingest counts: rows read, purchases kept, re-delivered copies and quarantined purchases."""
    return checked.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        F.count_if(F.col("outcome") == "kept").alias("rows_kept"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("rows_duplicated"),
        F.count_if(F.col("outcome") == "rejected").alias("rows_quarantined"),
    )


def base_rows_sql(source: str = "purchases") -> str:
    """DuckDB form of the ingest rules over a relation ``source`` in the raw export layout."""
    return _BASE_ROWS_TEMPLATE.replace("{source}", source)


_BASE_ROWS_TEMPLATE = """
SELECT DISTINCT
    purchase_id,
    customer_id,
    strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') AS purchase_ts,
    CASE lower(trim(product_category))
        WHEN 'books' THEN 'Books' WHEN 'garden' THEN 'Garden'
        WHEN 'music' THEN 'Music' WHEN 'toys' THEN 'Toys' END AS product_category,
    product_price,
    quantity,
    total_amount,
    CASE lower(trim(payment_method))
        WHEN 'card' THEN 'Card' WHEN 'cash' THEN 'Cash' WHEN 'wallet' THEN 'Wallet' END
        AS payment_method,
    customer_age,
    CAST(returns AS INTEGER) AS returns,
    customer_name,
    age,
    CASE lower(trim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
    churn,
    loaded_at
FROM {source}
WHERE regexp_full_match(purchase_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

# The base rows of the export, over a view named ``purchases`` holding it.
BASE_ROWS_SQL = base_rows_sql("purchases")

INGEST_PURCHASES_SQL = f"SELECT * FROM ({BASE_ROWS_SQL}) AS base"

REJECTED_PURCHASE_ROWS_SQL = """
SELECT DISTINCT purchase_id, customer_id, raw_ts, reason, loaded_at FROM (
    SELECT purchase_id, customer_id, purchase_ts AS raw_ts, loaded_at,
        CASE
            WHEN purchase_ts IS NULL OR trim(purchase_ts) = 'NaT' THEN 'missing'
            WHEN length(purchase_ts) <> 19
              OR NOT regexp_full_match(purchase_ts, '[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+')
              THEN 'bad_format'
            WHEN NOT regexp_full_match(purchase_ts,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(purchase_ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_value'
        END AS reason
    FROM purchases
) AS checked
WHERE reason IS NOT NULL
"""
