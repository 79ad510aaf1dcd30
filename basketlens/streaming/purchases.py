"""Structured Streaming jobs over purchase deliveries landing in a folder.

Every job reads the landing folder incrementally with the explicit export schema, keeps
its progress and state in a checkpoint folder (which must be shared storage on a
cluster), and writes through ``foreachBatch`` sinks that are idempotent per batch id, so
a batch replayed after a failure or a restart changes nothing.

* De-duplication of re-delivered copies uses streaming ``dropDuplicates`` on
  ``purchase_id``: its state holds every id seen, so copies are counted once however far
  apart they arrive.  For large streams use the RocksDB state store provider.
* Aggregates are emitted in update mode into an append-only *update log* partitioned by
  batch id; the current value of a key is its row from the latest batch.  A retried
  batch overwrites its own partition only (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.calendar import month_key
from basketlens.sources.purchases import RAW_PURCHASE_SCHEMA, RETURN_UPDATE_SCHEMA, valid_purchases
from basketlens.sources.store import DeliveryTable


def stream_path(path: str) -> str:
    """A path form the file stream source accepts for one file or one folder.

    The stream source requires a glob or a folder; turning the last character into a
    one-character class makes a glob that matches exactly the given path.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw purchase rows from a landing path (a folder, a file or a glob)."""
    reader = spark.readStream.schema(RAW_PURCHASE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def valid_unique_purchases(raw: DataFrame) -> DataFrame:
    """Typed rows with a valid purchase time, each purchase_id once across all batches."""
    return valid_purchases(raw).dropDuplicates(["purchase_id"])


class UpdateLog:
    """Keyed table fed by update-mode batches: rows are appended per batch id.

    Reading returns, per key, the row of the latest batch.  Writing a batch id again
    replaces that batch's partition, which makes replays harmless.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.root)
        values = [c for c in stored.columns if c not in self.keys and c != "batch_id"]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_monthly_sales(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Revenue and purchases per month, maintained as deliveries arrive (no month cutoff)."""
    purchases = valid_unique_purchases(read_deliveries(spark, source, max_files_per_trigger))
    monthly = purchases.groupBy(month_key(F.col("purchase_ts")).alias("month")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    log = UpdateLog(spark, table_root, ["month"])
    query = (
        monthly.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def monthly_sales_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current monthly revenue and orders from the stream's update log."""
    return UpdateLog(spark, table_root, ["month"]).read().select("month", "revenue", "orders")


def start_customer_totals(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Running purchase count, spend and last purchase time per customer."""
    purchases = valid_unique_purchases(read_deliveries(spark, source, max_files_per_trigger))
    totals = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.max("purchase_ts").alias("last_purchase_ts"),
    )
    log = UpdateLog(spark, table_root, ["customer_id"])
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def customer_totals_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current per-customer totals from the stream's update log."""
    log = UpdateLog(spark, table_root, ["customer_id"])
    return log.read().select("customer_id", "orders", "spend", "last_purchase_ts")


def start_feed_upsert(spark: SparkSession, feed_source: str, store: DeliveryTable, checkpoint: str,
                      priority: int = 1, max_files_per_trigger: int | None = None, wait: bool = True,
                      name: str = "feed") -> StreamingQuery:
    """Merge each feed batch into the stored purchase table; the latest load time wins.

    Each batch is stored as a delivery named by the stream and its number, without reading stored rows.  A
    replayed batch therefore changes nothing, and an older version of a purchase never replaces a
    newer one whatever order batches arrive in.  ``name`` must differ between streams into one table.
    """
    feed = read_deliveries(spark, feed_source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, priority, f"{name}-{batch_id}")

    query = (
        feed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def start_watermarked_sales(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            delay: str = "1 day", max_files_per_trigger: int | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Hourly revenue with a watermark on purchase time; rows later than the watermark drop.

    Windows are written once final (append mode to Parquet, exactly once).  The zone-less
    purchase time is read as UTC to form the event time, so hours are clock hours.
    """
    purchases = valid_purchases(read_deliveries(spark, source, max_files_per_trigger))
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.col("purchase_ts"))
    events = purchases.withColumn("event_time", F.timestamp_seconds(epoch))
    hourly = (
        events.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["purchase_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                "revenue", "orders")
    )
    query = (
        hourly.writeStream.outputMode("append").format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def start_returned_revenue(spark: SparkSession, purchases: str, updates: str, table_root: str, checkpoint: str,
                           max_files_per_trigger: int = 1000, wait: bool = True) -> StreamingQuery:
    """Purchases, returned purchases and their revenue per month, from two streams in any order.

    A purchase's latest return status decides, and the flag it was delivered with if there is none.  The
    state holds a few numbers per purchase, so a status waits there for its purchase.  Each batch stores the
    purchases with news; :func:`returned_revenue_table` adds up the latest of each.
    """
    none = F.lit(None).cast("long")
    sold = valid_purchases(read_deliveries(spark, purchases, max_files_per_trigger)).select(
        "purchase_id", (F.year("purchase_ts") * 12 + F.month("purchase_ts") - 1).cast("long").alias("month"),
        F.col("total_amount").cast("long").alias("amount"),
        F.coalesce(F.col("returns") == 1, F.lit(False)).cast("long").alias("delivered"), none.alias("status"))
    statuses = spark.readStream.schema(RETURN_UPDATE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("updated_at"))
    # Time and flag in one number: the largest is the latest status, a return if several have the same time.
    known = statuses.parquet(stream_path(updates)).select(
        "purchase_id", none.alias("month"), none.alias("amount"), none.alias("delivered"),
        (time * 2 + (F.col("returns") == 1).cast("long")).alias("status"))
    # Copies of a purchase are equal.
    latest = sold.unionByName(known).groupBy("purchase_id").agg(
        *[F.max(c).alias(c) for c in ("month", "amount", "delivered", "status")])
    current = latest.where("month IS NOT NULL").select(
        "purchase_id", "month", "amount", F.coalesce(F.pmod("status", F.lit(2)), "delivered").alias("returned"))
    log = UpdateLog(spark, table_root, ["purchase_id"])
    query = (
        current.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def returned_revenue_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current figures per month, from the latest flag of every purchase."""
    # A purchase keeps its month and amount; the largest number has the flag of the latest batch.
    flags = spark.read.parquet(table_root).groupBy("purchase_id", "month", "amount").agg(
        F.max(F.col("batch_id").cast("long") * 2 + F.col("returned")).alias("latest"))
    returned = F.pmod("latest", F.lit(2))
    return flags.groupBy("month").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(returned).alias("returned"),
        F.sum(returned * F.col("amount")).alias("returned_revenue"),
    ).withColumn("month", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1))
