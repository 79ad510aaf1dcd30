"""A stored table with atomic replacement: versioned Parquet folders plus a manifest.

Plain Parquet has no MERGE, and a job cannot overwrite the folder it is reading.  Each
commit therefore writes the new content to its own folder ``v<N>`` and only then appends
``N`` to the manifest (a tiny Parquet table).  Readers take the highest committed version,
so a job that dies half-way leaves the current table untouched, and re-running a commit
is harmless.  On a cluster the root must lie in shared storage (the checkpoint folder).
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.sources.merges import apply_return_updates, drop_audit
from basketlens.sources.purchases import RAW_COLUMNS, RETURN_UPDATE_SCHEMA


MANIFEST_SCHEMA = "version long, committed_at timestamp, made_from string"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files below ``path``, read without their content.

    It changes whenever a file is added, removed or written again.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    digests = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(digests), F.lit(0))).first()
    return f"{count}-{int(total) % 2**128:x}"


class VersionedTable:
    """A table at ``root`` whose content is replaced by committing new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest(self) -> str:
        return f"{self.root}/_manifest"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version}"

    def _latest(self) -> tuple[int | None, str | None]:
        """The highest committed version and the state of the input that it was made from."""
        manifest = read_if_present(self.spark, self.manifest, MANIFEST_SCHEMA)
        return (None, None) if manifest is None else manifest.agg(
            F.max("version"), F.max_by("made_from", "version")).first()

    def current_version(self) -> int | None:
        """Highest committed version, or None when nothing was committed yet."""
        return self._latest()[0]

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(version))

    def read_if_made_from(self, state: str) -> DataFrame | None:
        """The current content, if it was made from an input in this ``state``."""
        version, made_from = self._latest()
        return None if version is None or made_from != state else self.spark.read.parquet(self.version_path(version))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, made_from: str | None = None) -> DataFrame:
        """Write ``df`` as the next version, record it, and return the stored content."""
        current = self.current_version()
        # Versions are increasing clock readings, so a folder is never reused or replaced.
        version = max(time.time_ns(), (current or 0) + 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        marker = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"), F.current_timestamp().alias("committed_at"),
            F.lit(made_from).cast("string").alias("made_from"),
        )
        marker.write.mode("append").parquet(self.manifest)
        return self.spark.read.parquet(self.version_path(version))


class DeliveryTable:
    """Purchases and return statuses as delivered, resolved when they are read.

    Every delivery has a folder of its own, so adding one reads no stored row and rewrites no
    stored file, however small the delivery.  A delivery is known by its name: adding it again
    changes nothing, so a job that failed half-way is simply repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _add(self, kind: str, name: str, rows: DataFrame) -> None:
        if read_if_present(self.spark, f"{self.root}/{kind}/delivery={name}") is None:
            # The folder appears when all its files are written.
            rows.withColumn("delivery", F.lit(name)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{self.root}/{kind}")

    def add(self, delivery: DataFrame, priority: int, name: str) -> None:
        """Store purchases; of versions loaded at the same time the higher priority counts."""
        self._add("purchases", name, delivery.select(*RAW_COLUMNS, F.lit(priority).alias("priority")).distinct())

    def add_return_updates(self, updates: DataFrame, name: str) -> None:
        """Store return statuses recorded after the sale."""
        self._add("return_updates", name, updates.distinct())

    def read(self, up_to: int | None = None) -> DataFrame:
        """The latest version of every purchase as delivered, from priorities ``up_to`` the given one."""
        stored = read_if_present(self.spark, f"{self.root}/purchases")
        if stored is None:
            raise FileNotFoundError(f"no delivery under {self.root}")
        if up_to is not None:
            stored = stored.where(F.col("priority") <= up_to)
        order = Window.partitionBy("purchase_id").orderBy(F.desc("loaded_at"), F.desc("priority"))
        return stored.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").select(*RAW_COLUMNS)

    def read_with_returns(self, up_to: int | None = None) -> DataFrame:
        """The same purchases with the flag, reason and time of their latest return status."""
        updates = read_if_present(self.spark, f"{self.root}/return_updates")
        if updates is None:
            updates = self.spark.createDataFrame([], RETURN_UPDATE_SCHEMA)
        return drop_audit(apply_return_updates(self.read(up_to), updates.select(*RETURN_UPDATE_SCHEMA.names)))
