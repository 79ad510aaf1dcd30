"""Session helpers: a sensible local session for tests and benchmarks, and the shared folder."""

from __future__ import annotations

import os
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "basketlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE on and the web UI off.

    ``checkpoint_dir`` is only applied when the session has none yet; on a cluster it comes
    from ``spark.checkpoint.dir`` and must name a shared folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BASKETLENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and intermediate tables, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf.rstrip("/") if conf else None


def shared_dir(spark: SparkSession, name: str) -> str:
    """A named sub-folder of the session's checkpoint folder, for tables a job writes.

    Jobs that persist results (customer table, merged purchases, stream state) write below
    ``spark.checkpoint.dir`` so that every executor and a restarted driver can see them.
    """
    root = checkpoint_location(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return f"{root}/basketlens_store/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below ``shared_dir(name)`` for this run's outputs (never reused)."""
    return f"{shared_dir(spark, name)}/run-{time.time_ns()}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so later passes read the stored result.

    Uses a reliable checkpoint in the session's shared checkpoint folder, which survives
    the loss of executors.  Without a checkpoint folder the data is persisted instead
    (memory, spilling to disk), and lost blocks are recomputed from lineage.
    """
    if checkpoint_location(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, name: str) -> DataFrame:
    """:func:`materialize` for tables with many rows: written as compressed files below ``name``.

    Later passes read only the columns that they need.
    """
    if not checkpoint_location(df.sparkSession):
        return materialize(df)
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
