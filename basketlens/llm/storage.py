"""Intermediate tables of the corpus jobs, kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared folder and return the stored table.

    Later steps then start from files instead of repeating the work, also after the loss of
    an executor.  The folder is new for every call.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
