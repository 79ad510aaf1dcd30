"""Exact duplicates by combining copies in three stages, each of which compares whole texts.

Copies within a task are merged first (Spark's map-side aggregation), then the groups of equal
digest and salt, then the winners of all salts.  A text that makes up a third of the corpus thus
reaches its last group as one row per salt.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Partial groups that the copies of one text are dealt into before the last merge.
SALTS = 32

#: The same answer from one plain grouping and join.
EXACT_DUPLICATES_SQL = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{UPPER.lower()}') AS body FROM documents
), groups AS (
    SELECT body, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY body
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(body) AS text_sha256
FROM texts JOIN groups USING (body)
"""


def normalised(text: str = "text") -> F.Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _winners(texts: DataFrame) -> DataFrame:
    """Winning ``keep_id`` and ``group_size`` of each digest, from rows of id, digest and body."""
    salted = (
        texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
        .groupBy("text_sha256", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return (
        salted.groupBy("text_sha256", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
             F.count(F.lit(1)).alias("texts"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("long")))
        .drop("texts")
    )


def _digested(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", normalised().alias("body")).withColumn("text_sha256", F.sha2("body", 256))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find the copies of every text that is the same after lower-casing A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row
    of ``docs``: ``doc_id``, ``keep_id`` (largest ``doc_id`` of its group), ``group_size``,
    ``kept`` (whether the row is the one to keep) and ``text_sha256`` of the lower-cased text.
    Null texts count as empty.  A null ``doc_id`` loses to any other; a group of nothing but
    nulls keeps null.  Rows repeated with the same ``doc_id`` all count in ``group_size`` and
    are all marked ``kept`` if their id wins.  Should two different texts ever share a digest,
    the job stops instead of merging them.
    """
    texts = _digested(docs)
    return texts.select("doc_id", "text_sha256").join(_winners(texts), "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that remain when one row per text is kept, with all their columns.

    The winner is that of :func:`duplicate_groups`; of rows that repeat its ``doc_id`` and its
    text, any one remains.
    """
    # Joined and reduced by the same two keys, the texts are shuffled only once here, and the many
    # copies of one text are spread by their ids.
    def row_id(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    # The filter reads the group size, so that two texts with one digest stop this job as well.
    winners = _winners(_digested(docs)).filter("group_size > 0").select(
        F.col("text_sha256").alias("digest"), row_id("keep_id").alias("id")
    )
    # The row's own columns may have any name, so they stay together beside the keys.
    rows = docs.select(F.sha2(normalised(), 256).alias("digest"), row_id("doc_id").alias("id"), F.struct("*").alias("row"))
    return rows.join(winners, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group of every document of the ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
