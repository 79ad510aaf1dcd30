"""Repeated lines, dropped batch by batch against levelled sorted runs of line hashes.

Each batch of documents reduces its lines to one row per line hash.  A merge anti-join with the
stored runs leaves the lines never seen before, which the batch may keep; they are stored as a
new run, sorted by hash.  When a level holds ``FAN_OUT`` runs, they are merged into one run of
the next level, so every line hash is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Shorter lines are always kept.
MIN_CODE_POINTS = 10
#: Runs of a level that are merged into one run of the next.
FAN_OUT = 3
#: Batches that a whole table is worked through in.
BATCHES = 4

_SPACE = b" \t\n\x0b\x0c\r"
_LAST_ID = 2**63 - 1


def _line_hash(line: bytes) -> bytes | None:
    """Hash of a line's stripped, lower-cased text, or nothing for a line too short to count."""
    key = line.strip(_SPACE).lower()
    if len(key) < MIN_CODE_POINTS or not key.isascii() and len(key.decode()) < MIN_CODE_POINTS:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, hashes = [], []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            own = {_line_hash(line) for line in text.split(b"\n")} - {None}
            owners += [doc] * len(own)
            hashes += own
        yield pa.RecordBatch.from_pydict({"line": pa.array(hashes, pa.binary()), "doc": pa.array(owners, pa.int64())})


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, texts = [], [], []
        for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["own"].to_pylist()):
            lines, own = text.split(b"\n"), set(own or ())
            kept = [x for x in lines if (key := _line_hash(x)) is None or key in own]
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
            texts.append(b"\n".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "text"],
        )


class LineRuns:
    """Sorted runs of the line hashes seen so far, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add_batch(self, lines: DataFrame) -> None:
        """Store the lines of a batch (``line``, ``doc``) that no earlier batch had.

        Of the batch's documents that hold a new line, the smallest becomes its owner.
        """
        fresh = lines.groupBy("line").agg(F.min("doc").alias("doc"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.hint("merge"), "line", "left_anti")
        self._store(fresh, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line_runs/{level}"))
        if len(self.levels[level]) == FAN_OUT:
            merged = self.levels[level]
            self.levels[level] = []
            self._store(self._union(merged).repartition("line"), level + 1)

    @staticmethod
    def _union(runs: list[DataFrame]) -> DataFrame:
        whole = runs[0]
        for run in runs[1:]:
            whole = whole.union(run)
        return whole

    def owners(self) -> DataFrame:
        """Every line hash seen, with the document that keeps the line."""
        return self._union([run for level in self.levels for run in level])


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that holds it.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  Lines are
    compared after stripping white space and lower-casing A-Z; those of fewer than 10 code
    points are never dropped, and a document keeps its own repeats.  The table is worked
    through in ``batches`` of rising ``doc_id``, as deliveries of a growing corpus would be.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for every row.  A
    null text is one empty line.  Rows that share a ``doc_id`` count as one document, and so do
    all rows without one, which give way to any other.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    lines = stored(texts.select("doc", "text").mapInArrow(_document_lines, "line binary, doc bigint"),
                   "document_lines")
    shares = [i / batches for i in range(1, batches)]
    cuts = texts.approxQuantile("doc", shares, 0.01) if shares else []
    bounds = [None, *sorted({int(x) for x in cuts}), None]
    runs = LineRuns()
    for low, high in zip(bounds, bounds[1:]):
        batch = lines if low is None else lines.filter(F.col("doc") > low)
        runs.add_batch(batch if high is None else batch.filter(F.col("doc") <= high))
    owned = runs.owners().groupBy("doc").agg(F.collect_list("line").alias("own"))
    return texts.join(owned, "doc", "left").select("doc_id", "text", "own").mapInArrow(
        _kept_text,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, text string",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document of the ``documents`` table has and loses, with its new digest."""
    found = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
