"""Training sequences of a fixed length, packed by the sum-of-squares rule.

Open sequences matter only through their gaps: the rule puts each piece where the sum of the
squared numbers of open sequences per gap becomes smallest.  That keeps many different gaps at
hand, so that later pieces fill them to the last token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_bpe import read_ranks
from basketlens.llm.pieces import SPLIT_PATTERN, BatchTokenizer, JoinedPieces
from basketlens.llm.shingles import row_groups
from basketlens.llm.storage import stored

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Pieces that one task packs: enough to fill sequences well, few enough for any executor.
PACKED_TOGETHER = 100_000
OUTPUT_BYTES = 1 << 23


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order; returns each piece's bin and its offset there.

    A new bin is opened only for a piece that fits in none.  Of equally good places the tightest
    gap wins, and among its bins the latest.  Pieces should come longest first.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for row, size in enumerate(lengths.tolist()):
        gaps, gap = counts[size:capacity], capacity
        if gaps.any():
            # Change of the sum: one bin fewer with the old gap, one more with the gap that is left.
            change = np.where(gaps > 0, 1 - 2 * gaps, 1 << 40)
            change[1:] += 2 * counts[1 : capacity - size] + 1
            gap = size + int(change.argmin())
        if gap == capacity:
            own, used = used, used + 1
        else:
            own = open_bins[gap].pop()
            counts[gap] -= 1
        bins[row], offsets[row] = own, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_bins[gap - size].append(own)
    return bins, offsets


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> BatchTokenizer:
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BatchTokenizer(JoinedPieces(
        lambda text: encoding.encode_to_numpy(text, disallowed_special=()), ranks[b"\n"]
    ))


def document_pieces(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every text, end it with id 0, and cut documents longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``piece``, ``start`` (the document's ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  All pieces but a document's first are full.  A null text counts as empty
    and gives one piece with the end id alone.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(SparkFiles.get(name))
        for batch in batches:
            for first, stop in row_groups(batch["text"], OUTPUT_BYTES):
                rows, places, starts, parts = [], [], [], []
                for row, ids in enumerate(tokenizer.encode(batch["text"][first:stop]), first):
                    ids = np.append(ids, np.uint32(END_ID))
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        places.append(piece)
                        starts.append(start)
                        parts.append(ids[start:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                        pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in parts], pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into as few sequences as the rule finds.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and keeps its other columns; it should
    be a stored table, as it is counted first.  Adds ``sequence_id`` and ``offset``.  Every
    task packs about ``PACKED_TOGETHER`` pieces, longest first, in an order that a repeated task
    finds again.
    """
    tasks = -(-pieces.count() // PACKED_TOGETHER) or 1
    dealt = pieces.drop("sequence_id", "offset").repartition(tasks, F.xxhash64("doc_id", "piece"))
    rest = [c for c in dealt.columns if c not in ("length", "doc_id", "piece")]
    dealt = dealt.withColumn("sequence_id", F.spark_partition_id().cast("long") * (1 << 32)).sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", *rest
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else None
        if rows is not None and len(rows):
            bins, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=rows["sequence_id"] + bins, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInPandas(place, f"{fields}, offset bigint")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces placed by :func:`pack` that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda done, part: F.concat(done, part)).alias("ids")
    )


def pack_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Where every piece of every document goes, with the CRC-32 of its ids."""
    pieces = document_pieces(docs, rank_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(stored(pieces, "document_pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the ``documents`` table, packed into sequences of 2,048 tokens."""
    return pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
    )
