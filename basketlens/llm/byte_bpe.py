"""Exact byte-level BPE encoding and decoding by backtracking over longest matches.

An Aho-Corasick automaton over the vocabulary, whose bytes stand as Latin-1 characters, finds
every token that starts at each position of a piece.  The encoder takes the longest one whose
neighbour on the left would also stay a token of its own beside it, and steps back where none
fits.  A sequence in which all neighbours are compatible is the one that merging by rank makes,
so the result is exact, and since a dead end is never tried twice, the time is linear.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.pieces import BatchTokenizer, RememberedPieces, ragged
from basketlens.llm.shingles import row_groups

#: Neighbour pairs that an encoder remembers before it starts afresh.
REMEMBERED_PAIRS = 500_000
#: Text that one batch of results stands for, about.
OUTPUT_BYTES = 1 << 23


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes single pieces of text by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._splits: dict[int, tuple[int, int] | None] = {}
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._matches.add_word(token.decode("latin-1"), (len(token), rank))
        self._matches.make_automaton()

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merging by rank joins last to make ``token``; none for a byte."""
        if token not in self._splits:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._splits[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._splits[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        They do unless, at some moment of their making, the parts that touch had a better rank
        together than the merge that came next.  The moments are walked backwards: the later
        merge of the two is undone first, and of equal merges the right one.
        """
        known = self._pairs.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, 1 << 60
        apart = True
        while apart:
            joined = self.ranks.get(self.tokens[a] + self.tokens[b])
            apart = joined is None or joined >= before
            inner_a, inner_b = self._halves(a), self._halves(b)
            if inner_a is None and inner_b is None:
                break
            if inner_b is None or inner_a is not None and a > b:
                before, a = a, inner_a[1]
            else:
                before, b = b + 1, inner_b[0]
        if len(self._pairs) > REMEMBERED_PAIRS:
            self._pairs.clear()
        self._pairs[left, right] = apart
        return apart

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        found: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, match in self._matches.iter(piece.decode("latin-1")):
            found[end - match[0] + 1].append(match)
        size, dead, at = len(piece), set(), 0
        taken: list[tuple[int, int]] = []
        while at < size:
            for match in reversed(found[at]):
                if at + match[0] not in dead and (not taken or self.compatible(taken[-1][1], match[1])):
                    taken.append(match)
                    at += match[0]
                    break
            else:
                if not taken:
                    raise ValueError("the vocabulary lacks a token for some byte")
                dead.add(at)
                at -= taken.pop()[0]
        return [rank for _, rank in taken]


@lru_cache(maxsize=1)
def _worker(path: str) -> tuple[BatchTokenizer, np.ndarray, np.ndarray, np.ndarray]:
    """A worker's tokenizer, and the bytes of all tokens with their starts and sizes."""
    encoder = BytePairEncoder(read_ranks(path))
    tokens = [encoder.tokens.get(i, b"") for i in range(max(encoder.tokens) + 1)]
    sizes = np.array([len(x) for x in tokens])
    return (BatchTokenizer(RememberedPieces(encoder.encode)), np.frombuffer(b"".join(tokens), dtype=np.uint8),
            np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text by the byte-level BPE of ``rank_file``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``rank_file`` must be
    readable on the driver; Spark hands it to the executors.  Returns for every row ``doc_id``,
    ``ids`` (little-endian unsigned 32-bit token ids, one after the other) and ``decoded`` (the
    bytes that the ids stand for).  A null or empty text has no ids.  Special tokens in a text
    are ordinary text.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, data, starts, sizes = _worker(SparkFiles.get(name))
        for batch in batches:
            texts = batch["text"]
            for first, stop in row_groups(texts, OUTPUT_BYTES):
                rows = list(tokenizer.encode(texts[first:stop]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:stop],
                        pa.array([ids.tobytes() for ids in rows], pa.binary()),
                        pa.array([ragged(data, starts, sizes, ids).tobytes() for ids in rows], pa.binary()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document of ``documents``."""
    found = encode_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
    )
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
