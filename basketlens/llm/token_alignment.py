"""Alignment of the tokens that two tokenizers make of the same text.

The tokens of both sides are intervals of the same bytes.  Sorted by start, they fall into groups
wherever a start reaches the running maximum of the ends before it: there, both sides have
finished a token.  Within a group, each start begins exactly one new overlap, that of the two
tokens which cover it.

Overlapping tokens are linked.  How often the corpus links two ids is counted block by block: a
block of some megabytes of text sends each of its pairs of ids once, however frequent the pair is,
and gets the corpus-wide figures of its own pairs back.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_bpe import read_ranks
from basketlens.llm.pieces import SPLIT_PATTERN, BatchTokenizer, JoinedPieces, ragged
from basketlens.llm.shingles import row_groups, text_chunks
from basketlens.llm.storage import stored

#: Stands for a space in the pieces of the second tokenizer.
SPACE_MARK = "▁"
#: Text that is aligned at once, and text whose links are counted together, about.  Aligning takes some
#: hundred times the memory of the text.
CHUNK_BYTES = 1 << 18
BLOCK_BYTES = 1 << 22
#: Words whose ids a worker remembers; beyond it, all are forgotten and learned anew.
REMEMBERED_WORDS = 200_000


class WordPieces:
    """Token ids of a SentencePiece BPE model, for texts that begin with one space more.

    Its pieces hold spaces only at their start, so words are tokenized one by one, each with the
    spaces before it, and remembered.
    """

    def __init__(self, model_file: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("a piece of the model goes beyond the end of a word")
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._before = len(self._model.encode("x"))
        self._known: dict[bytes, bytes | None] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words, or nothing for one whose ids stand for other bytes.

        The model puts a space before a text, but none before an empty one, so a letter leads.
        """
        encoded = self._model.encode(["x" + word.decode() for word in words], num_threads=1)
        for word, ids in zip(words, encoded):
            own = ids[self._before :]
            same = b"".join([self.tokens[i] for i in own]) == word
            self._known[word] = array("I", own).tobytes() if same else None

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray | None]:
        """The ids of every text, or nothing where they stand for other bytes than the text's."""
        for data, offsets in text_chunks(texts):
            blank = data == 32
            first = blank & ~np.concatenate(([False], blank[:-1]))[: len(data)]
            first[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(first)
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts),
                [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)],
            ).dictionary_encode()
            if len(self._known) > REMEMBERED_WORDS:
                self._known.clear()
            distinct = words.dictionary.to_pylist()
            self._learn([word for word in distinct if word not in self._known])
            found = [self._known[word] for word in distinct]
            lost = np.array([ids is None for ids in found], dtype=bool)
            sizes = np.array([len(ids or b"") // 4 for ids in found], dtype=np.int64)
            picks = words.indices.to_numpy()
            ids = ragged(np.frombuffer(b"".join([ids or b"" for ids in found]), dtype=np.uint32),
                         np.cumsum(sizes) - sizes, sizes, picks)
            bounds = np.searchsorted(starts, offsets)
            ends = np.concatenate(([0], np.cumsum(sizes[picks])))[bounds]
            losses = np.diff(np.concatenate(([0], np.cumsum(lost[picks])))[bounds])
            for start, end, missing in zip(ends[:-1].tolist(), ends[1:].tolist(), losses.tolist()):
                yield None if missing else ids[start:end]


@dataclass(frozen=True)
class Alignment:
    """Groups and links of the texts of a chunk; ``*_rows`` tell the text, counted from 0."""

    a_rows: np.ndarray
    b_rows: np.ndarray
    group_rows: np.ndarray
    link_rows: np.ndarray
    #: Both ids of each link, that of side A in the upper 32 bits.
    links: np.ndarray
    #: Ids, sides (0 and 1) and groups of all tokens, group by group, side A first.
    ids: np.ndarray
    sides: np.ndarray
    groups: np.ndarray


def align(a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align the token ids of texts, given how many bytes each id stands for.

    Both sides of a text must cover the same number of bytes.
    """
    nothing = np.zeros(0, dtype=np.uint32)
    rows = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (a, b)]
    a_ids, b_ids = np.concatenate([nothing, *a]), np.concatenate([nothing, *b])
    a_lengths, b_lengths = a_sizes[a_ids], b_sizes[b_ids]
    ends = np.concatenate((np.cumsum(a_lengths), np.cumsum(b_lengths)))
    starts = ends - np.concatenate((a_lengths, b_lengths))
    side = np.repeat(np.array([0, 1], dtype=np.int8), [len(a_ids), len(b_ids)])
    order = np.lexsort((side, starts))
    starts, ends, side = starts[order], ends[order], side[order]
    reached = np.concatenate(([0], np.maximum.accumulate(ends)))[:-1]
    begins = starts >= reached
    group = np.cumsum(begins) - 1
    overlaps = np.append(starts[1:] != starts[:-1], True)[: len(starts)]
    own_a, own_b = np.cumsum(side == 0)[overlaps] - 1, np.cumsum(side == 1)[overlaps] - 1
    grouped = np.argsort(group * 2 + side, kind="stable")
    return Alignment(
        rows[0], rows[1], np.concatenate(rows)[order][begins], rows[0][own_a],
        (a_ids[own_a].astype(np.int64) << 32) | b_ids[own_b].astype(np.int64),
        np.concatenate((a_ids, b_ids))[order][grouped], side[grouped], group[grouped],
    )


class GroupWriter:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3`` for the ids of two groups."""

    def __init__(self, vocabulary: int) -> None:
        written = [b"%d," % i for i in range(vocabulary)]
        self._sizes = np.array([len(x) for x in written])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._data = np.frombuffer(b"".join(written), dtype=np.uint8)

    def write(self, found: Alignment, tokens: np.ndarray) -> pa.Array:
        """The groups of each text; ``tokens`` holds the number of tokens per text."""
        data = ragged(self._data, self._starts, self._sizes, found.ids)
        ends = np.cumsum(self._sizes[found.ids])
        last = np.append(found.groups[1:] != found.groups[:-1], True)[: len(ends)]
        turn = np.append(found.sides[1:] != found.sides[:-1], False)[: len(ends)] & ~last
        data[ends[turn] - 1] = ord("|")
        data[ends[last] - 1] = ord(";")
        # A text's last group has no semicolon behind it.
        bounds = np.cumsum(tokens)
        data = np.delete(data, ends[bounds[tokens > 0] - 1] - 1)
        bounds = np.concatenate(([0], np.concatenate(([0], ends))[bounds] - np.cumsum(tokens > 0)))
        return pa.StringArray.from_buffers(len(tokens), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


@lru_cache(maxsize=1)
def _worker(rank_file: str, piece_file: str) -> tuple[BatchTokenizer, WordPieces, np.ndarray, np.ndarray, GroupWriter]:
    ranks = read_ranks(rank_file)
    encoding = tiktoken.Encoding(
        os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    a = BatchTokenizer(JoinedPieces(
        lambda text: encoding.encode_to_numpy(text, disallowed_special=()), ranks[b"\n"]
    ))
    a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        a_sizes[rank] = len(token)
    b = WordPieces(piece_file)
    b_sizes = np.array([len(x) for x in b.tokens])
    return a, b, a_sizes, b_sizes, GroupWriter(max(len(a_sizes), len(b_sizes)))


ALIGNED_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<int>, "
    "block bigint, pairs array<bigint>, times array<bigint>"
)


def align_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text by a byte-level BPE (A) and a SentencePiece BPE (B).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Both files are read on
    the driver and handed to the executors.  Both sides see the text behind one space, and special
    tokens in a text are ordinary text.

    The result has two kinds of rows.  One for each document: ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the ``groups`` as text (``a1,a2|b1;a3|b2``),
    its ``block``, and ``links``, each as a place in the pairs of that block.  And one for each block
    that has links: its distinct ``pairs`` of ids (A's in the upper 32 bits) and how many ``times``
    it links each.  A text that is null or empty, or whose B tokens stand for other bytes than the
    text's, has no tokens.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    spark.sparkContext.addFile(piece_file)
    names = os.path.basename(rank_file), os.path.basename(piece_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ["doc_id", *(x.split()[0] for x in ALIGNED_SCHEMA.split(", "))]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, a_sizes, b_sizes, writer = _worker(*map(SparkFiles.get, names))
        block, held = TaskContext.get().partitionId() << 32, 0
        columns: list[list] = [[] for _ in range(6)]
        links: list[pa.Array] = []

        def finished() -> Iterator[pa.RecordBatch]:
            """The rows of the documents held, then that of their block."""
            ids, *counts, groups = columns
            ids = pa.concat_arrays(ids)
            counts = [np.concatenate(x) for x in counts]
            linked = pa.chunked_array(links).combine_chunks().dictionary_encode()
            pairs, places = linked.dictionary, linked.indices
            times = np.bincount(places.to_numpy(), minlength=len(pairs))
            bounds = np.concatenate(([0], np.cumsum(counts[-1])))
            rows = len(ids)
            yield pa.RecordBatch.from_arrays([
                ids, *map(pa.array, counts), pa.concat_arrays(groups),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), places),
                pa.array(np.full(rows, block)), *[pa.nulls(rows, pa.list_(pa.int64()))] * 2,
            ], names=fields)
            if len(pairs):
                kinds = [ids.type, *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([
                    *(pa.nulls(1, kind) for kind in kinds), pa.array([block]),
                    *(pa.array([x], pa.list_(pa.int64())) for x in (pairs.to_numpy(), times)),
                ], names=fields)

        for batch in batches:
            for first, stop in row_groups(batch["text"], CHUNK_BYTES):
                texts = batch["text"][first:stop]
                # An empty text stays empty: the space is part of no token then.
                filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
                spaced = pc.if_else(filled, pc.binary_join_element_wise(" ", texts, ""), "")
                ids_b = list(b.encode(spaced))
                lost = np.array([ids is None for ids in ids_b], dtype=bool)
                ids_a = list(a.encode(pc.if_else(pa.array(lost), "", spaced)))
                found = align(ids_a, [ids if ids is not None else ids_a[i][:0] for i, ids in enumerate(ids_b)],
                              a_sizes, b_sizes)
                counts = [np.bincount(rows, minlength=stop - first)
                          for rows in (found.a_rows, found.b_rows, found.group_rows, found.link_rows)]
                groups = writer.write(found, counts[0] + counts[1])
                for column, values in zip(columns, [batch["doc_id"][first:stop], *counts, groups]):
                    column.append(values)
                links.append(pa.array(found.links))
                held += pc.sum(pc.binary_length(spaced)).as_py() or 0
                if held >= BLOCK_BYTES:
                    yield from finished()
                    block, held, links = block + 1, 0, []
                    columns = [[] for _ in columns]
        if links:
            yield from finished()

    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {id_type}, {ALIGNED_SCHEMA}")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate every document's links by how often the whole corpus links the same ids.

    ``aligned`` is the result of :func:`align_documents`, stored, as it is read three times;
    ``groups`` is not needed, and further columns are ignored.  Returns ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` and what ``groups_sha256`` holds, with ``n_best`` (links whose ids are linked as
    often as any with the same id of side B) and ``count_sum`` (the counts of its links, summed).
    """
    blocks = aligned.filter("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")
    ).select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    counts = blocks.groupBy("pair").agg(F.sum("times").alias("count"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    figures = blocks.select("block", "place", "pair").join(rated, "pair").select(
        F.col("block").alias("owner"), "place", "count", "best")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    documents = aligned.filter("pairs is null").select("block", *kept, "links")

    def summed(own: pa.Table, pairs: pa.Table) -> pa.Table:
        counts = np.zeros(pairs.num_rows, dtype=np.int64)
        best = np.zeros(pairs.num_rows, dtype=np.int64)
        places = pairs["place"].to_numpy()
        counts[places], best[places] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links = pc.list_flatten(own["links"]).to_numpy()
        ends = np.concatenate(([0], np.cumsum(own["n_links"].to_numpy())))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[links])))[ends]) for x in (best, counts)]
        return own.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    id_type = aligned.schema["doc_id"].dataType.simpleString()
    return documents.groupBy("block").cogroup(figures.groupBy("owner")).applyInArrow(
        summed, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                "groups_sha256 string, n_best bigint, count_sum bigint")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of every document of ``documents``, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = rate_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_documents"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
