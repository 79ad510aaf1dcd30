"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Every distinct shingle set is posted under the (coordinate, value) pairs of its signature.  Two
sets of the wanted similarity agree in at least ``MIN_MATCHES`` of the ``COORDINATES`` pairs,
so they also meet under one of the ``COORDINATES - MIN_MATCHES + 1`` rarest pairs of each: only
that prefix is merged, and the longer lists of common passages are skipped.  Sets that meet are
compared in small tiles: the tile counts their collisions, and confirms pairs with enough of
them on the full sets.  A long list is cut into blocks and each two blocks make a tile, so no
list is capped and none has to fit in one task; a tile returns no more links than it needs to
connect its documents, never all pairs.

With these constants, a pair that has exactly the wanted similarity of 0.75 reaches too few
matches with a probability of less than one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.shingles import minhash, shingle_sets
from basketlens.llm.storage import stored

COORDINATES = 32
MIN_MATCHES = 11
#: Documents of a posting list that are compared in one tile; longer lists are cut into blocks.
BLOCK = 1024
#: Shingles that are counted in one matrix product.
COLUMNS = 4096
#: Two sets are linked if 100 times their intersection is at least this many times their union.
MIN_PERCENT = 75


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each text by the size, digest and MinHash signature of its shingle set."""
    for batch in batches:
        found = list(shingle_sets(batch["text"]))
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        filled = np.flatnonzero(sizes)
        values = np.zeros((0, COORDINATES), dtype=np.int64)
        if len(filled):
            starts = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
            values = minhash(np.concatenate([found[i] for i in filled]), starts, COORDINATES)
        bounds = np.concatenate(([0], np.cumsum((sizes > 0) * COORDINATES))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], pa.array(sizes),
                pa.array([_digest(x) if len(x) else None for x in found], pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_id", "signature"],
        )


def _confirmed(sets: list[np.ndarray]) -> np.ndarray:
    """For each set of a tile, the first set that confirmed links connect it with."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    flat = np.concatenate(sets)
    signatures = minhash(flat, starts, COORDINATES)
    collisions = np.zeros((len(sets), len(sets)), dtype=np.int16)
    for place in range(COORDINATES):
        values = signatures[:, place]
        collisions += values[:, None] == values[None, :]
    linked = collisions >= MIN_MATCHES
    shingles, places, counts = np.unique(flat, return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(counts > 1)
    column = np.full(len(shingles), -1)
    column[shared] = np.arange(len(shared))
    held = column[places]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(held, kind="stable")
    held, owners = held[order], owners[order]
    for first in range(0, len(shared), COLUMNS):
        last = min(first + COLUMNS, len(shared))
        part = slice(*np.searchsorted(held, [first, last]))
        table = np.zeros((len(sets), last - first), dtype=np.float32)
        table[owners[part], held[part] - first] = 1
        both += table @ table.T
    both = both.astype(np.float64)
    linked &= 100 * both >= MIN_PERCENT * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower


def _tile_links(tile: pa.Table) -> pa.Table:
    """Links that connect the near-duplicates of one tile, confirmed on their full sets."""
    expected = tile["set_id"].to_pylist()
    sets: dict[bytes, np.ndarray] = {}
    rows = (x for chunk in tile["text"].chunks for x in shingle_sets(chunk))
    for set_id, shingles in zip(expected, rows):
        if set_id not in sets and _digest(shingles) == set_id:
            sets[set_id] = shingles
    names = sorted(sets)
    roots = _confirmed([sets[x] for x in names]) if len(names) > 1 else np.zeros(len(names), int)
    pairs = [(names[i], names[root]) for i, root in enumerate(roots.tolist()) if i != root]
    return pa.table({
        "a": pa.array([a for a, _ in pairs], pa.binary()),
        "b": pa.array([b for _, b in pairs], pa.binary()),
    })


def _tiles(sets: DataFrame) -> DataFrame:
    """Deal the sets that meet under a coordinate of their prefixes into tiles of bounded size."""
    posted = sets.select("set_id", F.explode("signature").alias("value"))
    frequent = posted.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A set's pairs that nobody shares are its rarest, so they fill the prefix first.
    prefix = posted.join(frequent, "value").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared")
    ).filter(F.size("shared") >= MIN_MATCHES).select(
        "set_id",
        F.explode(F.slice("shared", F.lit(1), F.size("shared") - (MIN_MATCHES - 1))).alias("post"),
    ).select("set_id", "post.value")
    prefix = stored(prefix, "near_duplicate_postings")
    lists = prefix.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = prefix.join(lists, "value")
    # The same few sets usually meet under many coordinates: compare them once.
    short = (
        met.filter(F.col("n") <= BLOCK).groupBy("value")
        .agg(F.sort_array(F.collect_list("set_id")).alias("members"))
        .select("members").distinct()
        .select(F.sha2(F.concat_ws(",", F.transform("members", F.hex)), 256).alias("tile"),
                F.explode("members").alias("set_id"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    long = (
        met.filter(F.col("n") > BLOCK)
        .select("value", "set_id", blocks.alias("blocks"),
                F.pmod(F.xxhash64("set_id", "value"), blocks).cast("int").alias("own"))
        .select("value", "set_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.concat_ws("-", "value", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                "set_id")
    )
    return short.union(long)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents connected by five-word-shingle similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` (size of its shingle set), ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is the row itself).
    A null text counts as empty; a text without words is linked with nothing.  Rows that repeat
    a ``doc_id`` and its text get the same answer.  A null ``doc_id`` is never the smallest
    unless its group has no other.
    """
    docs = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(
        docs.mapInArrow(
            _signatures,
            f"doc_id {id_type}, n_shingles bigint, set_id binary, signature array<bigint>",
        ),
        "near_duplicate_signatures",
    )
    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    sets = stored(sets, "near_duplicate_sets")
    members = _tiles(sets).join(sets.select("set_id", "doc_id"), "set_id")
    compared = members.join(docs, members.doc_id.eqNullSafe(docs.doc_id)).select(
        "tile", "set_id", "text"
    )
    links = compared.groupBy("tile").applyInArrow(_tile_links, "a binary, b binary")
    roots = connected_components(links)
    grouped = sets.select("set_id", "doc_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).select("set_id", F.coalesce("root", "set_id").alias("root"), "doc_id")
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    answers = grouped.join(lowest, "root").select("set_id", "component_id")
    return described.join(answers, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns.

    If a ``doc_id`` stands for several texts, all of them remain when one does.
    """
    kept = near_duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
