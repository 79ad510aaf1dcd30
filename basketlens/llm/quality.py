"""Document quality by a vote of the nearest labelled documents in a latent-semantic space.

Texts are described by hashed counts of their words and of the words' shapes (length, kinds of
first and last character, letter case, repetition).  A singular value decomposition of a bounded
sample of labelled texts gives the latent space.  Its vectors are small enough for every
executor, which compares each document with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shingles import text_chunks, word_hashes, word_spans

#: Labelled documents that are fitted and broadcast at most; more are sampled by a hash.
SAMPLE_DOCUMENTS = 4000
WORD_FEATURES = 1024
SHAPE_FEATURES = 1024
DIMENSIONS = 64
NEIGHBOURS = 15
#: Power of the cosine similarity that weights a neighbour's vote.
SHARPNESS = 4
CHUNK_BYTES = 1 << 20
BLOCK = 512
#: Score of every text if no document is labelled.
UNKNOWN = 0.5

_KIND = np.full(256, 4, dtype=np.int64)
_KIND[128:] = 0
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[ord(x) for x in ".,;:'\"()-?"]] = 3


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed words and word shapes, one matrix for each chunk of texts."""
    for data, offsets in text_chunks(texts, CHUNK_BYTES):
        starts, ends, bounds = word_spans(data, offsets)
        rows = len(offsets) - 1
        width = WORD_FEATURES + SHAPE_FEATURES
        if not len(starts):
            yield np.zeros((rows, width), dtype=np.float32)
            continue
        words = word_hashes(data, starts, ends)
        owners = np.repeat(np.arange(rows), np.diff(bounds))
        same = np.concatenate(([False], (words[1:] == words[:-1]) & (owners[1:] == owners[:-1])))
        second = np.where(ends - starts > 1, _KIND[data[np.minimum(starts + 1, len(data) - 1)]], 5)
        before_last = np.where(ends - starts > 2, _KIND[data[ends - 2]], 5)
        shape = np.minimum(ends - starts, 16) // 4
        for kind in (_KIND[data[starts]], second, before_last, _KIND[data[ends - 1]]):
            shape = shape * 6 + kind
        shape = ((shape * 2 + same) * 0x9E3779B1 >> 7) % SHAPE_FEATURES
        places = np.concatenate((
            owners * width + (words % np.uint64(WORD_FEATURES)).astype(np.int64),
            owners * width + WORD_FEATURES + shape,
        ))
        yield np.bincount(places, minlength=rows * width).reshape(rows, width).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, latent axes, and the labelled vectors that vote.

    Of neighbours that tie for the last vote, the same ones vote every time.
    """

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @staticmethod
    def _relative(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Fit to the feature counts and 0/1 labels of a few thousand documents."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        table = cls._relative(counts) * weights
        _, axes = np.linalg.eigh((table.T @ table).astype(np.float64))
        axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        return cls(weights, axes, cls._unit(table @ axes), labels.astype(np.float32),
                   float(labels.mean()) if len(labels) else UNKNOWN)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Likelihood of label 1; a text without words gets the share of label 1 in the sample."""
        found = np.full(len(counts), self.prior)
        if not len(self.labels):
            return found
        for first in range(0, len(counts), BLOCK):
            block = counts[first : first + BLOCK]
            cosines = self._unit((self._relative(block) * self.weights) @ self.axes) @ self.vectors.T
            near = min(NEIGHBOURS, cosines.shape[1])
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** SHARPNESS
            total = votes.sum(axis=1)
            share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
            found[first : first + BLOCK] = np.where((block.sum(axis=1) > 0) & (total > 0), share, self.prior)
        return found


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn quality from at most ``sample`` labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or 1;
    others are ignored).  If more documents are labelled, those with the smallest hash of their
    id are taken.  If none is, the model knows nothing and gives every text the score 0.5.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = np.concatenate(list(text_features(batch["text"])))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64()), batch["quality"].cast(pa.int32()),
                     pa.array([row.astype(np.uint16).tobytes() for row in np.minimum(counts, 65535)], pa.binary())],
                    names=["doc_id", "quality", "counts"],
                )

    found = chosen.mapInArrow(described, "doc_id bigint, quality int, counts binary").dropDuplicates(["doc_id"]).toPandas()
    found = found.sort_values("doc_id")
    counts = np.frombuffer(b"".join(found["counts"]), dtype=np.uint16).reshape(len(found), WORD_FEATURES + SHAPE_FEATURES)
    return QualityModel.fit(counts.astype(np.float32), found["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every text; returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(counts) for counts in text_features(batch["text"])]
            scores = np.clip(np.concatenate([np.zeros(0), *parts]), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double, predicted int")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(counts) >= 0.5 for counts in text_features(batch["text"])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, dtype=bool), *parts])))

    return docs.mapInArrow(good, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept from the model to measure it: one in three, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of ``documents``, learned from the ``labels`` not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
