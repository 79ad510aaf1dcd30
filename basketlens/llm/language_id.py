"""The language of texts, by high-dimensional profiles of their letter sequences.

Every letter has a random vector of ones and minus ones.  Three letters in a row are bound into one
vector: theirs are shifted by their place and multiplied.  A text's profile is the sum over all
its places, and a language's the sum over all texts known to be in it.  Unrelated sequences have
almost orthogonal vectors, so the cosine of two profiles tells how many sequences they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.quality import held_out
from basketlens.llm.shingles import mix, row_groups, text_chunks

DIMENSIONS = 1024
#: The answer for a text without letters.
UNDETERMINED = "und"
#: Languages that can be told apart; all executors get their profiles.
MAX_LANGUAGES = 1000
#: Texts whose profiles are computed together: at most so many, of about so many bytes.
ROWS = 512
CHUNK_BYTES = 1 << 20

_BLANK = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point that is a letter as itself, every other one as a blank."""
    return np.array([i if chr(i).isalpha() else _BLANK for i in range(0x110000)], dtype=np.uint32)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of every code point: the same one in each task and run."""
    places = (letters.astype(np.uint64)[:, None] << np.uint64(32)) + np.arange(DIMENSIONS, dtype=np.uint64)
    return (mix(places) >> np.uint64(63)).astype(np.int8) * np.int8(2) - np.int8(1)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three letters in a row at every place of the texts, and the row of each place.

    Whatever stands between two words counts as one blank, as do a text's start and end.
    """
    (data, offsets), = text_chunks(pc.utf8_lower(texts), 1 << 62)
    points = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    # One blank stands before and one behind every text; then runs of blanks shrink to one.
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    around = np.stack([bounds[:-1], bounds[1:]], axis=1).ravel()
    points, rows = np.insert(points, around, _BLANK), np.insert(rows, around, np.repeat(np.arange(len(texts)), 2))
    kept = np.append(True, (points[1:] != _BLANK) | (points[:-1] != _BLANK) | (rows[1:] != rows[:-1]))
    points, rows = points[kept], rows[kept]
    inside = rows[2:] == rows[:-2]
    return np.stack([points[:-2], points[1:-1], points[2:]], axis=1)[inside], rows[2:][inside]


def profiles(texts: pa.Array) -> np.ndarray:
    """The profile of each text, one row each; zero for a text without letters."""
    sequences, rows = _sequences(texts)
    if not len(rows):
        return np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    keys = (sequences.astype(np.uint64) << np.array([42, 21, 0], dtype=np.uint64)).sum(axis=1)
    distinct, places = np.unique(keys, return_inverse=True)
    letters = [(distinct >> np.uint64(shift)) & np.uint64(0x1FFFFF) for shift in (42, 21, 0)]
    alphabet, owners = np.unique(np.concatenate(letters), return_inverse=True)
    vectors = letter_vectors(alphabet)
    first, second, third = np.split(owners, 3)
    bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
    counts = np.bincount(rows * len(distinct) + places, minlength=len(texts) * len(distinct))
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)


def _profile_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), ROWS):
        part = texts[start : start + ROWS]
        for first, stop in row_groups(part, CHUNK_BYTES):
            yield profiles(part[first:stop].fill_null(""))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """The languages known, in order, and their profiles of length 1."""

    languages: list[str]
    profiles: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Sum up the profiles of all texts in each language.

    ``docs`` needs ``text`` and ``lang``; other columns and rows without either are ignored.  Every text
    counts the same, however long it is.  More than ``MAX_LANGUAGES`` different values of
    ``lang`` raise ``ValueError``; none at all give a model that knows no language.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    names = pa.array(languages, pa.string())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), DIMENSIONS))
        for batch in batches:
            own, done = pc.index_in(batch["lang"], names).to_numpy(), 0
            for block in _profile_blocks(batch["text"]):
                total += (own[done : done + len(block)] == np.arange(len(names))[:, None]) @ _unit(block)
                done += len(block)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "part"])

    profile = np.zeros(len(languages) * DIMENSIONS)
    sums = known.mapInArrow(summed, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("part"))
    for row in sums.collect():
        profile[row.cell] = row.part
    return LanguageModel(languages, _unit(profile.reshape(-1, DIMENSIONS)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Find the language whose profile is most like each text's.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``lang_pred`` and
    ``score``, the cosine of both profiles (0 where it is negative), for every row.  Of equal cosines
    the first language in alphabetical order wins.  A text that is null or has no letter is
    undetermined (``und``) with score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            languages, scores = [np.zeros(0, dtype=object)], [np.zeros(0)]
            for block in _profile_blocks(batch["text"]):
                cosines = np.hstack([_unit(block) @ shared.value.profiles.T, np.full((len(block), 1), -2.0)])
                best = np.where(block.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
                languages.append(names[best])
                scores.append(np.clip(cosines[np.arange(len(block)), best], 0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(languages), pa.string()),
                 pa.array(np.concatenate(scores), pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(identified, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of ``documents``, learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
