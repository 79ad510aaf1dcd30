"""Language profiles: held-out accuracy, a plain sum over letter sequences, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from basketlens.llm.language_id import (
    DIMENSIONS, document_languages, fit_languages, identify_languages, letter_vectors, profiles,
)


def _plain_profile(text: str) -> np.ndarray:
    """Vectors of all three-letter sequences of the text, bound and added one by one."""
    words = "".join(x if x.isalpha() else " " for x in text.lower()).split()
    letters = f" {' '.join(words)} " if words else ""
    vectors = {x: letter_vectors(np.array([ord(x)]))[0].astype(int) for x in letters}
    total = np.zeros(DIMENSIONS, dtype=int)
    for first, second, third in zip(letters, letters[1:], letters[2:]):
        total += np.roll(vectors[first], 2) * np.roll(vectors[second], 1) * vectors[third]
    return total


def test_profiles_equal_a_plain_sum():
    texts = ["Good day", "", "a", "  ab  cd! ", "123 ...", "Éa 漢字\n\nx", "aaaa aaaa", "good DAY"]
    found = profiles(pa.array(texts))
    assert np.array_equal(found, [_plain_profile(x) for x in texts])
    assert np.array_equal(found[0], found[-1]) and not found[4].any()


def test_held_out_documents(spark, small_dir):
    found = document_languages(spark, small_dir).filter("held_out").join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").filter("lang is not null")
    right, rows, low, high = found.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1)), F.min("score"), F.max("score")).first()
    assert rows > 40 and right / rows > 0.97 and 0 <= low <= high <= 1


def test_odd_texts(spark):
    rows = [
        (1, "the cat and the dog", "en", "a"), (2, "der Hund und die Katze", "de", "b"), (3, None, "de", "c"),
        (4, "123 !", None, "d"), (5, "", None, None), (None, "the dogs", None, None), (6, "und der Hunde " * 50_000, None, ""),
        (6, "die Katzen", None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    model = fit_languages(docs)
    found = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, model).collect()))
    assert found == [(0, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (6, "de")]
    nothing = fit_languages(docs.limit(0))
    assert nothing.languages == [] and identify_languages(docs.limit(0), model).isEmpty()
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
