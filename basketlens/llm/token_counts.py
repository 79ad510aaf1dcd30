"""Exact token counts of a unigram tokenizer, without making its tokens.

An Aho-Corasick automaton lists the vocabulary entries that end at each character of a word.
The Viterbi pass keeps only the best score and its number of tokens per position.  Like the
tokenizer, it prefers the earlier start (the longer token) between equal scores, and gives an unknown
character the lowest score less ten.  Such a character becomes one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.shingles import row_groups

#: Stands before every word, so that a token can tell a word's start.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CHUNK_BYTES = 1 << 22
#: Words whose count a worker remembers; beyond it, all are forgotten and counted anew.
REMEMBERED = 400_000


def scored_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model and their scores.

    Its pieces for single bytes are left out: they stand for unknown characters only.  The pieces of a
    unigram model keep their own scores.  A BPE model stores merge ranks instead, 0, -1, -2 and so on;
    the logarithm of 1 / (rank + 1) is what a token of that rank would score if its frequency were
    inversely proportional to its rank.  Counts then differ from those of the BPE model itself.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    ranked = all(score == -rank for rank, (_, score) in enumerate(pieces))
    return [(piece, -math.log(1.0 - score)) for piece, score in pieces] if ranked else pieces


class UnigramCounter:
    """Counts the tokens that a unigram vocabulary makes of a word."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._matches = ahocorasick.Automaton()
        for token, score in vocabulary:
            self._matches.add_word(token, (len(token), score))
        self._matches.make_automaton()
        self._known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """The number of tokens of the best segmentation."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self._matches.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending):
            best = None
            for size, score in matches:
                start = end + 1 - size
                total = score + scores[start]
                if best is None or total > best:
                    best, count = total, counts[start] + 1
            if not matches or matches[-1][0] > 1:
                total = self._unknown + scores[end]
                if best is None or total > best:
                    best, count = total, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count_all(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word.

        A word is put behind :data:`WORD_START`, and is cut before each further one it holds.
        """
        if len(self._known) > REMEMBERED:
            self._known.clear()
        for word in words:
            if word not in self._known:
                parts = word.removeprefix(WORD_START).split(WORD_START)
                self._known[word] = sum(self.count(WORD_START + part) for part in parts)
        return np.array([self._known[x] for x in words], dtype=np.int64)


@lru_cache(maxsize=1)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(scored_vocabulary(path))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Count the words and the unigram tokens of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model_file`` is a
    SentencePiece model on the driver, read by :func:`scored_vocabulary`.  Words are separated by
    spaces and the ASCII controls 9 to 13.  Returns ``doc_id``, ``n_words`` and ``n_tokens`` for
    every row; a null, empty or blank text has none of either.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            for first, stop in row_groups(batch["text"], CHUNK_BYTES):
                texts = batch["text"][first:stop].fill_null("").cast(pa.large_string())
                words = pc.split_pattern_regex(texts, "[ \\t-\\r]+")
                distinct = pc.list_flatten(words).dictionary_encode()
                names = distinct.dictionary.to_pylist()
                tokens = np.where([bool(x) for x in names], counter.count_all(names), 0)
                ends = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
                picks = distinct.indices.to_numpy()
                sums = np.concatenate(([0], np.cumsum(tokens[picks])))[ends]
                filled = np.concatenate(([0], np.cumsum(np.array([bool(x) for x in names])[picks])))[ends]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:stop], pa.array(np.diff(filled)), pa.array(np.diff(sums))],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {id_type}, n_words bigint, n_tokens bigint")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document of the ``documents`` table."""
    return count_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )
