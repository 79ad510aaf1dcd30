"""Token alignment against a plain walk over the tokens of both public libraries."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.storage import stored
from basketlens.llm.token_alignment import CHUNK_BYTES, align, align_documents, rate_links

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up texts: odd spacing, other scripts, special tokens as text, a mark that B reads as a space.
TEXTS = [
    "The quick brown fox.", "  two  spaces\tand\n\nlines ", "naïve café 漢字 😀 𓀀", "<|endoftext|> <s> </s> <unk> <0x41>",
    "a▁b", " ", "\x00", "", None, "unbelievable " * 300, "The quick brown fox.", "x" * 3000, "１２ ﬁ é",
]


def _spans(ids: list[int], tokens: list[bytes]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return found


@pytest.fixture(scope="module")
def expected():
    """Per text: tokens of A and B, groups as text, and links."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    marks = {mark: byte for byte, mark in _byte_marks().items()}
    a_tokens = {i: bytes(marks[x] for x in token) for token, i in byte_level.get_vocab(False).items() if set(token) <= set(marks)}
    b_tokens = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    found = []
    for text in TEXTS:
        a = _spans(byte_level.encode(f" {text}", add_special_tokens=False).ids, a_tokens) if text else []
        b = _spans(pieces.encode(text), b_tokens) if text else []
        if b"".join(b_tokens[i] for *_, i in b) != f" {text}".encode():
            a = b = []
        cuts, groups, done = sorted({end for _, end, _ in a} & {end for _, end, _ in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for start, _, i in side if done <= start < cut) for side in (a, b)))
            done = cut
        links, first = [], 0
        for start, end, i in a:
            while b[first][1] <= start:
                first += 1
            for other_start, _, j in b[first:]:
                if other_start >= end:
                    break
                links.append((i, j))
        found.append((len(a), len(b), groups, links))
    return found


def _byte_marks() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in plain]
    return {i: chr(i) for i in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


@pytest.mark.parametrize("block", [1, 1 << 23])
def test_alignment_equals_a_plain_walk(spark, expected, monkeypatch, block):
    monkeypatch.setattr("basketlens.llm.token_alignment.BLOCK_BYTES", block)
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, block string, groups string")
    aligned = stored(align_documents(docs, RANKS, PIECES).withColumn("groups_sha256", F.sha2("groups", 256)), "test_aligned")
    times = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), count in times.items():
        most[b] = max(most[b], count)
    found = {r.doc_id: r for r in rate_links(aligned).collect()}
    texts = {r.doc_id: r.groups for r in aligned.filter("pairs is null").collect()}
    assert len(found) == len(TEXTS) and expected[4][0] == 0 and expected[2][0] > 0
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert texts[i] == ";".join(groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
        assert row.count_sum == sum(times[x] for x in links)
        assert row.n_best == sum(times[x] == most[x[1]] for x in links)
        assert row.groups_sha256 == hashlib.sha256(texts[i].encode()).hexdigest()


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a text"), (None, None)], "doc_id bigint, text string")
    for rows, count in ((docs, 2), (docs.limit(0), 0), (docs.filter("text is null"), 1)):
        aligned = stored(align_documents(rows, RANKS, PIECES).withColumn("groups_sha256", F.lit("")), "test_aligned")
        found = rate_links(aligned).collect()
        assert len(found) == count and all(r.doc_id is None for r in found)


def test_text_aligned_at_once_needs_little_memory():
    tokens = [np.zeros(CHUNK_BYTES // 4, dtype=np.uint32)]
    tracemalloc.start()
    try:
        found = align(tokens, tokens, np.array([4]), np.array([4]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found.links) == len(tokens[0]) and peak < 32 << 20
