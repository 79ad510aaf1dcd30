"""Word and shingle hashes of whole Arrow text batches, computed with NumPy array operations.

Words are the runs of bytes other than space and the ASCII controls 9 to 13, with A-Z
lower-cased.  A text of five or more words is described by its five-word shingles, a shorter
one by its whole word sequence, and a text without words by nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are hashed together up to this many bytes; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POSITION = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                      0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table


def row_groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Cut a string column into ranges of rows that hold about ``size`` bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        held = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, held + size, side="right")), first + 1)
        yield first, last
        first = last


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string column into pieces of about ``size``: UTF-8 bytes and offsets of the rows."""
    for first, last in row_groups(texts, size):
        rows = texts[first:last].fill_null("").cast(pa.large_string())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[rows.offset : rows.offset + len(rows) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)
        yield data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a chunk, and the words' bounds per text."""
    inside = ~_SPACE[data]
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[offsets] = True
    before = np.concatenate(([False], inside[:-1]))[: len(data)]
    after = np.concatenate((inside[1:], [False]))[: len(data)]
    starts = np.flatnonzero(inside & (~before | cuts[:-1]))
    ends = np.flatnonzero(inside & (~after | cuts[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the lower-cased bytes of every word."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _LOWER[data].astype(np.uint64) + np.uint64(1)
    np.cumsum(values * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for data, offsets in text_chunks(texts):
        starts, ends, bounds = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        size = max(0, len(words) - SHINGLE_WORDS + 1)
        runs = np.zeros(size, dtype=np.uint64)
        for place in range(SHINGLE_WORDS):
            runs += words[place : place + size] * _POSITION[place]
        runs = mix(runs)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                short = np.sum(words[start:end] * _POSITION[: end - start], keepdims=True)
                yield mix(short + np.uint64(end - start))
            else:
                yield np.zeros(0, dtype=np.uint64)


def minhash(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures of non-empty shingle sets laid end to end: one row per set, one value each
    for the smallest shingle under each of ``coordinates`` (at most 127) permutations.

    The coordinate's number stands in the top byte of its values, so that values of different
    coordinates never meet.
    """
    seeds = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))
    found = np.empty((len(starts), coordinates), dtype=np.uint64)
    for place in range(coordinates):
        permuted = (shingles ^ seeds[2 * place]) * (seeds[2 * place + 1] | np.uint64(1))
        found[:, place] = np.minimum.reduceat(permuted, starts)
    places = np.arange(coordinates, dtype=np.uint64) << np.uint64(56)
    return ((found >> np.uint64(8)) | places).astype(np.int64)
