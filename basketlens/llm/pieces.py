"""Byte-level tokenization of whole Arrow text batches.

Texts are cut into the pieces of the tokenizer's split pattern with array operations, each
distinct piece of a batch is encoded once, and the ids are then laid out text by text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from basketlens.llm.shingles import text_chunks

#: The split pattern of the vocabulary, which :func:`piece_starts` follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1 << 23
#: Encoded pieces that a worker remembers; beyond it, all are forgotten and learned anew.
REMEMBERED = 400_000

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    found = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            start, end = ord(run[0][0]), ord(run[0][-1])
            found[start : end + 1] = kind
    return found


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the split pattern starts a piece, in texts of code points laid end to end."""
    kinds = _classes()[points]
    space = kinds == _SPACE
    first = np.zeros(len(points) + 1, dtype=bool)
    first[bounds] = True
    last = first[1:]
    first = first[:-1]
    space_before = np.concatenate(([False], space[:-1]))
    blank_before = np.concatenate(([False], points[:-1] == 32)) & ~first
    changed = np.concatenate(([True], kinds[1:] != kinds[:-1]))
    word_after = np.concatenate((~space[1:], [False])) & ~last
    starts = np.where(space, ~space_before | word_after, changed & ~blank_before) | first
    quotes = np.flatnonzero((points == 39) & starts & ~last)
    if len(quotes):
        ends = np.append(np.flatnonzero(last), len(points))
        room = ends[np.searchsorted(ends, quotes)] - quotes
        one = points[quotes + 1]
        two = np.where(room > 1, points[np.minimum(quotes + 2, len(points) - 1)], 0)
        single = np.isin(one, [ord(x) for x in "stmd"])
        double = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        for cut, size in ((quotes[single], 2), (quotes[double], 3)):
            for inner in range(1, size):
                starts[cut + inner] = False
            after = cut + size
            starts[after[after < len(points)]] = True
    return starts


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Lay the runs ``values[starts[i] : starts[i] + sizes[i]]`` for all ``i`` in ``picks`` end to end."""
    taken = sizes[picks]
    shift = starts[picks] - np.concatenate(([0], np.cumsum(taken)[:-1]))
    return values[np.repeat(shift, taken) + np.arange(taken.sum())]


class RememberedPieces:
    """Encodes distinct pieces one by one and remembers them for later batches."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, encoded = self._known, []
        for piece in pieces.to_pylist():
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = array("I", self._encode(piece)).tobytes()
            encoded.append(ids)
        return np.frombuffer(b"".join(encoded), dtype=np.uint32), np.array([len(x) for x in encoded]) // 4


class JoinedPieces:
    """Encodes distinct pieces in one call, as the lines of one text.

    No piece but white space holds a line break, and a line break always is a token of its own
    between two other pieces, so the ids fall apart at it again.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], line_break: int) -> None:
        self._encode = encode
        self._line_break = line_break

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pieces.cast(pa.string())
        blank = pc.utf8_is_space(pieces)
        lines = pc.if_else(blank, "x", pieces)
        whole = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py()
        ids = self._encode(whole)
        ends = np.append(np.flatnonzero(ids == self._line_break), len(ids))
        sizes = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self._line_break]
        rows = np.flatnonzero(blank.to_numpy(zero_copy_only=False))
        if len(rows):
            starts = np.cumsum(sizes) - sizes
            parts, done = [], 0
            for row in rows.tolist():
                own = self._encode(pieces[row].as_py())
                parts += [ids[done : starts[row]], own]
                done = starts[row] + sizes[row]
                sizes[row] = len(own)
            ids = np.concatenate([*parts, ids[done:]])
        return ids, sizes


class BatchTokenizer:
    """Encodes string columns, given a function that encodes an array of distinct pieces.

    That function returns the ids of all pieces end to end, and how many each piece has.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode_pieces = encode_pieces

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of every text, in row order; a null text has none."""
        for data, offsets in text_chunks(texts, CHUNK_BYTES):
            if not len(data):
                yield from (np.zeros(0, dtype=np.uint32) for _ in offsets[1:])
                continue
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
            places = np.flatnonzero((data & 0xC0) != 0x80)
            starts = places[piece_starts(points, np.searchsorted(places, offsets))]
            cut = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts),
                [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)],
            ).dictionary_encode()
            encoded, sizes = self._encode_pieces(cut.dictionary)
            picks = cut.indices.to_numpy()
            ids = ragged(encoded, np.cumsum(sizes) - sizes, sizes, picks)
            ends = np.concatenate(([0], np.cumsum(sizes[picks])))[np.searchsorted(starts, offsets)]
            yield from (ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))
