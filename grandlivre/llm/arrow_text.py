"""Words of many texts at once: numpy over the UTF-8 bytes of Arrow columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Words and word sequences are known
by 64-bit hashes, so two different ones are confused with odds of about one in
10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (one text at least), which bounds memory.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _rng.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text starts; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes: first row, row after the last, bytes, starts."""
    data, starts = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, end, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of the first of its words (one more entry at the end)."""
    space = _IS_SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = space[:-1]
    fresh[starts[:-1][starts[:-1] < len(data)]] = True
    inside = ~space
    heads = np.flatnonzero(fresh & inside)
    if len(heads) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, heads)
    place = np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
    power = np.ones(int(place.max()) + 1, np.uint64)
    power[1:] = _BASE
    power = np.multiply.accumulate(power)
    return mix(np.add.reduceat(_BYTE[data[letters]] * power[place], first)), np.searchsorted(heads, starts)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and where each text's begin.

    A text with fewer words has one run, all of its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    last = np.repeat(first[1:], runs)
    padded = np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total += np.where(at + j < last, padded[at + j] * _PLACE[j], np.uint64(j + 1))
    return mix(total), begin
