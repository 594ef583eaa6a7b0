"""Word shingles of whole text columns, hashed batch by batch with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. A document's shingles
are the distinct runs of ``width`` consecutive words. A document with fewer
words has one shingle, its whole word sequence; one without words (or text)
has none. Hashes are 64 bits wide and depend on nothing but the words, so
they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the working memory of a task.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_BYTE_CODE[IS_SPACE] = 0


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes each, or a single longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row number of every word, in text order."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    place *= inside[starts[0] :]
    code = _BYTE_CODE[data[starts[0] :]] * _powers(int(place.max()) + 1)[place]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return mix(np.add.reduceat(code, starts - starts[0])), rows


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row number of every shingle, repeats included."""
    words, rows = word_hashes(data, offsets)
    if not len(words):
        return words, rows
    per_row = np.bincount(rows, minlength=len(offsets) - 1)
    place = np.arange(len(words)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    left = np.repeat(per_row, per_row) - place
    heads = (left >= width) | (place == 0)
    total, factor = words.copy(), _powers(width + 1)
    for k in range(1, width):
        total[:-k] += np.where(left[:-k] > k, words[k:] * factor[k], np.uint64(0))
    total += np.minimum(left, width).astype(np.uint64) * factor[width]
    return mix(total[heads]), rows[heads]


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, hash) pairs, ordered by row, then hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
