"""Word hashing over Arrow text columns, without one Python object per word.

A slice of rows is one flat byte buffer. Word borders come from a byte class
table and every word's 64-bit hash from a prefix sum over the buffer, so the
cost is a few vector operations per byte. Equal words always get equal hashes;
different words share one with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20240410).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(spans: list[tuple[int, int]]) -> np.ndarray:
    """Table of 256 flags: True for bytes that belong to words, given the spans that do not."""
    table = np.ones(256, dtype=bool)
    for low, high in spans:
        table[low:high + 1] = False
    return table


# Words are runs of anything but blank, tab, line feed, vertical tab, form feed, carriage return.
SPACED_WORDS = byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALNUM_WORDS = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a slice of rows: ``hashes`` in text order, row ``i`` owning ``offsets[i]:offsets[i+1]``;
    ``starts`` and ``ends`` are byte positions in ``data``, whose rows begin at ``row_starts``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    row_starts: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    out[1:] = np.uint64(base & _MASK)
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < count:
        size = max(count, SLICE_BYTES + (1 << 16))
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; a null row has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes each."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(rows, max(high, low + 1))
        yield low, high
        low = high


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range, whatever its place."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _lower_accents(data: np.ndarray) -> np.ndarray:
    """Lower the capitals among the accented letters of western European languages (U+00C0 to U+00DE)."""
    second = data[1:]
    second[(data[:-1] == 0xC3) & (second >= 0x80) & (second <= 0x9E) & (second != 0x97)] += 0x20
    return data


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, accents: bool = False) -> Words:
    """Words of the rows in ``data``, A-Z lowered; ``offsets`` start at 0 and end at ``len(data)``.

    ``accents`` lowers accented capitals as well.
    """
    rows = len(offsets) - 1
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), none, none, data, offsets)
    data = _lower_accents(_LOWER[data]) if accents else _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    row_first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_first] = inside[1:-1][row_first]
    starts = np.flatnonzero(begins)
    # A word ends before a byte outside words, or where the next row begins.
    stops = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[1:-1][last]
    ends = np.flatnonzero(stops) + 1
    return Words(hash_ranges(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def word_slices(column: pa.Array, word_bytes: np.ndarray, accents: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for consecutive slices of a text column."""
    data, offsets = text_buffer(column)
    for low, high in row_slices(offsets):
        begin = offsets[low]
        yield low, high, hash_words(data[begin:offsets[high]], offsets[low:high + 1] - begin, word_bytes, accents)


def hash_one(text: str, word_bytes: np.ndarray, accents: bool = False) -> np.ndarray:
    """Word hashes of one text."""
    data, offsets = text_buffer(pa.array([text], pa.string()))
    return hash_words(data, offsets, word_bytes, accents).hashes


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, in order; positions near the end are left out."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    grams = hashes[:count].copy()
    for step in range(1, width):
        grams *= np.uint64(_BASE)
        grams += hashes[step:step + count]
    return mix(grams)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words of each range, whatever its place."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def stem_hashes(words: Words, chars: int) -> np.ndarray:
    """Hash of the first ``chars`` characters of every word (the whole of a shorter one)."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    char_starts = np.flatnonzero((words.data & 0xC0) != 0x80)
    first = np.searchsorted(char_starts, words.starts)
    after = np.append(char_starts, np.full(chars, len(words.data)))[first + chars]
    return hash_ranges(words.data, words.starts, np.minimum(after, words.ends))


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Value of each wanted hash from sorted ``keys``; ``missing`` where there is none."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)
