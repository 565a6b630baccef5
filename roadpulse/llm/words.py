"""Vectorised hashing of the words of many texts at once.

Tasks receive texts as Arrow columns. The functions here work on the UTF-8
bytes of a whole chunk of documents, so no Python code runs per word.
A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; upper-case A to Z can be folded first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20_260_301)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = int(_rng.integers(2**61, 2**63)) | 1
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = [np.uint64(int(x) | 1) for x in _rng.integers(2**61, 2**63, 16)]

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Blanks and ASCII punctuation, for comparing words whatever stands around them.
BLANK_OR_PUNCTUATION = BLANK.copy()
BLANK_OR_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call while it is of ordinary size."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX[0]
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; a null row has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def document_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's offsets in the list of words."""
    solid = ~blank[data]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begin = solid.copy()
    begin[1:] &= ~solid[:-1]
    begin[rows] = solid[rows]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    before = rows[rows > 0] - 1
    ends[before] = solid[before]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, blank: np.ndarray = BLANK
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's offsets in the list of words."""
    starts, ends, rows = word_spans(data, offsets, blank)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]), rows


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words; with fewer words, of the whole sequence if there is one."""
    if not len(words):
        return words
    width_here = min(width, len(words))
    count = len(words) - width_here + 1
    total = np.full(count, width_here, np.uint64)
    for k in range(width_here):
        total = (total ^ words[k : k + count]) * _MIX[1 + k % 8]
        total ^= total >> np.uint64(31)
    return mix(total)
