"""Words of many texts at once, as numpy arrays over their joined UTF-8 bytes.

Operators that look at every word of a corpus run in Arrow tasks. A Python
object per word would dominate their cost, so a slice of texts is handled as
one byte buffer: word borders come from a byte table and every word gets a
64-bit hash from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U64 = np.uint64


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def space_separated() -> np.ndarray:
    """Which bytes belong to words when space and tab to carriage return separate them."""
    table = np.ones(256, dtype=bool)
    table[[32, *range(9, 14)]] = False
    return table


def alphanumeric() -> np.ndarray:
    """Which bytes belong to words made of 0-9, letters and all non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


@dataclass
class Words:
    """Words of a slice of texts, in reading order."""

    data: np.ndarray  #: the (lower-cased) bytes
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: for each text, the index of its first word; one more entry at the end
    hash: np.ndarray  #: 64-bit hash of each word

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 16, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, _INVERSE):
            out = np.ones(size, dtype=_U64)
            done = 1
            while done < size:
                out[done : 2 * done] = out[:done] * _U64(pow(base, done, 1 << 64))
                done *= 2
            tables.append(out)
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(29))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes ``data[start:end]``."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; words never span two texts."""
    if lower:
        data = lower_table()[data]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    borders = offsets[1:-1][offsets[1:-1] < n]
    begins[borders] = inside[1:-1][borders]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    before = borders[borders > 0] - 1
    ends[before] = inside[1:-1][before]
    end = np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=_U64)
    out = np.full(n, width, dtype=_U64)
    for k in range(width):
        out = out * _U64(_BASE) + hashes[k : k + n]
    return mix(out)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows holding about ``most`` bytes.

    Yields first row, row after the last, the bytes and the offsets of the
    rows' texts in them. NULL counts as an empty text; a single longer text is
    one slice, whole.
    """
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(at, at[lo] + most, side="right")) - 1
        hi = min(len(column), max(hi, lo + 1))
        yield lo, hi, raw[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


def row_slices(batch: pa.RecordBatch, weight: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of a batch's rows whose weights add up to about ``most`` (one row at least)."""
    at = np.concatenate(([0], np.cumsum(weight)))
    lo = 0
    while lo < len(weight):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def text_lists(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with their texts as Python strings, about ``SLICE_BYTES`` at a time; NULL becomes empty."""
    for whole in batches:
        sizes = pc.binary_length(whole.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for batch in row_slices(whole, sizes, SLICE_BYTES):
            yield batch, [t or "" for t in batch.column(column).to_pylist()]
