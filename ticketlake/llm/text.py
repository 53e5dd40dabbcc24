"""Words of whole texts as NumPy arrays, straight from Arrow buffers.

A word is a run of characters other than space and the controls U+0009 to
U+000D.  Those are single bytes in UTF-8, so words are found and hashed on the
bytes of a column without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a Java regular expression.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

SLICE_BYTES = 4 << 20
HASH_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD_BREAK = np.zeros(256, dtype=bool)
_WORD_BREAK[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """``data[starts[i]:ends[i]]`` is word i; text t has words ``firsts[t]:firsts[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds) of a string column; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few MB of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(column: pa.Array, breaks: np.ndarray = _WORD_BREAK) -> Words:
    """Words of all texts; ``breaks`` tells for each byte whether it parts words."""
    data, bounds = utf8(column)
    inside = ~breaks[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word never runs over the end of a text.
    first, last = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    begins[first] = inside[first]
    closes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word, from running sums over the bytes."""
    data, starts, ends, _ = words
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, low + HASH_CHUNK, side="right")))
        size = max(HASH_CHUNK, int(ends[end - 1] - low))
        if size not in _tables:
            _tables.clear()
            _tables[size] = (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
        up, down = _tables[size]
        part = data[low : ends[end - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        first = starts[at:end] - low
        out[at:end] = (sums[ends[at:end] - low] - sums[first]) * down[first]
        at = end
    return mixed(out)


def gram_hashes(values: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by joining runs of powers of two."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    joined, done, run, length = None, 0, values, 1
    while True:
        if size & length:
            if joined is None:
                joined = run
            else:
                n = len(values) - done - length + 1
                joined = joined[:n] * np.uint64(pow(base, length, 1 << 64)) + run[done : done + n]
            done += length
            if done == size:
                return joined
        n = len(values) - 2 * length + 1
        run = run[:n] * np.uint64(pow(base, length, 1 << 64)) + run[length : length + n]
        length *= 2


def texts_of(firsts: np.ndarray) -> np.ndarray:
    """Index of the text that holds each word."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def per_text(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Consecutive values as one list for each text."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
