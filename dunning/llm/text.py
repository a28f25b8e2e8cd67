"""Words and shingles of text columns as numpy arrays, for work inside Arrow batches.

A word is a run of bytes other than space and the controls tab to carriage
return. Texts are handled as UTF-8 bytes, a slice of rows at a time, so that
memory follows the slice and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: An odd multiplier and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", BASE), ("down", _INVERSE)):
            table = np.full(max(size, _CHUNK * 2), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null rows are empty."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and len(filled) else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), ends - ends[0]


def row_slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` text bytes, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; ``space`` tells for each byte value whether it parts words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = space[data]
    opens = ~gap
    opens[1:] &= gap[:-1]
    filled = offsets[:-1] < offsets[1:]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[firsts] = ~gap[firsts]
    closes = ~gap
    closes[:-1] &= gap[1:]
    closes[lasts] = ~gap[lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are ascending and don't overlap."""
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + _CHUNK, "right")))
        a, b = starts[k], ends[stop - 1]
        up, down = power_tables(int(b - a) + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * up[:b - a], out=sums[1:])
        s, e = starts[k:stop] - a, ends[k:stop] - a
        out[k:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        k = stop
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of the rows in words."""
    starts, ends = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row, its distinct hashed shingles of ``width`` words, ascending.

    A row with fewer words gives its whole sequence as one shingle, and a row
    without words gives none.
    """
    counts = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    factor = 1
    for j in range(width):
        runs += padded[j:j + len(words)] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    runs = mix(runs)
    for start, n in zip(offsets[:-1].tolist(), counts.tolist(), strict=True):
        if n >= width:
            values = np.sort(runs[start:start + n - width + 1])
            fresh = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=fresh[1:])
            yield values[fresh]
        elif n:
            short = np.uint64(n)
            for w in words[start:start + n].tolist():
                short = np.uint64((int(short) * 0xD6E8FEB86659FD93 + w) % (1 << 64))
            yield mix(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)
