"""Vectorised splitting and hashing of text columns inside Arrow tasks.

Texts stay in Arrow's UTF-8 buffer. A *chunk* is a run of bytes that starts at
a given offset and ends where the next one starts; chunks are compared by
64-bit polynomial hashes, so that only distinct chunks become Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_STEP = 1 << 12


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW, _HIGH = _powers(_BASE, _STEP), _powers(pow(_BASE, _STEP, 1 << 64), 1 << 16)
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_INV, _HIGH_INV = _powers(_INVERSE, _STEP), _powers(pow(_INVERSE, _STEP, 1 << 64), 1 << 16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_table(blank: bool = True, fold: bool = False) -> np.ndarray:
    """A 64-bit value for each byte. blank: ASCII white space counts as
    nothing; fold: A-Z count as a-z."""
    t = mix(np.arange(1, 257, dtype=np.uint64))
    if blank:
        t[SPACE] = 0
    if fold:
        t[65:91] = t[97:123]
    return t


def hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The hash of each chunk, whatever its place in the buffer."""
    if not len(starts):
        return np.empty(0, np.uint64)
    values = table[data]
    whole = len(data) // _STEP * _STEP
    values[:whole].reshape(-1, _STEP)[:] *= _LOW
    values[:whole].reshape(-1, _STEP)[:] *= _HIGH[: whole // _STEP, None]
    values[whole:] *= _LOW[: len(data) - whole] * _HIGH[whole // _STEP]
    sums = np.add.reduceat(values, starts)
    return mix(sums * _LOW_INV[starts % _STEP] * _HIGH_INV[starts // _STEP])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts (one more
    than texts). Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches, column: str, size: int = 8 << 20):
    """Cut record batches into parts whose texts hold about ``size`` bytes (one
    longer text stays whole)."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words (runs without ASCII white space) start; no word spans texts."""
    if not len(data):
        return np.empty(0, np.int64)
    blank = SPACE[data]
    start = np.empty(len(data), bool)
    start[0] = True
    start[1:] = blank[:-1]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    start &= ~blank
    return np.flatnonzero(start)


def groups(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by value, equal values in their own order, and where
    each distinct value begins in that order."""
    n = len(h)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = np.uint64(max(n - 1, 1).bit_length())
    key = (h >> bits << bits) | np.arange(n, dtype=np.uint64)
    key.sort()  # one plain sort: the position fills the low bits
    order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    key >>= bits
    ordered = h[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if len(new) != 1 + np.count_nonzero(key[1:] != key[:-1]):  # values that agree in their high bits
        order = np.argsort(h, kind="stable")
        ordered = h[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order, new


def expand(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[bounds[i]:bounds[i + 1]]`` for every i of ``index``;
    also the offsets of the parts."""
    count = bounds[index + 1] - bounds[index]
    ends = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(ends[-1]) + np.repeat(bounds[index] - ends[:-1], count)
    return values[place], ends


class Interner:
    """Numbers for the distinct chunks of a task, given in order of arrival."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}

    def __call__(self, data: np.ndarray, starts: np.ndarray, table: np.ndarray, strip: bool) -> np.ndarray:
        """The number of each chunk of a buffer. strip: chunks are words, and
        the white space after them isn't theirs."""
        order, new = groups(hashes(data, starts, table))
        if not len(new):
            return np.empty(0, np.int64)
        ends = np.append(starts[1:], len(data))
        first, blob = order[new], data.tobytes()
        texts = [blob[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if strip:
            texts = [x.rstrip(b" \t\n\r\x0b\x0c") for x in texts]
        number = self.number
        ids = np.array([number.setdefault(x.decode(), len(number)) for x in texts], np.int64)
        out = np.empty(len(starts), np.int64)
        out[order] = np.repeat(ids, np.diff(np.append(new, len(order))))
        return out


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Rolling (Rabin-Karp) hashes of each run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    at = np.arange(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _LOW[at % _STEP] * _HIGH[at // _STEP], dtype=np.uint64)])
    at = at[:n]
    return mix((sums[width:] - sums[:n]) * _LOW_INV[at % _STEP] * _HIGH_INV[at // _STEP])
