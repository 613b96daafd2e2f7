"""Words of whole texts as 64-bit hashes, computed over many documents at once.

Words are maximal runs of bytes other than separators. The separators are ASCII,
so splitting UTF-8 bytes never cuts a character. A text's hashes depend on its
words alone, so equal word runs hash alike in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Space and the ASCII control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything in ASCII but letters and digits; bytes of other characters belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A-Z map to a-z, every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SLICE_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables = {"size": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for texts of usual length."""
    if n > _tables["size"]:
        size = max(n, _SLICE_BYTES + 1)
        tables = _powers(_BASE, size), _powers(_INVERSE, size)
        if size > 8 * _SLICE_BYTES:
            return tables
        _tables.update(size=size, up=tables[0], down=tables[1])
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive values; none if there are fewer."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + values[k : k + n]
    return mix(out)


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes from each start to its end; equal bytes hash alike wherever they are."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values; none if there are fewer."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


class Words:
    """The words of a slice of documents.

    ``first[i]`` to ``first[i + 1]`` are the words of document ``i``; ``start`` and
    ``end`` are their byte offsets in ``data``, ``hash`` their hashes. Document ``i`` is
    ``data[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, lower: bool):
        self.data, self.bounds = data, bounds
        folded = LOWER[data] if lower else data
        # A separator is set before every document, so no word spans two of them.
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~separators[data]
        before = np.concatenate([[False], inside[:-1]])
        before[bounds[:-1]] = False
        ends_here = np.zeros(len(data) + 1, bool)
        ends_here[bounds[1:]] = True
        after = inside & ~ends_here
        self.start = np.flatnonzero(inside & ~before)
        previous = np.concatenate([[False], inside[:-1]])
        self.end = np.flatnonzero(previous & ~after)
        self.hash = byte_hashes(folded)(self.start, self.end)
        self.first = np.searchsorted(self.start, bounds)

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole documents of about a megabyte.

    Yields the first row's number, the bytes and the documents' bounds in them; nulls are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def word_slices(column: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a text column, about a megabyte of whole documents at a time."""
    for at, data, bounds in text_slices(column):
        yield at, Words(data, bounds, separators, lower)
