"""Suffix arrays by induced sorting and permuted common prefixes, on whole arrays at a time.

Induced sorting (Nong, Zhang and Chan, 2009) reads the suffixes found so far in order and
places for each one the suffix that begins one symbol earlier. A step of its own for each
suffix would be slow here, but all places up to the first empty one are final, so the
suffixes they induce can be placed together.
"""

from __future__ import annotations

import numpy as np

#: So few suffixes are placed one by one.
_FEW = 48
#: Texts of up to so many symbols, which recursion soon comes to, are sorted by doubling the compared length.
_SHORT = 1 << 17
_ZERO = np.zeros(1, np.int64)


def _next_empty(order: np.ndarray, at: int) -> int:
    step = 256
    while at < len(order):
        empty = order[at : at + step] < 0
        k = int(empty.argmax())
        if empty[k]:
            return at + k
        at, step = at + step, step * 4
    return len(order)


def _induce(order: np.ndarray, heads: np.ndarray, symbols: np.ndarray) -> None:
    """Fill the empty places of ``order`` from left to right with suffixes before those already there.

    ``heads`` has each symbol's first empty place. ``symbols`` is the text with -1 for suffixes not to be placed.
    """
    at = 0
    while at < len(order):
        end = _next_empty(order, at)
        found = order[at:end] - 1  # -1 reads the last suffix, which is never placed
        own = symbols[found]
        at = end
        if len(found) <= _FEW:
            for suffix, symbol in zip(found.tolist(), own.tolist(), strict=True):
                if symbol >= 0:
                    place = heads[symbol]
                    order[place] = suffix
                    heads[symbol] = place + 1
            continue
        placed = own >= 0
        found, own = found[placed], own[placed]
        by_symbol = own.argsort(kind="stable")
        own = own[by_symbol]
        begins = np.flatnonzero(own[1:] != own[:-1]) + 1
        begins = np.concatenate([_ZERO[: len(own)], begins])
        sizes = np.concatenate([begins[1:], [len(own)]])[: len(begins)] - begins
        first = heads[own[begins]]
        order[np.repeat(first - begins, sizes) + np.arange(len(own))] = found[by_symbol]
        heads[own[begins]] = first + sizes


def _sorted_suffixes(text: np.ndarray, small: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones, ``inner``, in theirs.

    First the larger suffixes (greater than the next one) are induced from left to right, then
    the ``small`` ones from right to left, as a mirror image.
    """
    n, top = len(text), int(text.max()) + 1
    large_counts = np.bincount(text[~small], minlength=top)
    inner_counts = np.bincount(text[inner], minlength=top)
    starts = np.cumsum(large_counts + inner_counts) - large_counts - inner_counts
    order = np.full(int((large_counts + inner_counts).sum()), -1, np.int32)
    before = np.cumsum(inner_counts) - inner_counts
    symbols = text[inner]
    order[(starts + large_counts - before)[symbols] + np.arange(len(inner))] = inner
    symbols = np.where(small, -1, text).astype(np.int16 if top < 1 << 15 else np.int32)
    symbols[-1] = -1
    _induce(order, starts, symbols)
    large = order[~small[order]]

    counts = np.bincount(text, minlength=top)
    ends = n - np.cumsum(counts)  # in the mirrored order a symbol's places begin here
    order = np.full(n, -1, np.int32)
    before = np.cumsum(large_counts) - large_counts
    place = (np.cumsum(counts) - counts - before)[text[large]] + np.arange(len(large))
    order[n - 1 - place] = large
    symbols = np.where(small, text, -1).astype(symbols.dtype)
    symbols[-1] = -1
    order[n - 1] = n - 1
    _induce(order, ends, symbols)
    return order[::-1]


def _doubled(text: np.ndarray) -> np.ndarray:
    rank, length = text.astype(np.int64), 1
    while True:
        keys = rank * (len(text) + 1 + int(rank.max()))
        keys[: len(text) - length] += rank[length:] + 1
        order = keys.argsort()
        new = np.append(False, keys[order][1:] != keys[order][:-1])
        rank[order] = new.cumsum()
        if new.sum() == len(text) - 1:
            return order.astype(np.int32)
        length *= 2


def suffix_array(text: np.ndarray, short: int = _SHORT) -> np.ndarray:
    """The starts of all suffixes in sorted order.

    ``text`` holds whole numbers from 0; its last one must be 0 and occur nowhere else.
    Recursion ends at ``short`` symbols, where a plain sort takes fewer steps.
    """
    n = len(text)
    if n < 3:
        return np.arange(n, dtype=np.int32)[::-1].copy()
    # A suffix is small if it is smaller than the next one; equal symbols share the answer of the last of them.
    ends = np.flatnonzero(text[1:] != text[:-1])
    small = np.append(np.repeat(text[ends] < text[ends + 1], np.diff(ends, prepend=-1)), True)
    inner = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    # Inducing from them in any order within a symbol sorts the substrings from one leftmost smaller suffix to the next.
    guess = inner[np.argsort(text[inner], kind="stable")]
    is_inner = np.zeros(n, bool)
    is_inner[inner] = True
    order = _sorted_suffixes(text, small, guess)
    order = order[is_inner[order]]
    number = np.empty(n, np.int32)
    number[inner] = np.arange(len(inner))
    lengths = np.append(np.diff(inner), 0)
    size = lengths[number[order]]
    new = np.append(True, size[1:] != size[:-1])
    same = np.flatnonzero(~new)
    spans = size[same] + 1
    within = np.arange(int(spans.sum())) - np.repeat(np.cumsum(spans) - spans, spans)
    differs = text[np.repeat(order[same], spans) + within] != text[np.repeat(order[same - 1], spans) + within]
    if len(same):
        new[same] = np.logical_or.reduceat(differs, np.cumsum(spans) - spans)
    names = np.cumsum(new) - 1
    if names[-1] + 1 < len(inner):
        reduced = np.empty(len(inner), np.int32)
        reduced[number[order]] = names
        order = inner[_doubled(reduced) if len(reduced) <= short else suffix_array(reduced, short)]
    return _sorted_suffixes(text, small, order)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``data`` the suffix before its own in sorted order, and their common prefix in bytes.

    ``order`` is the suffix array of the bytes and an end mark. The prefixes are permuted: they come by
    position, where each is at least the one before less 1, and exactly that if the bytes before both
    suffixes agree. So only the others are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.empty(n + 1, np.int32)
    before[order[1:]] = order[:-1]
    before = before[:n]
    here = np.arange(n)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[1:] < n) & (data[:-1] == data[before[1:] - 1])
    a = np.flatnonzero(~follows)
    b = before[a].astype(np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(n + 1, "<u8", padded.data, strides=(1,))
    length = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        x, y = a[going] + length[going], b[going] + length[going]
        differ = eight[x] ^ eight[y]
        lowest = differ & (~differ + np.uint64(1))
        bytes_alike = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        room = n - np.maximum(x, y)
        length[going] += np.minimum(bytes_alike, room)
        going = going[(bytes_alike == 8) & (room > 8)]
    last = np.maximum.accumulate(np.where(follows, 0, here))
    whole = np.zeros(n, np.int64)
    whole[a] = length
    return before, whole[last] - (here - last)
