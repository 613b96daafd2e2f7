"""A tree of set signatures that finds similar sets without comparing all of them."""

from __future__ import annotations

import numpy as np

_LEAF, _CHILDREN = 128, 4
#: Every node's bitmap has 2 ** _BITS bits, however many different tokens there are.
_BITS = 14
_COLUMNS_AT_ONCE = 1 << 15


class SignatureTree:
    """Sets of 64-bit tokens below nodes that hold the union of their bitmaps and their range of sizes.

    Each node is built once. Sets are sorted by size, so that ranges are narrow. Tokens that share a bit
    could hide a part of an overlap, so a node also knows by how many tokens its sets exceed their bits.
    """

    def __init__(self, sets: list[np.ndarray], similarity: tuple[int, int]):
        self.similarity = similarity
        sizes = np.array([len(own) for own in sets])
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        tokens = np.concatenate([sets[i] for i in self.order])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        spots = (owner << _BITS) + (tokens >> np.uint64(64 - _BITS)).astype(np.int64)
        excess = self.sizes - np.bincount(np.unique(spots) >> _BITS, minlength=len(sets))

        begins = np.arange(0, len(sets), _LEAF)
        bits = np.zeros((len(begins), 1 << _BITS), bool)
        bits[owner // _LEAF, spots & ((1 << _BITS) - 1)] = True
        levels = [(np.packbits(bits, axis=1).view(np.uint64), np.minimum.reduceat(self.sizes, begins),
                   np.maximum.reduceat(self.sizes, begins), np.maximum.reduceat(excess, begins))]
        while len(levels[-1][0]) > 1:
            begins = np.arange(0, len(levels[-1][0]), _CHILDREN)
            join = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            levels.append(tuple(f.reduceat(x, begins, axis=0) for f, x in zip(join, levels[-1], strict=True)))
        self.levels = levels

        # For exact overlaps: the tokens that several sets have, numbered.
        _, number, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = counts[number] > 1
        self.tokens, self.owner, self.place = number[shared], owner[shared], np.zeros(len(counts), np.int64)

    def _similar(self, overlap, low_a, high_a, low_b, high_b):
        """Whether sets of these sizes could be similar with such an overlap: the smallest sets are the best case."""
        least, whole = self.similarity
        a, b = np.maximum(low_a, overlap), np.maximum(low_b, overlap)
        return (whole * overlap >= least * (a + b - overlap)) & (whole * high_a >= least * low_b) & (whole * high_b >= least * low_a)

    def leaf_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that may hold similar sets, by descending from the root on both sides at once."""
        a = b = np.zeros(1, np.int64)
        for k, (bits, low, high, excess) in enumerate(reversed(self.levels)):
            if k:
                i, j = np.indices((_CHILDREN, _CHILDREN)).reshape(2, -1)
                a, b = (a[:, None] * _CHILDREN + i).ravel(), (b[:, None] * _CHILDREN + j).ravel()
                real = (a <= b) & (b < len(bits))
                a, b = a[real], b[real]
            found = [np.zeros(0, bool)]
            for at in range(0, len(a), 4096):
                x, y = a[at : at + 4096], b[at : at + 4096]
                most = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(excess[x], excess[y])
                found.append(self._similar(np.minimum(most, np.minimum(high[x], high[y])), low[x], high[x], low[y], high[y]))
            possible = np.concatenate(found)
            a, b = a[possible], b[possible]
        return a, b

    def _overlaps(self, a: int, b: int) -> np.ndarray:
        """The exact number of tokens that each set of one leaf shares with each of the other."""
        sides = []
        for leaf in (a, b):
            inside = slice(*np.searchsorted(self.owner, [leaf * _LEAF, (leaf + 1) * _LEAF]))
            sides.append((self.owner[inside] - leaf * _LEAF, self.tokens[inside]))
        self.place[sides[0][1]] = 1
        common = np.unique(sides[1][1][self.place[sides[1][1]] == 1])
        self.place[sides[0][1]] = 0
        out = np.zeros((_LEAF, _LEAF), np.float64)
        for at in range(0, len(common), _COLUMNS_AT_ONCE):
            some = common[at : at + _COLUMNS_AT_ONCE]
            self.place[some] = np.arange(1, len(some) + 1)
            dense = []
            for row, token in sides:
                column = self.place[token]
                dense.append(np.zeros((_LEAF, len(some) + 1), np.float32))
                dense[-1][row, column] = 1
            out += dense[0][:, 1:] @ dense[1][:, 1:].T
            self.place[some] = 0
        return out.astype(np.int64)

    def links(self) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect the same sets as all such pairs would."""
        group, out = np.arange(len(self.order)), []
        for a, b in zip(*self.leaf_pairs(), strict=True):
            x, y = (np.arange(k * _LEAF, min((k + 1) * _LEAF, len(group))) for k in (a, b))
            if (group[x] == group[x[0]]).all() and (group[y] == group[x[0]]).all():
                continue
            size_x, size_y = self.sizes[x][:, None], self.sizes[y][None]
            i, j = np.nonzero(self._similar(self._overlaps(a, b)[: len(x), : len(y)], size_x, size_x, size_y, size_y))
            i, j = x[i], y[j]
            while len(i := i[new := group[i] != group[j]]):
                j = j[new]
                out.append((int(self.order[i[0]]), int(self.order[j[0]])))
                group[group == group[j[0]]] = group[i[0]]
        return out
