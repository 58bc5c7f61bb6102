"""A run-length grammar over a sequence of words that answers how far two places agree.

Recompression builds it: rounds of block compression, where equal neighbours become one
symbol, take turns with rounds of pair compression, where a symbol of one half of the
alphabet followed by one of the other half becomes a new symbol.  Equal stretches of
words are compressed alike but for a few symbols at their ends, so two places are
compared with a few steps in every layer.
"""

from __future__ import annotations

import numpy as np

MIX = 0x9E3779B97F4A7C15


def _halves(symbols: np.ndarray, salt: int) -> np.ndarray:
    """Which half of the alphabet each symbol is in; every round splits the alphabet anew."""
    return ((symbols.astype(np.uint64) + np.uint64(salt)) * np.uint64(MIX) >> np.uint64(40 + salt % 20)) & np.uint64(1) == 1


class WordGrammar:
    """Layers of symbols; a symbol of one layer stands for a block or a pair of the layer below.

    ``words`` are numbers from 0 on.  The first and the last must occur nowhere else, so
    that no comparison runs over an end.
    """

    def __init__(self, words: np.ndarray):
        self.symbols = [words.astype(np.int32)]
        self.first: list[np.ndarray] = []  # for each symbol its first child, and one entry more for the end
        self.parent: list[np.ndarray] = []
        self.blocks: list[bool] = []  # whether the layer above holds blocks, or pairs
        names, salt = int(words.max(initial=0)) + 1, 0
        while len(self.symbols[-1]) > 1:
            names = self._compress_pairs(self._compress_blocks(names), salt)
            salt += 1

    def _add(self, starts: np.ndarray, changed: np.ndarray, keys: np.ndarray, names: int, blocks: bool) -> int:
        """A layer whose symbols begin at ``starts``; those in ``changed`` get one new name for each different key."""
        below = self.symbols[-1]
        different, name = np.unique(keys, return_inverse=True)
        symbols = below[starts]
        symbols[changed] = names + name
        begins = np.zeros(len(below), np.int32)
        begins[starts[1:]] = 1
        self.symbols.append(symbols)
        self.first.append(np.append(starts, len(below)).astype(np.int32))
        self.parent.append(np.cumsum(begins, dtype=np.int32))
        self.blocks.append(blocks)
        return names + len(different)

    def _compress_blocks(self, names: int) -> int:
        below = self.symbols[-1]
        starts = np.flatnonzero(np.append(True, below[1:] != below[:-1]))
        if len(starts) == len(below):
            return names
        lengths = np.diff(starts, append=len(below))
        changed = np.flatnonzero(lengths > 1)
        keys = below[starts[changed]].astype(np.int64) * (len(below) + 1) + lengths[changed]
        return self._add(starts, changed, keys, names, True)

    def _compress_pairs(self, names: int, salt: int) -> int:
        below = self.symbols[-1]
        left = _halves(below, salt)
        heads = np.flatnonzero(left[:-1] & ~left[1:])
        if not len(heads):
            return names
        keep = np.ones(len(below), bool)
        keep[heads + 1] = False
        starts = np.flatnonzero(keep)
        keys = below[heads].astype(np.int64) * names + below[heads + 1]
        return self._add(starts, np.searchsorted(starts, heads), keys, names, False)

    def _step(self, layer: int, a: np.ndarray, b: np.ndarray, way: int) -> tuple[np.ndarray, np.ndarray]:
        """Move places with equal symbols on by what both have left of their block, or by one within a pair."""
        if not self.blocks[layer]:
            return a + way, b + way
        first, parent = self.first[layer], self.parent[layer]
        if way > 0:
            left = np.minimum(first[parent[a] + 1] - a, first[parent[b] + 1] - b)
        else:
            left = np.minimum(a - first[parent[a]], b - first[parent[b]]) + 1
        return a + way * left, b + way * left

    def extent(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words agree from places ``a`` and ``b`` on: rightwards for ``way`` 1, leftwards for -1.

        Each pair of places must differ.
        """
        start, a, b = a, a.copy(), b.copy()
        live, stopped = np.arange(len(a)), []
        for layer in range(len(self.first)):  # climb for as long as both places agree
            symbols, first, parent = self.symbols[layer], self.first[layer], self.parent[layer]
            ready, differ = [], []
            while len(live):
                x, y = a[live], b[live]
                if way > 0:
                    aligned = (first[parent[x]] == x) & (first[parent[y]] == y)
                else:
                    aligned = (first[parent[x] + 1] == x + 1) & (first[parent[y] + 1] == y + 1)
                same = symbols[x] == symbols[y]
                ready.append(live[aligned])
                differ.append(live[~aligned & ~same])
                live = live[~aligned & same]
                a[live], b[live] = self._step(layer, a[live], b[live], way)
            stopped.append(np.concatenate([live, *differ]))
            live = np.concatenate([live, *ready])
            a[live], b[live] = parent[a[live]], parent[b[live]]
        for layer in range(len(self.first) - 1, -1, -1):  # and go down to the first word that differs
            symbols, first = self.symbols[layer], self.first[layer]
            if way > 0:
                a[live], b[live] = first[a[live]], first[b[live]]
            else:
                a[live], b[live] = first[a[live] + 1] - 1, first[b[live] + 1] - 1
            agree = live
            while len(agree := agree[symbols[a[agree]] == symbols[b[agree]]]):
                a[agree], b[agree] = self._step(layer, a[agree], b[agree], way)
            live = np.concatenate([live, stopped[layer]])
        return (a - start) * way
