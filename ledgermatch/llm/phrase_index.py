"""FM-index over the words of a shard: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of every suffix, by prefix doubling; only suffixes that still tie are sorted again."""
    n = len(values)
    ordered = np.sort(values)
    rank = np.searchsorted(ordered, values)
    tied = np.flatnonzero(np.searchsorted(ordered, values, "right") - rank > 1)
    width = 1
    while len(tied):
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)], -1)
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        group = rank[tied]
        at = np.arange(len(tied))
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_pair = new_group | np.r_[True, after[1:] != after[:-1]]
        pair_start = np.maximum.accumulate(np.where(new_pair, at, 0))
        rank[tied] = group + pair_start - np.maximum.accumulate(np.where(new_group, at, 0))
        alone = new_pair & np.r_[new_pair[1:], True]
        tied, width = tied[~alone], width * 2
    return rank


class WaveletTree:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            ones = symbols >> bit & 1
            self.levels.append((bit, len(symbols) - int(ones.sum()), np.r_[0, np.cumsum(ones)].astype(np.int32)))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before its position."""
        start, end = np.zeros_like(position), position
        for bit, zeros, ones in self.levels:
            right = (symbol >> bit & 1).astype(bool)
            start, end = (np.where(right, zeros + ones[i], i - ones[i]) for i in (start, end))
        return end - start


class PhraseIndex:
    """FM-index of a sequence of words, numbered from 1; 0 separates runs that no phrase may cross."""

    def __init__(self, words: np.ndarray):
        separators = words == 0
        # each separator is a letter of its own, so equal runs end in different ones
        rank = suffix_ranks(np.where(separators, np.cumsum(separators), words + separators.sum()))
        suffix = np.empty_like(rank)
        suffix[rank] = np.arange(len(rank))
        self.before = np.where(suffix > 0, words[suffix - 1], 0)
        self.tree = WaveletTree(self.before)
        self.first = np.searchsorted(np.sort(words), np.arange(int(words.max(initial=0)) + 2))
        # positions are kept for every eighth word and for the starts of runs, where no step back leads on
        self.sampled = (suffix % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sample_no, self.samples = np.cumsum(self.sampled) - 1, suffix[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low`` to ``high`` (exclusive) of the suffixes that start with each phrase.

        Phrases are rows of word numbers, padded with 0 on the left.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for column in phrases.T[::-1]:
            going = np.flatnonzero((column > 0) & (low < high))
            symbol = column[going]
            known = symbol < len(self.first) - 1
            high[going[~known]] = low[going[~known]]
            going, symbol = going[known], symbol[known]
            low[going], high[going] = self._step(symbol, low[going]), self._step(symbol, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row's suffix: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(going := np.flatnonzero(~self.sampled[rows])):
            rows[going] = self._step(self.before[rows[going]], rows[going])
            steps[going] += 1
        return self.samples[self.sample_no[rows]] + steps
