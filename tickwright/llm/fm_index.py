"""An FM-index over word numbers, built and searched with numpy."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class _Bits:
    """A bit vector with constant-time counts of set bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def count(self, end: np.ndarray) -> np.ndarray:
        """Set bits in front of each position."""
        word, low = end >> 6, (end & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << low) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; zeros end a stretch and differ from each other."""
    n = len(text)
    ends = text == 0
    rank = text + int(ends.sum()) - 1
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        fresh = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == n - 1 or step >= n:
            return order


class FMIndex:
    """Index of a text of positive word numbers in which a zero ends every stretch.

    The Burrows-Wheeler transform of the text is kept as a wavelet tree, one bit vector for
    each bit of a word number. Patterns are searched backwards, all of them at once. Every
    eighth position and each start of a stretch is sampled; other occurrences are located by
    walking back to a sampled one.
    """

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        column = text[order - 1]
        self.n = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (column >> bit & 1).astype(np.uint8)
            self.levels.append((bit, _Bits(bits), int(len(bits) - bits.sum())))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.sampled = _Bits(sampled)
        self.positions = order[sampled]

    def _rank(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before ``end``."""
        start = np.zeros_like(end)
        for bit, bits, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            a, b = bits.count(start), bits.count(end)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start

    def _word(self, row: np.ndarray) -> np.ndarray:
        word = np.zeros_like(row)
        for _, bits, zeros in self.levels:
            one = bits.get(row)
            before = bits.count(row)
            word = word * 2 + one
            row = np.where(one, zeros + before, row - before)
        return word

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each pattern (padded rows of word numbers)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            word = patterns[live, lengths[live] - back]
            known = word < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, word = live[known], word[known]
            low[live], high[live] = (self.first[word] + self._rank(word, x[live]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            here = self.sampled.get(rows[live])
            done = live[here]
            found[done] = self.positions[self.sampled.count(rows[done])] + steps[done]
            live = live[~here]
            word = self._word(rows[live])
            rows[live] = self.first[word] + self._rank(word, rows[live])
            steps[live] += 1
        return found
