"""A compressed index of word sequences that finds passages by backward search."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))[:-1].astype(np.int32)

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletTree:
    """A sequence of numbers that counts any number before any place, one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray, digits: int):
        self._levels = []
        for digit in range(digits - 1, -1, -1):
            ones = (values >> digit) & 1
            self._levels.append((digit, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each number stands before its place."""
        start = np.zeros(len(numbers), np.int64)
        for digit, bits, zeros in self._levels:
            one = ((numbers >> digit) & 1).astype(bool)
            low, high = bits.rank(start), bits.rank(places)
            start = np.where(one, zeros + low, start - low)
            places = np.where(one, zeros + high, places - high)
        return places - start


class PassageIndex:
    """An FM-index over many passages, for matches of exactly ``n`` words.

    Suffixes are sorted by their first ``n`` words, as deep as any search goes.
    The smallest label of the passages that hold a match comes with it.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, labels: np.ndarray, n: int):
        """``words`` holds the passages' word hashes end to end."""
        self.n = n
        self._known, codes = np.unique(words, return_inverse=True)
        # One 0 after each passage keeps matches from reaching over its end.
        text = np.zeros(len(words) + len(lengths), np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        text[np.arange(len(words)) + owner] = codes + 1
        ranks, depth = text, 1
        while 2 * depth < n:
            ranks = self._deeper(ranks, depth)
            depth *= 2
        shorter = self._deeper(ranks, n - 1 - depth)
        ranks = self._deeper(ranks, n - depth)
        order = np.argsort(ranks, kind="stable")
        self._bwt = WaveletTree(text[order - 1], int(len(self._known)).bit_length())
        self._first = np.searchsorted(text[order], np.arange(len(self._known) + 2))
        self._low, self._high = self._bounds(shorter[order])
        owners = np.repeat(np.arange(len(lengths)), lengths + 1)
        starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        self._least = np.minimum.reduceat(labels[owners][order], starts)
        self._match = np.cumsum(np.diff(ranks[order], prepend=-1) != 0) - 1

    @staticmethod
    def _deeper(ranks: np.ndarray, step: int) -> np.ndarray:
        """Order of suffixes by ``step`` more words than ``ranks`` compares."""
        if step == 0:
            return ranks
        later = np.concatenate((ranks[step:], np.zeros(step, np.int64)))
        return np.unique(ranks * (int(ranks.max()) + 1) + later, return_inverse=True)[1]

    @staticmethod
    def _bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every place the range of suffixes that agree with it in all but the last word of a match."""
        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        which = np.cumsum(np.diff(classes, prepend=-1) != 0) - 1
        return starts[which].astype(np.int32), np.append(starts[1:], len(classes))[which].astype(np.int32)

    def least_labels(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each run of ``n`` words of passages that the index holds, the smallest label of all passages with that run.

        Each passage is read backwards. A full match first drops its last word,
        then takes in the word before it, so every word costs one step.
        """
        codes = np.searchsorted(self._known, words) + 1
        ends = np.cumsum(lengths)
        runs = lengths - self.n + 1
        out = np.zeros(int(runs.sum()), np.int64)
        out_ends = np.cumsum(runs)
        by_length = np.argsort(-lengths, kind="stable")
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self._low), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = by_length[: np.searchsorted(-lengths[by_length], -step, side="right")]
            a, b = low[active], high[active]
            if step > self.n:
                a, b = self._low[a], self._high[a]
            word = codes[ends[active] - step]
            low[active] = a = self._first[word] + self._bwt.rank(word, a)
            high[active] = self._first[word] + self._bwt.rank(word, b)
            if step >= self.n:
                out[out_ends[active] - 1 - (step - self.n)] = self._least[self._match[a]]
        return out
