"""An FM-index over the words of a text collection, with numpy.

The index finds all places of a phrase by backward search: from its last word
to its first, the rows of the sorted suffixes that begin with the phrase so
far narrow down by two rank queries per word.  A wavelet matrix over the
Burrows-Wheeler transform answers these.  Rows are turned into places in the
text by stepping back to the next sampled suffix.  All queries are arrays:
many phrases are searched, and many rows located, at once.
"""

from __future__ import annotations

import numpy as np

SEGMENT_WORDS = 256
SAMPLE_EVERY = 8


class BitRanks:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self._words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Ones before position ``i``."""
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[i >> 6] + np.bitwise_count(self._words[i >> 6] & low)


class WaveletMatrix:
    """A sequence of symbols with rank queries, one bit array per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self._levels = []
        symbols = symbols.astype(np.uint32)
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> np.uint32(bit) & np.uint32(1)).astype(bool)
            self._levels.append((bit, BitRanks(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before position ``i``."""
        start = np.zeros_like(i)
        for bit, ranks, zeros in self._levels:
            one = (symbol >> bit & 1).astype(bool)
            start_ones, end_ones = ranks.ones(start), ranks.ones(i)
            start = np.where(one, zeros + start_ones, start - start_ones)
            i = np.where(one, zeros + end_ones, i - end_ones)
        return i - start

    def symbol_and_rank(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at position ``i`` and its occurrences before it."""
        symbol, start = np.zeros_like(i), np.zeros_like(i)
        for _, ranks, zeros in self._levels:
            one = ranks.at(i)
            start_ones, end_ones = ranks.ones(start), ranks.ones(i)
            start = np.where(one, zeros + start_ones, start - start_ones)
            i = np.where(one, zeros + end_ones, i - end_ones)
            symbol = symbol << 1 | one
        return symbol, i - start


def sort_suffixes(symbols: np.ndarray, largest: int) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the depth sorted so far.

    Every suffix must differ from all others before the sequence ends, which
    separators of their own ensure.
    """
    bits = max(1, int(largest).bit_length())
    depth = max(1, 63 // bits)
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    key = np.zeros(len(symbols), np.int64)
    for k in range(depth):
        key = key << bits | padded[k : k + len(symbols)]
    order = np.argsort(key)
    begins = _group_starts(key[order])
    rank = np.empty(len(symbols), np.int64)
    rank[order] = begins
    shared = _shared(begins)
    open_rows, open_suffixes = np.flatnonzero(shared), order[shared]
    while len(open_rows):
        # Rows of one group lie together; only their order among themselves is open.
        key = rank[open_suffixes] << 32 | rank[open_suffixes + depth]
        turn = np.argsort(key)
        open_suffixes = open_suffixes[turn]
        order[open_rows] = open_suffixes
        begins = open_rows[_group_starts(key[turn])]
        rank[open_suffixes] = begins
        shared = _shared(begins)
        open_rows, open_suffixes = open_rows[shared], open_suffixes[shared]
        depth *= 2
    return order


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each item of a sorted array, the position of the first equal one."""
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def _shared(begins: np.ndarray) -> np.ndarray:
    """Which items have an equal neighbour."""
    same = begins[1:] == begins[:-1]
    return np.r_[same, False] | np.r_[False, same]


class FmIndex:
    """Index of documents given as word ids in a row and their word counts.

    Documents are cut into segments that overlap by one word less than the
    longest phrase, so every occurrence lies whole in a segment and equal
    documents differ soon enough when suffixes are sorted.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, vocabulary: int, longest: int):
        counts = -(-sizes // SEGMENT_WORDS)
        document = np.repeat(np.arange(len(sizes)), counts)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        inside = (np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT_WORDS
        start = begins[document] + inside
        length = np.minimum(begins[document + 1] - start, SEGMENT_WORDS + longest - 1)
        # Each segment is followed by a separator of its own, smaller than any word.
        ends = np.cumsum(length + 1)
        where = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length - 1 - start, length + 1)
        text = ids[np.minimum(where, len(ids) - 1)] + len(start)
        text[ends - 1] = np.arange(len(start))
        self._places = where
        order = sort_suffixes(text, len(start) + vocabulary) if len(text) else np.zeros(0, np.int64)
        words = np.maximum(text - len(start) + 1, 0)  # separators become 0
        before = words[order - 1]
        self._matrix = WaveletMatrix(before, vocabulary)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=vocabulary + 1))])
        offset = np.arange(len(text)) - np.repeat(ends - length - 1, length + 1)
        sampled = (offset % SAMPLE_EVERY == 0)[order]
        self._sampled, self._samples = BitRanks(sampled), order[sampled]
        self._size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows (``low`` to ``high``, exclusive) of each phrase; one phrase of word ids per line.

        A phrase with an unknown word (-1) has an empty range.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.where((phrases < 0).any(axis=1), 0, self._size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero(low < high)
            word = column[live] + 1
            low[live] = self._first[word] + self._matrix.rank(word, low[live])
            high[live] = self._first[word] + self._matrix.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions, in the ids given, of the suffixes in ``rows``."""
        found = np.empty(len(rows), np.int64)
        open_at, steps = np.arange(len(rows)), 0
        while len(open_at):
            hit = self._sampled.at(rows)
            found[open_at[hit]] = self._samples[self._sampled.ones(rows[hit])] + steps
            open_at, rows = open_at[~hit], rows[~hit]
            if len(rows):
                word, rank = self._matrix.symbol_and_rank(rows)
                rows = self._first[word] + rank
            steps += 1
        return self._places[found]
