"""An FM-index over a sequence of word ids, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

# Suffix array sampling interval: only positions that are multiples of this are stored.
SAMPLE_STRIDE = 16


class FmIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the sequence.

    A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(symbols)
        is_sampled = order % SAMPLE_STRIDE == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._preceding = _WaveletTree(symbols[order - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase in ``symbols``.

        Uses backward search, stopping early for any phrase whose row range becomes empty.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        remaining = lengths.copy()
        active = np.arange(len(starts))
        while len(
            active := active[(remaining[active] > 0) & (low[active] < high[active])]
        ):
            remaining[active] -= 1
            next_symbols = symbols[starts[active] + remaining[active]]
            bounds = self._preceding.sorted_place(
                next_symbols, np.stack([low[active], high[active]])
            )
            low[active], high[active] = bounds * (
                (next_symbols > 0) & (next_symbols <= self._largest)
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STRIDE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.follow(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique zero sentinel.

    Suffixes are first sorted by as many leading symbols as fit in an int64. Remaining ties are
    resolved by prefix doubling.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bit_width
        keys[: size - shift] |= symbols[shift:]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self._words)
        self._before = counts.cumsum(dtype=np.int64) - counts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class _WaveletTree:
    """A pointerless wavelet tree: each level is one bit vector, with left children first.

    Branching on the least significant bit first leaves the leaves sorted by symbol. A single
    traversal therefore yields the sum of a symbol's rank and the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((_RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its occurrences before its position."""
        for bit, (bits, left_size) in enumerate(self._levels):
            rank = bits.rank(positions)
            positions = np.where(symbols >> bit & 1, left_size + rank, positions - rank)
        return positions

    def follow(self, positions: np.ndarray) -> np.ndarray:
        """Return the stable-sort index of the symbol at each position (the LF mapping)."""
        for bits, left_size in self._levels:
            rank = bits.rank(positions)
            positions = np.where(bits.at(positions), left_size + rank, positions - rank)
        return positions
