"""An FM-index over an integer sequence, with batched phrase search."""

from __future__ import annotations

import numpy as np

from termflock.llm.kernels.arrays import run_start_mask

SAMPLE_STEP = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends with a unique sentinel symbol.

    Uses prefix doubling. The first sort compares as many symbols as fit in one integer. Each later
    pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, n)
    keys = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-offset] |= symbols[offset:]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    tied = np.arange(n)
    ranks = np.empty(n, np.int64)
    while True:
        is_run_start = run_start_mask(keys)
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        if not len(tied):
            return suffixes
        starts = suffixes[tied]
        keys = ranks[starts] * n + ranks[starts + prefix_length]
        order = np.argsort(keys)
        suffixes[tied], keys, prefix_length = (
            starts[order],
            keys[order],
            2 * prefix_length,
        )


class FmIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, plus a sampled suffix array.

    The tree is stored level by level (a wavelet matrix), least significant bit first. This puts
    the leaves in symbol order, so following ranks from root to leaf gives the last-to-first (LF)
    mapping. ``bits`` holds one packed row per level and a final row marking the sampled suffixes.
    """

    def __init__(self, length: int, bits: np.ndarray, samples: np.ndarray):
        self.length = length
        self.bits = bits.reshape(-1, length // 64 + 1)
        self.samples = samples
        self._levels = range(len(self.bits) - 1)
        popcounts = np.bitwise_count(self.bits)
        self._ones_before = np.cumsum(popcounts, axis=1, dtype=np.int64) - popcounts
        self._zeros = length - popcounts.sum(axis=1, dtype=np.int64)

    @classmethod
    def build(cls, symbols: np.ndarray) -> FmIndex:
        """Index a sequence that ends with a unique sentinel symbol."""
        suffixes = build_suffix_array(symbols)
        bwt, bit_vectors = symbols[suffixes - 1], []
        for level in range(int(symbols.max()).bit_length()):
            bit_vectors.append(is_one := (bwt & (1 << level)) != 0)
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])
        bit_vectors.append(is_sampled := suffixes % SAMPLE_STEP == 0)
        packed = np.packbits(bit_vectors, axis=1, bitorder="little")
        padded = np.pad(
            packed, [(0, 0), (0, 8 * (len(symbols) // 64 + 1) - packed.shape[1])]
        )
        return cls(
            len(symbols), padded.view(np.uint64), suffixes[is_sampled].astype(np.int32)
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the phrases ``symbols[start:start + length]`` by backward search.

        Returns each phrase's first row in the suffix array and its occurrence count.
        A negative symbol matches nothing.
        """
        intervals = np.tile([[0], [self.length]], len(starts))
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            rows = intervals[:, active]
            for level in self._levels:
                rows = self._descend(level, rows, symbol >> level & 1)
            intervals[:, active] = rows = rows * (symbol >= 0)
            active = active[(rows[0] < rows[1]) & (n_matched < lengths[active])]
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix in ``rows``.

        Applies the LF mapping to each row until it reaches a sampled suffix.
        """
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._bit(-1, rows)
            positions[pending[is_sampled]] = (
                self.samples[self._rank(-1, rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = self._descend(level, rows, self._bit(level, rows))
        return positions

    def _descend(self, level: int, rows: np.ndarray, bit: np.ndarray) -> np.ndarray:
        ones_before = self._rank(level, rows)
        return np.where(bit, self._zeros[level] + ones_before, rows - ones_before)

    def _rank(self, level: int, rows: np.ndarray) -> np.ndarray:
        word = rows >> 6
        low_mask = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[level][word] + np.bitwise_count(
            self.bits[level][word] & low_mask
        )

    def _bit(self, level: int, rows: np.ndarray) -> np.ndarray:
        return self.bits[level][rows >> 6] >> (rows & 63).astype(np.uint64) & 1 == 1
