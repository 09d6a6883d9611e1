"""Word shingle sets stored as sorted arrays of 64-bit hashes, and their bitmap signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from termflock.llm.kernels import arrays
from termflock.llm.kernels.words import WHITESPACE, split_words, window_counts

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts. ``members`` indexes the sorted ``distinct`` hashes."""

    distinct: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
        """Build the set of distinct ``width``-word shingles for each text.

        A shorter text produces a single shingle, or none if it has no words.
        """
        hashes, row_indices = _hash_shingles(texts, width)
        order = np.argsort(hashes)
        is_run_start = arrays.run_start_mask(hashes := hashes[order])
        packed_keys = np.sort(row_indices[order] << 32 | np.cumsum(is_run_start) - 1)
        packed_keys = packed_keys.compress(arrays.run_start_mask(packed_keys))
        offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return cls(hashes.compress(is_run_start), packed_keys & 0xFFFFFFFF, offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    @property
    def hashes(self) -> np.ndarray:
        """The concatenated hashes of all sets, in ascending order within each set."""
        return self.distinct[self.members]

    def only(self, mask: np.ndarray) -> ShingleSets:
        """Return a copy in which the sets not selected by ``mask`` are empty."""
        members = self.members.compress(np.repeat(mask, self.sizes))
        return ShingleSets(
            self.distinct, members, arrays.lengths_to_offsets(self.sizes * mask)
        )

    def signatures(self) -> pa.Array:
        """Return a bitmap per set, where each shingle flips one bit. Widths are powers of two."""
        min_bits = np.maximum(SIGNATURE_BITS_PER_SHINGLE * self.sizes, 64)
        widths = (self.sizes > 0) * 2 ** np.ceil(np.log2(min_bits)).astype(np.int64)
        offsets = arrays.lengths_to_offsets(widths)
        row_indices = arrays.offsets_to_row_indices(self.bounds)
        bit_indices = offsets[row_indices] + (
            self.hashes.view(np.int64) & widths[row_indices] - 1
        )
        bitmaps = np.zeros(offsets[-1] // 64, np.int64)
        np.bitwise_xor.at(bitmaps, bit_indices >> 6, 1 << (bit_indices & 63))
        return arrays.pack(bitmaps, offsets // 64)


def pairwise_hamming_distances(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Return the Hamming distance between every pair of ``left`` and ``right`` signatures.

    The distance is a lower bound on the size of the sets' symmetric difference: shared shingles
    flip the same bits in both signatures, and any other shingle changes at most one bit. The bound
    still holds after wider signatures are XOR-folded to the narrowest width.
    """
    n_words = min(map(len, left + right)) // 8

    def xor_fold(signatures: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(signatures), np.uint64).reshape(-1, n_words)
        offsets = arrays.lengths_to_offsets(
            [len(signature) // 8 // n_words for signature in signatures]
        )
        return np.ascontiguousarray(np.bitwise_xor.reduceat(rows, offsets[:-1]).T)

    left_folded = xor_fold(left)[:, :, None]
    right_folded = xor_fold(right)[:, None, :]
    distances = np.zeros((len(left), len(right)), np.int32)
    step = max(2**16 // distances.size, 1)
    for start in range(0, n_words, step):
        differing_bits = (
            left_folded[start : start + step] ^ right_folded[start : start + step]
        )
        distances += np.bitwise_count(differing_bits).sum(axis=0, dtype=np.int32)
    return distances


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays of distinct values."""
    return int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.bounds[1:], width - 1), 0
    )
    window_hashes = padded.copy()
    for offset in range(1, width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= ODD_MULTIPLIER
        window_hashes[:-offset] += padded[offset:]
    counts = window_counts(words.counts, width)
    row_indices = np.arange(len(texts))
    starts = arrays.concat_ranges(words.bounds[:-1] + row_indices * (width - 1), counts)
    return window_hashes[starts], np.repeat(row_indices, counts)
