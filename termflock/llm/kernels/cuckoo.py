"""A vectorised cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500


class CuckooFilter:
    """An approximate membership filter backed by buckets of 16-bit fingerprints.

    Each key has two candidate buckets, and 0 marks an empty slot. There are no false negatives,
    and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, data: bytes):
        self.buckets = (
            np.frombuffer(data, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``keys``, with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialise the filter to the format accepted by the constructor."""
        return self.buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present."""
        fingerprints, slots = self._slots(keys)
        return (self.buckets.take(slots) == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter is full, in which case it must be rebuilt."""
        fingerprints, buckets = self._address(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per bucket, evicting a random entry if no slot is empty.
            targets, selected = np.unique(buckets, return_index=True)
            is_empty = self.buckets[targets] == 0
            random_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), random_slots
            )
            evicted = self.buckets[targets, slots]
            self.buckets[targets, slots], fingerprints[selected] = (
                fingerprints[selected],
                evicted,
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other_bucket(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one copy of each key.

        Deleting a key that was never inserted may remove another key's fingerprint.
        """
        fingerprints, slots = self._slots(keys)
        while len(fingerprints):
            matches = self.buckets.take(slots) == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            matched_slots = slots[np.arange(len(slots)), matches.argmax(axis=1)]
            slots_to_clear, done = np.unique(matched_slots, return_index=True)
            self.buckets.put(slots_to_clear, 0)
            fingerprints = np.delete(fingerprints, done)
            slots = np.delete(slots, done, axis=0)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 32) % 0xFFFF + 1).astype(np.uint16), keys & len(
            self.buckets
        ) - 1

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (buckets ^ fingerprints.astype(np.int64) * 0x5BD1E995 >> 7) & len(
            self.buckets
        ) - 1

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, primary = self._address(keys)
        candidates = np.column_stack(
            [primary, self._other_bucket(primary, fingerprints)]
        )
        return fingerprints, (
            candidates[:, :, None] * SLOTS_PER_BUCKET + np.arange(SLOTS_PER_BUCKET)
        ).reshape(-1, 2 * SLOTS_PER_BUCKET)
