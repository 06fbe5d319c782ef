"""A cuckoo filter: compact approximate set membership with deletion and no false negatives."""

import random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.8
MAX_EVICTIONS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit hash in one of two buckets. 0 marks a free slot.

    The false positive rate is about 1 in 10,000. Only hashes in the filter may be removed.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET))

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing `hashes`, with spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / (SLOTS_PER_BUCKET * MAX_LOAD_FACTOR)).bit_length()
        )
        while not (cuckoo := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))).add(
            hashes
        ):
            num_buckets *= 2
        return cuckoo

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._places(hashes)
        candidate_slots = np.hstack(
            [
                self.buckets[primary_buckets],
                self.buckets[self._other(primary_buckets, fingerprints)],
            ]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, bucket in zip(*self._places(hashes)):
            if self.buckets[bucket].all():
                bucket = self._other(bucket, fingerprint)
            for _ in range(MAX_EVICTIONS):
                slots = self.buckets[bucket]
                slot = (
                    rng.randrange(SLOTS_PER_BUCKET) if slots.all() else slots.argmin()
                )
                fingerprint, slots[slot] = int(slots[slot]), fingerprint
                if not fingerprint:
                    break
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        for fingerprint, bucket in zip(*self._places(hashes)):
            if fingerprint not in self.buckets[bucket]:
                bucket = self._other(bucket, fingerprint)
            self.buckets[bucket, self.buckets[bucket].tolist().index(fingerprint)] = 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (hashes >> 32).astype(np.int64) % 0xFFFF + 1
        return fingerprints, hashes.astype(np.int64) & (len(self.buckets) - 1)

    def _other(self, bucket, fingerprint):
        """Return a fingerprint's alternate bucket, given either of its two buckets."""
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & (len(self.buckets) - 1)
