"""Minimal perfect hashing of a fixed set of byte strings, using hash-and-displace."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtledger.llm.hashing import mix64, hash_values


class PerfectHash:
    """Maps each of n distinct keys to a unique slot from 0 to n - 1.

    Keys are hashed into n buckets. A bucket with several keys stores a seed that rehashes them all
    to free slots. A bucket with a single key stores the bitwise complement of a remaining slot.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_values(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("There must be at least one key, and none twice.")
        self._keys = keys
        self._displacements = np.zeros(len(keys), np.int64)
        buckets = self._reduced(hashes)
        bucket_size = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_size.max(), 1, -1):
            self._place(hashes[bucket_size == size], occupied)
        self._displacements[buckets[bucket_size == 1]] = ~np.flatnonzero(~occupied)
        self._key_in_slot = np.argsort(self.slots(keys))

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value. Values outside the key set map to an arbitrary slot."""
        hashes = hash_values(values)
        displacement = self._displacements[self._reduced(hashes)]
        rehashed_slots = self._reduced(mix64(hashes ^ displacement.view(np.uint64)))
        return np.where(displacement < 0, ~displacement, rehashed_slots)

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's key index, or -1 if absent, using one probe and one comparison."""
        index = self._key_in_slot[self.slots(values)]
        is_match = pc.equal(self._keys.take(index), values).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, index, -1)

    def _reduced(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._keys)).astype(np.int64)

    def _place(self, hashes: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive seeds until every bucket of these hashes is placed without collisions."""
        seeds = count()
        while len(hashes):
            seed = next(seeds)
            buckets = self._reduced(hashes)
            slots = self._reduced(mix64(hashes ^ seed))
            has_collision = occupied[slots] | (np.bincount(slots)[slots] > 1)
            is_placed = ~np.isin(buckets, buckets[has_collision])
            self._displacements[buckets[is_placed]] = seed
            occupied[slots[is_placed]] = True
            hashes = hashes[~is_placed]
