"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabspark.llm.texts import lengths_to_offsets
from tabspark.plans.batches import splitmix64, to_vector

KEYS_PER_BUCKET = 2
TRIES_PER_STEP = 64


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Keys are hashed into small buckets, processed largest first. Each bucket gets the first displacement that maps
    all its keys to free slots. A single-key bucket stores a free slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        self._seed = next(
            seed
            for seed in count()
            if len(np.unique(_hash_keys(keys, seed))) == len(keys)
        )
        self._n_slots = len(keys)
        hashes = _hash_keys(keys, self._seed)
        self._displacements = self._displace(
            hashes, n_buckets=len(keys) // KEYS_PER_BUCKET + 1
        )
        self._keys_by_slot = pa.array(keys, pa.binary()).take(
            np.argsort(self._slots(hashes))
        )

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot, or -1 for unknown keys. Each lookup takes one probe and one comparison."""
        slots = self._slots(_hash_keys(keys, self._seed))
        is_member = pc.equal(
            self._keys_by_slot.take(slots), pa.array(keys, pa.binary())
        )
        return np.where(to_vector(is_member), slots, -1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        displacements = self._displacements[
            hashes % np.uint64(len(self._displacements))
        ]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (
            splitmix64(hashes + displacements.astype(np.uint64))
            % np.uint64(self._n_slots)
        ).astype(np.int64)

    def _displace(self, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        buckets = (hashes % np.uint64(n_buckets)).astype(np.int64)
        sizes = np.bincount(buckets, minlength=n_buckets)
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)
        displacements = np.zeros(n_buckets, np.int32)
        occupied = np.zeros(self._n_slots, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            for start in count(0, TRIES_PER_STEP):
                candidates = np.sort(
                    self._displaced(
                        bucket_hashes, np.arange(start, start + TRIES_PER_STEP)[:, None]
                    )
                )
                collision_free = ~occupied[candidates].any(axis=1) & (
                    candidates[:, 1:] != candidates[:, :-1]
                ).all(axis=1)
                if collision_free.any():
                    displacements[bucket] = start + collision_free.argmax()
                    occupied[candidates[collision_free.argmax()]] = True
                    break
        displacements[sizes == 1] = ~np.flatnonzero(~occupied)
        return displacements


def _hash_keys(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key, seed) for key in keys], np.uint64)
