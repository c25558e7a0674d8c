"""Minimal perfect hashing of 64-bit keys, with vectorized construction and lookup.

Uses the hash-and-displace scheme (Belazzougui, Botelho and Dietzfelbinger, 2009). The n keys are
hashed into n buckets. A multi-key bucket stores the first seed that maps all of its keys to free
slots, and a singleton bucket directly stores one of the remaining slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from vitalframe.llm.words import GOLDEN_GAMMA, sizes_to_offsets, mix64

ABSENT = -1


@dataclass(frozen=True)
class PerfectHash:
    """One or more hash tables that map each distinct key to its slot, its index in ``keys``.

    Table ``i`` covers the slots and ``pilots`` from ``bounds[i]`` to ``bounds[i + 1]``. A pilot is
    either a seed or the bitwise complement of a slot.
    """

    keys: np.ndarray
    pilots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a single table for the distinct values of ``keys``, independent of their order."""
        keys = np.unique(np.asarray(keys, np.int64))
        size = len(keys)
        buckets = _spread(keys, 0, size)
        bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        pilots = np.zeros(size, np.int32)
        slots = np.zeros(size, np.int64)
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == bucket_size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(
                -1, bucket_size
            )
            seed = 0
            while len(pending):
                seed += 1
                candidates = _spread(keys[pending], seed, size)
                fits = (_is_first_occurrence(candidates) & ~occupied[candidates]).all(
                    axis=1
                )
                slots[pending[fits]], occupied[candidates[fits]] = (
                    candidates[fits],
                    True,
                )
                pilots[buckets[pending[fits, 0]]] = seed
                pending = pending[~fits]
        is_singleton = bucket_sizes == 1
        slots[is_singleton] = np.flatnonzero(~occupied)
        pilots[buckets[is_singleton]] = ~slots[is_singleton]
        return cls(keys[np.argsort(slots)], pilots, sizes_to_offsets([size]))

    @classmethod
    def side_by_side(cls, keys: np.ndarray, pilots: np.ndarray, sizes: Sequence[int]):
        """Combine tables of the given ``sizes`` from their concatenated keys and pilots."""
        return cls(keys, pilots, sizes_to_offsets(sizes))

    def slots(self, keys: np.ndarray, table_ids: np.ndarray | int = 0) -> np.ndarray:
        """Look up each key's slot in its table. Matches are verified, so unknown keys get ABSENT."""
        if not len(self.keys):
            return np.full(len(keys), ABSENT)
        offsets = self.bounds[table_ids]
        sizes = self.bounds[table_ids + 1] - offsets
        pilots = self.pilots.take(offsets + _spread(keys, 0, sizes), mode="clip")
        slots = offsets + np.where(pilots < 0, ~pilots, _spread(keys, pilots, sizes))
        slots = np.minimum(slots, len(self.keys) - 1)
        return np.where(self.keys[slots] == keys, slots, ABSENT)


def _spread(
    keys: np.ndarray, seeds: np.ndarray | int, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash each key with its seed into the range [0, size)."""
    seeds, sizes = (np.atleast_1d(value).astype(np.uint64) for value in (seeds, sizes))
    hashes = mix64(keys.astype(np.uint64) + seeds * np.uint64(GOLDEN_GAMMA))
    return ((hashes >> 32) * sizes >> 32).view(np.int64)


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first occurrence of each value."""
    is_first = np.zeros(values.size, bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first.reshape(values.shape)
