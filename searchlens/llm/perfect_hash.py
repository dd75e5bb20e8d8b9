"""Minimal perfect hashing by hash-and-displace, based on Belazzougui et al., "Hash, Displace, and Compress" (2009).

Keys are hashed into buckets of two on average. Each bucket stores a pilot, the seed that hashes its keys to free
slots. A singleton bucket stores its key's slot directly, encoded as a negative pilot. ``n`` keys therefore fill
exactly ``n`` slots, pilots cost two bytes per key, and a slot lookup takes one read.
"""

from collections.abc import Callable

import numpy as np

from searchlens.llm.hashing import seeded_hash

PILOT_DTYPE = np.dtype("<i4")

_BUCKET_SEED = 1 << 40


def pilot_count(n_slots: int) -> int:
    """Return the number of pilots for a table with ``n_slots`` slots."""
    return n_slots // 2 + 1


def _assign_buckets(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (seeded_hash(keys, _BUCKET_SEED) % np.uint64(pilot_count(n_slots))).astype(
        np.int64
    )


def _displace(keys: np.ndarray, pilots: int | np.ndarray, n_slots: int) -> np.ndarray:
    return (seeded_hash(keys, pilots) % np.uint64(n_slots)).astype(np.int64)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute pilots for distinct integer keys, largest buckets first, vectorised over buckets of equal size."""
    n_slots = len(keys)
    if len(np.unique(keys)) < n_slots:
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = _assign_buckets(keys, n_slots)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(pilot_count(n_slots), PILOT_DTYPE)
    is_free = np.ones(n_slots, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = buckets[sizes == size][::size]
        pending_keys = keys[sizes == size].reshape(-1, size)
        seed = 0
        while len(pending):
            target_slots = _displace(pending_keys, seed, n_slots)
            candidates = np.flatnonzero(is_free[target_slots].all(axis=1))
            _, first_indices = np.unique(target_slots[candidates], return_index=True)
            placed = candidates[
                np.bincount(first_indices // size, minlength=len(candidates)) == size
            ]
            pilots[pending[placed]], is_free[target_slots[placed]] = seed, False
            pending = np.delete(pending, placed)
            pending_keys = np.delete(pending_keys, placed, axis=0)
            seed = seed + 1
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots


def find_slots(
    keys: np.ndarray, n_slots: int, read_pilots: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each key's slot. ``read_pilots`` fetches pilots by index. An unknown key maps to another key's slot."""
    pilots = read_pilots(_assign_buckets(keys, n_slots))
    return np.where(pilots < 0, ~pilots, _displace(keys, pilots, n_slots))
