"""Vectorized 64-bit hashing of NumPy arrays, deterministic across machines."""

import numpy as np

from searchlens.llm.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def seeded_hash(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Hash integers using either a single seed or one seed per value."""
    salt = mix64(np.atleast_1d(seed).astype(np.uint64) + GOLDEN_GAMMA)
    return mix64(values.astype(np.uint64) * GOLDEN_GAMMA + salt)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of a byte array, eight bytes at a time. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_words(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        word = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(word + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tails = Ragged.ranges(
        np.ones(len(long_spans), np.int64), (lengths[long_spans] - 1) // 8
    )
    spans = long_spans[tails.owners]
    offsets = 8 * tails.values
    hashes[long_spans] += Ragged(
        hash_words(starts[spans] + offsets, lengths[spans] - offsets), tails.offsets
    ).sums()
    return hashes
