"""Hashing and packing utilities for NumPy integer arrays."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the seeded, bijective SplitMix64 mixing function."""
    values = values + np.uint64(GOLDEN_RATIO_64 * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class RollingHasher:
    """Hash any subarray in constant time. Equal subarrays have equal hashes, even across arrays."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, GOLDEN_RATIO_64, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[1:], out=self._sums[1:])
        self._rewind = np.uint64(pow(GOLDEN_RATIO_64, -len(values), 2**64))

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        # The prefix sum difference includes a factor of base**start, which the other factors cancel.
        scaled_sums = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][
            starts
        ]
        return mix64(scaled_sums * self._rewind, seed)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers with a byte shuffle so that unused high bytes compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and pack integers that are sorted in ascending order."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return unpack(packed).cumsum()
