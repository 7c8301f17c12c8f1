"""Weighted MinHash by improved consistent weighted sampling, and weighted Jaccard similarity.

Each sample selects a feature and a quantized level of its weight, so that two vectors collide on a
sample with probability equal to their similarity, ``sum(min) / sum(max)`` (Ioffe, "Improved
consistent sampling, weighted minhash and L1 sketching", 2010).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from postlake.llm.arrays import concatenated_ranges, mix64, sizes_to_offsets

_MAX_CHUNK_CELLS = 1 << 15


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of ``num_hashes`` samples for hashed features with positive weights."""
    columns = np.arange(num_hashes)
    multipliers = (
        mix64(np.arange(5 * num_hashes, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(5, -1)
        | 1
    )
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    chunk_size = max(_MAX_CHUNK_CELLS // num_hashes, 1)
    for start in range(0, len(features), chunk_size):
        chunk = features[start : start + chunk_size]
        log_weights = np.log(weights[start : start + chunk_size]).astype(np.float32)[
            :, None
        ]
        u1, u2, u3, u4, beta = (
            _hash_to_uniform(mix64(chunk, n), row) for n, row in enumerate(multipliers)
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        levels = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (levels - beta + 1)
        min_rows = log_a.argmin(axis=0)
        level = levels[min_rows, columns].astype(np.int64).view(np.uint64)
        signature = np.where(
            log_a[min_rows, columns] < min_log_a,
            chunk[min_rows] + mix64(level),
            signature,
        )
        min_log_a = np.minimum(min_log_a, log_a[min_rows, columns])
    return signature


def compute_band_hashes(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band, salted by position so different bands do not match."""
    salted = mix64(
        signature + mix64(np.arange(len(signature), dtype=np.uint64), seed=1)
    )
    return salted.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def merge_similar_groups(
    features: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    totals: np.ndarray,
    group_ids: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge groups linked by two vectors with exact weighted Jaccard of at least ``threshold``.

    ``totals`` may include the weight of features that no other vector has. Two vectors are compared
    only if they are still in different groups and the upper bound from their weight sums meets the
    threshold. A merged group takes the group id of the earlier vector.
    """
    sizes = np.array([len(vector) for vector in features])
    offsets = sizes_to_offsets(sizes)
    values = np.concatenate(weights).astype(np.int64)
    weight_sums = np.add.reduceat(values, offsets[:-1])
    feature_ids = np.unique(np.concatenate(features), return_inverse=True)[1]
    dense_weights = np.zeros(len(feature_ids), np.int64)
    group_ids = group_ids.copy()

    def filter_similar(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps / (totals[row] + totals[candidates] - overlaps) >= threshold
        ]

    for row in range(len(group_ids) - 1):
        candidates = row + 1 + np.flatnonzero(group_ids[row + 1 :] != group_ids[row])
        candidates = filter_similar(
            row, candidates, np.minimum(weight_sums[row], weight_sums[candidates])
        )
        if not candidates.size:
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        indices = concatenated_ranges(offsets[candidates], sizes[candidates])
        dense_weights[feature_ids[row_slice]] = values[row_slice]
        minima = np.minimum(dense_weights[feature_ids[indices]], values[indices])
        dense_weights[feature_ids[row_slice]] = 0
        matches = filter_similar(
            row,
            candidates,
            np.add.reduceat(minima, sizes_to_offsets(sizes[candidates])[:-1]),
        )
        group_ids[np.isin(group_ids, group_ids[matches])] = group_ids[row]
    return group_ids


def _hash_to_uniform(features: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each (feature, sample) pair to a deterministic value in the open interval (0, 1)."""
    low = features.astype(np.uint32)
    high = (features >> np.uint64(32)).astype(np.uint32)
    bits = low[:, None] * multipliers + high[:, None]
    bits ^= bits >> np.uint32(16)
    bits *= multipliers[::-1]
    odd_top_bits = (bits >> np.uint32(8) | np.uint32(1)).view(np.int32)
    return odd_top_bits.astype(np.float32) * np.float32(2**-24)
