"""Count hashed features across a corpus and give each block the global counts of its features.

Using one row per feature would require two shuffles, each many times the size of the text. Instead,
blocks exchange packed feature lists, as in a butterfly all-reduce. At each level, a block
partitions its features by hash range and sends each range to one partner, which sums the counts it
receives. After the last level, every block holds the totals for one range, and totals greater than
one are sent back along the reverse path.

A feature therefore costs about six bytes per level. Regardless of corpus size or feature skew, no
group has more rows than a block has partners, or substantially more features than a single block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from postlake.llm.arrays import (
    sizes_to_offsets,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from postlake.llm.batches import arrow_schema, to_arrow_table

_FEATURE_LIST_SCHEMA = "receiver int, sender int, features binary, counts binary"


@dataclass(frozen=True)
class ButterflyTopology:
    """Message routing between blocks. A block ID has one base-``partners`` digit per level."""

    partners: int
    levels: int

    @classmethod
    def joining(cls, min_blocks: int, max_partners: int) -> ButterflyTopology:
        """Build a topology with at least ``min_blocks`` blocks, minimizing levels, then partners."""
        if max_partners < 2:
            raise ValueError("a block needs at least two partners")
        levels = next(n for n in count(1) if max_partners**n >= min_blocks)
        partners = bisect_left(
            range(max_partners), min_blocks, 1, key=lambda n: n**levels
        )
        return cls(partners, levels)

    @property
    def blocks(self) -> int:
        return self.partners**self.levels

    def lists(
        self, sender: int, level: int, features: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Range-partition sorted features and their counts among the sender's partners at a level.

        A receiver ID takes its first ``level`` digits from the hash range and the rest from the
        sender ID.
        """
        stride = self.partners ** (self.levels - level)
        hash_ranges = (features >> np.uint64(32)) * np.uint64(
            self.partners**level
        ) >> np.uint64(32)
        range_ids, sizes = np.unique(hash_ranges, return_counts=True)
        for range_id, start, size in zip(
            range_ids.tolist(), sizes_to_offsets(sizes), sizes
        ):
            receiver = range_id * stride + sender % stride
            chunk = slice(start, start + size)
            yield receiver, sender, pack_sorted(features[chunk]), pack(counts[chunk])


class FeatureTotals:
    """Lookup of corpus-wide counts for a block's features, built from the responses it received."""

    def __init__(self, responses: pa.Table):
        features, counts, _ = _unpacked(responses)
        order = np.argsort(features)
        self._features = features[order]
        self._counts = counts[order]

    def of(self, features: np.ndarray) -> np.ndarray:
        if not self._features.size:
            return np.ones(len(features), np.uint64)
        indices = np.minimum(
            np.searchsorted(self._features, features), len(self._features) - 1
        )
        return np.where(self._features[indices] == features, self._counts[indices], 1)


def count_features(
    by_block: GroupedData,
    extract_features: Callable[[pa.Table], np.ndarray],
    topology: ButterflyTopology,
) -> GroupedData:
    """Return each block's responses, to cogroup with its rows and read via :class:`FeatureTotals`.

    The input must be grouped by a ``block`` ID less than ``topology.blocks``. ``extract_features``
    must return uniformly distributed 64-bit hashes for a block's rows, one per occurrence to count.
    """
    schema = arrow_schema(_FEATURE_LIST_SCHEMA)

    def send_local_counts(block: pa.Table) -> pa.Table:
        local_counts = np.unique(extract_features(block), return_counts=True)
        return to_arrow_table(
            topology.lists(block["block"][0].as_py(), 1, *local_counts), schema
        )

    return _compute_responses(
        by_block.applyInArrow(send_local_counts, _FEATURE_LIST_SCHEMA), topology, 1
    )


def _compute_responses(
    feature_lists: DataFrame, topology: ButterflyTopology, level: int
) -> GroupedData:
    """Compute the responses to one level's feature lists, grouped by the original sender."""
    schema = arrow_schema(_FEATURE_LIST_SCHEMA)
    by_receiver = feature_lists.groupBy("receiver")

    def forward_partial_counts(received: pa.Table) -> pa.Table:
        features, counts, _ = _unpacked(received)
        unique_features, inverse = np.unique(features, return_inverse=True)
        block_id = received["receiver"][0].as_py()
        sums = np.bincount(inverse, counts)
        return to_arrow_table(
            topology.lists(block_id, level + 1, unique_features, sums), schema
        )

    def aggregate_totals(received: pa.Table) -> pa.Table:
        features, counts, offsets = _unpacked(received)
        inverse = np.unique(features, return_inverse=True)[1]
        totals = np.bincount(inverse, counts)[inverse]
        return to_arrow_table(
            _build_response_rows(received, features, totals, offsets), schema
        )

    def propagate_totals(received: pa.Table, responses: pa.Table) -> pa.Table:
        features, _, offsets = _unpacked(received)
        return to_arrow_table(
            _build_response_rows(
                received, features, FeatureTotals(responses).of(features), offsets
            ),
            schema,
        )

    if level == topology.levels:
        return by_receiver.applyInArrow(aggregate_totals, _FEATURE_LIST_SCHEMA).groupBy(
            "receiver"
        )
    next_responses = _compute_responses(
        by_receiver.applyInArrow(forward_partial_counts, _FEATURE_LIST_SCHEMA),
        topology,
        level + 1,
    )
    return (
        by_receiver.cogroup(next_responses)
        .applyInArrow(propagate_totals, _FEATURE_LIST_SCHEMA)
        .groupBy("receiver")
    )


def _unpacked(feature_lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack feature lists into concatenated features, counts and per-list offsets."""
    features = [
        unpack_sorted(packed)
        for packed in feature_lists["features"].to_pylist() or [b""]
    ]
    counts = [unpack(packed) for packed in feature_lists["counts"].to_pylist() or [b""]]
    return (
        np.concatenate(features),
        np.concatenate(counts),
        sizes_to_offsets(list(map(len, counts))),
    )


def _build_response_rows(
    received: pa.Table, features: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    block_id = received["receiver"][0].as_py()
    for sender, start, end in zip(received["sender"].to_pylist(), offsets, offsets[1:]):
        duplicate_indices = start + np.flatnonzero(totals[start:end] > 1)
        if duplicate_indices.size:
            yield sender, block_id, pack_sorted(features[duplicate_indices]), pack(
                totals[duplicate_indices]
            )
