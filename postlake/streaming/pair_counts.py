"""Running counts over a join whose two sides may arrive arbitrarily far apart.

A stream-stream join would emit every pair: n * m rows for a record ID delivered n times on one side
and m on the other. Instead, each side is stored as pre-aggregated counts, and a batch adds only the
pairs that it completes: new with new, new with stored, and stored with new.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlake.entities import Entity
from postlake.operators.combining import union_all
from postlake.operators.pairing import (
    join_version_counts,
    sum_weights,
    count_version_deliveries,
)
from postlake.sources.store import TableStore
from postlake.streaming.running import near_keys

PARTNERS = "partners"
PAIR_COUNTS = "pair_counts"


def update_pair_counts(
    store: TableStore,
    batch_df: DataFrame,
    topic_column: str,
    column_by_entity: Mapping[Entity, str],
) -> DataFrame:
    """Merge a batch of two entities' records and return the cumulative pair counts as ``weight``.

    ``topic_column`` identifies each row's entity; ``column_by_entity`` gives its grouping column.
    """

    def split_by_entity(counts_df: DataFrame) -> list[DataFrame]:
        return [
            counts_df.filter(col(topic_column) == entity.topic).select(
                "ind", column, "weight"
            )
            for entity, column in column_by_entity.items()
        ]

    stored_counts = store.read(PARTNERS) if PARTNERS in store else None
    batch_counts = count_version_deliveries(
        batch_df, [topic_column, *column_by_entity.values()]
    )
    new_counts = store.merge(PARTNERS, batch_counts, sum_weights, sort_by="ind")
    new_left, new_right = split_by_entity(new_counts)
    pair_deltas = [join_version_counts(new_left, new_right)]
    if stored_counts is not None:
        old_left, old_right = split_by_entity(
            near_keys(stored_counts, new_counts, "ind")
        )
        pair_deltas += [
            join_version_counts(new_left, old_right),
            join_version_counts(old_left, new_right),
        ]
    store.merge(PAIR_COUNTS, sum_weights(union_all(pair_deltas)), sum_weights)
    return store.read(PAIR_COUNTS, sum_weights)
