"""Point lookups on the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from postlake.entities import POSTS, Entity
from postlake.functions.values import null_if_any
from postlake.operators.combining import union_all
from postlake.operators.quantiles import get_values_at_ranks

# Bucket 64-bit keys 16 bits at a time, so each step sorts at most 65,536 rows per table.
_KEY_SHIFTS = (48, 32, 16)


def find_posts_by_id(
    source_posts: DataFrame, unique_id: str | None = None
) -> DataFrame:
    """Filter posts by ``unique_id`` (default: the maximum), with predicate pushdown to the scan."""
    if unique_id is None:
        unique_id = source_posts.agg(F.max(null_if_any(col("unique_id")))).first()[0]
    return source_posts.filter(col("unique_id") == unique_id).select(
        col(POSTS.key).alias("ind"), "unique_id", "title", "poster_name", "category"
    )


def get_keys_at_offset(
    sources: Mapping[Entity, DataFrame], row_offset: int | None = None
) -> DataFrame:
    """Return each table's key at an offset in key order, and whether it matches the posts key.

    The offset is zero-based and defaults to half the post count. ``ORDER BY ... OFFSET`` would
    send all skipped rows through one task, so the key is located from bucket counts instead.
    """
    if row_offset is None:
        row_offset = sources[POSTS].count() // 2
    keys = union_all(
        df.select(
            lit(entity.source_table).alias("table_name"), col(entity.key).alias("ind")
        )
        for entity, df in sources.items()
    )
    offset = lit(row_offset).cast("bigint")
    keys_at_offset = get_values_at_ranks(
        keys.withColumn("weight", lit(1)),
        ["table_name"],
        "ind",
        buckets=[shiftright("ind", shift) for shift in _KEY_SHIFTS],
        places=lambda _: {"row": offset + 1},
    )
    post_key = F.max(when(col("table_name") == POSTS.source_table, col("ind")))
    table_keys = collect_list(struct("table_name", offset.alias("row_offset"), "ind"))
    return (
        keys_at_offset.select(inline(table_keys), post_key.alias("post_key"))
        .withColumn("matches_post", col("ind").eqNullSafe(col("post_key")))
        .drop("post_key")
    )
