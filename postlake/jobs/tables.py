"""Build derived tables shared by downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from postlake.entities import ENTITIES, LOCATIONS, POSTS, USERS
from postlake.operators.decoding import decode_valid_lines, decode_valid_records
from postlake.operators.pairing import get_distinct_versions
from postlake.operators.ranking import last_per_key
from postlake.operators.salting import salted_join
from postlake.operators.sequences import assign_range_blocks, with_lag_lead
from postlake.plans.audience import build_poster_sketches
from postlake.sources.scratch import ScratchTables, materialize
from postlake.sources.store import TableStore, publish_table

LATEST_POSTS = "latest_posts"
MERGED = "merged_records"
LINE_ORDER_COLUMNS = ["produced_at", "partition_id", "line_offset"]

_MERGED_COLUMNS = {
    ("post", POSTS.topic): ("title", "poster_name", "follower_count", "category"),
    ("location", LOCATIONS.topic): ("country", "timestamp"),
    ("user", USERS.topic): USERS.clean_columns,
}


def publish_post_facts(
    posts: DataFrame, locations: DataFrame, users: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``post_facts``: post versions joined to locations and users, partitioned by post year.

    Inputs are deduplicated before the joins, so the result needs no deduplication. Salted joins
    spread skewed keys (record numbers with many versions) across multiple tasks.
    """
    facts_df = get_distinct_versions(
        posts, ["poster_name", "category", "follower_count"]
    )
    location_versions_df = get_distinct_versions(
        locations, ["country", "timestamp", "post_year"]
    )
    user_versions_df = get_distinct_versions(
        users, ["user_name", "age_group", "year_joined"]
    )
    scratch = ScratchTables()
    joined_df = scratch.store(
        salted_join(facts_df, location_versions_df, "ind", how="left", steps=scratch)
    )
    facts_df = salted_join(
        joined_df, user_versions_df, "ind", how="left", steps=scratch
    )
    facts_df = facts_df.withColumnRenamed("timestamp", "post_time").hint(
        "rebalance", "post_year"
    )
    published_df = publish_table(
        facts_df, output_dir, "post_facts", partition_by=["post_year"]
    )
    scratch.keep_only()
    return published_df


def publish_poster_sketches(
    posts: DataFrame, locations: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``poster_sketches``: one mergeable sketch of distinct posters per country and year."""
    return publish_table(
        build_poster_sketches(posts, locations), output_dir, "poster_sketches"
    )


def merge_latest_posts(lines_df: DataFrame, output_dir: str) -> None:
    """Upsert a batch of topic lines into ``latest_posts``, keeping each post's latest version.

    Rows retain their source timestamp, partition and offset, so the merge is idempotent and batches
    can arrive out of order.
    """
    store = TableStore(lines_df.sparkSession, output_dir)
    posts = decode_valid_lines(lines_df, [POSTS], POSTS.clean_columns)
    updates_df = _get_latest_posts(
        posts.select("ind", *POSTS.clean_columns, *LINE_ORDER_COLUMNS)
    )
    store.merge(LATEST_POSTS, updates_df, _get_latest_posts)
    store.publish()


def read_latest_posts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`merge_latest_posts`, with one row per record number."""
    return TableStore(spark, output_dir).read(LATEST_POSTS, _get_latest_posts)


def _get_latest_posts(posts: DataFrame) -> DataFrame:
    return last_per_key(posts, "ind", LINE_ORDER_COLUMNS)


def publish_user_history(
    lines_df: DataFrame, output_dir: str, blocks: int | None = None
) -> DataFrame:
    """Publish ``user_history``: an SCD Type 2 table with one numbered row per user version."""
    tracked_values = struct(*USERS.clean_columns)
    updates_df = materialize(
        decode_valid_lines(lines_df, [USERS], USERS.clean_columns).distinct()
    )
    blocks_df = assign_range_blocks(updates_df, ["ind"], LINE_ORDER_COLUMNS, blocks)
    changes_df = (
        with_lag_lead(blocks_df, ["ind"], LINE_ORDER_COLUMNS, tracked_values)
        .filter(~tracked_values.eqNullSafe(col("previous")))
        .select(*blocks_df.columns)
    )
    history_df = with_lag_lead(
        changes_df, ["ind"], LINE_ORDER_COLUMNS, col("produced_at")
    ).select(
        "ind",
        col("position").cast("int").alias("version"),
        *USERS.clean_columns,
        col("produced_at").alias("valid_from"),
        col("next").alias("valid_to"),
    )
    return publish_table(history_df, output_dir, "user_history")


def publish_merged_records(
    lines_df: DataFrame, records_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``merged_records``: the latest post, location and user per record number.

    All of an entity's columns come from its latest batch or stream record, and its ``route``
    identifies the source. Ties prefer the stream, then the later position. All three entities are
    reduced in one aggregation, which avoids joins and combines duplicates before the shuffle.
    """
    columns = [
        name for entity_columns in _MERGED_COLUMNS.values() for name in entity_columns
    ]
    batch_df = decode_valid_lines(lines_df, ENTITIES, columns).selectExpr(
        "ind",
        "topic",
        *columns,
        "produced_at",
        "'batch' AS route",
        "partition_id",
        "line_offset",
    )
    stream_df = decode_valid_records(records_df, ENTITIES, columns).selectExpr(
        "ind", "stream_name", *columns, "arrived_at", "'stream'", "0", "sequence_number"
    )
    sort_key = struct("produced_at", "route", "partition_id", "line_offset")
    latest_exprs = (
        max_by(
            struct(*entity_columns, "route"), when(col("topic") == topic, sort_key)
        ).alias(kind)
        for (kind, topic), entity_columns in _MERGED_COLUMNS.items()
    )
    merged_df = (
        batch_df.union(stream_df)
        .groupBy("ind")
        .agg(*latest_exprs)
        .select(
            "ind",
            *(
                f"{kind}.{name}"
                for (kind, _), entity_columns in _MERGED_COLUMNS.items()
                for name in entity_columns
            ),
            *(
                col(f"{kind}.route").alias(f"{kind}_route")
                for kind, _ in _MERGED_COLUMNS
            ),
        )
    )
    return publish_table(
        merged_df.withColumnRenamed("timestamp", "post_time"), output_dir, MERGED
    )
