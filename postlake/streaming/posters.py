"""Per-poster sessionization and follower count change tracking over the post stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import POSTS
from postlake.functions.json_text import decode_utf8
from postlake.functions.posts import is_known_poster
from postlake.functions.values import (
    exact_scaled_count,
    interval,
    parse_integer,
    parse_scaled_count,
    time_bucket,
)
from postlake.operators.combining import join_lookup
from postlake.operators.decoding import decode, decode_valid_records
from postlake.operators.ranking import last_per_key
from postlake.operators.sequences import assign_range_blocks, with_lag_lead
from postlake.session import cached
from postlake.sources.store import TableStore
from postlake.streaming.running import (
    Target,
    start_table_updates,
    near_keys,
    read_matching_rows,
)

SESSIONS = "poster_sessions"
FOLLOWER_CHANGES = "follower_steps"
LAST_READINGS = "last_follower_readings"

SESSION_GAP = timedelta(minutes=30)
_POSTER_KEYS = ["bucket", "poster_name"]
_READING_COLUMNS = [*_POSTER_KEYS, "sequence_number", "follower_count"]


def start_sessions(
    records: DataFrame, target: Target, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each poster's posts, starting a new session after inactivity longer than ``gap``.

    Posts in the same gap-sized time slot share a session, so they are pre-aggregated per slot
    before the shuffle and even the most active poster has few rows to sort. A batch's sessions are
    then merged with the stored ones, where a late post may bridge two sessions. ``session_window``
    could only do that by re-emitting every session for each batch.
    """
    arrival = col("arrived_at")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        slot_aggregates = batch_df.groupBy(
            "poster_name", time_bucket(arrival, gap)
        ).agg(
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
            count("*").alias("record_count"),
        )
        store.merge(
            SESSIONS,
            _merge_sessions(slot_aggregates, gap),
            partial(_merge_sessions, gap=gap),
        )

    posts = decode_valid_records(records, [POSTS], ["poster_name"]).select(
        "poster_name", arrival
    )
    return start_table_updates(
        posts.filter(is_known_poster(col("poster_name"))),
        target,
        SESSIONS,
        process_batch,
    )


def read_sessions(
    spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read all sessions, including open ones. Use the same ``gap`` as :func:`start_sessions`."""
    return TableStore(spark, folder).read(SESSIONS, partial(_merge_sessions, gap=gap))


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    poster_window = Window.partitionBy("poster_name").orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        poster_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", col("first_arrival") > previous_end + interval(gap)
        )
        .withColumn("session", count_if("after_pause").over(poster_window))
        .groupBy("poster_name", "session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def start_follower_changes(
    records: DataFrame, target: Target, blocks: int | None = None
) -> StreamingQuery:
    """Compare each parseable follower count with the poster's previous one, in sequence order.

    A batch normally needs only its posters' latest readings. For an out-of-order record it also
    looks up the stored transition that spans the record. Only transitions to and from new records
    are written. Both tables are sorted by a hash of the poster, so lookups skip other posters.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        with cached(batch_df):
            readings = batch_df.withColumn("is_new", lit(True))
            if LAST_READINGS in store:
                adjacent_readings = _load_adjacent_readings(store, batch_df).withColumn(
                    "is_new", lit(False)
                )
                readings = readings.unionByName(adjacent_readings)
            with cached(readings):
                transitions = _compute_follower_changes(readings, blocks)
                store.merge(
                    FOLLOWER_CHANGES,
                    transitions,
                    _keep_nearest_predecessor,
                    sort_by="bucket",
                )
            store.merge(
                LAST_READINGS,
                _get_latest_readings(batch_df),
                _get_latest_readings,
                sort_by="bucket",
            )

    post_records = records.filter(col("stream_name") == POSTS.topic)
    posts = decode(
        post_records,
        decode_utf8(col("data")),
        [POSTS.key, "poster_name", "follower_count"],
    )
    valid_posts = posts.filter(
        parse_integer(col(POSTS.key)).isNotNull()
        & is_known_poster(col("poster_name"))
        & parse_scaled_count(col("follower_count")).isNotNull()
    )
    readings = valid_posts.withColumn("bucket", xxhash64("poster_name")).select(
        *_READING_COLUMNS
    )
    return start_table_updates(readings, target, FOLLOWER_CHANGES, process_batch)


def read_follower_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transitions from :func:`start_follower_changes` where the exact count changed."""
    previous_count = col("previous.follower_count")
    current_count = col("follower_count")
    transitions = TableStore(spark, folder).read(
        FOLLOWER_CHANGES, _keep_nearest_predecessor
    )
    has_changed = (previous_count != current_count) & (
        exact_scaled_count(previous_count) != exact_scaled_count(current_count)
    )
    return transitions.filter(has_changed).select(
        "sequence_number",
        "poster_name",
        parse_scaled_count(previous_count).alias("previous_followers"),
        parse_scaled_count(current_count).alias("follower_count"),
    )


def _compute_follower_changes(readings: DataFrame, blocks: int | None) -> DataFrame:
    partition_by = ["poster_name"]
    order_by = ["sequence_number"]
    reading = struct("sequence_number", "follower_count", "is_new")
    return (
        with_lag_lead(
            assign_range_blocks(readings, partition_by, order_by, blocks),
            partition_by,
            order_by,
            reading,
        )
        .filter(col("is_new") | col("previous.is_new"))
        .select(
            *_READING_COLUMNS, col("previous").dropFields("is_new").alias("previous")
        )
    )


def _load_adjacent_readings(store: TableStore, batch_df: DataFrame) -> DataFrame:
    """Load a superset of the stored readings immediately before and after each batch record."""
    latest_readings = _get_latest_readings(
        read_matching_rows(store, LAST_READINGS, batch_df, *_POSTER_KEYS)
    )
    late_ranges = (
        join_lookup(
            batch_df,
            latest_readings.selectExpr(*_POSTER_KEYS, "sequence_number AS newest"),
            *_POSTER_KEYS,
        )
        .filter("sequence_number < newest")
        .groupBy(*_POSTER_KEYS)
        .agg(
            F.min("sequence_number").alias("start"),
            F.max("sequence_number").alias("end"),
        )
    )
    stored_transitions = near_keys(store.read(FOLLOWER_CHANGES), late_ranges, "bucket")
    endpoints = array(struct("sequence_number", "follower_count"), "previous")
    adjacent_readings = (
        join_lookup(stored_transitions, late_ranges, *_POSTER_KEYS)
        .filter(
            "sequence_number > start AND (previous IS NULL OR previous.sequence_number < end)"
        )
        .select(*_POSTER_KEYS, inline(array_compact(endpoints)))
    )
    return latest_readings.unionByName(adjacent_readings).distinct()


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return last_per_key(readings, "poster_name", ["sequence_number"])


def _keep_nearest_predecessor(steps: DataFrame) -> DataFrame:
    """Deduplicate each record's transitions, keeping the one from its nearest predecessor."""
    return last_per_key(steps, "sequence_number", ["previous.sequence_number"])
