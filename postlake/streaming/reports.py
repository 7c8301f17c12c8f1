"""Small aggregate tables that are updated incrementally as records arrive.

No watermark is set, so late records are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    octet_length,
    struct,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import LOCATIONS, POSTS, USERS
from postlake.operators.cleaning import with_dimensions
from postlake.operators.decoding import decode_records, decode_valid_records
from postlake.operators.ranking import top_n_per_group
from postlake.plans import questions
from postlake.session import cached
from postlake.sources.store import TableStore, unchanged
from postlake.streaming.pair_counts import update_pair_counts
from postlake.streaming.running import Target, start_table_updates, near_keys

TOP_CATEGORIES = "top_category_by_country"
MEDIAN_FOLLOWERS = "median_followers_by_age"
USERS_JOINED = "users_joined_by_year"
HOURLY_VOLUME = "hourly_volume"
SEEN_KEYS = "seen_keys"
TRENDING = "trending_categories"


def start_top_categories(records: DataFrame, target: Target) -> StreamingQuery:
    """Maintain the most popular categories for each country."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        pair_counts = update_pair_counts(
            store, batch_df, "stream_name", {LOCATIONS: "country", POSTS: "category"}
        )
        counts = questions.as_category_counts(pair_counts, "country")
        store.replace(TOP_CATEGORIES, questions.top_categories(counts, "country"))

    valid_df = decode_valid_records(
        records, [LOCATIONS, POSTS], ["country", "category"]
    )
    return start_table_updates(valid_df, target, TOP_CATEGORIES, process_batch)


def start_median_followers(records: DataFrame, target: Target) -> StreamingQuery:
    """Maintain the exact median follower count per age group using a running histogram."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        column_by_entity = {USERS: "age_group", POSTS: "follower_count"}
        histogram = update_pair_counts(store, batch_df, "stream_name", column_by_entity)
        store.replace(
            MEDIAN_FOLLOWERS, questions.median_followers(histogram, ["age_group"])
        )

    valid_df = decode_valid_records(records, [USERS, POSTS], ["age", "follower_count"])
    return start_table_updates(valid_df, target, MEDIAN_FOLLOWERS, process_batch)


def start_users_joined(records: DataFrame, target: Target) -> StreamingQuery:
    """Maintain counts of user records and distinct record keys by year joined."""
    users = with_dimensions(decode_valid_records(records, [USERS], ["date_joined"]))
    return _start_running_totals(
        users, ["year_joined"], target, USERS_JOINED, number_users_joined=count("*")
    )


def start_hourly_volume(records: DataFrame, target: Target) -> StreamingQuery:
    """Maintain record, byte, invalid record and distinct key counts per stream and arrival hour."""
    hourly_df = decode_records(records).select(
        "stream_name",
        window("arrived_at", "1 hour")["start"].alias("window_start"),
        "ind",
        octet_length("data").alias("bytes"),
    )
    return _start_running_totals(
        hourly_df,
        ["stream_name", "window_start"],
        target,
        HOURLY_VOLUME,
        record_count=count("*"),
        byte_count=F.sum("bytes"),
        unusable_count=count_if(col("ind").isNull()),
    )


def hourly_health(volume_df: DataFrame) -> DataFrame:
    """Replace ``distinct_keys`` in the hourly volume with the redelivery count, ``repeat_count``."""
    repeat_count = col("record_count") - col("unusable_count") - col("distinct_keys")
    return volume_df.withColumn("repeat_count", repeat_count).drop("distinct_keys")


def start_trending(
    records: DataFrame, target: Target, hours: int = 6, places: int = 3
) -> StreamingQuery:
    """Maintain the top ``places`` categories per window of ``hours`` hours, sliding every hour.

    Spark holds the counts in state and emits those updated by each batch. Counts never decrease, so
    a category can only enter the top N in a batch that emits it. Merging the emitted counts with the
    stored top N is therefore sufficient.
    """
    rank_categories = partial(_rank_window_categories, places=places)

    def process_batch(store: TableStore, counts: DataFrame) -> None:
        store.merge(TRENDING, rank_categories(counts), rank_categories)

    counts = (
        decode_valid_records(records, [POSTS], ["category"])
        .filter(col("category").isNotNull())
        .groupBy(window("arrived_at", f"{hours} hours", "1 hour"), "category")
        .agg(count("*").alias("record_count"))
        .select(col("window.start").alias("window_start"), "category", "record_count")
    )
    return start_table_updates(
        counts, target, TRENDING, process_batch, output_mode="update"
    )


def read_trending(spark: SparkSession, folder: str, places: int = 3) -> DataFrame:
    """Read the top categories written by :func:`start_trending`. Pass the same ``places`` to both."""
    return TableStore(spark, folder).read(
        TRENDING, partial(_rank_window_categories, places=places)
    )


def _rank_window_categories(counts: DataFrame, places: int) -> DataFrame:
    latest_counts = counts.groupBy("window_start", "category").agg(
        F.max("record_count").alias("record_count")
    )
    order_by = [desc("record_count"), "category"]
    return top_n_per_group(
        latest_counts, ["window_start"], order_by, places, "category_place"
    )


def _start_running_totals(
    stream_df: DataFrame,
    group_cols: Sequence[str],
    target: Target,
    table_name: str,
    **aggs: Column,
) -> StreamingQuery:
    """Maintain running totals and an exact ``distinct_keys`` count per group.

    Structured Streaming does not support exact distinct counts, so the keys seen in each group are
    stored in a table, and each batch counts only the new keys it adds.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Wrap the grouping columns in a struct to make the join null-safe.
            keys_df = batch_df.filter(col("ind").isNotNull())
            keys_df = keys_df.select(
                "ind", struct(*group_cols).alias("group")
            ).distinct()
            if SEEN_KEYS in store:
                seen_keys_df = near_keys(store.read(SEEN_KEYS), batch_df, "ind")
                keys_df = keys_df.join(seen_keys_df, ["ind", "group"], "left_anti")
            new_keys_df = store.merge(SEEN_KEYS, keys_df, unchanged, sort_by="ind")
            subtotals = batch_df.groupBy(*group_cols).agg(
                *(expr.alias(name) for name, expr in aggs.items())
            )
            subtotals = subtotals.unionByName(
                new_keys_df.selectExpr("group.*", "1L AS distinct_keys"), True
            )
            if table_name in store:
                subtotals = subtotals.unionByName(store.read(table_name))
            sum_exprs = (
                zeroifnull(F.sum(name)).alias(name) for name in [*aggs, "distinct_keys"]
            )
            store.replace(table_name, subtotals.groupBy(*group_cols).agg(*sum_exprs))

    return start_table_updates(stream_df, target, table_name, process_batch)
