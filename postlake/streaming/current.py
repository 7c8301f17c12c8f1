"""Streaming upserts into tables with one row per record ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import POSTS, USERS
from postlake.operators.decoding import decode_valid_records
from postlake.operators.ranking import first_per_key, last_per_key
from postlake.session import cached
from postlake.sources.store import TableStore
from postlake.streaming.running import Target, start_table_updates, read_matching_rows

FIRST_POSTS = "first_posts"
CURRENT_USERS = "current_users"


def start_first_posts(records: DataFrame, target: Target) -> StreamingQuery:
    """Deduplicate posts, keeping the record with the lowest sequence number for each.

    The table's own key column serves as the deduplication state. ``dropDuplicates`` would keep
    whichever duplicate a task saw first, and with a watermark its state would expire.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        if FIRST_POSTS not in store:
            store.merge(
                FIRST_POSTS, _get_first_posts(batch_df), _get_first_posts, sort_by="ind"
            )
            return
        with cached(_get_first_posts(batch_df)) as first_posts:
            existing_keys = read_matching_rows(
                store, FIRST_POSTS, first_posts, "ind"
            ).selectExpr("ind AS kept_ind", "sequence_number AS kept_sequence")
            is_duplicate = expr("ind = kept_ind AND sequence_number >= kept_sequence")
            updates_df = first_posts.join(existing_keys, is_duplicate, "left_anti")
            store.merge(FIRST_POSTS, updates_df, _get_first_posts, sort_by="ind")

    posts = decode_valid_records(records, [POSTS], POSTS.clean_columns)
    columns = ["ind", "sequence_number", "arrived_at", *POSTS.clean_columns]
    return start_table_updates(
        posts.select(*columns), target, FIRST_POSTS, process_batch
    )


def read_first_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated posts written by :func:`start_first_posts`."""
    return TableStore(spark, folder).read(FIRST_POSTS, _get_first_posts)


def _get_first_posts(posts: DataFrame) -> DataFrame:
    return first_per_key(posts, "ind", ["sequence_number"])


def start_current_users(records: DataFrame, target: Target) -> StreamingQuery:
    """Maintain each user record's latest version, by sequence number, and its delivery count."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.merge(CURRENT_USERS, _get_latest_users(batch_df), _get_latest_users)

    users = decode_valid_records(records, [USERS], USERS.clean_columns).select(
        "ind", *USERS.clean_columns, "sequence_number", lit(1).alias("deliveries")
    )
    return start_table_updates(users, target, CURRENT_USERS, process_batch)


def read_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_current_users`."""
    return TableStore(spark, folder).read(CURRENT_USERS, _get_latest_users)


def _get_latest_users(users: DataFrame) -> DataFrame:
    return last_per_key(
        users, "ind", ["sequence_number"], deliveries=F.sum("deliveries")
    )
