"""Incrementally update category counts per country from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.entities import LOCATIONS, POSTS
from postlake.operators.decoding import decode_valid_lines
from postlake.plans.questions import as_category_counts
from postlake.sources.landing import stream_lines
from postlake.sources.store import TableStore
from postlake.streaming.pair_counts import update_pair_counts
from postlake.streaming.running import Target, await_queries, start_table_updates

CATEGORY_COUNTS = "category_counts"


def update_category_counts(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> None:
    """Ingest new post and location files and publish the updated counts.

    Each run is a streaming query that stops after processing all available data. Its checkpoint
    tracks processed files, so reruns and retries do not double-count.
    """
    lines_df = stream_lines(spark, landing_dir, [LOCATIONS.topic, POSTS.topic])
    records_df = decode_valid_lines(
        lines_df, [LOCATIONS, POSTS], ["country", "category"]
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        pairs_df = update_pair_counts(
            store, batch_df, "topic", {LOCATIONS: "country", POSTS: "category"}
        )
        store.replace(CATEGORY_COUNTS, as_category_counts(pairs_df, "country"))

    await_queries(
        start_table_updates(
            records_df, Target(output_dir), CATEGORY_COUNTS, process_batch
        )
    )


def read_category_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`update_category_counts`, or an empty DataFrame if none exists yet."""
    store = TableStore(spark, output_dir)
    if CATEGORY_COUNTS in store:
        return store.read(CATEGORY_COUNTS)
    return spark.createDataFrame(
        [], "country string, category string, category_count bigint"
    )
