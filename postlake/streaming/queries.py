"""Streaming queries that process all available data in a dataset directory, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import StreamingQuery

from postlake.entities import ENTITIES, LOCATIONS, POSTS, TOPICS, USERS, Entity
from postlake.operators.cleaning import flatten_coordinates
from postlake.operators.combining import union_all
from postlake.operators.envelopes import STREAM_PREFIX, describe_record
from postlake.sources.scratch import new_scratch_path
from postlake.sources.store import TableStore
from postlake.sources.tables import stream_table
from postlake.streaming import current, linking, posters, reports, transport
from postlake.streaming.running import Target, await_queries


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source tables as stream envelopes and return each with a payload summary."""
    target = Target(new_scratch_path(spark, "streams"))
    sources = {
        entity: stream_table(spark, data_dir, entity.source_table)
        for entity in ENTITIES
    }
    await_queries(*transport.start_publishing(sources, target))
    envelopes = union_all(
        spark.read.parquet(target.table(STREAM_PREFIX + topic)) for topic in TOPICS
    )
    parsed_df = envelopes.withColumn(
        "body", from_json("envelope", "Data map<string, string>")
    )
    return parsed_df.select(*envelopes.columns, *describe_record(col("body.Data")))


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the posts table from the post stream using the batch cleaning rules."""
    return _build_clean_table(spark, data_dir, POSTS)


def stream_clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locations table from the location stream using the batch cleaning rules."""
    return flatten_coordinates(_build_clean_table(spark, data_dir, LOCATIONS))


def stream_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users table from the user stream using the batch cleaning rules."""
    return _build_clean_table(spark, data_dir, USERS)


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, keeping the first delivery of each post."""
    posts = current.read_first_posts(
        spark, _run_stream_job(spark, data_dir, current.start_first_posts)
    )
    return posts.select(
        "ind",
        "sequence_number",
        "arrived_at",
        "title",
        "poster_name",
        "follower_count",
        "category",
    )


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed user records and return the latest version of each."""
    output_dir = _run_stream_job(spark, data_dir, current.start_current_users)
    return current.read_current_users(spark, output_dir)


def stream_link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed post to the location and user records that arrive within ten minutes."""
    return linking.read_linked(
        spark, _run_stream_job(spark, data_dir, linking.start_linking)
    )


def stream_unmatched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed posts whose location or user record does not arrive within ten minutes."""
    return linking.read_unmatched(
        spark, _run_stream_job(spark, data_dir, linking.start_unmatched)
    )


def stream_top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category of streamed posts in each country."""
    output_dir = _run_stream_job(spark, data_dir, reports.start_top_categories)
    return TableStore(spark, output_dir).read(reports.TOP_CATEGORIES)


def stream_users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed user records and distinct record keys by year joined."""
    output_dir = _run_stream_job(spark, data_dir, reports.start_users_joined)
    return TableStore(spark, output_dir).read(reports.USERS_JOINED)


def stream_median_followers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count per age group from the post and user streams."""
    output_dir = _run_stream_job(spark, data_dir, reports.start_median_followers)
    return TableStore(spark, output_dir).read(reports.MEDIAN_FOLLOWERS)


def stream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's hourly volume and counts of invalid and redelivered records."""
    output_dir = _run_stream_job(spark, data_dir, reports.start_hourly_volume)
    return reports.hourly_health(
        TableStore(spark, output_dir).read(reports.HOURLY_VOLUME)
    )


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per six-hour window, sliding every hour."""
    return reports.read_trending(
        spark, _run_stream_job(spark, data_dir, reports.start_trending)
    )


def stream_poster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each poster's streamed posts, splitting on gaps longer than 30 minutes."""
    return posters.read_sessions(
        spark, _run_stream_job(spark, data_dir, posters.start_sessions)
    )


def stream_follower_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each poster's follower count in the post stream."""
    output_dir = _run_stream_job(spark, data_dir, posters.start_follower_changes)
    return posters.read_follower_changes(spark, output_dir)


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, Target], StreamingQuery],
) -> str:
    """Run a job over the stream records and return its output directory."""
    target = Target(new_scratch_path(spark, "stream"))
    await_queries(start(stream_table(spark, data_dir, "stream_records"), target))
    return target.folder


def _build_clean_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    target = Target(new_scratch_path(spark, "clean"))
    records = stream_table(spark, data_dir, "stream_records")
    await_queries(*transport.start_cleaning(records, target, entities=[entity]))
    return TableStore(spark, target.folder).read(entity.name)
