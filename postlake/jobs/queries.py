"""Run the batch jobs on a dataset directory, writing output to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from postlake.entities import ENTITIES, LOCATIONS, POSTS, USERS, Entity
from postlake.jobs import analysis, erasure, screening, tables
from postlake.operators.cleaning import flatten_coordinates
from postlake.operators.combining import union_all
from postlake.operators.decoding import with_column_computed_once
from postlake.operators.envelopes import describe_record, wrap_record
from postlake.plans.audience import estimate_distinct_posters
from postlake.session import run_concurrently
from postlake.sources.delimited import read_delimited, write_delimited
from postlake.sources.landing import land_lines, read_lines
from postlake.sources.scratch import new_scratch_path
from postlake.sources.store import TableStore
from postlake.sources.tables import (
    read_clean,
    read_raw_tables,
    read_source_tables,
    read_repartitioned,
    read_table,
    stream_table,
)
from postlake.streaming.running import Target, await_queries
from postlake.streaming.transport import start_cleaning


def batch_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline: land and clean the topics, publish the reports and list their rows."""
    landing_dir = _write_landing_files(spark, data_dir, *ENTITIES)
    store = analysis.analyse(spark, landing_dir, new_scratch_path(spark, "reports"))
    return analysis.summarize_reports(store)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean posts table from the post topic's JSON landing files."""
    return _load(spark, data_dir, POSTS)


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean locations table from the location topic's JSON landing files."""
    return flatten_coordinates(_load(spark, data_dir, LOCATIONS))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean users table from the user topic's JSON landing files."""
    return _load(spark, data_dir, USERS)


def _write_landing_files(spark: SparkSession, data_dir: str, *entities: Entity) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    topic_filter = col("topic").isin([entity.topic for entity in entities])
    land_lines(
        read_table(spark, data_dir, "topic_lines").filter(topic_filter),
        landing_dir,
        "all",
    )
    return landing_dir


def _load(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    landing_dir = _write_landing_files(spark, data_dir, entity)
    store = analysis.load_tables(
        spark, landing_dir, new_scratch_path(spark, "clean"), [entity]
    )
    return store.read(entity.name)


def csv_export_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source posts to CSV and read them back."""
    posts_df = read_table(spark, data_dir, POSTS.source_table)
    path = new_scratch_path(spark, "export")
    write_delimited(posts_df, path)
    return read_delimited(spark, path, posts_df.schema)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic lines and return them with their rejection reasons."""
    lines_df = read_repartitioned(spark, data_dir, "topic_lines")
    store = screening.quarantine_lines(lines_df, new_scratch_path(spark, "screened"))
    return store.read(screening.QUARANTINE)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with values that cleaning would silently null or analyses would misclassify."""
    raw_tables = read_raw_tables(spark, data_dir)
    return screening.publish_validation_findings(
        raw_tables, new_scratch_path(spark, "findings")
    )


def post_facts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized fact table of posts joined to their locations and users."""
    clean_tables = read_clean(spark, data_dir, *ENTITIES)
    return tables.publish_post_facts(*clean_tables, new_scratch_path(spark, "facts"))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of changes to each user record's name, age and join date."""
    lines_df = read_repartitioned(spark, data_dir, "topic_lines")
    return tables.publish_user_history(lines_df, new_scratch_path(spark, "history"))


def approx_distinct_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posters per country and year, and over all years, from stored sketches."""
    clean_tables = read_clean(spark, data_dir, POSTS, LOCATIONS)
    sketches_df = tables.publish_poster_sketches(
        *clean_tables, new_scratch_path(spark, "sketches")
    )
    return estimate_distinct_posters(sketches_df)


def answers_from_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the eight analysis questions from both the batch and the streaming clean tables."""

    def compute_answers(route: str) -> DataFrame:
        tables_dir = new_scratch_path(spark, route)
        if route == "batch":
            analysis.refresh(
                spark,
                _write_landing_files(spark, data_dir, *ENTITIES),
                tables_dir,
                retries=0,
            )
        else:
            records_df = stream_table(spark, data_dir, "stream_records")
            await_queries(*start_cleaning(records_df, Target(tables_dir)))
        store = analysis.publish_reports(
            spark, tables_dir, new_scratch_path(spark, "answers")
        )
        summary_df = analysis.summarize_reports(store, analysis.ANSWER_REPORTS)
        return summary_df.select(lit(route).alias("route"), "*")

    return union_all(run_concurrently(compute_answers, ("batch", "stream")))


def merge_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest post, location and user per record number across batch and stream inputs."""
    input_tables = (
        read_repartitioned(spark, data_dir, name)
        for name in ("topic_lines", "stream_records")
    )
    return tables.publish_merged_records(
        *input_tables, new_scratch_path(spark, "merged")
    )


def erase_user_records(
    spark: SparkSession, data_dir: str, condition: str = erasure.MINORS_CONDITION
) -> DataFrame:
    """Erase matching users and return before and after row counts per table and record number."""
    store_before = TableStore(spark, new_scratch_path(spark, "clean"))
    clean_tables = zip(
        (entity.name for entity in ENTITIES), read_clean(spark, data_dir, *ENTITIES)
    )
    run_concurrently(lambda table: store_before.replace(*table), clean_tables)
    store_before.publish()
    erasure.erase_users(spark, store_before.folder, condition)

    is_old = col("is_old")
    keys_df = union_all(
        store.read(name).select(
            lit(name).alias("table_name"),
            "ind",
            lit(store is store_before).alias("is_old"),
        )
        for store in (store_before, TableStore(spark, store_before.folder))
        for name in store.table_names()
    )
    return keys_df.groupBy("table_name", "ind").agg(
        count_if(is_old).alias("rows_before"), count_if(~is_old).alias("rows_after")
    )
