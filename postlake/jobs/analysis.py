"""Batch job that loads and cleans the landed topics and answers the eight analytics questions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from postlake.entities import ENTITIES, Entity
from postlake.operators.combining import union_all
from postlake.operators.pairing import count_pairs
from postlake.plans import questions
from postlake.session import run_concurrently
from postlake.sources.landing import load_topic
from postlake.sources.store import TableStore

log = logging.getLogger(__name__)

NamedTable = tuple[str, DataFrame]

MEDIAN_REPORTS = {
    "median_followers_by_age": ["age_group"],
    "median_followers_by_join_year": ["year_joined"],
    "median_followers_by_age_and_join_year": ["age_group", "year_joined"],
}
REPORTS = (
    "category_max_pair_by_country",
    "category_counts_by_year",
    "follower_max_by_country_poster",
    "most_followed_country",
    "category_counts_by_age",
    "top_category_by_age",
    "users_joined_by_year",
    *MEDIAN_REPORTS,
)
# Reports that directly answer the eight questions; the others above are supporting listings.
ANSWER_REPORTS = (
    "top_category_by_country",
    "top_category_by_year",
    "top_poster_by_country",
    "top_category_by_age",
    "users_joined_by_year",
    *MEDIAN_REPORTS,
)


def log_table(name: str) -> None:
    log.info("wrote %s", name)


def load_tables(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> TableStore:
    """Rebuild the entities' clean tables from all landed records and publish them atomically."""
    store = TableStore(spark, output_dir)
    run_concurrently(
        lambda entity: store.replace(
            entity.name, load_topic(spark, landing_dir, entity)
        ),
        entities,
    )
    store.publish()
    return store


def analyse(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    on_table: Callable[[str], None] = log_table,
) -> TableStore:
    """Atomically publish the three clean tables and all reports, replacing the previous run's.

    The job runs in three stages, each reading the tables written by the previous one, so the JSON
    is parsed once and all reports share three joins. ``on_table`` is called after each table is
    written, for progress reporting or heartbeats.
    """
    store = TableStore(spark, output_dir)

    def write_table(table: NamedTable) -> DataFrame:
        name, df = table
        written_df = store.replace(name, df)
        on_table(name)
        return written_df

    # The stages are generators, so writing one table overlaps with planning the next.
    clean_tables = (
        (entity.name, load_topic(spark, landing_dir, entity)) for entity in ENTITIES
    )
    posts, locations, users = run_concurrently(write_table, clean_tables)
    run_concurrently(
        write_table,
        chain(
            _build_summary_tables(posts, locations, users),
            _build_reach_tables(posts, locations),
        ),
    )
    reach_df = store.read("follower_max_by_country_poster")
    run_concurrently(
        write_table,
        chain(
            _build_answer_reports(store, reach_df),
            _build_listing_reports(store, reach_df),
        ),
    )
    store.publish()
    return store


def publish_reports(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> TableStore:
    """Publish the eight answer reports from clean tables written by a batch or streaming job.

    Each report is a separate table. Together they atomically replace the previous run's reports.
    """
    source_store = TableStore(spark, tables_dir)
    store = TableStore(spark, output_dir)
    posts, locations, users = (source_store.read(entity.name) for entity in ENTITIES)
    run_concurrently(
        lambda table: store.replace(*table),
        _build_summary_tables(posts, locations, users),
    )
    answer_reports = _build_answer_reports(
        store, questions.top_poster_reach(posts, locations)
    )
    run_concurrently(lambda table: store.replace(*table), answer_reports)
    store.publish()
    return store


def _build_summary_tables(
    posts: DataFrame, locations: DataFrame, users: DataFrame
) -> Iterator[NamedTable]:
    """Yield the aggregate tables computed directly from the clean records."""
    location_cols = ["country", "post_year"]
    user_cols = ["age_group", "year_joined"]
    yield "pairs_by_audience", count_pairs(
        users, user_cols, posts, ["category", "follower_count"]
    )
    yield "pairs_by_place", count_pairs(locations, location_cols, posts, ["category"])
    yield "users_joined_by_year", questions.count_users_by_join_year(users)


def _build_reach_tables(posts: DataFrame, locations: DataFrame) -> Iterator[NamedTable]:
    yield "follower_max_by_country_poster", questions.poster_reach(posts, locations)


def _build_answer_reports(
    store: TableStore, reach_df: DataFrame
) -> Iterator[NamedTable]:
    audience_counts = store.read("pairs_by_audience")
    location_counts = store.read("pairs_by_place")
    for name, group_by in MEDIAN_REPORTS.items():
        yield name, questions.median_followers(audience_counts, group_by).drop(
            "value_count"
        )
    yield "top_poster_by_country", questions.top_posters(reach_df)
    age_counts = questions.as_category_counts(audience_counts, "age_group")
    yield "top_category_by_age", questions.top_categories_by_age(age_counts)
    for name, group_by in (
        ("top_category_by_country", "country"),
        ("top_category_by_year", "post_year"),
    ):
        yield name, questions.top_categories(
            questions.as_category_counts(location_counts, group_by), group_by
        )


def _build_listing_reports(
    store: TableStore, reach_df: DataFrame
) -> Iterator[NamedTable]:
    audience_counts = store.read("pairs_by_audience")
    location_counts = store.read("pairs_by_place")
    country_counts = questions.as_category_counts(location_counts, "country")
    yield "category_max_pair_by_country", questions.category_maxima(
        country_counts, "country"
    )
    yield "category_counts_by_year", questions.as_category_counts(
        location_counts, "post_year"
    )
    yield "category_counts_by_age", questions.as_category_counts(
        audience_counts, "age_group"
    )
    yield "most_followed_country", questions.most_followed_poster(reach_df)


def refresh(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    retries: int = 3,
    pause_seconds: float = 120,
    on_table: Callable[[str], None] = log_table,
) -> TableStore:
    """Run :func:`analyse` with retries. Idempotent, so it can be scheduled at any frequency.

    Each run is a full refresh of all landed data, so runs are independent and missed runs need no
    backfill. Readers see the last published tables until a run succeeds.
    """
    for retries_left in range(retries, 0, -1):
        try:
            return analyse(spark, landing_dir, output_dir, on_table)
        except Exception as error:
            log.warning("run failed, %d retries left: %s", retries_left, error)
            sleep(pause_seconds)
    return analyse(spark, landing_dir, output_dir, on_table)


def summarize_reports(store: TableStore, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Union published reports into one schema: report name, up to two string labels and a metric."""

    def normalize_report(report: str) -> DataFrame:
        report_df = store.read(report)
        *labels, metric = map(col, report_df.columns)
        label_1, label_2, *_ = *labels, lit(None)
        is_median = lit(report in MEDIAN_REPORTS)
        return report_df.select(
            lit(report).alias("report"),
            label_1.cast("string").alias("label_1"),
            label_2.cast("string").alias("label_2"),
            when(~is_median, metric).cast("double").alias("measure"),
            when(is_median, metric).cast("double").alias("median_value"),
        )

    return union_all(map(normalize_report, reports))
