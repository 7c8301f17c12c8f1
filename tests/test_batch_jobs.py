"""Tests for batch job output, idempotency, failure recovery and retries."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from postlake.crosscheck import load_expected_sql
from postlake.entities import ENTITIES, LOCATIONS, POSTS
from postlake.jobs import analysis, compaction, incremental, queries, screening, tables
from postlake.operators.cleaning import clean_posts
from postlake.sources.landing import land_lines
from postlake.sources.store import TableStore, publish_table
from postlake.sources.tables import read_clean, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_dataset_path,
    split_into_unordered_batches,
    query_cleaned_tables,
    stop_once,
)

EXPECTED_SQL = load_expected_sql("postlake.jobs")


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "topic_lines")


def test_refresh_retries_while_readers_see_previous_snapshot(
    spark, awkward_dir, lines, landing, output
):
    first_batch, second_batch = split_into_unordered_batches(lines, 2)
    land_lines(first_batch, landing, "first")
    published_count = analysis.refresh(spark, landing, output).read("posts").count()
    land_lines(second_batch, landing, "second")
    counts_during_refresh = []

    def fail_first_attempt(table):
        if table == "most_followed_country":
            counts_during_refresh.append(
                TableStore(spark, output).read("posts").count()
            )
            if len(counts_during_refresh) == 1:
                raise OSError("stopped")

    analysis.refresh(
        spark, landing, output, pause_seconds=0, on_table=fail_first_attempt
    )
    store = TableStore(spark, output)
    assert counts_during_refresh == [published_count, published_count]
    assert {"posts", "locations", "users", *analysis.REPORTS} <= set(
        store.table_names()
    )
    assert set(analysis.ANSWER_REPORTS) <= set(store.table_names())
    assert store.read("locations").columns == [
        "ind",
        "country",
        "coordinates",
        "timestamp",
    ]
    assert_matches_sql(
        analysis.summarize_reports(store),
        awkward_dir,
        EXPECTED_SQL["batch_analysis_job"],
    )


def test_refresh_raises_after_three_retries_two_minutes_apart(
    spark, landing, output, monkeypatch
):
    events = []

    def fail(*_):
        events.append("run")
        raise OSError("down")

    monkeypatch.setattr(analysis, "analyse", fail)
    monkeypatch.setattr(analysis, "sleep", events.append)
    with pytest.raises(OSError, match="down"):
        analysis.refresh(spark, landing, output)
    assert events == ["run", 120, "run", 120, "run", 120, "run"]


def test_reloading_overwrites_table(spark, lines, landing, output):
    land_lines(lines, landing, "all")
    first_load_df = analysis.load_tables(spark, landing, output, [POSTS]).read("posts")
    analysis.load_tables(spark, landing, output, [POSTS])
    assert_same_rows(TableStore(spark, output).read("posts"), first_load_df)


def test_every_line_is_either_accepted_or_quarantined(lines, output):
    store = screening.quarantine_lines(lines, output)
    columns = ["topic", "partition_id", "line_offset", "line"]
    assert_same_rows(
        store.read("accepted")
        .select(columns)
        .union(store.read("quarantine").select(columns)),
        lines.filter("topic != 'audit'").select(columns).distinct(),
    )
    partition_dirs = {
        path.name for path in Path(store.folders("accepted")[0]).glob("topic=*")
    }
    assert partition_dirs == {"topic=pin", "topic=geo", "topic=user"}


def test_post_facts_are_partitioned_by_year_including_null(spark, awkward_dir, output):
    tables.publish_post_facts(*read_clean(spark, awkward_dir, *ENTITIES), output)
    partition_dirs = {
        path.name for path in Path(output).glob("post_facts/*/post_year=*")
    }
    assert {"post_year=2023", "post_year=__HIVE_DEFAULT_PARTITION__"} <= partition_dirs


def test_latest_posts_are_independent_of_batch_order(spark, awkward_dir, lines, output):
    batches = split_into_unordered_batches(lines, 3)
    for batch in (*batches, batches[0]):
        tables.merge_latest_posts(batch, output)
    columns = ["ind", *POSTS.clean_columns, "produced_at"]
    sql = f"""SELECT DISTINCT ON (ind) {", ".join(columns)} FROM landed_posts
        WHERE ind IS NOT NULL ORDER BY produced_at DESC, partition_id DESC, line_offset DESC"""
    latest_df = tables.read_latest_posts(spark, output)
    assert_same_rows(latest_df.select(columns), query_cleaned_tables(awkward_dir, sql))


def test_user_history_is_unchanged_when_hot_key_is_split(awkward_dir, lines, output):
    history_df = tables.publish_user_history(lines, output, blocks=20)
    assert_matches_sql(history_df, awkward_dir, EXPECTED_SQL["user_version_history"])


def test_reverting_to_earlier_values_creates_new_version(spark, lines, output):
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    rows = [
        ("user", 0, offset, day, json.dumps({"ind": 1, "age": age}))
        for offset, (day, age) in enumerate(zip(days, [30, "30", None, 30]))
    ]
    assert_same_rows(
        tables.publish_user_history(spark.createDataFrame(rows, lines.schema), output),
        [
            (1, 1, "", 30, None, days[0], days[2]),
            (1, 2, "", None, None, days[2], days[3]),
            (1, 3, "", 30, None, days[3], None),
        ],
    )


def test_incremental_counts_read_each_file_once(
    spark, awkward_dir, lines, landing, output, monkeypatch
):
    incremental.update_category_counts(spark, landing, output)
    assert incremental.read_category_counts(spark, output).count() == 0
    for batch_id, batch in enumerate(split_into_unordered_batches(lines, 3)):
        land_lines(batch, landing, f"instalment-{batch_id}")
        if batch_id == 1:
            with stop_once(monkeypatch, TableStore, "publish"):
                incremental.update_category_counts(spark, landing, output)
        incremental.update_category_counts(spark, landing, output)
        for ingested_file in Path(landing).glob("topics/*/*/*.json"):
            ingested_file.unlink()
    incremental.update_category_counts(spark, landing, output)
    sql = """SELECT country, category, count(category)
        FROM landed_locations JOIN landed_posts USING (ind) GROUP BY ALL"""
    counts_df = incremental.read_category_counts(spark, output)
    assert_same_rows(counts_df, query_cleaned_tables(awkward_dir, sql))


@pytest.fixture
def fragmented(spark, awkward_dir, output):
    """Append the cleaned locations to a table in many small files and return the table."""
    (locations,) = read_clean(spark, awkward_dir, LOCATIONS)
    store = TableStore(spark, output)
    for batch in split_into_unordered_batches(locations, 3):
        store.append("locations", batch.repartition(12))
    store.publish()
    return store.read("locations")


def test_compaction_preserves_rows_and_writes_one_file_per_year(
    spark, fragmented, output
):
    compacted_df = compaction.compact_locations(spark, output)
    assert_same_rows(
        TableStore(spark, output).read("locations").drop("post_year"), fragmented
    )
    num_years = compacted_df.select("post_year").distinct().count()
    assert len(compacted_df.inputFiles()) == num_years < len(fragmented.inputFiles())
    small_files_df = compaction.compact_locations(spark, output, target_file_bytes=1000)
    assert len(small_files_df.inputFiles()) > num_years


def test_compaction_distributes_duplicate_rows_evenly_across_files(spark, output):
    duplicates_df = spark.range(40_000).selectExpr(
        "7L AS ind", "TIMESTAMP_NTZ '2020-01-01' AS timestamp"
    )
    publish_table(duplicates_df.repartition(8), output, "locations")
    compacted_df = compaction.compact_locations(spark, output, target_file_bytes=2000)
    rows_per_file = [
        row["count"]
        for row in compacted_df.groupBy(input_file_name()).count().collect()
    ]
    assert len(rows_per_file) > 2 and max(rows_per_file) < 1.2 * min(rows_per_file)
