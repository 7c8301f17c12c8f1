"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from postlake.entities import POSTS
from postlake.operators.cooccurrence import find_frequent_pairs
from postlake.operators.decoding import decode_valid_lines
from postlake.plans import queries
from postlake.sources import tables
from postlake.sources.tables import read_repartitioned, read_table
from tests.support import get_dataset_path, get_physical_plan, settings


@pytest.fixture
def plan(spark):
    def get_executed_plan(query, *args):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df = query(spark, get_dataset_path("sf0.001"), *args)
            df.collect()
            return get_physical_plan(df)

    return get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.clean_posts,
        queries.clean_locations,
        queries.clean_users,
        queries.unwrap_topic_envelopes,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query))


def test_report_prunes_columns_and_ranks_before_shuffle(plan):
    plan_text = plan(queries.top_category_by_country)
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan_text)) == {
        "index:bigint,category:string",
        "ind:bigint,country:string",
    }
    assert "PushedFilters: [IsNotNull(index)]" in plan_text
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (queries.median_followers_by_age, 2),
        (queries.exact_follower_quartiles, 2),
        (queries.category_cube, 3),
        (queries.join_cohort_activity, 2),
        (queries.location_grid_density, 2),
        (queries.missing_value_profile, 3),
        (queries.label_spelling_variants, 2),
        (queries.envelope_route_audit, 1),
        (queries.batch_stream_reconciliation, 2),
    ],
)
def test_each_table_is_scanned_once(plan, query, scans):
    assert plan(query).count("FileScan") == scans


def test_frequent_pairs_are_partitioned_by_post_and_tile(spark):
    post_tags = spark.range(30).selectExpr("id % 3 AS ind", "string(id div 3) AS tag")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_text = get_physical_plan(find_frequent_pairs(post_tags, min_posts=3))
    assert re.search(
        r"hashpartitioning\(ind#\w+, [^,]+#\w+, [^,]+#\w+, \d+\)", plan_text
    )


def test_lookup_predicate_is_pushed_down(plan):
    assert "EqualTo(unique_id,wanted)" in plan(queries.lookup_post, "wanted")


def test_payload_is_parsed_once_regardless_of_filters(spark):
    lines = read_table(spark, get_dataset_path("sf0.001"), "topic_lines")
    posts = decode_valid_lines(lines, [POSTS], POSTS.clean_columns).filter(
        "category = 'a' AND ind > 5"
    )
    [parse_node] = [
        node for node in get_physical_plan(posts).splitlines() if "from_json" in node
    ]
    # The second from_json runs only for records that contain a rewritten numeric literal.
    assert (
        parse_node.count("from_json"),
        parse_node.count("THEN transform(array(from_json"),
    ) == (2, 1)
    assert (
        get_physical_plan(
            decode_valid_lines(lines, [POSTS], []).filter("ind > 5")
        ).count("from_json")
        == 1
    )


def test_table_is_repartitioned_before_parsing_only_when_configured(spark):
    def get_decode_plan():
        lines = read_repartitioned(spark, get_dataset_path("sf0.01"), "topic_lines")
        return get_physical_plan(decode_valid_lines(lines, [POSTS], ["title"]))

    with settings(spark, {tables.REPARTITION_SETTING: 8}):
        assert re.search(
            r"from_json.*RoundRobin.*EqualTo\(topic,pin\)", get_decode_plan(), re.DOTALL
        )
    assert "Exchange" not in get_decode_plan()
