"""Tests that a hot key with many distinct versions does not cause a join explosion.

A naive row-level join of these tables would produce ten billion rows.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from postlake.jobs.tables import publish_post_facts
from postlake.operators.salting import salted_join
from postlake.operators.sequences import assign_range_blocks
from postlake.plans import audience, questions
from tests.support import assert_same_rows, settings

NUM_VERSIONS = 100_000
NUM_COUNTRIES = 1000


@pytest.fixture
def posts(spark):
    return spark.range(NUM_VERSIONS).selectExpr(
        "7L AS ind",
        "string(id) AS poster_name",
        "double(id) AS follower_count",
        "string(id % 2) AS category",
    )


@pytest.fixture
def locations(spark):
    return spark.range(NUM_VERSIONS).selectExpr(
        "7L AS ind",
        f"string(id % {NUM_COUNTRIES}) AS country",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS timestamp",
    )


def test_category_counts(posts, locations):
    counts_df = questions.category_counts(posts, locations, "country")
    num_groups = 2 * NUM_COUNTRIES
    assert_same_rows(
        counts_df.groupBy("category_count").count(),
        [(NUM_VERSIONS**2 // num_groups, num_groups)],
    )


def test_top_posters(posts, locations):
    reach_df = questions.top_poster_reach(posts, locations)
    assert reach_df.count() == NUM_COUNTRIES
    top_poster_counts_df = (
        questions.top_posters(reach_df).groupBy("poster_name").count()
    )
    assert_same_rows(top_poster_counts_df, [(str(NUM_VERSIONS - 1), NUM_COUNTRIES)])


def test_median_followers(spark, posts):
    users = spark.range(NUM_VERSIONS).selectExpr("7L AS ind", "int(60 + id) AS age")
    histogram_df = questions.follower_histogram(posts, users, ["age_group"])
    medians_df = questions.median_followers(histogram_df, ["age_group"])
    assert_same_rows(medians_df, [("50+", NUM_VERSIONS**2, NUM_VERSIONS / 2 - 1)])


def test_distinct_posters(posts, locations):
    rows = audience.estimate_distinct_posters(
        audience.build_poster_sketches(posts, locations)
    ).collect()
    assert len(rows) == 2 * NUM_COUNTRIES
    assert all(
        abs(row.poster_count - NUM_VERSIONS) <= 0.05 * NUM_VERSIONS for row in rows
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("left_rows", "right_rows"), [(900, 600), (300, 330)])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, how, left_rows, right_rows
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 2 THEN id END AS ind"
    left_df = spark.range(left_rows).selectExpr(key_expr, "id AS a")
    right_df = spark.range(right_rows).selectExpr(key_expr, "id AS b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_join(left_df, right_df, "ind", how=how)
        assert_same_rows(joined_df, left_df.join(right_df, "ind", how))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )


def test_reports_with_many_to_many_joins_keep_all_matches(
    spark, posts, locations, tmp_path
):
    posts = posts.filter("follower_count < 200")
    locations = locations.filter("int(country) < 100")
    users = spark.range(3).selectExpr(
        "7L AS ind",
        "string(id) AS user_name",
        "30 AS age",
        "TIMESTAMP_NTZ '2020' AS date_joined",
    )
    assert questions.poster_reach(posts, locations).count() == 200 * 100
    profiles_df = audience.summarize_posters(posts, locations)
    assert_same_rows(profiles_df.groupBy("country_count").count(), [(100, 200)])
    facts_df = publish_post_facts(posts, locations, users, str(tmp_path))
    assert facts_df.count() == facts_df.distinct().count() == 200 * 100 * 3


def test_rows_with_same_timestamp_are_split_into_range_blocks(spark):
    same_timestamp_df = spark.range(NUM_VERSIONS).selectExpr(
        "7L AS ind", "0 AS time", "lpad(id, 60, '0') AS place"
    )
    block_sizes_df = (
        assign_range_blocks(same_timestamp_df, ["ind"], ["time", "place"], blocks=8)
        .groupBy("block")
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) < 2 * NUM_VERSIONS / 8
