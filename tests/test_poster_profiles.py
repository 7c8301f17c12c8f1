"""Tests that poster profiles count each post once, using a single deduplication pass."""

from datetime import datetime

import pytest

from postlake.plans.audience import summarize_posters
from tests.support import (
    assert_same_rows,
    measure_max_task_shuffle_rows,
    count_shuffled_rows,
)

NUM_ROWS = 20_000


def build_poster_profiles(spark, key_expr, poster_expr):
    records = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id", f"{key_expr} AS ind"
    )
    return summarize_posters(
        records.selectExpr(
            "ind",
            f"string({poster_expr}) AS poster_name",
            "'art' AS category",
            "1D AS follower_count",
        ),
        records.selectExpr(
            "ind", "'Peru' AS country", "TIMESTAMP_NTZ '2020' AS timestamp"
        ),
    )


def test_inputs_are_shuffled_only_to_deduplicate_count_and_join(spark):
    assert (
        count_shuffled_rows(lambda: build_poster_profiles(spark, "id * 3", "id % 10"))
        < 6.5 * NUM_ROWS
    )


@pytest.mark.parametrize("number", ["id * 3", "id div 1000000"])
def test_skewed_poster_is_distributed_across_tasks(spark, number):
    assert (
        measure_max_task_shuffle_rows(
            lambda: build_poster_profiles(spark, number, "id div 1000000")
        )
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_handles_nulls_and_multiple_post_versions(spark, copies):
    early = datetime(1500, 3, 1)
    late = datetime(2021, 3, 28, 2, 30)
    posts = [
        *[(1, "a", "food", 5.0), (1, "a", "art", 7.0), (1, "a", None, 9.0)],
        *[(2, "a", "food", None), (3, "a", None, None), (4, "a", None, 1.0)],
        *[(1, "b", "food", None), (1, "b", "art", None)],
        *[(5, "no place", None, None), (6, "no country", "art", 2.0)],
        *[(None, "a", "art", 99.0), (None, "no number", "art", 1.0)],
        *[(7, name, "art", 1.0) for name in (None, "", "User Info Error")],
    ]
    locations = [
        *[(1, "Peru", late), (1, "Chad", None), (2, "Peru", early), (6, None, late)],
        *[(None, "Fiji", early), (7, "Fiji", early), (8, "Fiji", early)],
    ]
    profiles = summarize_posters(
        spark.createDataFrame(
            posts * copies,
            "ind bigint, poster_name string, category string, follower_count double",
        ),
        spark.createDataFrame(
            locations * copies, "ind bigint, country string, timestamp timestamp_ntz"
        ),
    )
    assert_same_rows(
        profiles,
        [
            ("a", 4, 9.0, "food", 2, early, late),
            ("b", 1, None, "art", 2, late, late),
            ("no place", 1, None, None, 0, None, None),
            ("no country", 1, 2.0, "art", 0, late, late),
        ],
    )


def test_empty_locations_keep_posters_and_empty_posts_return_no_rows(spark):
    posts = spark.range(2).selectExpr(
        "id AS ind", "'a' AS poster_name", "'art' AS category", "1D AS follower_count"
    )
    locations = spark.range(2).selectExpr(
        "id AS ind", "'Peru' AS country", "TIMESTAMP_NTZ '2020' AS timestamp"
    )
    profiles = summarize_posters(posts, locations.limit(0))
    assert_same_rows(profiles, [("a", 2, 1.0, "art", 0, None, None)])
    assert not summarize_posters(posts.limit(0), locations).collect()
