"""Tests that sketch-based queries stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from postlake.jobs.queries import approx_distinct_posters
from postlake.plans import audience, queries, tags
from tests.support import query_cleaned_tables


def assert_heavy_hitters(estimates, exact_counts):
    total_count = sum(exact_counts.values())
    assert {
        tag for tag, count in exact_counts.items() if count >= total_count / 1000
    } <= set(estimates)
    for tag, estimate in estimates.items():
        assert exact_counts[tag] >= total_count / 2000
        assert abs(estimate - exact_counts[tag]) <= total_count / 2000


def test_frequent_tags(spark, data_dir):
    exact_counts = dict(
        query_cleaned_tables(
            data_dir, "SELECT tag, count(*) FROM tag_uses GROUP BY tag"
        )
    )
    assert_heavy_hitters(
        dict(queries.approx_frequent_tags(spark, data_dir).collect()), exact_counts
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    posts = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "concat('rare', id, ',common', int(log2(id + 1) * 8)) AS tag_list"
    )
    exact_counts = Counter(
        tag for row in posts.collect() for tag in row.tag_list.split(",")
    )
    assert_heavy_hitters(dict(tags.frequent_tags(posts).collect()), exact_counts)


def test_follower_percentiles(spark, data_dir):
    sql = """SELECT category, list_sort(list(follower_count) FILTER (follower_count >= 0))
        FROM cleaned_posts GROUP BY category"""
    sorted_values_by_category = dict(query_cleaned_tables(data_dir, sql))
    rows = queries.approx_follower_percentiles(spark, data_dir).collect()
    assert Counter(row.category for row in rows) == Counter(
        list(sorted_values_by_category)
    )
    for row in rows:
        values = sorted_values_by_category[row.category] or []
        assert row.value_count == len(values)
        rank_tolerance = math.ceil(len(values) / 10_000)
        for name, quantile in audience.PERCENTILES.items():
            rank = math.ceil(len(values) * quantile)
            assert row[name] in (
                values[max(rank - 1 - rank_tolerance, 0) : rank + rank_tolerance]
                or [None]
            )


def test_percentiles_when_group_exceeds_sketch_capacity(spark):
    num_rows = 1_000_003
    posts = spark.range(0, num_rows, numPartitions=7).selectExpr(
        "'art' AS category", f"double(id * 7919 % {num_rows} + 1) AS follower_count"
    )
    row = audience.follower_percentiles(posts).first()
    for name, quantile in audience.PERCENTILES.items():
        assert abs(row[name] - math.ceil(num_rows * quantile)) <= num_rows / 10_000


def test_distinct_posters(spark, data_dir):
    exact_counts = query_cleaned_tables(
        data_dir,
        """SELECT country, post_year, count(DISTINCT poster_name)
        FROM cleaned_locations JOIN cleaned_posts USING (ind)
        WHERE post_year IS NOT NULL AND poster_name <> 'User Info Error'
        GROUP BY country, ROLLUP (post_year)""",
    )
    estimates = {
        row[:2]: row.poster_count
        for row in approx_distinct_posters(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for country, year, count in exact_counts:
        assert abs(estimates[country, year] - count) <= max(0.05 * count, 2)


def test_sketches_have_bounded_size_and_deduplicate_posters_across_years(spark):
    posts = spark.range(400_000).selectExpr(
        "id AS ind", "string(id % 300000) AS poster_name"
    )
    locations = posts.selectExpr(
        "ind",
        "'Korvia' AS country",
        "make_timestamp_ntz(2020 + ind div 200000, 1, 1, 0, 0, 0) AS timestamp",
    )
    sketches = audience.build_poster_sketches(posts, locations)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimates = {
        row.post_year: row.poster_count
        for row in audience.estimate_distinct_posters(sketches).collect()
    }
    for year, count in {2020: 200_000, 2021: 200_000, None: 300_000}.items():
        assert abs(estimates[year] - count) <= 0.05 * count
