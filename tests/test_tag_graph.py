"""Compare tag pairs, PageRank and communities with edge-list reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from postlake.operators import cooccurrence
from postlake.operators.communities import detect_communities
from postlake.operators.cooccurrence import TagGraph, find_frequent_pairs
from postlake.operators.pagerank import pagerank
from postlake.plans import queries
from tests.support import (
    assert_same_rows,
    measure_io_bytes,
    get_dataset_path,
    count_shuffled_rows,
    settings,
    query_cleaned_tables,
    read_table_rows,
    write_dataset,
)

TAG_USES_SCHEMA = "ind bigint, tag string"


def get_edge_weights(data_dir):
    """Return the co-occurrence count of every tag pair, in both directions."""
    posts = query_cleaned_tables(
        data_dir,
        "SELECT list(DISTINCT tag) FROM tag_uses WHERE ind IS NOT NULL GROUP BY ind",
    )
    return Counter(edge for (tags,) in posts for edge in permutations(tags, 2))


def compute_weighted_degrees(edges):
    degrees = Counter()
    for (tag, _), weight in edges.items():
        degrees[tag] += weight
    return degrees


def compute_modularity(edges, labels):
    total_weight, volumes = edges.total(), Counter()
    for tag, degree in compute_weighted_degrees(edges).items():
        volumes[labels[tag]] += degree
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize(("min_posts", "tags_per_chunk"), [(1, 4), (3, 4), (3, 256)])
def test_pairs_match_reference_across_chunk_and_post_sizes(
    spark, min_posts, tags_per_chunk
):
    rng = Random(6)
    tags = [f"t{i}" for i in range(60)]
    posts = [
        sorted(rng.sample(tags, size)) for size in [60, 55, 40, 40, *[1, 2, 3, 5] * 10]
    ]
    tag_counts = Counter(tag for post in posts for tag in post)
    pair_counts = Counter(pair for post in posts for pair in combinations(post, 2))
    tag_uses_df = spark.createDataFrame(
        [(ind, tag) for ind, post in enumerate(posts) for tag in post], TAG_USES_SCHEMA
    )
    assert_same_rows(
        find_frequent_pairs(tag_uses_df, min_posts, tags_per_chunk),
        [
            (
                a,
                b,
                count,
                tag_counts[a],
                tag_counts[b],
                count * len(posts) / (tag_counts[a] * tag_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_posts
        ],
    )


def test_duplicate_large_tag_sets_are_expanded_once(spark):
    num_posts, num_tags = 4000, 250
    tag_uses_df = spark.range(num_posts * num_tags).selectExpr(
        f"id div {num_tags} ind", f"string(id % {num_tags}) tag"
    )
    summary_df = (
        find_frequent_pairs(tag_uses_df, min_posts=3)
        .groupBy("pair_posts", "lift")
        .count()
    )
    assert_same_rows(summary_df, [(num_posts, 1.0, num_tags * (num_tags - 1) // 2)])


def test_tag_strings_are_not_shuffled_with_pairs(spark):
    def measure_pair_io(tag_expr):
        tag_uses_df = spark.range(40_000, numPartitions=1).selectExpr(
            "id div 8 AS ind", "string(id % 8 * 30 + pmod(hash(id), 30)) AS tag"
        )
        return measure_io_bytes(
            lambda: find_frequent_pairs(
                tag_uses_df.withColumn("tag", tag_expr), min_posts=3
            )
        )

    assert measure_pair_io(sha2("tag", 256)) < 1.2 * measure_pair_io(col("tag"))


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_pairs_use_byte_order_and_require_post_id_and_two_tags(spark, broadcast_limit):
    tags = ["", "Z", "a", "é", "\uff5e", "🌿"]
    tag_uses = [(ind, tag) for ind in (1, 2, 3, None) for tag in [*tags, None]] + [
        (4, "lone")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pairs_df = find_frequent_pairs(
            spark.createDataFrame(tag_uses, TAG_USES_SCHEMA), min_posts=3
        )
        assert_same_rows(
            pairs_df, [(a, b, 3, 4, 4, 3 * 5 / 16) for a, b in combinations(tags, 2)]
        )


def test_only_most_frequent_short_tags_are_broadcast(spark, monkeypatch):
    # One long tag accounts for half the rows, one short tag for a quarter, 25 others for the rest.
    tag_expr = (
        "if(id % 2 = 0, repeat('é', 40), if(id % 4 = 1, 'art', string(id % 100)))"
    )
    tag_uses_df = spark.range(8000, numPartitions=1).selectExpr(
        "id AS ind", f"{tag_expr} AS tag"
    )

    def measure_shuffle_rows(common_tags):
        monkeypatch.setattr(cooccurrence, "COMMON_TAGS", common_tags)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return count_shuffled_rows(
                lambda: find_frequent_pairs(tag_uses_df, min_posts=3)
            )

    assert measure_shuffle_rows(0) - measure_shuffle_rows(1) == pytest.approx(
        2000, abs=50
    )


@pytest.mark.parametrize("common_tags", [0, 2, 100])
def test_pairs_do_not_depend_on_which_tags_are_broadcast(
    spark, monkeypatch, common_tags
):
    monkeypatch.setattr(cooccurrence, "COMMON_TAGS", common_tags)
    tags = ["", "a", "b", "c", "long" * 50]
    tag_uses = [(ind, tag) for ind in (1, 2, 3, None) for tag in [*tags, None]] + [
        (4, "lone")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pairs_df = find_frequent_pairs(
            spark.createDataFrame(tag_uses, TAG_USES_SCHEMA),
            min_posts=3,
            tags_per_chunk=4,
        )
        assert_same_rows(
            pairs_df, [(a, b, 3, 4, 4, 3 * 5 / 16) for a, b in combinations(tags, 2)]
        )
        assert not find_frequent_pairs(
            spark.createDataFrame([], TAG_USES_SCHEMA), min_posts=3
        ).collect()


def test_pagerank_matches_power_iteration_within_tolerance(spark, data_dir):
    edges = get_edge_weights(data_dir)
    degrees = compute_weighted_degrees(edges)
    tag_index = {tag: i for i, tag in enumerate(degrees)}
    sources, targets = np.array([[tag_index[a], tag_index[b]] for a, b in edges]).T
    transition_probs = np.array(
        [weight / degrees[a] for (a, _), weight in edges.items()]
    )
    scores = np.full(len(tag_index), 1 / len(tag_index))
    for _ in range(300):
        scores = 0.15 / len(tag_index) + 0.85 * np.bincount(
            targets, scores[sources] * transition_probs
        )

    rows = queries.tag_rank(spark, data_dir).collect()
    assert sorted((row.tag, row.link_weight) for row in rows) == sorted(degrees.items())
    assert max(abs(row.score / scores[tag_index[row.tag]] - 1) for row in rows) <= 0.001


def test_pagerank_does_not_expand_large_tag_set_into_pairs(spark):
    tag_uses_df = spark.range(100_000).select(
        lit(1).alias("ind"), col("id").cast("string").alias("tag")
    )
    ranks_df = pagerank(TagGraph.of(tag_uses_df))
    summary_df = ranks_df.groupBy("link_weight", F.round("score", 10)).count()
    assert_same_rows(summary_df, [(99_999, 1e-5, 100_000)])


def test_community_modularity_is_comparable_to_category_baseline(spark, data_dir):
    assert_modularity_comparable_to_categories(spark, data_dir)


def test_community_detection_is_robust_to_skewed_post_id(spark, tmp_path):
    posts = read_table_rows(get_dataset_path("sf0.001"), "raw_posts")
    for post in posts[::3]:
        post["index"] = 7
    assert_modularity_comparable_to_categories(
        spark, write_dataset(tmp_path, raw_posts=posts)
    )


def assert_modularity_comparable_to_categories(spark, data_dir):
    edges = get_edge_weights(data_dir)
    tag_categories = query_cleaned_tables(
        data_dir,
        """SELECT tag, category FROM tag_uses WHERE ind IS NOT NULL GROUP BY tag, category
        QUALIFY 1 = row_number() OVER (
            PARTITION BY tag ORDER BY count(*) DESC, category NULLS FIRST)""",
    )
    rows = queries.tag_communities(spark, data_dir).collect()
    assert_same_rows(
        [(row.tag, row.link_weight) for row in rows],
        compute_weighted_degrees(edges).items(),
    )
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.tag)
    assert all(label == min(tags) for label, tags in members.items())
    modularity = compute_modularity(edges, {row.tag: row.community for row in rows})
    assert modularity >= 0.8 * compute_modularity(edges, dict(tag_categories))


def test_detects_planted_communities_regardless_of_row_order(spark):
    rng = Random(7)
    tag_uses = [
        (ind, f"{prefix}{suffix}")
        for ind in range(600)
        for prefix in ["abc"[ind % 3]]
        for suffix in rng.sample(range(10), 3)
    ]
    tag_uses += [(1000, "a1"), (1000, "b1"), (1001, "b2"), (1001, "c2")]
    for rows in (tag_uses, tag_uses[::-1]):
        assignments = detect_communities(
            TagGraph.of(spark.createDataFrame(rows, TAG_USES_SCHEMA))
        ).collect()
        assert len(assignments) == 30
        assert all(row.community == f"{row.tag[0]}0" for row in assignments)
