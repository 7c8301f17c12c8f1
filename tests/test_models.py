"""Tests for model accuracy on held-out rows and model behaviour on edge cases."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from postlake.models import queries
from postlake.models.categories import predict_categories
from postlake.models.followers import predict_log_followers
from postlake.models.regions import cluster_locations
from postlake.models.suggestions import (
    AUDIENCE_SMOOTHING,
    _assign_audiences,
    suggest_tags,
)
from postlake.operators.cleaning import clean_posts
from postlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    query_cleaned_tables,
    read_table_rows,
)


def to_unit_vectors(degrees):
    lat, lon = np.radians(degrees).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def test_centroids_are_the_means_of_their_nearest_points(spark, data_dir):
    sql = """SELECT latitude, longitude FROM cleaned_locations
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"""
    points = to_unit_vectors(query_cleaned_tables(data_dir, sql))
    clusters = sorted(queries.location_clusters(spark, data_dir).collect())
    coords = [(cluster.latitude, cluster.longitude) for cluster in clusters]
    assert [cluster.cluster_id for cluster in clusters] == list(range(len(clusters)))
    assert len(clusters) <= 12 and coords == sorted(coords)

    centroids = to_unit_vectors(coords)
    nearest = (points @ centroids.T).argmax(axis=1)
    assert np.bincount(nearest).tolist() == [
        cluster.point_count for cluster in clusters
    ]
    for cluster_id, centroid in enumerate(centroids):
        total = points[nearest == cluster_id].sum(axis=0)
        assert total @ centroid / np.linalg.norm(total) >= math.cos(math.radians(1))
    single_cluster_cost = 2 - 2 * np.linalg.norm(points.mean(axis=0))
    assert ((points - centroids[nearest]) ** 2).sum(
        axis=1
    ).mean() <= single_cluster_cost / 5
    assert_same_rows(queries.location_clusters(spark, data_dir), clusters)


def test_clusters_can_span_the_antimeridian(spark):
    coords = [[10.0, 179.0], [10.0, -179.0], [-40.0, 0.0], [95.0, 0.0], [None, 1.0]]
    locations = spark.createDataFrame(
        enumerate(coords), "ind bigint, coordinates array<double>"
    )
    clusters = cluster_locations(locations, regions=2).collect()
    actual = [
        (round(row.latitude), abs(round(row.longitude)), row.point_count)
        for row in clusters
    ]
    assert sorted(actual) == [(-40, 0, 1), (10, 180, 2)]


def test_clusters_are_separated_at_city_scale(spark):
    centroids = [(48.11, 11.52), (48.15, 11.58), (48.19, 11.52)]
    coords = [
        [lat + step / 10_000, lon] for lat, lon in centroids for step in range(-5, 6)
    ]
    locations = spark.createDataFrame(
        enumerate(coords), "ind bigint, coordinates array<double>"
    )
    clusters = cluster_locations(locations, regions=3).collect()
    assert [
        (round(row.latitude, 3), round(row.longitude, 3)) for row in clusters
    ] == centroids


def test_every_post_gets_a_category_from_the_training_set(spark, data_dir):
    rows = queries.predict_category(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        query_cleaned_tables(
            data_dir,
            """SELECT index, if(category <> '', if(index % 5 = 0, 'test', 'train'), 'unlabelled'),
            nullif(category, '') FROM source_posts""",
        ),
    )
    train_counts = Counter(row.category for row in rows if row.split == "train")
    assert {row.predicted_category for row in rows} <= set(train_counts)
    held_out = [row for row in rows if row.split == "test"]
    if len(held_out) >= 200:
        baseline_errors = sum(
            row.category != train_counts.most_common(1)[0][0] for row in held_out
        )
        errors = sum(row.category != row.predicted_category for row in held_out)
        assert errors <= baseline_errors / 4


def test_follower_predictions_are_finite_and_beat_the_mean_baseline(spark, data_dir):
    rows = queries.predict_followers(spark, data_dir).collect()
    sql = (
        "SELECT ind, follower_count FROM source_posts JOIN source_users ON ind = index"
    )
    expected = []
    for ind, raw_count in query_cleaned_tables(data_dir, sql):
        if re.fullmatch("[0-9]+([.][0-9]+)?[kM]?", raw_count or ""):
            followers = float(raw_count.replace("k", "e3").replace("M", "e6"))
            expected.append(
                (ind, "train" if ind % 5 else "test", math.log10(1 + followers))
            )
        else:
            expected.append((ind, "unlabelled", None))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_log_followers) for row in rows)
    mean = np.mean([row.log_followers for row in rows if row.split == "train"])
    actual, predicted = np.array([row[2:] for row in rows if row.split == "test"]).T
    if len(actual) >= 200:
        assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
            actual - mean
        )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    posts = clean_posts(read_table(spark, awkward_dir, "source_posts"))
    users = read_table(spark, awkward_dir, "source_users")

    def replace_test_labels(column, value):
        return posts.withColumn(
            column, when(col("ind") % 5 == 0, value).otherwise(posts[column])
        )

    assert_same_rows(
        predict_categories(replace_test_labels("category", "other")).select(
            "ind", "predicted_category"
        ),
        predict_categories(posts).select("ind", "predicted_category"),
    )
    prediction = F.round("predicted_log_followers", 6)
    assert_same_rows(
        predict_log_followers(replace_test_labels("follower_count", 1e9), users).select(
            "ind", prediction
        ),
        predict_log_followers(posts, users).select("ind", prediction),
    )


@pytest.mark.parametrize(
    ("ind", "category", "log_followers"), [(5, None, None), (6, "art", 2.0)]
)
def test_models_handle_zero_or_one_training_row(spark, ind, category, log_followers):
    posts = spark.createDataFrame(
        [(ind, "a", None, None, "art", 99.0), (7, None, None, None, None, None)],
        "ind bigint, title string, description string, tag_list string, category string, "
        "follower_count double",
    )
    users = posts.selectExpr(
        "ind", "int(null) AS age", "cast(null AS timestamp_ntz) AS date_joined"
    )
    assert [row[-1] for row in predict_categories(posts).collect()] == [category] * 2
    assert [row[-1] for row in predict_log_followers(posts, users).collect()] == [
        log_followers
    ] * 2


def test_suggestion_count_is_capped_by_unused_tags(spark):
    def build_tag_list(tag_ids):
        return ",".join(f"t{tag_id}" for tag_id in tag_ids)

    posts = spark.createDataFrame(
        [
            ("all", build_tag_list(range(300))),
            ("all but two", build_tag_list(range(298))),
            ("all but nine", build_tag_list(range(291))),
            ("few", "t0"),
            ("no tags", " , "),
            ("User Info Error", "other"),
            (None, "other"),
        ],
        "poster_name string, tag_list string",
    )
    counts = suggest_tags(posts).groupBy("poster_name").agg(count_distinct("tag"))
    assert_same_rows(counts, [("all but two", 2), ("all but nine", 5), ("few", 5)])


def test_poster_with_many_evenly_used_tags_gets_personalised_suggestions(spark):
    rng = Random(9)

    def make_poster_row(poster_id):
        prefix = "rare" if poster_id % 4 == 0 else "common"
        return str(poster_id), ",".join(
            f"{prefix}{tag}" for tag in rng.sample(range(210), 40)
        )

    broad_poster = ("broad", ",".join(f"rare{tag}" for tag in range(200)))
    rows = [broad_poster, *map(make_poster_row, range(200))]
    suggested = suggest_tags(
        spark.createDataFrame(rows, "poster_name string, tag_list string")
    )
    tags = [row.tag for row in suggested.filter("poster_name = 'broad'").collect()]
    assert len(tags) == 5 and all(tag.startswith("rare20") for tag in tags)


def brute_force_top_tags(spark, tag_usage):
    """Score all tags and yield each poster's top five unused ones.

    ``tag_usage`` maps (poster, tag) to a post count.
    """
    poster_counts = Counter(tag for _, tag in tag_usage)
    tags_by_poster = defaultdict(set)
    for poster, tag in tag_usage:
        tags_by_poster[poster].add(tag)
    rows = [
        (poster, tag, count, poster_counts[tag])
        for (poster, tag), count in tag_usage.items()
    ]
    df = spark.createDataFrame(
        rows, "poster_name string, tag string, posts long, posters long"
    )
    shares = defaultdict(dict)
    counts = defaultdict(Counter)
    for member in _assign_audiences(df, 16).collect():
        shares[member.poster_name][member.audience] = member.share
        counts[member.audience].update(tags_by_poster[member.poster_name])
    for poster, used_tags in tags_by_poster.items():
        scores, prior_weight = Counter(), 0
        for audience, share in shares[poster].items():
            weight = share / (
                counts[audience].total() - len(used_tags) + AUDIENCE_SMOOTHING
            )
            scores.update(
                {tag: count * weight for tag, count in counts[audience].items()}
            )
            prior_weight += AUDIENCE_SMOOTHING * weight
        scores.update(
            {
                tag: prior_weight * count / len(tag_usage)
                for tag, count in poster_counts.items()
            }
        )
        ranked = sorted(
            (-round(scores[tag], 12), tag) for tag in poster_counts.keys() - used_tags
        )
        yield from ((poster, rank, tag) for rank, (_, tag) in enumerate(ranked[:5], 1))


def test_suggestions_match_brute_force_ranking(spark):
    rng = Random(4)
    tag_usage = Counter(
        (f"p{n}", f"t{tag}") for n in range(80) for tag in rng.sample(range(150), 15)
    )
    posts = spark.createDataFrame(
        list(tag_usage), "poster_name string, tag_list string"
    )
    assert_same_rows(suggest_tags(posts), list(brute_force_top_tags(spark, tag_usage)))
