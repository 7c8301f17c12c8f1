"""Tests that tag suggestions shuffle few rows per poster and are exact at any ranking depth."""

from collections import Counter
from random import Random

import pytest

from postlake.models import suggestions
from postlake.models.suggestions import suggest_tags
from tests.support import assert_same_rows, count_shuffled_rows
from tests.test_models import brute_force_top_tags

SCHEMA = "poster_name string, tag_list string"


def test_shuffled_rows_per_poster_tag_are_bounded(spark):
    rng = Random(13)
    rows = [
        (f"p{n}", f"t{tag}") for n in range(1500) for tag in rng.sample(range(60), 12)
    ]
    posts = spark.createDataFrame(rows, SCHEMA)
    assert len(rows) < count_shuffled_rows(lambda: suggest_tags(posts)) < 10 * len(rows)


@pytest.mark.parametrize(
    "limits", [{}, {"TAGS_PER_BLOCK": 10_000, "LONGEST_HEAD": 100}]
)
def test_suggestions_are_exact_with_long_tails_ties_and_large_tag_sets(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(suggestions, name, value)
    rng = Random(14)
    samples = (
        (n, int(900 ** rng.random())) for n in range(150) for _ in range(1 + n % 30)
    )
    tag_usage = Counter((f"p{n}", f"t{tag}") for n, tag in samples)
    tag_usage.update(
        (f"broad{size}", f"t{tag}") for size in (78, 200, 700) for tag in range(size)
    )
    tag_usage.update((f"lone{n}", f"é{n}") for n in range(10))
    posts = spark.createDataFrame(list(tag_usage.elements()), SCHEMA)
    assert_same_rows(suggest_tags(posts), list(brute_force_top_tags(spark, tag_usage)))
