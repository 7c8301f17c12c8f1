"""Queries on cleaned tables for the eight business questions about categories, posters and users.

Inputs are not deduplicated: a record delivered twice counts twice, and duplicates fan out in joins.
Nulls form their own group in every grouping column, but a null category has a count of 0.

Derived reports take the upstream report as input, so a job that publishes both joins only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, when

from postlake.operators.cleaning import with_dimensions
from postlake.operators.pairing import (
    count_pairs,
    prepare_keyed_rows,
    sum_weights,
    get_distinct_versions,
)
from postlake.operators.quantiles import weighted_quantiles
from postlake.operators.ranking import filter_max_per_group
from postlake.operators.salting import salted_join


def category_counts(posts: DataFrame, dimension_df: DataFrame, by: str) -> DataFrame:
    """Count posts by category and one column of the joined locations or users table."""
    return as_category_counts(count_pairs(dimension_df, [by], posts, ["category"]), by)


def as_category_counts(pair_counts: DataFrame, by: str) -> DataFrame:
    """Aggregate pair counts into ``category_count``, grouped by ``by`` and category."""
    weight = when(col("category").isNull(), 0).otherwise(col("weight"))
    return pair_counts.groupBy(by, "category").agg(
        F.sum(weight).alias("category_count")
    )


def top_categories(counts: DataFrame, by: str) -> DataFrame:
    """Return each group's most popular categories from :func:`category_counts`, keeping ties."""
    return filter_max_per_group(counts, [by], "category_count")


def top_categories_by_age(counts: DataFrame) -> DataFrame:
    """Return :func:`top_categories` per age group, excluding users of unknown age."""
    return top_categories(counts.filter(col("age_group").isNotNull()), "age_group")


def category_maxima(counts: DataFrame, by: str) -> DataFrame:
    """Return each group's lexicographic maximum category and, independently, maximum count.

    The two may come from different rows; use :func:`top_categories` for the matching category.
    """
    return counts.groupBy(by).agg(
        *(F.max(name).alias(name) for name in ("category", "category_count"))
    )


def poster_reach(posts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the maximum follower count per country and poster."""
    reach_by_key = _max_followers_per_poster(prepare_keyed_rows(posts), "ind")
    reach_with_country = salted_join(
        reach_by_key, get_distinct_versions(locations, ["country"]), "ind"
    )
    return _max_followers_per_poster(reach_with_country, "country")


def top_poster_reach(posts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute :func:`poster_reach` for only the most-followed posters of each join key.

    This avoids fan-out on keys with many posters and countries. No other poster can rank first in
    a country, so :func:`most_followed_poster` and :func:`top_posters` are unaffected.
    """
    top_posters_by_key = filter_max_per_group(
        _max_followers_per_poster(prepare_keyed_rows(posts), "ind"),
        ["ind"],
        "follower_count",
    )
    return _max_followers_per_poster(
        top_posters_by_key.join(get_distinct_versions(locations, ["country"]), "ind"),
        "country",
    )


def _max_followers_per_poster(posts: DataFrame, by: str) -> DataFrame:
    return posts.groupBy(by, "poster_name").agg(
        F.max("follower_count").alias("follower_count")
    )


def most_followed_poster(reach: DataFrame) -> DataFrame:
    """Return the single most-followed poster and their country from :func:`poster_reach`."""
    tie_breakers = map(asc_nulls_last, ("country", "poster_name"))
    return reach.orderBy(desc_nulls_last("follower_count"), *tie_breakers).limit(1)


def top_posters(reach: DataFrame) -> DataFrame:
    """Return each country's most-followed posters from :func:`poster_reach`, keeping ties."""
    return filter_max_per_group(
        reach.filter(col("follower_count").isNotNull()), ["country"], "follower_count"
    )


def follower_histogram(
    posts: DataFrame, users: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count joined post-user pairs by follower count and the given user columns."""
    return count_pairs(users, by, posts, ["follower_count"])


def median_followers(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and the exact lower median by some or all histogram dimensions."""
    value_counts = sum_weights(histogram.select(*by, "follower_count", "weight"))
    quantiles = {"median_follower_count": Fraction(1, 2)}
    return weighted_quantiles(value_counts, by, "follower_count", quantiles)


def count_users_by_join_year(users: DataFrame) -> DataFrame:
    """Count user records with a non-null key by join year. Counts rows, not distinct users."""
    user_count = count("ind").alias("number_users_joined")
    return with_dimensions(users).groupBy("year_joined").agg(user_count)
