"""Audience analyses: poster summaries, signup cohorts and follower distributions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    year,
)

from postlake.functions.posts import is_known_poster
from postlake.operators.pairing import prepare_keyed_rows, get_distinct_versions
from postlake.operators.quantiles import weighted_quantiles
from postlake.operators.ranking import most_frequent_label
from postlake.operators.salting import salted_join
from postlake.plans.questions import follower_histogram
from postlake.sources.scratch import materialize

QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def follower_quartiles(posts_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute exact follower quartiles per age group and signup year over all post-user pairs."""
    group_cols = ["age_group", "year_joined"]
    return weighted_quantiles(
        follower_histogram(posts_df, users_df, group_cols),
        group_cols,
        "follower_count",
        QUARTILES,
    )


def follower_percentiles(posts_df: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Estimate p50, p90 and p99 follower counts per category, with rank error <= n / accuracy."""
    estimates = percentile_approx(
        "follower_count", list(PERCENTILES.values()), accuracy
    )
    return posts_df.groupBy("category").agg(
        count("follower_count").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def summarize_posters(posts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Summarize posters: distinct posts, max followers, top category, countries, active period."""
    attributed_posts_df = prepare_keyed_rows(posts_df).filter(
        is_known_poster(col("poster_name"))
    )
    # Deduplicate once and materialize, since the salted join alone reads both inputs twice.
    # Categories are collected per post, so the set does not grow with a poster's post count.
    deduped_posts_df = materialize(
        get_distinct_versions(
            attributed_posts_df,
            ["poster_name"],
            F.max("follower_count").alias("followers"),
            collect_set("category").alias("categories"),
        )
    )
    post_countries_df = materialize(
        prepare_keyed_rows(locations_df)
        .groupBy("ind", "country")
        .agg(
            F.min("timestamp").alias("first_post"),
            F.max("timestamp").alias("last_post"),
        )
    )
    # A post counts in each of its categories, but only once in its poster's total.
    post_stats_df = (
        deduped_posts_df.select(
            "*", posexplode_outer("categories").alias("place", "category")
        )
        .groupBy("poster_name", "category")
        .agg(
            count("*").alias("posts"),
            count_if(col("place") > 0).alias("counted_before"),
            F.max("followers").alias("followers"),
        )
        .groupBy("poster_name")
        .agg(
            F.sum(col("posts") - col("counted_before")).alias("post_count"),
            F.max("followers").alias("max_followers"),
            most_frequent_label("category", "posts").alias("main_category"),
        )
    )
    location_stats_df = (
        salted_join(
            deduped_posts_df.select("ind", "poster_name"), post_countries_df, "ind"
        )
        .groupBy("poster_name")
        .agg(
            count_distinct("country").alias("country_count"),
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
        )
    )
    return post_stats_df.join(location_stats_df, "poster_name", "left").fillna(
        {"country_count": 0}
    )


def cohort_activity(users_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Count active users per signup year and post year. Users are keyed by name and signup time."""
    user_keys = ["user_name", "date_joined"]
    valid_users_df = users_df.filter(
        col("date_joined").isNotNull() & (col("user_name") != "")
    )
    # Four-digit years bound the set size. The appended null is a sentinel for cohort membership.
    active_years = array_append(collect_set("post_year"), lit(None).cast("int"))
    activity_df = (
        get_distinct_versions(valid_users_df, user_keys)
        .join(get_distinct_versions(locations_df, ["post_year"]), "ind", "left")
        .groupBy(*user_keys)
        .agg(active_years.alias("years"))
        .select(
            year("date_joined").alias("year_joined"),
            explode("years").alias("post_year"),
        )
        .groupBy("year_joined", "post_year")
        .agg(count("*").alias("active_people"))
    )
    cohort_size = F.max("active_people").over(Window.partitionBy("year_joined"))
    return (
        activity_df.withColumn("cohort_size", cohort_size)
        .filter(col("post_year").isNotNull())
        .withColumn("active_share", col("active_people") / col("cohort_size"))
    )


def build_poster_sketches(posts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of known posters per country and year.

    Posters are pre-aggregated into one sketch per record number, so a record delivered with many
    different posters does not fan out when joined to its locations.
    """
    sketches_df = (
        prepare_keyed_rows(posts_df)
        .filter(is_known_poster(col("poster_name")))
        .groupBy("ind")
        .agg(hll_sketch_agg("poster_name", SKETCH_LOG_REGISTERS).alias("sketch"))
    )
    return (
        get_distinct_versions(locations_df, ["country", "post_year"])
        .filter(col("post_year").isNotNull())
        .join(sketches_df, "ind")
        .groupBy("country", "post_year")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_posters(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct posters per country and year, plus country totals with a null year.

    Sketches for the same country and year, such as those from multiple runs, are merged.
    """
    grouping_sets = [["country", "post_year"], ["country"]]
    return sketches_df.groupingSets(grouping_sets, "country", "post_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("poster_count")
    )
