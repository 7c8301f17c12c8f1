"""Category analyses that count each post once, regardless of duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, rank

from postlake.operators.cleaning import clean_value
from postlake.operators.pairing import (
    prepare_keyed_rows,
    join_version_counts,
    count_version_deliveries,
    get_distinct_versions,
)
from postlake.operators.ranking import filter_max_per_group


def top_categories_by_posts(posts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each country's top categories by distinct posts, plus counts including duplicates."""
    post_categories_df = count_version_deliveries(
        posts_df.filter(col("category").isNotNull()), ["category"]
    )
    counts_df = (
        join_version_counts(
            count_version_deliveries(locations_df, ["country"]), post_categories_df
        )
        .groupBy("country", "category")
        .agg(count("*").alias("post_count"), F.sum("weight").alias("pair_count"))
    )
    return filter_max_per_group(counts_df, ["country"], "post_count")


def subtotals(
    posts_df: DataFrame, locations_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Count distinct posts per category over a cube of country, post year and age group.

    ``rolled_up`` is a bitmask of the omitted dimensions: 4 for country, 2 for year and 1 for age
    group. Each side is rolled up per record number before the join, so a post appears exactly once
    in each of its groups. A plain count then replaces a distinct count over eight copies of the join.
    """
    location_groups_df = (
        prepare_keyed_rows(locations_df)
        .groupingSets(
            [
                ["ind", "country", "post_year"],
                ["ind", "country"],
                ["ind", "post_year"],
                ["ind"],
            ],
            "ind",
            "country",
            "post_year",
        )
        .agg(F.grouping_id().alias("place_level"))
    )
    age_groups_df = (
        prepare_keyed_rows(users_df)
        .groupingSets([["ind", "age_group"], ["ind"]], "ind", "age_group")
        .agg(F.grouping_id().alias("age_level"))
    )
    grouping_id = (
        (col("place_level") * 2 + col("age_level")).cast("int").alias("rolled_up")
    )
    return (
        _get_post_categories(posts_df)
        .join(age_groups_df, "ind")
        .join(location_groups_df, "ind")
        .groupBy(grouping_id, "country", "post_year", "age_group", "category")
        .agg(count("*").alias("post_count"))
    )


def yearly_growth(posts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Count distinct posts per category and year, with share, rank and year-over-year growth."""
    counts_df = (
        get_distinct_versions(locations_df, ["post_year"])
        .join(_get_post_categories(posts_df), "ind")
        .filter(col("post_year").isNotNull())
        .groupBy("post_year", "category")
        .agg(count("*").alias("post_count"))
    )
    post_count = col("post_count")
    year_window = Window.partitionBy("post_year")
    prior_year_window = (
        Window.partitionBy("category").orderBy("post_year").rangeBetween(-1, -1)
    )
    return counts_df.withColumns(
        {
            "year_share": post_count / F.sum(post_count).over(year_window),
            "year_rank": rank().over(year_window.orderBy(post_count.desc())),
            "growth": post_count / F.sum(post_count).over(prior_year_window) - 1,
        }
    )


def media_mix(raw_posts_df: DataFrame) -> DataFrame:
    """Count distinct posts per category by media type, download status and missing image.

    Takes raw posts, because cleaning drops the download flag.
    """
    media_type = col("is_image_or_video")
    conditions = {
        "image_posts": media_type == "image",
        "video_posts": media_type == "video",
        "other_posts": media_type.isNull() | ~media_type.isin("image", "video"),
        "downloaded_posts": col("downloaded") == "1",
        "missing_image_posts": clean_value("image_src").isNull(),
    }
    return (
        raw_posts_df.filter(col("index").isNotNull())
        .groupBy(clean_value("category").alias("category"), "index")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("category")
        .agg(
            count("*").alias("post_count"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )


def _get_post_categories(posts_df: DataFrame) -> DataFrame:
    return get_distinct_versions(
        posts_df.filter(col("category").isNotNull()), ["category"]
    )
