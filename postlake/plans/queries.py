"""Entry points for running analyses and audits on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.entities import LOCATIONS, POSTS, USERS, Entity
from postlake.operators.cleaning import flatten_coordinates
from postlake.operators.communities import detect_communities
from postlake.operators.cooccurrence import TagGraph, find_frequent_pairs
from postlake.operators.envelopes import unwrap_stream_records, unwrap_topic_records
from postlake.operators.pagerank import pagerank
from postlake.plans import (
    audience,
    categories,
    deliveries,
    lookups,
    places,
    quality,
    questions,
    reposts,
    tags,
)
from postlake.sources.tables import (
    read_clean,
    read_raw_tables,
    read_source_tables,
    read_repartitioned,
    read_table,
    repartition_if_configured,
)

# Cleaning


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts: null out blanks and placeholders, parse follower counts, extract save paths."""
    return read_clean(spark, data_dir, POSTS)[0]


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with two numeric coordinate columns and a parsed post timestamp."""
    return flatten_coordinates(*read_clean(spark, data_dir, LOCATIONS))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a combined full name, a numeric age and a parsed join timestamp."""
    return read_clean(spark, data_dir, USERS)[0]


# The eight business questions


def top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most popular category in each country."""
    counts = _load_category_counts(spark, data_dir, LOCATIONS, "country")
    return questions.top_categories(counts, "country").orderBy("country")


def category_max_pair_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's lexicographic maximum category and, independently, maximum count."""
    counts = _load_category_counts(spark, data_dir, LOCATIONS, "country")
    return questions.category_maxima(counts, "country").orderBy("country")


def category_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by year and category."""
    return _load_category_counts(spark, data_dir, LOCATIONS, "post_year").orderBy(
        "category"
    )


def top_category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category in each year."""
    counts = _load_category_counts(spark, data_dir, LOCATIONS, "post_year")
    return questions.top_categories(counts, "post_year")


def follower_max_by_country_poster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum follower count per country and poster."""
    reach = questions.poster_reach(*read_clean(spark, data_dir, POSTS, LOCATIONS))
    # Including the poster in the sort key lets a large country span several partitions.
    return reach.orderBy("country", "poster_name")


def most_followed_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single most-followed poster and their country."""
    return questions.most_followed_poster(_load_top_poster_reach(spark, data_dir))


def top_poster_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poster with the most followers in each country."""
    return questions.top_posters(_load_top_poster_reach(spark, data_dir))


def category_counts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by age group and category."""
    return _load_category_counts(spark, data_dir, USERS, "age_group").orderBy(
        "category"
    )


def top_category_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category in each age group."""
    counts = _load_category_counts(spark, data_dir, USERS, "age_group")
    return questions.top_categories_by_age(counts).orderBy("age_group")


def median_followers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by age group."""
    return _load_median_followers(spark, data_dir, "age_group")


def users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user records by join year."""
    return questions.count_users_by_join_year(clean_users(spark, data_dir)).orderBy(
        "year_joined"
    )


def median_followers_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by join year."""
    return _load_median_followers(spark, data_dir, "year_joined")


def median_followers_by_age_and_join_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the median follower count by age group and join year."""
    return _load_median_followers(spark, data_dir, "age_group", "year_joined")


def _load_category_counts(
    spark: SparkSession, data_dir: str, partner: Entity, by: str
) -> DataFrame:
    return questions.category_counts(*read_clean(spark, data_dir, POSTS, partner), by)


def _load_top_poster_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.top_poster_reach(*read_clean(spark, data_dir, POSTS, LOCATIONS))


def _load_median_followers(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    histogram = questions.follower_histogram(
        *read_clean(spark, data_dir, POSTS, USERS), by
    )
    return questions.median_followers(histogram, by).drop("value_count").orderBy(*by)


# Data quality


def follower_count_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw follower count parses, and how many rows are missing or unparseable."""
    return quality.audit_follower_parsing(read_table(spark, data_dir, POSTS.raw_table))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, blanks and placeholders that cleaning treats as missing, per raw column."""
    return quality.count_missing_values(read_raw_tables(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category and country variants that split counts by case or surrounding spaces."""
    posts, locations = read_clean(spark, data_dir, POSTS, LOCATIONS)
    return quality.find_spelling_variants({"category": posts, "country": locations})


def posts_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts that predate the user's join date, by join year."""
    return quality.count_posts_before_joining(
        *read_clean(spark, data_dir, USERS, LOCATIONS)
    )


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned posts to one row per key."""
    return quality.deduplicate_records(clean_posts(spark, data_dir))


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often records are redelivered and how often the duplicates conflict."""
    return quality.profile_redeliveries(read_raw_tables(spark, data_dir))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key coverage across posts, locations and users, and join fan-out from duplicates."""
    return quality.partner_coverage(read_raw_tables(spark, data_dir))


# Sources and ingestion


def lookup_post(
    spark: SparkSession, data_dir: str, unique_id: str | None = None
) -> DataFrame:
    """Look up source posts by ``unique_id``, which defaults to the maximum."""
    return lookups.find_posts_by_id(
        read_table(spark, data_dir, POSTS.source_table), unique_id
    )


def source_row_at_offset(
    spark: SparkSession, data_dir: str, row_offset: int | None = None
) -> DataFrame:
    """Return each source table's key at an offset, to check that the three tables are aligned."""
    return lookups.get_keys_at_offset(read_source_tables(spark, data_dir), row_offset)


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each landed topic to detect schema drift."""
    return deliveries.infer_fields(read_repartitioned(spark, data_dir, "topic_lines"))


def landing_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate offsets in each topic partition."""
    return deliveries.audit_offsets(read_table(spark, data_dir, "topic_lines"))


def unwrap_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap posted topic envelopes into individual records for the landing zone."""
    return unwrap_topic_records(read_repartitioned(spark, data_dir, "gateway_requests"))


def unwrap_stream_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap stream envelopes and route each record to the stream in its request path."""
    return unwrap_stream_records(
        read_repartitioned(spark, data_dir, "gateway_requests")
    )


def envelope_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stream name mismatches between envelope and path, and the load per partition key."""
    return deliveries.audit_routes(
        read_repartitioned(spark, data_dir, "gateway_requests")
    )


def partner_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay between a streamed post and its location and user records."""
    return deliveries.profile_partner_delays(
        read_repartitioned(spark, data_dir, "stream_records")
    )


def source_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested posts with the source to find missing, extra and mismatched records."""
    return deliveries.reconcile_with_source(
        read_table(spark, data_dir, POSTS.source_table),
        read_table(spark, data_dir, POSTS.raw_table),
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether batch and streaming ingestion produced the same cleaned records."""
    return deliveries.reconcile_paths(
        read_repartitioned(spark, data_dir, "topic_lines"),
        read_repartitioned(spark, data_dir, "stream_records"),
    )


# Categories, posters and users


def top_category_by_country_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most popular category by distinct post count."""
    return categories.top_categories_by_posts(
        *read_clean(spark, data_dir, POSTS, LOCATIONS)
    )


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category over a cube of country, year and age group, including subtotals."""
    return categories.subtotals(*read_clean(spark, data_dir, POSTS, LOCATIONS, USERS))


def category_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's yearly share, rank and year-over-year growth."""
    return categories.yearly_growth(*read_clean(spark, data_dir, POSTS, LOCATIONS))


def media_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mix of images and videos in each category, and how many were downloaded."""
    return categories.media_mix(read_table(spark, data_dir, POSTS.raw_table))


def exact_follower_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact follower count quartiles by age group and join year."""
    return audience.follower_quartiles(*read_clean(spark, data_dir, POSTS, USERS))


def approx_follower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of follower counts in each category."""
    return audience.follower_percentiles(clean_posts(spark, data_dir))


def poster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poster's posts, followers, top category, countries and active period."""
    return audience.summarize_posters(*read_clean(spark, data_dir, POSTS, LOCATIONS))


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each join-year cohort who post in each year."""
    return audience.cohort_activity(*read_clean(spark, data_dir, USERS, LOCATIONS))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts that share a ``unique_id`` or an image, directly or transitively."""
    return reposts.group_reposts(clean_posts(spark, data_dir))


# Tags


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return tags.top_tags(_load_tagged_posts(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that make up at least 0.1% of all tag occurrences, with approximate counts."""
    return tags.frequent_tags(_load_tagged_posts(spark, data_dir))


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur in at least three posts, and compute their lift."""
    return find_frequent_pairs(
        tags.post_tags(_load_tagged_posts(spark, data_dir)), min_posts=3
    )


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    return pagerank(TagGraph.of(tags.post_tags(_load_tagged_posts(spark, data_dir))))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the tag co-occurrence graph."""
    return detect_communities(
        TagGraph.of(tags.post_tags(_load_tagged_posts(spark, data_dir)))
    )


def _load_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_configured(*read_clean(spark, data_dir, POSTS))


# Geospatial analysis


def location_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and top category for each cell of a one-degree grid."""
    return places.grid_density(*read_clean(spark, data_dir, POSTS, LOCATIONS))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into regions of high posting activity."""
    return places.find_hotspots(*read_clean(spark, data_dir, LOCATIONS))
