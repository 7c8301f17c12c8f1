"""Entry points that train and apply each model on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.entities import LOCATIONS, POSTS, USERS
from postlake.models.categories import predict_categories
from postlake.models.followers import predict_log_followers
from postlake.models.regions import cluster_locations
from postlake.models.suggestions import suggest_tags
from postlake.operators.cleaning import clean_posts, clean_values
from postlake.sources.tables import (
    read_clean,
    read_repartitioned,
    read_table,
    repartition_if_configured,
)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster post locations into twelve geographic regions."""
    return cluster_locations(*read_clean(spark, data_dir, LOCATIONS))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's category from its text to impute missing categories."""
    return predict_categories(_load_source_posts(spark, data_dir))


def predict_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log follower counts from age, signup date and category."""
    posts = clean_posts(read_table(spark, data_dir, POSTS.source_table))
    return predict_log_followers(posts, read_table(spark, data_dir, USERS.source_table))


def _load_source_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_posts(read_repartitioned(spark, data_dir, POSTS.source_table))
