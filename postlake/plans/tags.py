"""Tag frequency analysis and inputs for co-occurrence analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from postlake.functions.posts import split_tags
from postlake.operators.pairing import prepare_keyed_rows
from postlake.operators.ranking import top_n_per_group

# Per-partition sketches are merged into this many groups before the final merge.
SKETCH_MERGE_GROUPS = 256


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode each row's tag list into one row per distinct ``tag``."""
    return posts.withColumn("tag", explode(split_tags(col("tag_list"))))


def post_tags(posts: DataFrame) -> DataFrame:
    """Return distinct (``ind``, ``tag``) pairs across all versions of each post."""
    return explode_tags(prepare_keyed_rows(posts)).select("ind", "tag").distinct()


def top_tags(posts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` tags in each category by distinct post count."""
    counts = (
        explode_tags(prepare_keyed_rows(posts).filter(col("category").isNotNull()))
        .groupBy("category", "tag")
        .agg(count_distinct("ind").alias("post_count"))
    )
    return top_n_per_group(
        counts, ["category"], [desc("post_count"), "tag"], places, "tag_place"
    )


def frequent_tags(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tags with at least ``min_share`` of all occurrences, in one pass with bounded memory.

    Only frequent-items sketches are shuffled, not the long tail of rare tags. A sketch with m
    counters has an error of at most 3.5 / m of all occurrences, and m is chosen to keep that below
    ``min_share / 4``. A threshold of ``0.75 * min_share`` therefore includes every tag that reaches
    ``min_share`` and none below half of it.
    """
    num_counters = math.ceil(16 / min_share)
    accumulate = expr(f"approx_top_k_accumulate(tag, {num_counters})")
    combine = expr(f"approx_top_k_combine(sketch, {num_counters})")
    estimate = expr(f"approx_top_k_estimate(sketch, {num_counters})")
    return (
        explode_tags(posts)
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(accumulate.alias("sketch"), count("*").alias("uses"))
        # A global combine raises on empty input; grouping by a constant returns no rows instead.
        .groupBy(lit("all"))
        .agg(combine.alias("sketch"), F.sum("uses").alias("uses"))
        .select(inline(estimate), "uses")
        .filter(col("count") >= 0.75 * min_share * col("uses"))
        .select(col("item").alias("tag"), col("count").alias("use_count"))
    )
