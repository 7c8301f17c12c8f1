"""Detection of reposts: the same post stored under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from postlake.operators.combining import join_lookup
from postlake.operators.components import connected_components
from postlake.operators.pairing import prepare_keyed_rows

IDENTIFYING_COLUMNS = ("unique_id", "image_src")


def group_reposts(posts: DataFrame) -> DataFrame:
    """Group posts that share a ``unique_id`` or an image, directly or transitively.

    Posts that share a value are linked to their minimum key rather than pairwise, so the edge
    count grows linearly with the number of posts.
    """
    identifiers = (
        prepare_keyed_rows(posts)
        .select("ind", posexplode(array(*IDENTIFYING_COLUMNS)).alias("column", "value"))
        .filter(col("value").isNotNull())
    )
    shared_ids = (
        identifiers.groupBy("value", "column")
        .agg(F.min("ind").alias("b"), F.max("ind").alias("greatest"))
        .filter("b < greatest")
    )
    edges = join_lookup(identifiers, shared_ids, "value", "column").select(
        col("ind").alias("a"), "b"
    )
    components = connected_components(edges.filter("a != b").distinct())
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    post_groups = join_lookup(components, groups, "component").withColumnRenamed(
        "node", "ind"
    )
    return (
        prepare_keyed_rows(posts)
        .select("ind")
        .distinct()
        .join(post_groups, "ind", "left")
        .select(
            "ind",
            coalesce("group_id", "ind").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
