"""Tag co-occurrence computed from (``ind``, ``tag``) rows.

The edge weight between two tags is the number of posts containing both. A post with k tags implies
k * (k - 1) / 2 edges, so the graph algorithms never materialize the edge list. They aggregate by
post instead, at a cost linear in the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlake.operators.combining import join_lookup, union_all
from postlake.sources.scratch import materialize, materialize_with_metrics

TAGS_PER_CHUNK = 256
# A tag's signature (the "note" column) is an integer bitmask over the posts with the most tags.
SIGNATURE_BITS = 63
# Cap the number and length of broadcast tags to a few megabytes, regardless of tag cardinality.
COMMON_TAGS = 50_000
COMMON_TAG_BYTES = 64


@dataclass(frozen=True)
class TagGraph:
    """Tag co-occurrence graph, stored as per-post node lists rather than explicit edges."""

    chunks: DataFrame
    """``ind`` and tag ``nodes`` of each multi-tag post. Posts with many tags span multiple rows."""
    tags: DataFrame
    """Per ``tag``: ``node`` ID, count of multi-tag ``posts`` and weighted degree ``link_weight``."""
    tag_count: int
    total_weight: float

    @classmethod
    def of(cls, post_tags: DataFrame) -> TagGraph:
        """Build and materialize the graph from distinct (``ind``, ``tag``) rows."""
        neighbour_counts = post_tags.groupBy("ind").agg(
            (count("tag") - 1).alias("others")
        )
        cooccurring_tags = materialize(
            join_lookup(post_tags, neighbour_counts.filter("others > 0"), "ind")
        )
        tags, metrics = materialize_with_metrics(
            cooccurring_tags.groupBy("tag")
            .agg(count("*").alias("posts"), F.sum("others").alias("link_weight"))
            .withColumn("node", monotonically_increasing_id()),
            tag_count=count("*"),
            total_weight=F.sum(col("link_weight").cast("double")),
        )
        # Every iteration reads the chunks. Packing tags into arrays means shuffling one row per
        # post chunk instead of one per tag occurrence.
        chunks = (
            cooccurring_tags.join(tags, "tag")
            .groupBy(
                "ind", pmod(xxhash64("node"), ceil(col("others") / TAGS_PER_CHUNK))
            )
            .agg(collect_list("node").alias("nodes"))
        )
        return cls(materialize(chunks.select("ind", "nodes")), tags, **metrics)

    def uses(self, post_attrs: DataFrame | None = None) -> DataFrame:
        """Return one row per post and ``node``, optionally joined to ``post_attrs``.

        ``post_attrs`` must be unique on ``ind``.
        """
        chunks = (
            self.chunks
            if post_attrs is None
            else join_lookup(self.chunks, post_attrs, "ind")
        )
        return chunks.withColumn("node", explode("nodes")).drop("nodes")


def find_frequent_pairs(
    post_tags: DataFrame, min_posts: int, tags_per_chunk: int = TAGS_PER_CHUNK
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts, with their counts and lift.

    The result is exact. Four optimisations limit skew from wide posts, which have more than
    ``tags_per_chunk`` tags:

    1. Tags below the minimum support are pruned first.
    2. Up to ``min_posts - 1`` of the widest posts are excluded from candidate generation, since a
       frequent pair must also occur in another post. Their counts are added from per-tag bitmasks.
    3. Remaining posts are split into bounded-size chunk pairs, distributed across the cluster.
    4. Identical chunk pairs, such as those from reposts, are counted and exploded only once.

    Intermediate results use integer tag IDs. Tag strings and counts are joined back only for the
    frequent pairs.
    """
    post_tags = materialize(post_tags)
    tag_counts, metrics = materialize_with_metrics(
        post_tags.groupBy("ind").agg(count("*").alias("width")), posts=count("*")
    )
    # Materialize the lookup tables so Spark broadcasts them only if they are actually small.
    wide_posts = materialize(tag_counts.filter(col("width") > tags_per_chunk))
    widest_posts = wide_posts.orderBy(desc("width"), "ind").take(
        min(min_posts - 1, SIGNATURE_BITS)
    )
    bit_exprs = (
        when(col("ind") == post.ind, 1 << i) for i, post in enumerate(widest_posts)
    )
    post_bit = coalesce(*bit_exprs, lit(0))
    frequent_tags = materialize(
        post_tags.groupBy("tag")
        .agg(count("*").alias("posts"), bit_or(post_bit).alias("note"))
        .filter(col("posts") >= min_posts)
        .withColumn("node", monotonically_increasing_id())
    )

    eligible_post_tags = post_tags.filter(col("ind").isNotNull() & (post_bit == 0))
    candidates = _encode_tags(eligible_post_tags, frequent_tags)
    chunk_pairs = _build_chunk_pairs(
        join_lookup(candidates, wide_posts, "ind", how="left"), tags_per_chunk
    )
    pairs = (
        chunk_pairs.withColumn("a", explode("members"))
        .withColumn("b", explode("members"))
        .filter("a.node < b.node AND (one_chunk OR a.chunk != b.chunk)")
        .selectExpr(
            "a.node AS node_a",
            "b.node AS node_b",
            "bit_count(a.note & b.note) AS in_widest",
            "copies",
        )
        .groupBy("node_a", "node_b")
        .agg((F.sum("copies") + F.max("in_widest")).alias("pair_posts"))
        .filter(col("pair_posts") >= min_posts)
    )
    support_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("pair_posts") * float(metrics["posts"]) / support_product
    return _decode_tag_pairs(pairs, frequent_tags).withColumn("lift", lift)


def _encode_tags(uses: DataFrame, tags: DataFrame) -> DataFrame:
    """Filter ``uses`` to the given tags, adding each tag's ``node`` ID and ``note`` bitmask.

    The most frequent tags use a broadcast join, so only the remaining rows are shuffled.
    """
    short_tags = tags.filter(octet_length("tag") <= COMMON_TAG_BYTES)
    common_tags = broadcast(
        materialize(short_tags.orderBy(desc("posts"), "tag").limit(COMMON_TAGS))
    )
    other_uses, other_tags = (
        df.join(common_tags, "tag", "anti") for df in (uses, tags)
    )
    return union_all(
        [uses.join(common_tags, "tag"), join_lookup(other_uses, other_tags, "tag")]
    )


def _build_chunk_pairs(candidates: DataFrame, tags_per_chunk: int) -> DataFrame:
    """Split each post's tags into chunks and collect the ``members`` of each chunk and chunk pair.

    Identical results are deduplicated and counted in ``copies``. A post with a null ``width`` is
    treated as a single chunk.
    """
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_chunks = coalesce(ceil(col("width") / tags_per_chunk), lit(1))
    chunk = col("chunk")
    other_chunk = col("other")
    members = sort_array(collect_list(struct("node", "note", "chunk")))
    return (
        candidates.withColumn("chunk", pmod(xxhash64("node"), num_chunks))
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .withColumns(
            {"low": least(chunk, other_chunk), "high": greatest(chunk, other_chunk)}
        )
        # Shuffle before aggregating: a chunk pair's members are spread across partitions, and plain
        # rows are smaller than partially aggregated lists.
        .repartition(num_partitions, "ind", "low", "high")
        .groupBy("ind", "low", "high")
        .agg(members.alias("members"))
        .groupBy("members", (col("low") == col("high")).alias("one_chunk"))
        .agg(count("*").alias("copies"))
        # Chunk pairs are small until exploded, so Spark would coalesce them into too few tasks.
        .repartition(num_partitions, "members")
    )


def _decode_tag_pairs(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    """Map node ID pairs to lexicographically ordered tag pairs, with each tag's post count."""
    for side in ("a", "b"):
        node = col("node").alias(f"node_{side}")
        pairs = pairs.join(
            tags.select(node, struct("tag", "posts").alias(side)), f"node_{side}"
        )
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.select(
        first["tag"].alias("tag_a"),
        second["tag"].alias("tag_b"),
        "pair_posts",
        first["posts"].alias("posts_a"),
        second["posts"].alias("posts_b"),
    )
