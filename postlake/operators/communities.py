"""Louvain-style community detection on the tag graph by greedy modularity optimisation.

Each iteration finds every post's dominant community, the one containing the most of its tags. The
post adds to each tag's affinity for that community by the number of edges into it above the
expected number. Tags, and later whole communities, move to a target if doing so increases
modularity. This keeps each iteration linear in the number of post-tag rows, and a post containing
nearly every tag does not favour any community.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from postlake.operators.combining import join_lookup
from postlake.operators.cooccurrence import TagGraph
from postlake.sources.scratch import ScratchTables

# Merges are irreversible, so let communities stabilise for this many iterations first.
ITERATIONS_BEFORE_MERGING = 2


def detect_communities(graph: TagGraph, tolerance: float = 0.05) -> DataFrame:
    """Return each tag's ``link_weight`` and ``community``, labelled by its smallest tag.

    Stops once an iteration with merging improves modularity by at most the fraction ``tolerance``,
    and returns the best assignment seen. Modularity cannot exceed 1, so termination is guaranteed.
    The result is deterministic.
    """
    labels = graph.tags.select(
        "node",
        "link_weight",
        xxhash64("tag").alias("community"),
        col("link_weight").alias("volume"),
    )
    scratch = ScratchTables()
    best_labels = labels
    best_modularity = -1.0
    for iteration in itertools.count() if graph.tag_count else ():
        dominant_communities, modularity = _find_dominant_communities(
            graph, labels, scratch
        )
        improvement = modularity - best_modularity
        if improvement > 0:
            best_labels, best_modularity = labels, modularity
        if iteration > ITERATIONS_BEFORE_MERGING and improvement <= tolerance * abs(
            modularity
        ):
            break
        affinities = scratch.store(
            _compute_affinities(graph, labels, dominant_communities)
        )
        labels = _reassign_tags(affinities)
        if iteration >= ITERATIONS_BEFORE_MERGING:
            labels = _merge_communities(labels, affinities)
        labels = scratch.store(
            _with_community_total(labels, F.sum("link_weight").alias("volume"))
        )
        scratch.keep_only(labels, best_labels)
    scratch.keep_only(best_labels)

    tags = best_labels.join(graph.tags.select("node", "tag"), "node")
    labelled_tags = _with_community_total(tags, F.min("tag").alias("name"))
    return labelled_tags.select("tag", col("name").alias("community"), "link_weight")


def _find_dominant_communities(
    graph: TagGraph, labels: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, float]:
    """Return each post's dominant community and the modularity of the current assignment.

    ``target`` is the dominant community and ``tags`` is the number of the post's tags in it.
    """
    tag_count, volume = col("tags"), col("volume")
    # Break ties in favour of the smaller community, where the same tag count is more significant.
    # If each community has only one of the post's tags, prefer the largest.
    tiebreaker = when(tag_count > 1, -volume).otherwise(volume).alias("preference")
    candidate = struct(
        tag_count,
        tiebreaker,
        col("community").alias("target"),
        volume.alias("target_volume"),
    )
    neighbour_count = F.sum(tag_count) - 1
    expected_weight = neighbour_count * F.sum(tag_count * (volume / graph.total_weight))
    dominant_communities, metrics = scratch.store_measuring(
        graph.uses()
        .join(labels, "node")
        .groupBy("ind", "community", "volume")
        .agg(count("*").alias("tags"))
        .groupBy("ind")
        .agg(
            F.max(candidate).alias("lead"),
            neighbour_count.alias("others"),
            (F.sum(tag_count * (tag_count - 1)) - expected_weight).alias("surplus"),
        ),
        surplus=F.sum("surplus"),
    )
    modularity = round(metrics["surplus"] / graph.total_weight, 12)
    return dominant_communities.select("ind", "lead.*", "others"), modularity


def _compute_affinities(
    graph: TagGraph, labels: DataFrame, dominant_communities: DataFrame
) -> DataFrame:
    """Compute each tag's affinity for each of its target communities.

    ``chance`` is the probability that an edge ends in the target under the null model. ``pull`` is
    the affinity: observed minus expected edge weight, divided by ``1 - chance``.
    """
    is_member = _is_current_community().cast("int")
    edge_prob = (
        col("target_volume") - is_member * col("link_weight")
    ) / graph.total_weight
    excess_weight = col("tags") - is_member * col("posts") - col("others") * edge_prob
    target_totals = (
        graph.uses(dominant_communities)
        .groupBy("node", "target", "target_volume")
        .agg(
            count("*").alias("posts"),
            *(F.sum(name).alias(name) for name in ("tags", "others")),
        )
    )
    return (
        target_totals.join(labels, "node")
        .withColumns(
            {"chance": edge_prob, "pull": try_divide(excess_weight, 1 - edge_prob)}
        )
        .drop("posts", "tags", "others")
    )


def _reassign_tags(affinities: DataFrame) -> DataFrame:
    has_other_members = col("volume") > col("link_weight")
    current = _most_significant_target(_is_current_community())
    candidate = _most_significant_target(
        ~_is_current_community() & (has_other_members | _is_target_larger())
    )
    should_move = _modularity_gain(candidate) > greatest(
        _modularity_gain(current), lit(0)
    )
    return affinities.groupBy("node", "link_weight").agg(
        when(should_move, candidate["target"])
        .otherwise(F.max("community"))
        .alias("community")
    )


def _merge_communities(labels: DataFrame, affinities: DataFrame) -> DataFrame:
    candidate = _most_significant_target(_is_target_larger())
    merges = (
        affinities.groupBy("community", "volume", "target", "target_volume")
        .agg(F.round(F.sum("pull"), 6).alias("pull"), F.max("chance").alias("chance"))
        .groupBy("community")
        .agg(when(_modularity_gain(candidate) > 0, candidate["target"]).alias("target"))
    )
    merged = join_lookup(labels, merges, "community", how="left")
    return merged.withColumn("community", coalesce("target", "community")).drop(
        "target"
    )


def _most_significant_target(is_eligible: Column) -> Column:
    """Build an aggregate that selects the eligible target with the most significant affinity."""
    significance = try_divide("pull", sqrt("chance")).alias("clarity")
    return F.max(when(is_eligible, struct(significance, "target", "pull", "chance")))


def _modularity_gain(candidate: Column) -> Column:
    """Build an aggregate for a target's affinity minus its expected share of the group's total.

    Rounding prevents floating-point summation order from breaking ties.
    """
    return F.round(candidate["pull"] - candidate["chance"] * F.sum("pull"), 6)


def _is_current_community() -> Column:
    return col("target") == col("community")


def _is_target_larger() -> Column:
    """Check whether the target is larger than the current community, by volume and then ID.

    Updates are synchronous, so moving only from smaller to larger prevents label swaps.
    """
    target = struct(
        col("target_volume").alias("volume"), col("target").alias("community")
    )
    return target > struct("volume", "community")


def _with_community_total(labels: DataFrame, agg_expr: Column) -> DataFrame:
    return join_lookup(labels, labels.groupBy("community").agg(agg_expr), "community")
