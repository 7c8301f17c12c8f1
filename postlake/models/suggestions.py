"""Tag recommendations using collaborative filtering over posters who share distinctive tags.

Weighted MinHash samples a few tags per poster, so similar posters tend to get the same samples.
Posters who share a sampled tag form that tag's audience (Das et al., "Google News personalization:
scalable online collaborative filtering", 2007). Each audience ranks all tags used by its members.

The prefixes of a poster's audience rankings give upper and lower bounds on every tag's score. The
scan depth increases until no unseen tag can enter the top k (Fagin et al., "Optimal aggregation
algorithms for middleware", 2001). Remaining counts are looked up only for candidates that survive
pruning. All tag usage therefore contributes and the top k is exact, without pairwise comparisons
of posters. Each prefix is shuffled once per block of posters.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlake.functions.posts import is_known_poster
from postlake.models.blocks import block_count, by_block
from postlake.models.contenders import (
    ALL_POSTERS,
    CANDIDATES_SCHEMA,
    ROUNDING_DIGITS,
    UNRESOLVED,
    find_candidate_tags,
)
from postlake.operators.combining import join_lookup, union_all
from postlake.operators.ranking import top_n_per_group
from postlake.operators.salting import salted_join
from postlake.operators.sequences import assign_range_blocks, with_lag_lead
from postlake.plans.tags import explode_tags
from postlake.sources.scratch import ScratchTables

# Discount small samples by n / (n + smoothing), for n posters of a tag or n uses in an audience.
POSTER_SMOOTHING = 8
AUDIENCE_SMOOTHING = 100
# Sentinel for the audience of all posters. Tags are never empty, so it cannot collide with one.
GLOBAL_AUDIENCE = ""
# Initial ranking scan depth per suggestion, and the multiplier applied after each pass.
INITIAL_DEPTH = 16
DEPTH_GROWTH_FACTOR = 8
# Maximum prefix length a task holds. Posters who need more are joined to their full rankings.
LONGEST_HEAD = 50_000
TAGS_PER_BLOCK = 8_000_000

_MEMBERSHIP_KEYS = ["poster_name", "audience"]


def suggest_tags(posts: DataFrame, top_k: int = 5, num_hashes: int = 16) -> DataFrame:
    """Return the top unused tags for each known poster with tags, ranked by ``tag_place``.

    A poster gets fewer than ``top_k`` suggestions only if there are not enough unused tags.
    """
    steps = ScratchTables()
    attributed_posts = posts.filter(is_known_poster(col("poster_name")))
    uses, metrics = steps.store_measuring(
        explode_tags(attributed_posts)
        .groupBy("poster_name", "tag")
        .agg(count("*").alias("posts")),
        uses=count("*"),
    )
    tags = steps.store(_index_tags(uses))
    uses = steps.store(join_lookup(uses, tags, "tag"))
    audiences = tags.select(col("tag").alias("audience"), "number")
    members = steps.store(
        join_lookup(
            _assign_audiences(uses, num_hashes), audiences, "audience", how="left"
        )
        .withColumn("audience", coalesce("number", lit(ALL_POSTERS)))
        .drop("number")
    )
    uses = uses.select("poster_name", col("number").alias("tag"), "posters")
    rankings = steps.store(
        _rank_audience_tags(uses.join(members, "poster_name"), steps)
    )

    profiles = _build_poster_profiles(
        uses, _compute_member_weights(members, rankings, metrics["uses"])
    )
    candidates = union_all(
        _generate_candidates(profiles, rankings, max(top_k, 1), steps)
    )
    order_by = [desc("score"), "tag"]
    scores = _score_candidates(candidates, rankings)
    top_tags = top_n_per_group(scores, ["poster_name"], order_by, top_k, "tag_place")
    suggestions = join_lookup(
        top_tags.withColumnRenamed("tag", "number"), tags, "number"
    )
    return steps.advance(suggestions.select("poster_name", "tag_place", "tag"))


def _index_tags(uses: DataFrame) -> DataFrame:
    """Count ``posters`` per ``tag`` and assign a compact, order-preserving ID as ``number``."""
    poster_counts = uses.groupBy("tag").agg(count("*").alias("posters"))
    return poster_counts.orderBy("tag").withColumn(
        "number", monotonically_increasing_id()
    )


def _assign_audiences(uses: DataFrame, num_hashes: int) -> DataFrame:
    """Return one row per poster and ``audience``, with its ``share`` of the MinHash samples."""
    poster_count = col("posters")
    total_posters = uses.select("poster_name").distinct().count()
    shrinkage = (poster_count - 1) / (poster_count - 1 + POSTER_SMOOTHING)
    # Cubing lets a few distinctive tags outweigh many incidental ones. The epsilon gives every tag
    # a nonzero sampling probability.
    weight = (col("posts") * log(total_posters / poster_count) * shrinkage) ** 3 + 1e-9

    def sample_tag(seed: int) -> Column:
        uniform = (shiftrightunsigned(xxhash64(lit(seed), "tag"), 12) + 0.5) / 2**52
        return min_by("tag", -log(uniform) / col("weight"))

    audiences = array(lit(GLOBAL_AUDIENCE), *map(sample_tag, range(num_hashes)))
    return (
        uses.withColumn("weight", weight)
        .groupBy("poster_name")
        .agg(count("*").alias("tags_used"), audiences.alias("audiences"))
        .withColumn("audience", explode("audiences"))
        .groupBy("poster_name", "tags_used", "audience")
        .agg((count_if(col("audience") != GLOBAL_AUDIENCE) / num_hashes).alias("share"))
    )


def _rank_audience_tags(audience_tags: DataFrame, steps: ScratchTables) -> DataFrame:
    """Rank tags per audience, with 1-based ``position``, ``count`` and audience total ``whole``."""
    tag_counts = steps.store(
        audience_tags.groupBy("audience", "tag", "posters").count()
    )
    audience_totals = tag_counts.groupBy("audience").agg(F.sum("count").alias("whole"))
    order_by = [desc("count"), desc("posters"), "tag"]
    partitioned = assign_range_blocks(tag_counts, ["audience"], order_by)
    ranked = with_lag_lead(partitioned, ["audience"], order_by, col("tag"))
    return join_lookup(
        ranked.select(*tag_counts.columns, "position"), audience_totals, "audience"
    )


def _compute_member_weights(
    members: DataFrame, rankings: DataFrame, total_uses: int
) -> DataFrame:
    """Compute the ``weight`` of a single tag use for each poster and audience.

    A tag's score is its relative frequency among the other members of a poster's audiences. Weight
    removed from sparse audiences by smoothing is reassigned to the tag's global frequency.
    """
    per_use_weight = col("share") / (
        col("whole") - col("tags_used") + AUDIENCE_SMOOTHING
    )
    prior_weight = F.sum(AUDIENCE_SMOOTHING * per_use_weight).over(
        Window.partitionBy("poster_name")
    )
    weight = when(col("audience") == ALL_POSTERS, prior_weight / total_uses).otherwise(
        per_use_weight
    )
    audience_totals = rankings.filter(col("position") == 1)
    return join_lookup(members, audience_totals, "audience").select(
        *_MEMBERSHIP_KEYS, weight.alias("weight")
    )


def _build_poster_profiles(uses: DataFrame, members: DataFrame) -> DataFrame:
    """Collect each poster's ``used`` tags and weighted ``audiences``, global audience first."""
    audiences = sort_array(collect_list(struct("audience", "weight"))).alias(
        "audiences"
    )
    used_tags = uses.groupBy("poster_name").agg(collect_list("tag").alias("used"))
    return members.groupBy("poster_name").agg(audiences).join(used_tags, "poster_name")


def _generate_candidates(
    profiles: DataFrame, rankings: DataFrame, places: int, steps: ScratchTables
) -> Iterator[DataFrame]:
    """Scan rankings at increasing depths, yielding candidates for the posters resolved at each."""
    depth = INITIAL_DEPTH * places
    is_unresolved = col("tag") == UNRESOLVED
    while depth <= LONGEST_HEAD:
        profiles, profile_metrics = steps.store_measuring(
            profiles,
            tags=F.sum(size("audiences").cast("bigint") * depth + size("used")),
        )
        blocks = block_count(
            profiles.sparkSession, profile_metrics["tags"] or 0, TAGS_PER_BLOCK
        )
        candidates, candidate_metrics = steps.store_measuring(
            _find_candidates_at_depth(profiles, rankings, places, depth, blocks, steps),
            unsettled=count_if(is_unresolved),
        )
        yield candidates.filter(~is_unresolved)
        if not candidate_metrics["unsettled"]:
            return
        profiles = profiles.join(
            candidates.filter(is_unresolved), "poster_name", "semi"
        )
        depth *= DEPTH_GROWTH_FACTOR
    yield _get_all_unused_candidates(profiles, rankings, steps)


def _find_candidates_at_depth(
    profiles: DataFrame,
    rankings: DataFrame,
    places: int,
    depth: int,
    blocks: int,
    steps: ScratchTables,
) -> DataFrame:
    """Hash-partition posters into blocks and find candidates in each block's ranking prefixes."""
    partitioned = profiles.withColumn("block", pmod(F.hash("poster_name"), lit(blocks)))
    block_audiences = steps.store(
        partitioned.select(
            "block", explode("audiences.audience").alias("audience")
        ).distinct()
    )
    prefixes = (
        rankings.filter(col("position") <= depth)
        .join(block_audiences, "audience", "semi")
        .groupBy("audience")
        .agg(collect_list(struct("tag", "count", "posters")).alias("head"))
        .select("audience", "head.tag", "head.count", "head.posters")
    )
    return (
        by_block(partitioned, blocks)
        .cogroup(by_block(block_audiences.join(prefixes, "audience"), blocks))
        .applyInArrow(
            lambda left, right: find_candidate_tags(left, right, places, depth),
            CANDIDATES_SCHEMA,
        )
    )


def _get_all_unused_candidates(
    profiles: DataFrame, rankings: DataFrame, steps: ScratchTables
) -> DataFrame:
    """Return all of each poster's unused tags as candidates, with a partial score per audience."""
    members = profiles.select("poster_name", inline("audiences"))
    used_tags = profiles.select("poster_name", explode("used").alias("tag"))
    return (
        salted_join(
            rankings.select("audience", "tag", "count"),
            members,
            "audience",
            steps=steps,
        )
        .join(used_tags, ["poster_name", "tag"], "anti")
        .selectExpr(
            "poster_name",
            "tag",
            f"{ALL_POSTERS} AS audience",
            "count * weight AS weight",
        )
    )


def _score_candidates(candidates: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute ``score`` as the known partial scores plus weighted counts beyond the prefixes."""
    is_precomputed = col("audience") == ALL_POSTERS
    tail_counts = join_lookup(
        candidates.filter(~is_precomputed), rankings, "audience", "tag"
    )
    return (
        candidates.filter(is_precomputed)
        .select("poster_name", "tag", col("weight").alias("part"))
        .union(tail_counts.select("poster_name", "tag", col("count") * col("weight")))
        .groupBy("poster_name", "tag")
        .agg(F.round(F.sum("part"), ROUNDING_DIGITS).alias("score"))
    )
