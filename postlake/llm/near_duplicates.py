"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts share an edge if the weighted Jaccard similarity of their shingles meets a threshold, and
each connected component is a cluster. Exact duplicates are treated as a single text throughout.

LSH banding of consistent weighted samples assigns candidates to buckets. Each bucket's pivot is its
member with the lowest share of unique content, and buckets with the same pivot form a
neighbourhood. Tasks verify a neighbourhood in bounded-size chunks and emit only group assignments,
so candidate pairs are never materialised as rows. Members left outside the neighbourhood's largest
cluster are then compared with all other chunks. This second pass preserves connectivity and costs
nothing for a neighbourhood that already forms a single cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from postlake.llm.arrays import unpack, unpack_sorted
from postlake.llm.batches import make_arrow_udf
from postlake.llm.columns import with_lookup_columns, quoted_column, unique_column_name
from postlake.llm.frequencies import ButterflyTopology
from postlake.llm.shingle_weights import TfIdfWeighting, compute_shingle_vectors
from postlake.llm.weighted_minhash import (
    compute_band_hashes,
    merge_similar_groups,
    compute_weighted_minhash,
)
from postlake.operators.combining import join_lookup
from postlake.operators.components import connected_components
from postlake.sources.scratch import ScratchTables

# Comparison has a per-member overhead, so even a short vector counts as this many bytes of a chunk.
_MIN_MEMBER_BYTES = 8 << 10
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_samples) ** bands``: by
    default one in 20,000 at the threshold, and one in two million at 0.85. A task holds
    ``block_bytes`` of text or ``chunk_bytes`` of shingles in memory at once. When counting shingles,
    a block exchanges lists with up to ``max_partners`` other blocks at a time. These three tuning
    settings do not affect the results.
    """

    threshold: float = 0.8
    weighting: TfIdfWeighting = TfIdfWeighting()
    bands: int = 25
    band_samples: int = 5
    block_bytes: int = 4 << 20
    chunk_bytes: int = 2 << 20
    max_partners: int = 8192


def cluster_near_duplicates(
    documents: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the row's cluster) and ``class_size`` (its row count).

    Words are lowercased alphanumeric runs, and a text shorter than a shingle yields one shingle.
    A text with no words matches only its exact duplicates; null is treated as empty. Repeated rows
    count as duplicates. A cluster's id is null only if all its ids are null. All rows and columns
    are preserved, except that existing columns with these two names are replaced.
    """
    clusters = _cluster_texts(documents, config, id_column, text_column)
    return with_lookup_columns(
        documents,
        _text_digest(text_column),
        clusters.select("digest", struct("first.id", "size")),
        lambda cluster: {"class_id": cluster["id"], "class_size": cluster["size"]},
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by text digest, then arbitrarily.
    """
    clusters = _cluster_texts(documents, config, id_column, text_column)
    key_column = unique_column_name(documents, "identity")
    canonical_keys = (
        clusters.filter(col("first.digest") == col("digest"))
        .select("first")
        .toDF(key_column)
    )
    distinct_docs = documents.withColumn(
        key_column, _document_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return distinct_docs.join(canonical_keys, key_column, "left_semi").drop(key_column)


def _text_digest(text_column: str) -> Column:
    return substring(
        unhex(sha2(coalesce(quoted_column(text_column), lit("")), 256)), 1, 16
    )


def _document_key(id_column: str, text_column: str) -> Column:
    doc_id = quoted_column(id_column)
    digest = _text_digest(text_column)
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), digest.alias("digest")
    )


def _cluster_texts(
    documents: DataFrame, config: MatchingConfig, id_column: str, text_column: str
) -> DataFrame:
    """Map each text ``digest`` to its cluster's canonical row key (``first``) and ``size``."""
    steps = ScratchTables()
    texts, corpus_stats = steps.store_measuring(
        documents.select(
            _document_key(id_column, text_column).alias("row"),
            zeroifnull(octet_length(quoted_column(text_column))).alias("bytes"),
        )
        .groupBy("row.digest", "bytes")
        .agg(F.min("row").alias("first"), F.count("*").alias("size")),
        texts=F.count("*"),
        bytes=F.sum(col("bytes") + octet_length("digest")),
    )
    num_blocks = math.ceil((corpus_stats["bytes"] or 1) / config.block_bytes)
    vectors = compute_shingle_vectors(
        documents.select(
            _text_digest(text_column).alias("digest"),
            quoted_column(text_column).alias("text"),
        ),
        corpus_stats["texts"],
        ButterflyTopology.joining(num_blocks, config.max_partners),
        config.weighting,
        config.threshold,
    )
    vectors = steps.store(vectors.withColumn("node", monotonically_increasing_id()))
    components = connected_components(
        _find_verified_edges(vectors, config, steps), steps
    )

    digest_components = (
        vectors.select("node", "digest").join(components, "node").drop("node")
    )
    texts = steps.store(texts.join(digest_components, "digest", "left"))
    has_component = col("component").isNotNull()
    cluster_stats = (
        texts.filter(has_component)
        .groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    )
    clustered = join_lookup(
        texts.select("digest", "component"), cluster_stats, "component"
    ).drop("component")
    return steps.advance(
        texts.filter(~has_component).select(*clustered.columns).union(clustered)
    )


def _compute_signatures(vectors: DataFrame, config: MatchingConfig) -> DataFrame:
    """Compute each vector's LSH ``bands``, size in ``bytes`` for chunking, and pivot ``rank``."""

    def hash_vector(
        shingles: bytes, weights: bytes, digest: bytes, unique_weight: int
    ) -> np.ndarray:
        features = unpack_sorted(shingles)
        values = unpack(weights)
        if unique_weight:
            # Collapse the shingles unique to this text into one feature with their summed weight.
            features = np.append(features, np.frombuffer(digest, "<u8", count=1))
            values = np.append(values, unique_weight)
        samples = compute_weighted_minhash(
            features, values, config.bands * config.band_samples
        )
        return compute_band_hashes(samples, config.bands)

    def hash_batch(*vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_vector, *(column.to_pylist() for column in vectors)),
            pa.list_(pa.int64()),
        )

    unique_weight = col("total") - col("shared")
    bands = make_arrow_udf(hash_batch, "array<bigint>")(
        "shingles", "weights", "digest", unique_weight
    )
    return vectors.select(
        bands.alias("bands"),
        greatest(octet_length("shingles"), lit(_MIN_MEMBER_BYTES)).alias("bytes"),
        struct((unique_weight / col("shared")).alias("oddity"), "digest", "node").alias(
            "rank"
        ),
    )


def _find_verified_edges(
    vectors: DataFrame, config: MatchingConfig, steps: ScratchTables
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as verifying every candidate pair."""

    def compute_edges(tiles: DataFrame) -> DataFrame:
        verified = _verify(tiles, vectors, config.threshold).toDF("a", "b")
        return verified.filter(col("a") != col("b")).distinct()

    signatures = steps.store(_compute_signatures(vectors, config))
    members = steps.store(_find_candidate_neighbourhoods(signatures, config.threshold))
    components = steps.store(
        connected_components(compute_edges(_build_chunk_tiles(members, config)), steps)
    )
    group = coalesce("component", "node")
    grouped = steps.store(
        members.join(components, "node", "left").withColumn("group", group)
    )
    return components.toDF("a", "b").union(
        compute_edges(_build_chunk_pair_tiles(grouped, config))
    )


def _find_candidate_neighbourhoods(
    signatures: DataFrame, threshold: float
) -> DataFrame:
    """Pair each ``pivot`` with the other nodes in its buckets that could have a match there.

    The similarity of two texts is at most ``1 / (1 + oddity_a + oddity_b)``, where ``oddity`` is a
    text's ratio of unique to shared weight. The pivot has the lowest ratio in its bucket, so this
    bound prunes pages that share only a long template.
    """
    bucket_entries = signatures.select(
        explode("bands").alias("bucket"), "rank.*", "bytes"
    )
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min(struct("oddity", "digest", "node")).alias("best"),
            F.count("*").alias("size"),
        )
        .filter(col("size") > 1)
        .selectExpr("bucket", "best.node AS pivot", "best.oddity AS least_oddity")
    )
    max_similarity = 1 / (1 + col("oddity") + col("least_oddity"))
    return (
        join_lookup(bucket_entries, pivots, "bucket")
        .filter(
            (col("node") != col("pivot"))
            & (max_similarity > threshold - _ROUNDING_TOLERANCE)
        )
        .select("pivot", "node", "bytes")
        .distinct()
    )


def _chunk_count(config: MatchingConfig, total_bytes: Column) -> Column:
    return ceil(total_bytes / config.chunk_bytes)


def _chunk_number(count: str) -> Column:
    return pmod(xxhash64("pivot", "node"), greatest(count, lit(1)))


def _build_chunk_tiles(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Hash members into one ``tile`` per chunk, each including the pivot, as singleton groups."""
    chunk_counts = members.groupBy("pivot").agg(
        _chunk_count(config, F.sum("bytes")).alias("chunks")
    )
    member_tiles = join_lookup(members, chunk_counts, "pivot").select(
        "pivot", _chunk_number("chunks").alias("tile"), "node"
    )
    pivot_tiles = chunk_counts.select(
        "pivot", explode(sequence(lit(0), col("chunks") - 1)), "pivot"
    )
    return member_tiles.union(pivot_tiles).withColumn("group", col("node"))


def _build_chunk_pair_tiles(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build tiles that compare members outside a neighbourhood's largest group with all others.

    Members outside (``outer``) and inside (``inner``) that group are chunked separately, with outer
    chunks numbered first. A tile is a pair of chunks, at least one of which is an outer chunk.
    Neighbourhoods that were already verified in a single chunk are skipped.
    """
    size, outer_count, inner_count, own_chunk, other_chunk = map(
        col, ("bytes", "outer", "inner", "own", "other")
    )
    unresolved_pivots = (
        members.groupBy("pivot", "group")
        .agg(F.sum(size).alias("bytes"))
        .groupBy("pivot")
        .agg(
            F.max(struct(size, "group"))["group"].alias("largest"),
            _chunk_count(config, F.sum(size) - F.max(size)).alias("outer"),
            _chunk_count(config, F.max(size)).alias("inner"),
            _chunk_count(config, F.sum(size)).alias("chunks"),
        )
        .filter((col("chunks") > 1) & (outer_count > 0))
    )
    is_outer = col("group") != col("largest")
    chunk_id = when(is_outer, _chunk_number("outer")).otherwise(
        outer_count + _chunk_number("inner")
    )
    paired_chunks = sequence(
        lit(0), when(is_outer, outer_count + inner_count).otherwise(outer_count) - 1
    )
    tile_id = least(own_chunk, other_chunk) * (outer_count + inner_count) + greatest(
        own_chunk, other_chunk
    )
    return (
        join_lookup(members, unresolved_pivots, "pivot")
        .select("*", chunk_id.alias("own"), explode(paired_chunks).alias("other"))
        .filter(own_chunk != other_chunk)
        .select("pivot", tile_id.alias("tile"), "node", "group")
    )


def _verify(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Merge groups with similar members in each tile and return each ``node`` with its ``group``."""

    def merge_groups(tile: pa.Table) -> pa.Table:
        # Process the most central nodes first: they merge the most groups, saving later comparisons.
        tile = tile.sort_by([("centrality", "descending"), ("node", "ascending")])
        groups = merge_similar_groups(
            [unpack_sorted(packed) for packed in tile["shingles"].to_pylist()],
            [unpack(packed) for packed in tile["weights"].to_pylist()],
            tile["total"].to_numpy(),
            tile["group"].to_numpy(),
            threshold,
        )
        return pa.table({"node": tile["node"], "group": groups})

    return (
        tiles.join(vectors.drop("digest"), "node")
        .withColumn("centrality", col("shared") / col("total"))
        .groupBy("pivot", "tile")
        .applyInArrow(merge_groups, "node bigint, group bigint")
    )
