"""Weighted PageRank on the tag graph.

Links are undirected, so with ``share = score / link_weight`` the PageRank equation becomes the
symmetric positive definite system ``(D - damping * W) share = teleport``. Conjugate gradients solve
that in about a quarter of the passes over the data that repeated averaging needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postlake.operators.cooccurrence import TagGraph
from postlake.sources.scratch import ScratchTables

MAX_ITERATIONS = 200


def pagerank(
    graph: TagGraph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Each tag's ``link_weight`` and ``score``, within ``tolerance`` of the exact score.

    The system's inverse has no negative entry. So once no residual exceeds ``tolerance`` times the
    teleport term, no score is off by more than that fraction.
    """
    teleport = (1 - damping) / max(graph.tag_count, 1)
    weight, share, residual, direction, image = map(
        col, ("link_weight", "share", "residual", "direction", "image")
    )
    measures = {
        "worst": F.max(F.abs(residual)),
        "norm": F.sum(residual * residual / weight),
        "curvature": F.sum(direction * image),
        "overlap": F.sum(residual * image / weight),
        "image_norm": F.sum(image * image / weight),
    }
    state = graph.tags.drop("tag").withColumns(
        {"share": lit(0.0), "residual": lit(teleport), "direction": teleport / weight}
    )
    steps = ScratchTables()
    for _ in range(MAX_ITERATIONS):
        state, seen = steps.store_measuring(
            _with_matrix_vector_product(graph, state, damping), **measures
        )
        steps.keep_only(state)
        if (seen["worst"] or 0) <= tolerance * teleport:
            solved = graph.tags.join(state.select("node", share), "node")
            return solved.select("tag", weight, (share * weight).alias("score"))
        step = seen["norm"] / seen["curvature"]
        # Expanding the square gives the next residual's norm without another job.
        next_norm = (
            seen["norm"] - 2 * step * seen["overlap"] + step**2 * seen["image_norm"]
        )
        next_residual = residual - step * image
        state = state.withColumns(
            {
                "share": share + step * direction,
                "residual": next_residual,
                "direction": next_residual / weight
                + next_norm / seen["norm"] * direction,
            }
        )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} passes"
    )


def _with_matrix_vector_product(
    graph: TagGraph, state: DataFrame, damping: float
) -> DataFrame:
    """Add ``image = (D - damping * W) direction``, summing per post and then per tag."""
    direction = col("direction")
    per_post = (
        graph.uses()
        .join(state.select("node", direction), "node")
        .groupBy("ind")
        .agg(F.sum(direction).alias("gathered"))
    )
    per_tag = (
        graph.uses(per_post).groupBy("node").agg(F.sum("gathered").alias("gathered"))
    )
    from_neighbours = col("gathered") - col("posts") * direction
    image = col("link_weight") * direction - damping * from_neighbours
    return per_tag.join(state, "node").withColumn("image", image).drop("gathered")
