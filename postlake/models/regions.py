"""Cluster post locations into geographic regions using spherical k-means."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    atan,
    avg,
    col,
    count,
    floor,
    lit,
    var_pop,
)

from postlake.functions.geo import unit_vector
from postlake.plans.places import get_valid_points
from postlake.sources.scratch import ScratchTables

AXES = ("x", "y", "z")
MAX_ITERATIONS = 100
# The unit sphere intersects at most 6 * CELLS_PER_AXIS**2 grid cells.
CELLS_PER_AXIS = 96

_RESULT_SCHEMA = pa.schema(
    {
        "cluster_id": "int32",
        "latitude": "double",
        "longitude": "double",
        "point_count": "int64",
    }
)


def cluster_locations(
    locations: DataFrame,
    regions: int = 12,
    seed: int = 100,
    num_restarts: int = 10,
    tolerance_degrees: float = 0.25,
) -> DataFrame:
    """Return the centroid and point count for each of up to ``regions`` clusters.

    A single pass pre-aggregates the points into a bounded number of grid cells, making random
    restarts cheap. The best run's centroids are then refined on the full dataset until each is
    within ``tolerance_degrees`` of its cluster mean, which rarely takes more than two iterations.
    """
    vector = unit_vector(col("latitude"), col("longitude"))
    scratch = ScratchTables()
    points, stats = scratch.store_measuring(
        get_valid_points(locations).select(*vector).toDF(*AXES),
        variance=sum(map(var_pop, AXES)),
        **{axis: avg(axis) for axis in AXES},
    )
    _, counts, sums = _sum_vectors_by_group(points, _grid_cell_id(stats))
    clusters = []
    if len(counts):
        rng = np.random.default_rng(seed)
        cells = _normalize_vectors(sums).round(9)
        runs = (
            _fit_weighted_kmeans(cells, counts, regions, rng)
            for _ in range(num_restarts)
        )
        best_centroids = max(
            runs, key=lambda centroids: counts @ (cells @ centroids.T).max(axis=1)
        )
        clusters = _refine_centroids(points, best_centroids, tolerance_degrees)
    scratch.keep_only()
    rows = [
        dict(
            zip(_RESULT_SCHEMA.names, (cluster_id, *_to_lat_lon(centroid), point_count))
        )
        for cluster_id, (centroid, point_count) in enumerate(clusters)
    ]
    return locations.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _grid_cell_id(stats: dict) -> Column:
    """Return a point's cell ID in a grid centred on the mean and scaled by standard deviation."""
    stddev = float(f"{math.sqrt(stats['variance'] or 1):.3g}")
    cell_id = lit(0)
    for axis in AXES:
        offset = (col(axis) - round(stats[axis] or 0, 9)) / stddev
        cell_id = cell_id * CELLS_PER_AXIS + floor(
            atan(offset) / math.pi * CELLS_PER_AXIS
        )
    return cell_id


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, tolerance_degrees: float
) -> list[tuple[np.ndarray, int]]:
    """Iterate to convergence; return (centroid, size) per non-empty cluster, south to north."""
    for _ in range(MAX_ITERATIONS):
        centroids = np.array(sorted(centroids, key=_to_lat_lon))
        cluster_ids, counts, sums = _sum_vectors_by_group(
            points, _nearest_centroid(centroids)
        )
        means = _normalize_vectors(sums)
        if (means * centroids[cluster_ids]).sum(axis=1).min() >= math.cos(
            math.radians(tolerance_degrees)
        ):
            return list(zip(centroids[cluster_ids], counts))
        centroids = means
    raise RuntimeError(f"the centres did not settle in {MAX_ITERATIONS} passes")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of a point's nearest centroid, breaking ties by lowest index."""
    similarities = array(
        *(
            sum(col(axis) * coord for axis, coord in zip(AXES, xyz))
            for xyz in centroids.tolist()
        )
    )
    return array_position(similarities, array_max(similarities)) - 1


def _sum_vectors_by_group(
    points: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ID, point count and vector sum of each group.

    The result is collected to the driver, so ``group_key`` must have low cardinality.
    """
    totals = (
        points.groupBy(group_key.alias("group"))
        .agg(count("*"), *map(F.sum, AXES))
        .toArrow()
        .sort_by("group")
    )
    group_ids, counts, *sums = (column.to_numpy() for column in totals.columns)
    return group_ids, counts, np.column_stack(sums)


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, regions: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids to weighted cells with k-means++ seeding and Lloyd's algorithm."""
    initial_centroids = []
    min_sq_dist = np.full(len(cells), np.inf)
    sampling_weights = weights
    while len(initial_centroids) < regions and sampling_weights.any():
        initial_centroids.append(
            rng.choice(cells, p=sampling_weights / sampling_weights.sum())
        )
        min_sq_dist = np.minimum(
            min_sq_dist, ((cells - initial_centroids[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_dist
    centroids, objective = np.array(initial_centroids), -np.inf
    while weights @ (similarities := cells @ centroids.T).max(axis=1) > objective:
        assignments, objective = similarities.argmax(
            axis=1
        ), weights @ similarities.max(axis=1)
        sums = [
            np.bincount(assignments, weights * coords, len(centroids))
            for coords in cells.T
        ]
        centroids = _normalize_vectors(np.column_stack(sums))
    return centroids


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Near-zero vectors have no direction and default to x."""
    vectors = np.where(
        np.linalg.norm(vectors, axis=1, keepdims=True) > 1e-9, vectors, [1, 0, 0]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_lat_lon(centre: np.ndarray) -> tuple[float, float]:
    x, y, z = centre
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
