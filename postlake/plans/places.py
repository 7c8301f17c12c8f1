"""Geospatial analysis of posts on a one-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, get, when

from postlake.functions.geo import (
    cell_column,
    cell_number,
    cell_row,
    is_valid_coordinate,
)
from postlake.operators.components import connected_components
from postlake.operators.decoding import with_column_computed_once
from postlake.operators.pairing import prepare_keyed_rows, get_distinct_versions
from postlake.operators.ranking import most_frequent_label
from postlake.sources.scratch import materialize_with_metrics

CELL_KEYS = ["cell_lat", "cell_lon"]

# (lat, lon) offsets to the cell itself and half its neighbours; symmetry covers the other half.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def get_valid_points(locations: DataFrame) -> DataFrame:
    """Return ``ind``, ``latitude``, ``longitude`` and grid cell for each valid cleaned location."""
    latitude = get("pair", 0)
    longitude = get("pair", 1)
    return (
        with_column_computed_once(locations, "pair", col("coordinates"))
        .filter(is_valid_coordinate(latitude, longitude))
        .select(
            "ind",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            cell_row(latitude).alias("cell_lat"),
            cell_column(longitude).alias("cell_lon"),
        )
    )


def grid_density(posts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct post count and top category for each grid cell."""
    # Each post gets one row per category, plus a null-category row that feeds the cell total.
    categories = (
        prepare_keyed_rows(posts)
        .filter(col("category").isNotNull())
        .groupingSets([["ind", "category"], ["ind"]], "ind", "category")
        .count()
    )
    counts = (
        get_distinct_versions(get_valid_points(locations), CELL_KEYS)
        .join(categories, "ind", "left")
        .groupBy(*CELL_KEYS, "category")
        .agg(count("*").alias("posts"))
    )
    category_post_count = when(col("category").isNotNull(), col("posts")).otherwise(0)
    return counts.groupBy(*CELL_KEYS).agg(
        F.max("posts").alias("post_count"),
        most_frequent_label("category", "posts").alias("top_category"),
        F.max(category_post_count).alias("top_category_posts"),
    )


def find_hotspots(locations: DataFrame) -> DataFrame:
    """Cluster adjacent cells with above-average point counts into hotspots.

    Cells are adjacent if they share an edge or corner, including across the antimeridian. The
    first aggregation produces at most 64,800 rows, regardless of input size.
    """
    row, column = map(col, CELL_KEYS)
    cells, totals = materialize_with_metrics(
        get_valid_points(locations)
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("point_count")),
        cells=count("*"),
        points=F.sum("point_count"),
    )
    above_mean = col("point_count") * totals["cells"] > totals["points"]
    dense_cells = cells.filter(above_mean).withColumn("node", cell_number(row, column))
    neighbour_ids = array(
        *(
            cell_number(row + dlat, cell_column(column + dlon))
            for dlat, dlon in _NEIGHBOUR_OFFSETS
        )
    )
    neighbours = dense_cells.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    )
    edges = neighbours.join(dense_cells.select(col("node").alias("b")), "b")
    return dense_cells.join(connected_components(edges), "node").select(
        *CELL_KEYS,
        "point_count",
        expr("min(node) OVER (PARTITION BY component) AS hotspot_id"),
        expr("sum(point_count) OVER (PARTITION BY component) AS hotspot_points"),
    )
