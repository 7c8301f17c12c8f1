"""Weighted joins on the record number that avoid fan-out from duplicate deliveries.

Joining a record delivered n times to one delivered m times produces n * m rows. To avoid this, each
side is pre-aggregated to one row per version (a record number and its distinct values), with the
delivery count as ``weight``. The product of the weights gives the row count of the original join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from postlake.operators.cleaning import with_dimensions


def prepare_keyed_rows(rows: DataFrame) -> DataFrame:
    """Add derived dimensions to cleaned rows and drop rows with a null record number."""
    return with_dimensions(rows).filter(col("ind").isNotNull())


def get_distinct_versions(
    rows: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the distinct combinations of ``columns`` for each record number.

    ``agg_exprs`` are computed over each version's deliveries in the same shuffle.
    """
    if agg_exprs:
        # Group by ind last so sort-based aggregation clusters equal values, improving compression.
        return prepare_keyed_rows(rows).groupBy(*columns, "ind").agg(*agg_exprs)
    return prepare_keyed_rows(rows).select("ind", *columns).distinct()


def count_version_deliveries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`get_distinct_versions`, adding the delivery count as ``weight``."""
    return (
        prepare_keyed_rows(rows)
        .groupBy("ind", *columns)
        .agg(count("*").alias("weight"))
    )


def sum_weights(rows: DataFrame) -> DataFrame:
    """Sum ``weight``, grouping by all other columns."""
    group_cols = [name for name in rows.columns if name != "weight"]
    return rows.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))


def join_version_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join version counts on ``ind``. The output ``weight`` is the number of pairs per row."""
    return (
        left_df.join(right_df.withColumnRenamed("weight", "partner_weight"), "ind")
        .withColumn("weight", col("weight") * col("partner_weight"))
        .drop("ind", "partner_weight")
    )


def count_pairs(
    left_df: DataFrame,
    left_columns: Sequence[str],
    right_df: DataFrame,
    right_columns: Sequence[str],
) -> DataFrame:
    """Count the rows of an inner join on ``ind`` as ``weight``, grouped by the given columns."""
    return sum_weights(
        join_version_counts(
            count_version_deliveries(left_df, left_columns),
            count_version_deliveries(right_df, right_columns),
        )
    )
