"""Lag, lead and row numbers per key without sending all rows of a skewed key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)


def assign_range_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    blocks: int | None = None,
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``block`` for :func:`with_lag_lead`.

    Partitioning uses the keys and all ``order_by`` columns, so a key can be split even among rows
    with the same timestamp. ``blocks`` defaults to the number of shuffle partitions. Range
    partitioning samples the input first, so it should be cached or materialized.
    """
    partition_args = () if blocks is None else (blocks,)
    partitioned_df = df.repartitionByRange(*partition_args, *keys, *order_by)
    return partitioned_df.withColumn("block", spark_partition_id())


def with_lag_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add the lag (``previous``), lead (``next``) and 1-based row number (``position``) per key.

    The input needs a ``block`` column that is non-decreasing in sort order. Each block is sorted
    independently, and only its first and last rows are combined with other blocks to resolve values
    across boundaries. Spark prunes the computation of unused output columns.
    """
    block_window = Window.partitionBy(*keys, "block")
    ordered_block_window = block_window.orderBy(*order_by)
    is_first = col("is_first")
    is_last = col("is_last")
    # Boundary rows share the null partition; interior rows stay in their blocks, unchanged.
    boundary_window = Window.partitionBy(
        *keys, when(~(is_first | is_last), col("block"))
    )
    cross_block_window = boundary_window.orderBy("block", ~is_first)
    boundary_exprs = _lag_lead_columns(value, cross_block_window)
    row_offset = F.sum(when(is_last, col("position"))).over(
        cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumns(
            {
                **_lag_lead_columns(value, ordered_block_window),
                "is_first": lag(lit(False), default=True).over(ordered_block_window),
                "is_last": lead(lit(False), default=True).over(ordered_block_window),
            }
        )
        .withColumns(
            {
                "previous": when(is_first, boundary_exprs["previous"]).otherwise(
                    col("previous")
                ),
                "next": when(is_last, boundary_exprs["next"]).otherwise(col("next")),
                "rows_before": coalesce(when(is_first, row_offset), lit(0)),
            }
        )
        .withColumn(
            "position", col("position") + F.max("rows_before").over(block_window)
        )
        .drop("is_first", "is_last", "rows_before")
    )


def _lag_lead_columns(value: Column, window: Window) -> dict[str, Column]:
    return {
        "previous": lag(value).over(window),
        "next": lead(value).over(window),
        "position": row_number().over(window).cast("bigint"),
    }
