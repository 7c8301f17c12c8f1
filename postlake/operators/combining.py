"""Unions and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits skewed partitions only if both sides of the join read directly
    from a shuffle, which is not the case for a table just aggregated by the join key. Adding the
    key's hash as an extra join key forces that shuffle without changing which rows match.
    """
    left, right = (
        side.withColumn("key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")
