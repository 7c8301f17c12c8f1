"""Column helpers for operators that must preserve the caller's other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, transform


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with existing ones, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once even if a nested lambda uses it."""
    return get(transform(array(value), function), 0)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a (unique key, value) lookup table and add columns derived from the value.

    ``derive_columns`` receives the value, which is null for unmatched rows. Also joining on the
    key's hash forces a separate shuffle of the lookup table, which adaptive query execution needs
    to split a skewed key.
    """
    key_column, hash_column, value_column = (
        unique_column_name(df, name) for name in ("key", "hash", "value")
    )
    left_df, right_df = (
        side.withColumn(hash_column, F.hash(key_column))
        for side in (
            df.withColumn(key_column, join_key),
            lookup_df.toDF(key_column, value_column),
        )
    )
    joined_df = left_df.join(right_df, [key_column, hash_column], "left")
    return joined_df.withColumns(derive_columns(col(value_column))).drop(
        key_column, hash_column, value_column
    )
