"""Cleaning rules, written as row-level projections so batch and streaming jobs can share them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, get, lit, replace, year
from pyspark.sql.types import StringType

from postlake.entities import LOCATIONS, POSTS, USERS, Entity
from postlake.functions.posts import PLACEHOLDERS, SAVE_PREFIX, age_group
from postlake.functions.values import (
    null_if_any,
    parse_decimal,
    parse_integer,
    parse_scaled_count,
    parse_wire_time,
)

_COMBINED_FIELDS = {
    "coordinates": ("latitude", "longitude"),
    "user_name": ("first_name", "last_name"),
}


def get_raw_fields(column_name: str) -> tuple[str, ...]:
    """Return the raw fields that a cleaned column is derived from."""
    return _COMBINED_FIELDS.get(column_name, (column_name,))


def clean_value(name: str) -> Column:
    """Build the expression that derives a cleaned column from its raw string fields."""
    raw_cols = [F.col(field) for field in get_raw_fields(name)]
    match name:
        case "follower_count":
            return parse_scaled_count(*raw_cols)
        case "save_location":
            return replace(null_if_any(*raw_cols), lit(SAVE_PREFIX))
        case "coordinates":
            return array(*map(parse_decimal, raw_cols))
        case "timestamp" | "date_joined":
            return parse_wire_time(*raw_cols)
        case "user_name":
            return concat_ws(" ", *map(null_if_any, raw_cols))
        case "age":
            return parse_integer(*raw_cols, "int")
        case _ if name in PLACEHOLDERS:
            return null_if_any(*raw_cols, PLACEHOLDERS[name])
        case _:
            return null_if_any(*raw_cols)


def clean_values(raw_df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return aliased cleaning expressions for the named columns, to select from ``raw_df``."""
    return [_cached_clean_value(raw_df.sparkSession, name) for name in names]


@lru_cache(maxsize=64)
def _cached_clean_value(_session: SparkSession, name: str) -> Column:
    """Cache each cleaning expression per session, since building one takes dozens of JVM calls."""
    return clean_value(name).alias(name)


def clean(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Clean each row, preserving duplicates and null keys. The key may be a string or numeric."""
    key = F.col(entity.key)
    is_string_key = isinstance(raw_df.schema[entity.key].dataType, StringType)
    record_id = parse_integer(key) if is_string_key else key.cast("bigint")
    return raw_df.select(
        record_id.alias("ind"), *clean_values(raw_df, entity.clean_columns)
    )


def clean_posts(raw_df: DataFrame) -> DataFrame:
    """Convert blanks and placeholders to null, parse follower counts and extract save paths."""
    return clean(raw_df, POSTS)


def clean_locations(raw_df: DataFrame) -> DataFrame:
    """Convert blanks to null, build the [latitude, longitude] array and parse the timestamp."""
    return clean(raw_df, LOCATIONS)


def clean_users(raw_df: DataFrame) -> DataFrame:
    """Concatenate first and last names, and parse the age and signup timestamp."""
    return clean(raw_df, USERS)


def flatten_coordinates(df: DataFrame) -> DataFrame:
    """Replace ``coordinates``, if present, with ``latitude`` and ``longitude`` columns."""
    coord_cols = [
        get("coordinates", index).alias(field)
        for index, field in enumerate(get_raw_fields("coordinates"))
    ]
    return df.select(
        *(
            col
            for name in df.columns
            for col in (coord_cols if name == "coordinates" else [name])
        )
    )


def with_dimensions(clean_df: DataFrame) -> DataFrame:
    """Add ``post_year``, ``year_joined`` and ``age_group`` where their source columns exist."""
    dimensions = (
        ("timestamp", "post_year", year),
        ("date_joined", "year_joined", year),
        ("age", "age_group", age_group),
    )
    input_cols = set(clean_df.columns)
    return clean_df.withColumns(
        {
            name: derive(F.col(source))
            for source, name, derive in dimensions
            if source in input_cols
        }
    )
