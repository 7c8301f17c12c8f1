"""Parse JSON payloads into columns for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, when

from postlake.entities import POSTS, USERS, Entity
from postlake.functions.json_text import parse_text_fields, decode_utf8
from postlake.functions.values import parse_integer
from postlake.operators.cleaning import clean_values, get_raw_fields

KEY_FIELDS = (POSTS.key, USERS.key)
# Fields that are always parsed as numbers.
NUMERIC_FIELDS = (*KEY_FIELDS, "downloaded", "latitude", "longitude", "age")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Predicate pushdown inlines a column's expression at every reference in a filter, which would
    parse a payload several times. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.select("*", explode_outer(array(expr)).alias(name))


def parse_record(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a payload into a struct of strings, or null if it is not one complete JSON object."""
    return parse_text_fields(payload, fields, NUMERIC_FIELDS)


def decode(df: DataFrame, payload: Column, fields: Sequence[str]) -> DataFrame:
    """Add a payload's fields as string columns, all null unless it is one complete JSON object."""
    decoded = with_column_computed_once(df, "decoded", parse_record(payload, fields))
    return decoded.select(*df.columns, "decoded.*")


def record_number(topic: Column, record: Column) -> Column:
    """Extract the ID of a record decoded with :data:`KEY_FIELDS`. Posts use their own key field."""
    return parse_integer(
        when(topic == POSTS.topic, record[POSTS.key]).otherwise(record[USERS.key])
    )


def decode_records(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Decode all stream records, adding ``ind`` (null if invalid) and the cleaned columns."""
    return _with_clean_columns(
        records, "stream_name", decode_utf8(col("data")), columns
    )


def decode_valid_records(
    records: DataFrame, entities: Sequence[Entity], columns: Sequence[str] = ()
) -> DataFrame:
    """Decode and clean the given entities' stream records, dropping rows with a null ``ind``."""
    decoded = decode_records(
        _filter_by_entities(records, "stream_name", entities), columns
    )
    return decoded.filter(col("ind").isNotNull()).drop("data", "partition_key")


def decode_valid_lines(
    lines: DataFrame, entities: Sequence[Entity], columns: Sequence[str]
) -> DataFrame:
    """Decode and clean the given entities' topic lines, dropping rows with a null ``ind``."""
    entity_lines = _filter_by_entities(lines, "topic", entities)
    decoded = _with_clean_columns(entity_lines, "topic", col("line"), columns)
    return decoded.filter(col("ind").isNotNull()).drop("line")


def _filter_by_entities(
    df: DataFrame, topic_col: str, entities: Sequence[Entity]
) -> DataFrame:
    return df.filter(col(topic_col).isin([entity.topic for entity in entities]))


def _with_clean_columns(
    df: DataFrame, topic_col: str, payload: Column, columns: Sequence[str]
) -> DataFrame:
    """Decode mixed topics in one pass, keeping only the keys and the fields ``columns`` require."""
    fields = [
        *KEY_FIELDS,
        *(field for name in columns for field in get_raw_fields(name)),
    ]
    record_id = record_number(col(topic_col), col("decoded"))
    return (
        with_column_computed_once(df, "decoded", parse_record(payload, fields))
        .select(*df.columns, record_id.alias("record_number"), "decoded.*")
        .select(
            *df.columns, col("record_number").alias("ind"), *clean_values(df, columns)
        )
    )
