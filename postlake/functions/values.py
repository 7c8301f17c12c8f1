"""Strict parsers that convert raw strings to typed values.

All parsers return null for invalid input, regardless of ANSI mode, and are independent of the
session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    substr,
    when,
    xxhash64,
)

# Timestamp format used in serialized records.
WIRE_TIME_FORMAT = "MM/dd/yyyy, HH:mm:ss"

# Maps follower-count suffixes to base-10 exponents.
SUFFIX_EXPONENTS = {"k": 3, "M": 6}

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"
_SCALED_COUNT_PATTERN = rf"\A(\d++)(?:\.(\d++))?([{''.join(SUFFIX_EXPONENTS)}]?)\z"
_WIRE_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}, \d\d:\d\d:\d\d\z"


def null_if_any(text: Column, *missing: str) -> Column:
    """Replace empty strings and exact matches of the given placeholders with null."""
    return when(~text.isin("", *missing), text)


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits the type, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, point and exponent, ignoring surrounding spaces."""
    return _finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_scaled_count(text: Column) -> Column:
    """Parse a count such as ``450``, ``12k`` or ``1.5M`` as a double.

    The suffix is converted to an exponent before the cast. Multiplying afterwards would be inexact:
    1.1 * 1000 is not 1100 in floating point.
    """
    scientific = text
    for suffix, exponent in SUFFIX_EXPONENTS.items():
        scientific = replace(scientific, lit(suffix), lit(f"e{exponent}"))
    return when(text.rlike(_SCALED_COUNT_PATTERN), scientific.try_cast("double"))


def exact_scaled_count(text: Column) -> Column:
    """Normalize a count to a canonical string for exact comparison beyond double precision."""
    integer_part, fraction, suffix = (
        regexp_extract(text, _SCALED_COUNT_PATTERN, group) for group in (1, 2, 3)
    )
    shift = lit(0)
    for letter, exponent in SUFFIX_EXPONENTS.items():
        shift = when(suffix == letter, exponent).otherwise(shift)
    shifted = concat(
        integer_part, rpad(fraction, shift, "0"), lit("."), substr(fraction, shift + 1)
    )
    return when(text.rlike(_SCALED_COUNT_PATTERN), btrim(shifted, lit("0")))


def parse_wire_time(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches the wire format as ``timestamp_ntz``.

    The fields are reordered to ISO format and cast, because Spark's pattern-based parsers either
    raise on invalid input or apply the session time zone, which shifts timestamps in a DST gap.
    """
    month, day, year, time_part = (
        text.substr(*span) for span in ((1, 2), (4, 2), (7, 4), (12, 9))
    )
    iso = concat(year, lit("-"), month, lit("-"), day, time_part)
    return when(text.rlike(_WIRE_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00:00, rounded down."""
    # The cast truncates towards zero, so count from year 1 to stay non-negative, then subtract.
    seconds_since_year_one = (timestamp - lit("0001-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    return seconds_since_year_one - (date(1970, 1, 1) - date.min) // timedelta(
        seconds=1
    )


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return a timestamp's epoch-aligned bucket index. ``duration`` must be whole seconds."""
    return floor(epoch_seconds(timestamp) / duration.total_seconds())


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to a day-time interval that can be added to a timestamp."""
    return make_dt_interval(lit(duration.days), lit(0), lit(0), lit(duration.seconds))


def row_hash(*values: Column) -> Column:
    """Compute a 64-bit hash for comparing record versions without shuffling wide columns.

    Spark's hash skips nulls, so each value is hashed together with a null indicator.
    """
    return xxhash64(*(part for value in values for part in (value.isNull(), value)))


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)
