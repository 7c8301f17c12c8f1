"""Strict JSON parsing and time-zone-independent serialization.

``from_json`` alone is too permissive for ingested data: it ignores content after the first value,
returns partial results for malformed objects and reformats numbers. These expressions handle
those cases without leaving the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from postlake.functions.values import WIRE_TIME_FORMAT

STRING_MARKER = "'"
NUMBER_MARKER = "#"

_RANDOM_SENTINEL = f"x{token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches parser output for numbers it may have reformatted: decimals, overflows and negative zero.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"?-?Infinity"?|0)\z'
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_object(text: Column, object_type: str) -> Column:
    """Parse exactly one complete JSON object into the given struct or map type, or return null.

    The text is wrapped as the first element of an array in an outer object, and the second element
    must be a sentinel object. This forces the parser past the end of the text, exposing extra
    values, trailing content or truncation. The array's key and the sentinel are random, so the
    input cannot bypass the check by closing the array itself.
    """
    wrapped = concat(
        lit(f'{{"{_RANDOM_SENTINEL}":['), text, lit(f',{{"{_RANDOM_SENTINEL}":"1"}}]}}')
    )
    is_struct = object_type.startswith("struct<")
    element_type = (
        f"{object_type[:-1]}, {_RANDOM_SENTINEL}: string>" if is_struct else object_type
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        value, sentinel = (get(wrapper[_RANDOM_SENTINEL], index) for index in (0, 1))
        is_valid = sentinel[_RANDOM_SENTINEL].isNotNull() & wrapper["damaged"].isNull()
        return when(
            is_valid, value.dropFields(_RANDOM_SENTINEL) if is_struct else value
        )

    schema = f"{_RANDOM_SENTINEL} array<{element_type}>, damaged string"
    return _let(unwrap_if_valid, from_json(wrapped, schema, _STRICT_JSON_OPTIONS))


def parse_text_fields(
    text: Column, fields: Sequence[str], numeric_fields: Collection[str] = ()
) -> Column:
    """Parse the given top-level fields into a struct of strings, preserving number formatting.

    Preserving the formatting costs more than the parse itself, so a record is only reparsed if a
    value looks reformatted. Values in ``numeric_fields`` use the parser's own formatting.
    """
    struct_type = "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"
    parsed = parse_object(text, struct_type)
    verbatim_fields = [field for field in fields if field not in numeric_fields]
    if not verbatim_fields:
        return parsed
    quoted = _quote_numbers(
        text, '"(?:' + "|".join(map(re.escape, verbatim_fields)) + ')"'
    )

    def restore_number_format(record: Column) -> Column:
        values = array(*(record[field] for field in verbatim_fields))
        maybe_reformatted = exists(
            values, lambda value: value.rlike(_REFORMATTED_NUMBER_PATTERN)
        )
        return when(maybe_reformatted, parse_object(quoted, struct_type)).otherwise(
            record
        )

    return _let(restore_number_format, parsed)


def add_string_markers(text: Column) -> Column:
    """Prefix every JSON string and field name with a type marker.

    Parsing a value as a string loses its type: ``"7"`` and the number 7 both yield ``7``, and an
    object looks like a string containing one. With markers, the first character gives the type.
    """
    return regexp_replace(text, f'"({_STRING_BODY_PATTERN}"?)', f'"{STRING_MARKER}$1')


def add_type_markers(text: Column) -> Column:
    """Apply :func:`add_string_markers`, then quote and mark numbers to preserve their format."""
    # Each match is anchored to the end of the previous one and skips string literals.
    next_number_pattern = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
    return regexp_replace(
        add_string_markers(text), next_number_pattern, f'$1"{NUMBER_MARKER}$2"'
    )


def remove_type_markers(marked_json: Column) -> Column:
    """Undo :func:`add_type_markers`."""
    marker_pattern = (
        f'"{NUMBER_MARKER}([^"]*+)"|("){STRING_MARKER}({_STRING_BODY_PATTERN}")'
    )
    return regexp_replace(marked_json, marker_pattern, "$1$2$3")


def to_wire_json(value: Column) -> Column:
    """Serialize to JSON, keeping null fields and writing wall-clock times in the wire format."""
    timestamp_options = dict.fromkeys(
        ("timestampNTZFormat", "timestampFormat"), WIRE_TIME_FORMAT
    )
    return to_json(value, {"ignoreNullFields": "false", **timestamp_options})


def _let(func: Callable[[Column], Column], value: Column) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return get(transform(array(value), func), 0)


def _quote_numbers(text: Column, field_pattern: str) -> Column:
    """Quote the numeric values of matching fields. Malformed JSON remains malformed."""
    numeric_field_pattern = (
        rf"({field_pattern}\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])"
    )
    return regexp_replace(text, numeric_field_pattern, '$1"$2"')
