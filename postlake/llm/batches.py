"""Apply vectorized functions to Spark's Arrow batches in small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.llm.arrays import sizes_to_offsets
from postlake.llm.columns import unique_column_name

# Intermediate arrays use tens of bytes per character, so keep slices small for CPU cache locality.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each up to about :data:`SLICE_BYTES`.

    An oversized value gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows whose values are in schema field order."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_iterator_udf(
    func: Callable[[Iterator[list[pa.Array]]], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes ``func`` an iterator over a task's input slices.

    The first input column determines the slice boundaries.
    """

    def compute_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        inputs = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        return func(
            [array[span] for array in arrays]
            for arrays in inputs
            for span in iter_slices(arrays[0])
        )

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return arrow_udf(compute_slices, return_type).asNondeterministic()


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF in which ``func`` maps a slice of each input column to a result slice."""
    return make_iterator_udf(lambda inputs: starmap(func, inputs), return_type)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Mapping[str, object]],
    input_columns: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``func`` receives one Arrow array per input column and returns the new columns' values by name.
    Only the input columns are transferred from the JVM to Python.
    """
    output_schema = arrow_schema(schema)
    struct_udf = make_arrow_udf(
        lambda *arrays: to_record_batch(func(*arrays), output_schema).to_struct_array(),
        schema,
    )
    temp_column = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_column, struct_udf(*input_columns))
        .withColumns({name: col(temp_column)[name] for name in output_schema.names})
        .drop(temp_column)
    )
