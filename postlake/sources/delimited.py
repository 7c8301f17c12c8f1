"""Delimited file I/O. Strings round-trip losslessly, except that empty strings are read as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_delimited(
    df: DataFrame,
    path: str,
    header: bool = True,
    separator: str = ",",
    rows_per_file: int = 500_000,
) -> None:
    """Write a DataFrame as delimited files in a new directory.

    Files with multiline values are not splittable, so ``rows_per_file`` determines read
    parallelism.
    """
    df.write.options(
        **_csv_options(header, separator),
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Read delimited files, failing on malformed rows. Without a schema, columns are strings."""
    options = _csv_options(header, separator)
    return spark.read.options(**options, multiLine=True, mode="FAILFAST").csv(
        path, schema=schema
    )


def _csv_options(header: bool, separator: str) -> dict[str, object]:
    """Build CSV options that escape quotes by doubling (RFC 4180) and keep backslashes literal."""
    # If unset, charToEscapeQuoteEscaping defaults to NUL and the reader drops NUL characters.
    quoting = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return {
        "header": header,
        "sep": separator,
        "encoding": "UTF-8",
        "lineSep": "\n",
        **quoting,
    }
