"""Extract HTML pages from WARC records, in the schema used by URL rules and text extraction."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postlake.llm.batches import to_python_strings, with_computed_columns
from postlake.llm.responses import HTML_TYPES, Response, PayloadDecodeError
from postlake.llm.warc import HeaderFields

_PAGE_SCHEMA = "record_id string, url string, html string"


def extract_html_pages(
    records: DataFrame, max_decompressed_bytes: int = 1 << 27
) -> DataFrame:
    """Return the ``record_id``, ``url`` and decoded ``html`` of each HTML response with status 200.

    All other records are dropped, as are those that are null, corrupt (``intact`` is false) or
    cannot be decompressed. Duplicate records produce duplicate pages. Extra columns are ignored.
    """

    def decode_html(headers: HeaderFields, block: bytes | None) -> str | None:
        if headers.get("WARC-Type", "").lower() != "response":
            return None
        response = Response(block or b"")
        if response.status != 200 or response.media_type not in HTML_TYPES:
            return None
        try:
            return response.characters(max_decompressed_bytes)
        except PayloadDecodeError:
            return None

    def parse_records(blocks: pa.Array, raw_headers: pa.Array) -> dict:
        parsed_headers = list(map(HeaderFields, to_python_strings(raw_headers)))
        return {
            "record_id": [headers.get("WARC-Record-ID") for headers in parsed_headers],
            # The WARC 1.0 spec showed the target URI wrapped in angle brackets.
            "url": [
                headers.get("WARC-Target-URI", "").strip("<>") or None
                for headers in parsed_headers
            ],
            "html": list(map(decode_html, parsed_headers, blocks.to_pylist())),
        }

    if "intact" in records.columns:
        records = records.filter(coalesce("intact", lit(True)))
    pages = with_computed_columns(
        records, parse_records, [col("block"), col("head")], _PAGE_SCHEMA
    )
    return pages.select("record_id", "url", "html").filter(col("html").isNotNull())
