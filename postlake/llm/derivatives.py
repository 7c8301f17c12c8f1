"""Derive metadata and plain-text records from WARC response records.

Most users of a crawl need its text or links rather than its markup. Each derived record references
its source response in ``WARC-Refers-To``, so it can always be traced back. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postlake.llm.batches import arrow_schema, iter_slices, to_python_strings
from postlake.llm.markup import Page
from postlake.llm.responses import HTML_TYPES, Response, PayloadDecodeError
from postlake.llm.warc import (
    HeaderFields,
    digest_matches,
    labelled_digest,
    build_record_header,
    write_records,
)

METADATA, CONVERSION = "metadata", "conversion"
DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, "
    "content_length bigint, block_digest string, source_payload_digest string, problem string, "
    "head string, block binary"
)

_CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}


def derive_records(
    records_df: DataFrame, max_unpacked_bytes: int = 1 << 27
) -> DataFrame:
    """Return the derived records for each response in a DataFrame of ``head`` and ``block``.

    The ``metadata`` record is JSON containing all the response's WARC and HTTP headers in order,
    its digests and whether the declared ones match, the page title and links, and the id of the
    ``conversion`` record. The conversion record contains the visible text of an HTML or plain-text
    payload, one block per line, and is empty for an empty payload. A response that is corrupt
    (``intact`` is false), is not text or cannot be decoded has no conversion record, and its
    metadata gives the reason in ``problem``.

    Ids are derived from the response id, or from its content if it has none, and the date is copied
    from the response, so reruns and duplicate rows produce identical records. Other record types
    and null heads are skipped, a null block is treated as empty, and extra columns are ignored.
    """
    schema = arrow_schema(DERIVED_SCHEMA)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["block"]):
                heads, blocks, intact = (values[row_slice] for values in batch.columns)
                derived = [
                    record
                    for source in zip(
                        to_python_strings(heads), blocks.to_pylist(), intact.to_pylist()
                    )
                    for record in _derive_from_response(*source, max_unpacked_bytes)
                ]
                yield pa.RecordBatch.from_pylist(derived, schema)

    intact = (
        coalesce("intact", lit(True)) if "intact" in records_df.columns else lit(True)
    )
    source_df = records_df.select(
        "head", coalesce("block", lit(b"")).alias("block"), intact
    )
    return source_df.mapInArrow(derive_batches, DERIVED_SCHEMA)


def write_derivatives(
    records_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> DataFrame:
    """Write the derived records to a new directory and return a DataFrame that reads them back.

    The ``records`` subdirectory is a Parquet table of all derived records; ``metadata`` and
    ``conversion`` contain WARC files.
    """
    derive_records(records_df).write.partitionBy("record_type").parquet(
        f"{output_dir}/records"
    )
    derived_df = records_df.sparkSession.read.schema(DERIVED_SCHEMA).parquet(
        f"{output_dir}/records"
    )
    for record_type in (METADATA, CONVERSION):
        write_records(
            derived_df.filter(col("record_type") == record_type),
            f"{output_dir}/{record_type}",
            compression,
        )
    return derived_df


def _derive_from_response(
    head: str, block: bytes, intact: bool, max_unpacked_bytes: int
) -> list[dict]:
    headers = HeaderFields(head)
    if headers.get("WARC-Type", "").lower() != "response":
        return []
    response = Response(block)
    block_digest = labelled_digest(block)
    source_id = headers.get("WARC-Record-ID") or _make_record_id(head + block_digest)
    try:
        if not intact:
            raise PayloadDecodeError("the record is damaged")
        text, page = _extract_plain_text(response, max_unpacked_bytes)
        error_message = None
    except PayloadDecodeError as error:
        text, page, error_message = None, None, str(error)

    declared_payload_digest = headers.get("WARC-Payload-Digest")
    payload_digest = labelled_digest(response.payload)
    common_fields = {
        "refers_to": source_id,
        "target_uri": headers.get("WARC-Target-URI"),
        "date": headers.get("WARC-Date"),
        "source_payload_digest": declared_payload_digest or payload_digest,
        "problem": error_message,
    }
    conversions = (
        [] if text is None else [_build_record(CONVERSION, text, common_fields)]
    )
    metadata = {
        "record_headers": headers.pairs,
        "http": {"status": response.status, "headers": response.fields.pairs},
        "block": {
            "length": len(block),
            "digest": block_digest,
            "verified": digest_matches(headers.get("WARC-Block-Digest"), block),
        },
        "payload": {
            "length": len(response.payload),
            "digest": payload_digest,
            # Crawlers differ on whether a chunked payload is hashed before or after dechunking.
            "verified": digest_matches(declared_payload_digest, response.payload)
            or digest_matches(declared_payload_digest, response.body),
        },
        "html": page and {"title": page.title, "links": page.links},
        "conversion_id": conversions[0]["record_id"] if conversions else None,
        "problem": error_message,
    }
    metadata_record = _build_record(
        METADATA, json.dumps(metadata), common_fields, metadata["conversion_id"]
    )
    return [metadata_record, *conversions]


def _extract_plain_text(response: Response, max_bytes: int) -> tuple[str, Page | None]:
    if response.status is None:
        raise PayloadDecodeError("not an HTTP response")
    if response.media_type == "text/plain":
        return response.characters(max_bytes), None
    if response.media_type not in HTML_TYPES:
        raise PayloadDecodeError(f"no text in {response.media_type}")
    page = Page(response.characters(max_bytes))
    return "\n".join(text.value for text in page.root.texts()), page


def _build_record(
    record_type: str,
    content: str,
    common_fields: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    record_id, digest = _make_record_id(
        f"{common_fields['refers_to']}#{record_type}"
    ), labelled_digest(block)
    head = build_record_header(
        [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", common_fields["date"]),
            ("WARC-Target-URI", common_fields["target_uri"]),
            ("WARC-Refers-To", common_fields["refers_to"]),
            ("WARC-Concurrent-To", concurrent_to),
            ("WARC-Block-Digest", digest),
            ("Content-Type", _CONTENT_TYPES[record_type]),
            ("Content-Length", len(block)),
        ]
    )
    return {
        **common_fields,
        "record_type": record_type,
        "record_id": record_id,
        "content_length": len(block),
        "block_digest": digest,
        "head": head,
        "block": block,
    }


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
