"""Read and write WARC web archives (ISO 28500) as DataFrames of records.

Each record has a ``head`` (the version line and header fields, as text) and a binary ``block``.
Archives are streamed through Spark's text reader and writer, so a task never loads a whole file.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from postlake.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    make_arrow_udf,
    arrow_schema,
    iter_slices,
    to_arrow_table,
)
from postlake.sources.files import FileSystemClient
from postlake.sources.handover import hand_over

VERSION = "WARC/1.1"
LINE_END = "\r\n"
RECORD_SCHEMA = "archive string, head string, block binary, intact boolean"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_START = b"WARC/1."
_RECORD_START = b"\n" + _VERSION_START
# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
_GZIP_MEMBER_END = b"\0"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the ``archive``, ``head`` and ``block`` of each record in plain or gzipped archives.

    The input is split at every line that looks like a record start, and Content-Length is used to
    rejoin fragments of the same record. If the declared length does not end at a record boundary
    within ``max_record_bytes``, the first fragment is returned with ``intact`` false and reading
    resumes at the next one. Spark also splits plain archives across tasks, so a record that embeds
    another archive and crosses an input split is reported as corrupt too. Gzipped archives are
    never split across tasks.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for batch_slice in iter_slices(batch["piece"])
            for row in zip(
                *(column[batch_slice].to_pylist() for column in batch.columns)
            )
        )
        buffer, buffered_bytes = [], 0
        for (archive, _), group in groupby(rows, key=itemgetter(0, 1)):
            for head, block, intact in _reassemble_records(
                map(itemgetter(2), group), max_record_bytes
            ):
                buffer.append((archive, head, block, intact))
                buffered_bytes += len(block)
                if buffered_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                    yield from to_arrow_table(buffer, schema).to_batches()
                    buffer, buffered_bytes = [], 0
        yield from to_arrow_table(buffer, schema).to_batches()

    fragments = spark.read.text(path, lineSep=_RECORD_START.decode()).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").cast("binary").alias("piece"),
    )
    return fragments.mapInArrow(parse_partition, RECORD_SCHEMA)


def write_records(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write one archive per partition to a new directory, skipping rows with a null ``head``.

    ``compression`` is ``gzip`` or ``none``. In ``.warc.gz`` files each record is a separate gzip
    member, as the standard recommends, so that readers can seek to any record's offset.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"archives are written with gzip or none, not {compression}")
    spark = records.sparkSession
    if FileSystemClient(spark, output_dir).exists(output_dir):
        raise FileExistsError(output_dir)
    head = col("head").cast("binary")
    block = coalesce("block", lit(b""))
    serialized = concat(head, lit(_BLANK_LINE), block)
    records = records.filter(head.isNotNull())
    if compression == "none":
        records.select(serialized.cast("string")).write.text(
            output_dir, lineSep=_BLANK_LINE.decode()
        )
        return
    members = records.select(
        make_arrow_udf(_compress_gzip_members, "binary")(serialized).cast("string")
    )
    write = members.write.option("lineSep", _GZIP_MEMBER_END.decode()).text
    hand_over(spark, output_dir, "records", write, renaming=(r"\.txt$", ".warc.gz"))


class HeaderFields:
    """Parsed WARC or HTTP header fields, available as ordered ``pairs`` or by name."""

    def __init__(self, head: str):
        self.first_line, *lines = (line.rstrip("\r") for line in head.split("\n"))
        self.pairs: list[list[str]] = []
        for line in lines:
            name, colon, value = line.partition(":")
            if line.startswith((" ", "\t")) and self.pairs:
                self.pairs[-1][1] += " " + line.strip()
            elif colon:
                self.pairs.append([name.strip(), value.strip()])
        self._by_name = {name.lower(): value for name, value in reversed(self.pairs)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a field, matching its name case-insensitively."""
        return self._by_name.get(name.lower(), default)


def build_record_header(fields: Iterable[tuple[str, object]]) -> str:
    """Build a WARC record header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return LINE_END.join([VERSION, *lines])


def labelled_digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (declared or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    value = value.upper().rstrip("=")
    return value == digest.hex().upper() or value == b32encode(digest).decode().rstrip(
        "="
    )


def _compress_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the last byte, which the text writer adds back as a separator."""

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + _BLANK_LINE, compresslevel=6, mtime=0)
        if not compressed.endswith(_GZIP_MEMBER_END):
            compressed += gzip.compress(b"", mtime=0)
        return compressed.removesuffix(_GZIP_MEMBER_END)

    return pa.array(map(compress_record, records.to_pylist()), pa.binary())


def _reassemble_records(
    fragments: Iterator[bytes], max_bytes: int
) -> Iterator[tuple[str, bytes, bool]]:
    """Reassemble the text reader's fragments and yield ``(head, block, intact)`` per record."""
    pending: deque[bytes] = deque()

    def next_fragment() -> bytes | None:
        return pending.popleft() if pending else next(fragments, None)

    while (fragment := next_fragment()) is not None:
        if not fragment.strip():
            continue
        head, _, body = fragment.partition(_BLANK_LINE)
        # Restore the version prefix, which splitting strips from all but a file's first fragment.
        head = (_VERSION_START + head if head[:1].isdigit() else head).decode(
            errors="replace"
        )
        raw_length = HeaderFields(head).get("Content-Length", "")
        if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 20):
            yield head, body, False
            continue
        content_length = int(raw_length)
        bytes_read = len(body)
        continuations = []
        while (
            bytes_read < content_length <= max_bytes
            and (fragment := next_fragment()) is not None
        ):
            continuations.append(fragment)
            bytes_read += len(_RECORD_START) + len(fragment)
        block = _RECORD_START.join([body, *continuations])
        if bytes_read >= content_length and not block[content_length:].strip(b"\r\n"):
            yield head, block[:content_length], True
        else:
            pending.extendleft(reversed(continuations))
            yield head, body, False
