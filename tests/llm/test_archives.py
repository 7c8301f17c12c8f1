"""Tests for WARC processing. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from postlake.llm.derivatives import derive_records, write_derivatives
from postlake.llm.pages import extract_html_pages
from postlake.llm.warc import HeaderFields, read_records, write_records
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, settings

PAGE = "<title>Tí &amp; tle</title><nav><a href='/a?b&amp;c'>Menu</a></nav><p>Café <b>au</b> lait"
TEXT = "Menu\nCafé au lait"


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(record_id, block, record_type="response", *extra_headers):
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:example:{record_id}>",
        *extra_headers,
    ]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]), block


def make_warc_response(record_id, body, *headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    return make_warc_record(
        record_id,
        block,
        "response",
        "WARC-Date: 2024-01-02T03:04:05Z",
        f"warc-target-uri: http://a.example/{record_id}",
        "X-Note: one",
        "X-Note: two,\r\n folded",
        f"WARC-Payload-Digest: {digest(body)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    )


def serialize_warc_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def create_records_df(spark, rows):
    return spark.createDataFrame(list(rows), "head string, block binary").coalesce(2)


def collect_records(df):
    return [(row.head, bytes(row.block)) for row in df.collect()]


def test_response_yields_linked_metadata_and_text_records(spark):
    source = make_warc_response(
        1, PAGE.encode(), "Content-Type: text/html", "Set-Thing: a", "Set-Thing: b"
    )
    metadata, conversion = derive_records(create_records_df(spark, [source])).collect()
    assert bytes(conversion.block).decode() == TEXT
    for row in (metadata, conversion):
        header = HeaderFields(row.head)
        assert header.get("WARC-Type") == row.record_type
        assert header.get("WARC-Refers-To") == row.refers_to == "<urn:example:1>"
        assert header.get("WARC-Target-URI") == "http://a.example/1"
        assert header.get("WARC-Date") == "2024-01-02T03:04:05Z"
        assert header.get("WARC-Block-Digest") == digest(row.block)
        assert int(header.get("Content-Length")) == len(row.block)
        assert row.source_payload_digest == digest(PAGE.encode())
    assert HeaderFields(metadata.head).get("WARC-Concurrent-To") == conversion.record_id

    parsed_metadata = json.loads(metadata.block)
    assert parsed_metadata["record_headers"][4:6] == [
        ["X-Note", "one"],
        ["X-Note", "two, folded"],
    ]
    assert parsed_metadata["http"]["headers"][1:] == [
        ["Set-Thing", "a"],
        ["Set-Thing", "b"],
    ]
    assert parsed_metadata["html"] == {"title": "Tí & tle", "links": ["/a?b&c"]}
    assert (
        parsed_metadata["block"]["verified"] and parsed_metadata["payload"]["verified"]
    )


def test_edge_case_responses_yield_expected_text_or_error(spark):
    compressed = gzip.compress(PAGE.encode())
    long_text = generate_text("long", 400_000)
    chunked = b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (
            make_warc_response(
                0, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
            TEXT,
        ),
        (
            make_warc_response(
                1, PAGE.encode("latin-1"), "Content-Type: text/html; charset=latin1"
            ),
            TEXT,
        ),
        (
            make_warc_response(
                2, f"<meta charset=mac-roman>{PAGE}".encode("mac-roman")
            ),
            TEXT,
        ),
        (
            make_warc_response(
                3, PAGE.encode("utf-16"), "Content-Type: text/html; charset=utf-8"
            ),
            TEXT,
        ),
        (
            make_warc_response(4, b"<p> \xff", "Content-Type: text/plain; charset=hex"),
            "<p> \ufffd",
        ),
        (make_warc_response(5, b""), ""),
        (make_warc_response(6, long_text.encode()), long_text),
        (make_warc_response(7, b"\x89PNG", "Content-Type: image/png"), None),
        (make_warc_response(8, b"\xff not gzip", "Content-Encoding: gzip"), None),
        (
            make_warc_response(
                9, gzip.compress(bytes(10**6)), "Content-Encoding: gzip"
            ),
            None,
        ),
        ((make_warc_record(10, b"")[0], None), None),
    ]
    non_responses = [make_warc_record(11, b"GET /", "request"), (None, b"x"), ("", b"")]
    df = with_conflicting_columns(
        create_records_df(spark, [case[0] for case in cases] + non_responses), "problem"
    )
    actual = derive_records(df, max_unpacked_bytes=10**5).collect()
    texts = {
        r.refers_to: bytes(r.block).decode()
        for r in actual
        if r.record_type == "conversion"
    }
    metadata_rows = [row for row in actual if row.record_type == "metadata"]
    assert [texts.get(row.refers_to) for row in metadata_rows] == [
        text for _, text in cases
    ]
    assert [row.problem is not None for row in metadata_rows] == [
        text is None for _, text in cases
    ]


def test_reports_digest_mismatch_and_derives_records_deterministically(spark):
    header, block = make_warc_response(1, b"right")
    modified_record = (
        header.replace("WARC-Record-ID", "X-Id"),
        block.replace(b"right", b"wrong"),
    )
    actual = derive_records(create_records_df(spark, [modified_record] * 2)).collect()
    assert actual[:2] == actual[2:] and actual[0].refers_to.startswith("<urn:uuid:")
    assert json.loads(actual[0].block)["payload"]["verified"] is False
    assert actual[0].source_payload_digest == digest(b"right")


def test_extracts_pages_only_from_successful_html_responses(spark):
    header, block = page = make_warc_response(
        1, gzip.compress(PAGE.encode()), "Content-Encoding: gzip"
    )
    non_pages = [
        (header, block.replace(b"200 OK", b"404 Not Found")),
        make_warc_response(2, b"words", "Content-Type: text/plain"),
        make_warc_response(3, b"\xff not gzip", "Content-Encoding: gzip"),
        make_warc_record(4, block, "revisit"),
        (header, None),
        (None, block),
    ]
    df = create_records_df(
        spark, [page, *non_pages, page, make_warc_record(5, b"HTTP/1.1 200 OK\r\n\r\n")]
    )
    expected = [("<urn:example:1>", "http://a.example/1", PAGE)] * 2
    actual = extract_html_pages(with_conflicting_columns(df, "html"))
    assert_same_rows(actual, [*expected, ("<urn:example:5>", None, "")])
    assert extract_html_pages(df.selectExpr("*", "false AS intact")).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    nested_records = b"\r\n" + serialize_warc_record(*make_warc_record(8, b"inner")) * 2
    blocks = [
        b"",
        b"\r\n\r\n",
        bytes(range(256)) * 9_000,
        nested_records,
        b"\nWARC/1.\nWARC/1.",
        b"end",
    ]
    records = [make_warc_record(i, block) for i, block in enumerate(blocks)]
    write_records(create_records_df(spark, records), str(tmp_path / "out"), compression)
    assert_same_rows(
        collect_records(read_records(spark, str(tmp_path / "out")).filter("intact")),
        records,
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(i, block)
        for i, block in enumerate([b"", b"a", bytes(1 << 24), b"\0", b"z"])
    ]
    write_records(create_records_df(spark, records), str(tmp_path / "out"))
    members = []
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == [
        serialize_warc_record(*record) for record in records
    ]
    assert read_records(spark, str(tmp_path / "out")).filter("intact").count() == len(
        records
    )


def test_rejects_existing_directory_and_unknown_compression(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_records(create_records_df(spark, []), str(tmp_path))
    with pytest.raises(ValueError, match="snappy"):
        write_records(create_records_df(spark, []), str(tmp_path / "out"), "snappy")


def test_splits_uncompressed_archive_across_partitions_without_data_loss(
    spark, tmp_path
):
    records = [make_warc_response(i, generate_text(i, 40).encode()) for i in range(200)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(serialize_warc_record(*record) for record in records)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9_973}):
        assert_same_rows(
            collect_records(read_records(spark, str(tmp_path)).filter("intact")),
            records,
        )


def test_reader_continues_after_corrupt_records(spark, tmp_path):
    members = [
        serialize_warc_record(*make_warc_record(i, b"0123456789")) for i in range(7)
    ]
    for i, length in ((1, b"4"), (3, b"150"), (4, b"many")):
        members[i] = members[i].replace(b"Length: 10", b"Length: " + length)
    members[6] = members[6][:-9]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    df = read_records(spark, str(tmp_path))
    assert [row.intact for row in df.collect()] == [
        True,
        False,
        True,
        False,
        False,
        True,
        False,
    ]
    assert derive_records(df).filter("problem = 'the record is damaged'").count() == 4


@pytest.mark.parametrize("count", [0, 5])
def test_writes_derivatives_to_separate_archives(spark, tmp_path, count):
    source_df = create_records_df(
        spark, [make_warc_response(i, PAGE.encode()) for i in range(count)]
    )
    derived_df = write_derivatives(source_df, str(tmp_path))
    assert derived_df.count() == 2 * count
    for record_type in ("metadata", "conversion"):
        expected = collect_records(
            derived_df.filter(derived_df.record_type == record_type)
        )
        assert_same_rows(
            collect_records(read_records(spark, str(tmp_path / record_type))), expected
        )
