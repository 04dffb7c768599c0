"""Tests for lossless WARC round trips, the on-disk format, and capture assembly from synthetic third-party records."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import struct

from motecast.llm import warc, warc_format
from motecast.scratch import materialize, create_local_table
from tests.llm.corpus import collect_by_id, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def round_trip(pages, output_dir, **options):
    warc.write_archives(pages, str(output_dir), **options)
    captures = warc.assemble_captures(
        warc.read_records(pages.sparkSession, str(output_dir))
    )
    captures = materialize(
        captures.withColumn("page_id", warc.metadata_field("page-id").cast("long"))
    )
    return warc.resolve_revisits(captures, struct("page_id", "response.payload"))


def record(record_type, record_id, *concurrent_to, block=b"x"):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{related_id}>\r\n" for related_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_payloads_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    htmls = [
        None,
        "",
        WARC_LIKE_PAYLOAD,
        "<p>a",
        "<p>A",
        "long " * 4_000_000,
        *["hot"] * 300,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls, -1)
    ]
    captures = round_trip(
        create_local_table(spark, rows, PAGES_SCHEMA).repartition(3),
        tmp_path / "out",
        archive_bytes=1,
    )
    encoded_rows = [
        (page_id, url, (html or "").encode()) for page_id, url, html in rows
    ]
    original_ids = {payload: page_id for page_id, _, payload in reversed(encoded_rows)}
    assert collect_by_id(
        captures.select(
            "page_id", "response.record_type", "response.target_uri", "original.*"
        )
    ) == {
        page_id: (
            "response" if original_ids[payload] == page_id else "revisit",
            url,
            original_ids[payload],
            payload,
        )
        for page_id, url, payload in encoded_rows
    }
    assert captures.where(
        "size(requests) != 1 OR size(metadata) != 1 OR size(others) != 0"
    ).isEmpty()


def test_handles_edge_case_rows_and_payloads_below_min_revisit_bytes(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (1, None, "ab"),
        (2, "http://é/a b\r\nX: y", "ab"),
        (None, "u", "ab"),
    ]
    pages = with_clashing_columns(
        create_local_table(
            spark, [*rows, (3, "u", "abc"), (4, "u", "abc")], PAGES_SCHEMA
        )
    )
    captures = round_trip(pages, tmp_path / "out", min_revisit_bytes=3)
    assert collect_by_id(
        captures.select("page_id", "original.page_id", "response.target_uri")
    ) == {
        1: (1, "about:blank"),
        2: (2, "http://%C3%A9/a%20b%0D%0AX:%20y"),
        3: (3, "u"),
        4: (3, "u"),
    }
    assert round_trip(pages.limit(0), tmp_path / "empty").collect() == []


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    warc.write_archives(
        create_local_table(spark, [(7, "http://example.org/a", "<p>é")], PAGES_SCHEMA),
        str(tmp_path / "out"),
    )
    compressed = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    members = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        assert decompressor.eof
        compressed = decompressor.unused_data
    assert len(members) == 3
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    assert (
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1("<p>é".encode()).digest())
        in members[1]
    )


def test_assembles_captures_regardless_of_link_direction(spark, tmp_path):
    plain_records = [
        record("response", "a"),
        record("response", "b", "b-request"),
        record("request", "lonely", "absent"),
    ]
    gzip_records = [
        *(
            record("request", "a-request", "a"),
            record("metadata", "a-note", "a-request"),
        ),
        *(
            record("request", "b-request"),
            record("metadata", "b-note", "b-request", "b"),
        ),
        *(
            record("metadata", "b-other-note", "b"),
            record("response", "a"),
            record("resource", "c"),
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert collect_by_id(
        captures.select(
            "capture_id", "response.payload", "requests.record_id", "metadata.record_id"
        )
    ) == {
        "<a>": (b"x", ["<a-request>"], ["<a-note>"]),
        "<b>": (b"x", ["<b-request>"], ["<b-note>", "<b-other-note>"]),
        "<c>": (b"x", [], []),
        "<lonely>": (None, ["<lonely>"], []),
    }


@pytest.mark.parametrize(
    "damage",
    [
        record("response", "b")[:30],
        record("response", "b", block=b"long")[:-6],
        b"<html>",
        b"WARC/1.0\r\n\r\n",
    ],
)
def test_parser_yields_valid_records_before_raising_on_corruption(damage):
    records = warc_format.parse_records(memoryview(record("response", "a") + damage))
    assert next(records)[1] == b"x"
    with pytest.raises(warc_format.CorruptArchiveError):
        next(records)


def test_corrupt_archive_is_reported_as_error_row(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        (gzip.compress(record("response", "a")) * 2)[:-30]
    )
    rows = (
        warc.read_records(spark, str(tmp_path)).select("record_type", "head").collect()
    )
    assert rows == [("response", None), (warc.DAMAGED, "its gzip data is cut short")]
