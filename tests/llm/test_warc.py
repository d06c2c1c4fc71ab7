"""Tests for writing, reading and rewriting WARC archives."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from hyphae.llm import jobs, warc, warc_format
from hyphae.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_timestamp, rows_of, read_rows

# Synthetic pages. One payload resembles a WARC record, and one URL attempts header injection.
PAGES = [
    *((i, f"http://example.org/{i}", "<p>hot é</p>") for i in range(30)),
    (30, None, None),
    (31, "http://example.org/\r\nWARC-Type: revisit", ""),
    (32, "http://example.org/inner", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    *[(33, "http://example.org/twice", "twice")] * 2,
    (None, "http://example.org/nameless", "twice"),
    (34, "http://example.org/long", "x" * 17_000_000),
]


def create_captures_df(spark, pages):
    rows = [dict(zip(("page_id", "url", "html"), page)) for page in pages]
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    return warc.pages_to_captures(
        with_conflicting_columns(pages_df), make_timestamp(hours=1)
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_resolved_records(spark, archive_dir):
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))
    return Counter(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ).collect()
    )


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(create_captures_df(spark, PAGES), str(archive_dir))
    return archive_dir


def test_duplicates_become_revisits_of_highest_page_id(
    spark, archives, as_on_large_data
):
    assert read_resolved_records(spark, archives) == Counter(
        [
            *((i, "revisit", 29, 13) for i in range(29)),
            (29, "response", None, 13),
            (30, "revisit", 31, 0),
            (31, "response", None, 0),
            (32, "response", None, 36),
            (33, "response", None, 5),
            (33, "revisit", 33, 5),
            (None, "revisit", 33, 5),
            (34, "response", None, 17_000_000),
        ]
    )


def test_each_payload_is_stored_once_and_round_trips_unchanged(spark, archives):
    records = rows_of(warc.read_archives(spark, str(archives)))
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    stored = [row["payload"] for row in records if row["record_type"] == "response"]
    assert sorted(stored) == sorted(set(payloads.values()))
    assert all(
        row["payload_digest"] == digest(payloads[row["page_id"]]) for row in records
    )
    assert {row["captured_at"] for row in records} == {make_timestamp(hours=1)}


def test_files_have_one_gzip_member_per_record_and_revisits_reference_responses(
    archives,
):
    headers = []
    for path in archives.glob("part-*"):
        records = list(filter(None, iter_gzip_members(path)))
        assert path.name.endswith(".warc.gz")
        assert not records or b"WARC-Type: warcinfo" in records[0]
        for record in records:
            raw_header, _, body = record.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            assert len(body) == int(headers[-1]["Content-Length"]) + 4
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(headers)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_small_payloads_and_digest_collisions_are_not_deduplicated(spark, tmp_path):
    pages = [
        (1, "a", "tiny"),
        (2, "b", "tiny"),
        (3, "c", "one text"),
        (4, "d", "another"),
    ]
    colliding_df = create_captures_df(spark, pages).withColumn(
        "payload_digest", lit("SAME")
    )
    warc.write_archives(
        create_captures_df(spark, pages[:2]), f"{tmp_path}/small", min_payload_bytes=5
    )
    warc.write_archives(colliding_df.filter("page_id > 2"), f"{tmp_path}/colliding")
    for name in ("small", "colliding"):
        assert [
            row.record_type for row in read_resolved_records(spark, tmp_path / name)
        ] == ["response"] * 2


def test_external_archives_are_deduplicated_without_losing_unresolved_revisits(
    spark, tmp_path
):
    def make_record(record_type, page_id, block, extra_field="X-Folded: a\r\n b"):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Page-ID: {page_id}\r\n{extra_field}\r\n"
        return (
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    payload = bytes(range(256))
    (tmp_path / "a.warc").write_bytes(
        make_record("request", 1, b"") + make_record("response", 1, payload)
    )
    second_file_records = [
        make_record("response", 2, payload),
        make_record("revisit", 3, b"", f"WARC-Payload-Digest: sha1:{digest(payload)}"),
        make_record(
            "revisit", 4, b"", f"WARC-Payload-Digest: sha1:{digest(b'elsewhere')}"
        ),
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    warc.write_archives(warc.read_archives(spark, str(tmp_path)), f"{tmp_path}/new")
    assert set(read_resolved_records(spark, tmp_path / "new")) == {
        (1, "revisit", 2, 256),
        (2, "response", None, 256),
        (3, "revisit", 2, 256),
        (4, "revisit", None, None),
    }


def test_single_partition_is_split_into_size_limited_files(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    file_bytes = 4 * 2**20
    pages = [
        (i, f"http://example.org/{i}", f"{i % 200:05}" * 20_000) for i in range(210)
    ]
    warc.write_archives(
        create_captures_df(spark, pages).coalesce(1),
        str(archive_dir),
        file_bytes=file_bytes,
    )

    decompressed = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(decompressed) >= 5 and max(map(len, decompressed)) < 1.1 * file_bytes
    for content in decompressed:
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        assert content.count(b"WARC-Type: warcinfo") == 1
    assert read_resolved_records(spark, archive_dir) == Counter(
        (i, "revisit", i + 200, 100_000) if i < 10 else (i, "response", None, 100_000)
        for i in range(210)
    )


def test_payload_starts_after_first_blank_line_with_lf_or_crlf(spark, tmp_path):
    # Synthetic responses that differ only in their HTTP header line endings.
    payload = b"\r\nfirst\r\n\r\nsecond"
    headers = [
        b"HTTP/1.0 200 OK" + terminator
        for terminator in (b"\r\n\r\n", b"\n\n", b"\n\r\n", b"\r\n\n")
    ]
    fields = {"record_type": "response", "content_type": warc_format.HTTP_RESPONSE}
    records = (
        warc_format.format_record(fields, header + payload) for header in headers
    )
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(row.http_header, row.payload, row.payload_digest) for row in rows] == [
        (header, payload, digest(payload)) for header in headers
    ]


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_archives_without_records(spark, tmp_path):
    warc.write_archives(create_captures_df(spark, []), f"{tmp_path}/none")
    assert not read_resolved_records(spark, tmp_path / "none")


def test_job_writes_archives_and_reports_every_page(spark, sample_dir, tmp_path):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(sample_dir, "pages")
    }
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "record_type": (
                "response" if max_id_by_payload[payload] == page_id else "revisit"
            ),
            "refers_to": (
                None
                if max_id_by_payload[payload] == page_id
                else max_id_by_payload[payload]
            ),
        }
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(jobs.archive_pages(spark, sample_dir, f"{tmp_path}/out"), expected)
    assert list(Path(tmp_path, "out").glob("*.warc.gz"))
