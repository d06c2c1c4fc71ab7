"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping

# Maps record column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_LABEL = "sha1:"

_GZIP_MAGIC = b"\x1f\x8b"
# Some servers terminate HTTP header lines with a bare LF, which crawlers store unchanged.
_BLANK_LINE = re.compile(rb"\n\r?\n")
_LINE_ENDS = str.maketrans({"\r": "%0D", "\n": "%0A"})


def format_record(record: Mapping, block: bytes) -> bytes:
    """Serialize a record with its non-null `HEADER_FIELDS`, percent-encoding CR/LF in values."""
    fields = "".join(
        f"{field}: {str(record[column]).translate(_LINE_ENDS)}\r\n"
        for column, field in HEADER_FIELDS.items()
        if record.get(column) is not None
    )
    header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((header.encode(), block, b"\r\n\r\n"))


def parse_records(stream: io.BufferedReader) -> Iterator[dict]:
    """Yield `HEADER_FIELDS`, `http_header` and `payload` per record of a plain or gzipped archive.

    Response digests are computed from the payload. Revisit records have no payload.
    """
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    for line in stream:
        if not line.strip():
            continue
        fields = _read_fields(stream)
        length = fields.get("content-length", "")
        if not line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"no record header at {line[:40]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the last record is cut off")
        record = {
            column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()
        }
        yield record | _split_block(record, block)


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {"": ""}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _split_block(record: Mapping, block: bytes) -> dict:
    start = 0
    if (record["content_type"] or "").startswith("application/http"):
        blank_line = _BLANK_LINE.search(block)
        start = blank_line.end() if blank_line else len(block)
    if record["record_type"] == "revisit":
        return {"http_header": block[:start], "payload": None}
    digest = (
        DIGEST_LABEL + base64.b32encode(hashlib.sha1(block[start:]).digest()).decode()
    )
    return {
        "http_header": block[:start],
        "payload": block[start:],
        "payload_digest": digest,
    }
