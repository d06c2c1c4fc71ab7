"""Write and read WARC archives with deduplicated payloads, and resolve revisit records.

A capture is a row with `page_id`, `url`, `captured_at`, `http_header`, `payload` and its
`payload_digest` (SHA-1 in base 32). Deduplication groups only the headers; only the retained
payloads are compressed and written.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    date_format,
    expr,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_seconds,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hyphae.llm import warc_format
from hyphae.llm.batches import BATCH_BYTES, null_to_empty, slice_text_batches
from hyphae.llm.documents import with_row_ids, filter_kept_rows
from hyphae.operators.joins import Lookup
from hyphae.session import materialize
from hyphae.sources import files

COMPRESSION_LEVEL = 3
FILE_BYTES = 256 * 2**20

_HEADER_COLUMNS = ("page_id", "url", "captured_at", "http_header", "payload_digest")
_PARSED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("file", *warc_format.HEADER_FIELDS)),
        ("http_header", pa.binary()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
    ]
)
# The base 32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages to captures at `captured_at` (default: now). Null html is an empty payload."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    hashed = pages.select("page_id", "url", payload).withColumn("sha1", sha1("payload"))
    chunks = (conv(substring("sha1", start, 10), 16, 32) for start in range(1, 40, 10))
    digest = translate(concat(*(lpad(chunk, 8, "0") for chunk in chunks)), *_BASE_32)
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n"
    return hashed.withColumns(
        {
            "captured_at": lit(captured_at or datetime.now(UTC)),
            "http_header": format_string(f"{header}\r\n", length("payload")).cast(
                "binary"
            ),
            "payload_digest": digest,
        }
    ).drop("sha1")


def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per capture, with a new WARC header, to `.warc.gz` files in a new directory.

    Payloads of at least `min_payload_bytes` are deduplicated: the capture with the largest
    `page_id` becomes the response and the rest, including duplicate rows, become revisits of it.
    Null ids sort lowest. A capture with a null payload remains a revisit. Null values are omitted
    from the header. Empty and very long payloads get no special handling, other columns are
    ignored, and empty input produces a directory with no records.

    Each task rolls over to a new file after at most roughly `file_bytes` of uncompressed content,
    so that every file fits in a reader's memory regardless of the input split size. Records are
    never split across files.
    """
    key_cols = {
        "page_id": col("page_id"),
        "row_hash": xxhash64("url", "captured_at", "http_header", "payload"),
    }
    headers = with_row_ids(
        captures.select(
            *_HEADER_COLUMNS,
            key_cols["row_hash"].alias("row_hash"),
            length("payload").alias("payload_bytes"),
            # SHA-1 collisions can be crafted, so a second hash must also match.
            xxhash64("payload").alias("second_hash"),
        )
    )
    is_large = col("payload_bytes") >= min_payload_bytes
    candidate = struct(
        "page_id",
        "row_hash",
        "row_no",
        "url",
        "captured_at",
        "payload_bytes",
        "second_hash",
    )
    joined = _with_originals(headers, candidate, wanted=count("*") > 1)
    is_duplicate = (col("row_no") != col("original.row_no")) & (
        col("second_hash") == col("original.second_hash")
    )
    flagged = joined.withColumn("kept", ~coalesce(is_large & is_duplicate, lit(False)))

    dup_groups = flagged.where(isnotnull("original") & isnotnull("payload_bytes"))
    responses = filter_kept_rows(
        captures.where(isnotnull("payload")).select(*_HEADER_COLUMNS, "payload"),
        dup_groups,
        key_cols,
    )
    revisits = flagged.where(~col("kept") | isnull("payload_bytes"))
    records = _build_records(
        responses.withColumns(key_cols), revisits, min_payload_bytes
    )
    _write_records(records, path, file_bytes)


def _with_originals(headers: DataFrame, candidate: Column, wanted: Column) -> DataFrame:
    """Add `original`, the maximum `candidate` per digest among rows with a payload.

    It is null for digests that do not satisfy the aggregate condition `wanted`.
    """
    original = F.max(when(isnotnull("payload_bytes"), candidate)).alias("original")
    groups = headers.groupBy("payload_digest").agg(original, wanted.alias("is_wanted"))
    originals = Lookup(groups.where("is_wanted").drop("is_wanted"))
    return originals.join(headers, ["payload_digest"], "left")


def _build_records(
    responses: DataFrame, revisits: DataFrame, min_payload_bytes: int
) -> DataFrame:
    run_id = lit(uuid.uuid4().hex)

    def format_date(timestamp_col: str) -> Column:
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        utc_timestamp = timestamp_add("second", unix_seconds(timestamp_col), epoch)
        return date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def format_record_id(value: Column) -> Column:
        return concat(lit("<urn:uuid:"), value, lit(">"))

    def derive_uuid(page_id_col: str, row_hash_col: str) -> Column:
        """Derive a name-based UUID that revisits can compute without joining to their response."""
        digest = md5(concat_ws("/", run_id, page_id_col, row_hash_col))
        return regexp_replace(
            digest, "(.{8})(.{4}).(...).(...)(.{12})", "$1-$2-3$3-8$4-$5"
        )

    # Small payloads are not deduplicated, so duplicate rows may remain and need distinct ids.
    is_unique = length("payload") >= min_payload_bytes
    response_id = when(is_unique, derive_uuid("page_id", "row_hash")).otherwise(
        expr("uuid()")
    )
    original_id = when(
        col("original.payload_bytes") >= min_payload_bytes,
        derive_uuid("original.page_id", "original.row_hash"),
    )
    common_cols = (
        "page_id",
        "url",
        format_date("captured_at").alias("date"),
        concat(lit(warc_format.DIGEST_LABEL), "payload_digest").alias("payload_digest"),
        when(length("http_header") > 0, warc_format.HTTP_RESPONSE).alias(
            "content_type"
        ),
    )
    http_header = coalesce("http_header", lit(b""))
    return responses.select(
        *common_cols,
        lit("response").alias("record_type"),
        format_record_id(response_id).alias("record_id"),
        concat(http_header, "payload").alias("block"),
    ).unionByName(
        revisits.select(
            *common_cols,
            lit("revisit").alias("record_type"),
            format_record_id(expr("uuid()")).alias("record_id"),
            http_header.alias("block"),
            lit(warc_format.IDENTICAL_PAYLOAD).alias("profile"),
            format_record_id(original_id).alias("original_id"),
            col("original.url").alias("original_url"),
            format_date("original.captured_at").alias("original_date"),
        ),
        allowMissingColumns=True,
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, omitting the trailing zero byte."""
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    # The last byte is the high byte of the uncompressed size; if nonzero, append an empty member.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _build_warcinfo() -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": f"<{uuid.uuid4().urn}>",
        "date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "content_type": "application/warc-fields",
        "block": b"software: hyphae\r\nformat: WARC File Format 1.1\r\n",
    }


def _write_records(records: DataFrame, path: str, file_bytes: int) -> None:
    """Write records with Spark's text writer, which supports every file system and is retry-safe.

    The writer passes bytes through and ends each row with a separator, which here restores the last
    gzip member's trailing zero byte. It limits file size by row count, so each row is a chunk of
    members with about `BATCH_BYTES` of content.
    """
    chunks_per_file = max(file_bytes // BATCH_BYTES, 1)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[part].to_pylist()
            for batch in batches
            for part in slice_text_batches(batch["block"])
        )
        for i, chunk in enumerate(chunks):
            warcinfo = [] if i % chunks_per_file else [_build_warcinfo()]
            formatted = (
                warc_format.format_record(r, r["block"]) for r in warcinfo + chunk
            )
            yield pa.record_batch(
                {"members": [b"\0".join(map(_gzip_member, formatted))]}
            )

    rows = records.mapInArrow(compress, "members binary").select(
        col("members").cast("string")
    )
    rows.write.option("maxRecordsPerFile", chunks_per_file).text(
        path, "none", lineSep="\0"
    )
    for name in files.list_names(records.sparkSession, path):
        if name.endswith(".txt"):
            archive_path = f"{path}/{name.removesuffix('.txt')}.warc.gz"
            files.rename(records.sparkSession, f"{path}/{name}", archive_path)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits in the `.warc` and `.warc.gz` files at `path` as captures.

    Each row also has `file`, `record_type`, `record_id` and `payload_bytes`; a revisit's payload
    and size are null. A corrupt file raises an error. Each file is loaded whole by one task, so its
    stored size must be under 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    yield from _parse_file(file, content.as_buffer(), with_payloads)
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(f"{file} is damaged: {error}") from error

    archives = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    parsed = archives.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_PARSED_SCHEMA)
    )
    return parsed.select(
        "file",
        "record_type",
        "record_id",
        col("page_id").try_cast("long"),
        "url",
        col("date").try_cast("timestamp").alias("captured_at"),
        "http_header",
        "payload",
        "payload_bytes",
        upper(substring_index("payload_digest", ":", -1)).alias("payload_digest"),
    )


def _parse_file(
    file: str, archive: pa.Buffer, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in warc_format.parse_records(
        io.BufferedReader(pa.BufferReader(archive))
    ):
        if record["record_type"] in ("response", "revisit"):
            size = None if record["payload"] is None else len(record["payload"])
            payload = record["payload"] if with_payloads else None
            rows.append(
                record | {"file": file, "payload": payload, "payload_bytes": size}
            )
            n_bytes += len(file) + len(record["http_header"]) + len(payload or b"")
        if n_bytes > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of parsed records, with each revisit joined to its response by digest.

    A revisit gets the response's `payload_bytes` and, as `refers_to`, its `page_id`. If several
    responses match, the one with the largest `page_id` is used. Both stay null if none matches.
    """
    columns = (
        "file",
        "record_type",
        "record_id",
        "page_id",
        "url",
        "captured_at",
        "payload_digest",
    )
    headers = materialize(records.select(*columns, "payload_bytes"))
    is_revisit = col("record_type") == "revisit"
    joined = _with_originals(
        headers, struct("page_id", "payload_bytes"), bool_or(is_revisit)
    )
    return joined.select(
        *columns,
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        when(is_revisit, col("original.page_id")).alias("refers_to"),
    )
