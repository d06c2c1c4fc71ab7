"""Parse the raw bytes of delivered files into lines, fields and typed records.

The encoding, delimiter and column order are detected separately for each file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    decode,
    get,
    is_valid_utf8,
    isnull,
    lit,
    nullif,
    pmod,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hyphae.functions.fields import count_fields, detect_delimiter, split_fields
from hyphae.functions.names import normalize_name, resolve_alias
from hyphae.functions.values import plain_number
from hyphae.operators.columns import with_columns_evaluated_once
from hyphae.schema import FEATURES, MEASUREMENTS
from hyphae.session import get_parallelism, get_shuffle_partitions

# Line kinds. An unreadable file is represented by its first line only. A file that Spark treats as
# hidden because of its name has no bytes and is represented by an empty line.
HEADER = "header"
RECORD = "record"
MALFORMED = "wrong_field_count"
UNREADABLE = "no_known_delimiter"
HIDDEN = "hidden_file"
REJECTED = (MALFORMED, UNREADABLE, HIDDEN)

# Maps recognized header names to output columns.
KNOWN_COLUMNS = {"class": "class_label", **{name: name for name in FEATURES}}

RECORD_KEY = ("file_id", "line_no")
FILE_LAYOUT = ("file_id", "file_name", "encoding", "delimiter", "n_columns")

LINES_PER_BLOCK = 1000
# Multi-block files are tracked by ID hash bucket to bound the broadcast for any number of files.
_FILE_BUCKETS = 2**20
_BYTE_ORDER_MARK = "\ufeff"


def parse_headers(deliveries: DataFrame) -> DataFrame:
    """Return one row per file with its decoded `lines` and the layout inferred from its header.

    The layout consists of `encoding`, `delimiter` (null if the file is unreadable), `n_columns` and
    `places`, the 1-based header position of each known column (0 if absent).
    """
    as_utf8 = col("file_bytes").cast("string")
    header = get("lines", 0)
    is_utf8 = is_valid_utf8(as_utf8)
    text = (
        when(~is_utf8, decode("file_bytes", "ISO-8859-1"))
        .when(as_utf8.startswith(_BYTE_ORDER_MARK), substr(as_utf8, lit(2)))
        .otherwise(coalesce(as_utf8, lit("")))
    )
    encoding = when(is_utf8, "utf-8").when(~is_utf8, "latin-1")
    names = transform(
        split_fields(header, col("delimiter")),
        lambda n: resolve_alias(normalize_name(n)),
    )
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    decoded = with_columns_evaluated_once(deliveries, encoding=encoding, lines=lines)
    with_names = with_columns_evaluated_once(
        decoded, delimiter=detect_delimiter(header)
    ).withColumn("names", names)
    positions = transform(
        lit(list(KNOWN_COLUMNS)), lambda name: array_position("names", name).cast("int")
    )
    with_layout = with_columns_evaluated_once(
        with_names, n_columns=array_size("names"), places=positions
    )
    return with_layout.select(*FILE_LAYOUT, "places", "lines")


def _split_into_blocks(deliveries: DataFrame) -> DataFrame:
    """Return each `block` of lines with its layout, repartitioned to spread a file across tasks."""
    starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))
    blocks = transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    exploded = posexplode_outer(blocks).alias("block_no", "block")
    blocks_df = parse_headers(deliveries).select(*FILE_LAYOUT, "places", exploded)
    spark = deliveries.sparkSession
    return blocks_df.repartition(
        max(get_shuffle_partitions(spark), get_parallelism(spark)),
        "file_id",
        "block_no",
    )


def parse_lines(deliveries: DataFrame) -> DataFrame:
    """Return one row for each file's first line and for each subsequent non-empty line.

    Each row has its file's layout (see `parse_headers`) plus `line_no`, `line`, `fields` and
    `kind`.
    """
    delimiter = col("delimiter")
    line_no = col("line_no")
    line = col("line")
    lines = (
        _split_into_blocks(deliveries)
        .select("*", posexplode_outer("block").alias("offset", "line"))
        .withColumn("line_no", col("block_no") * LINES_PER_BLOCK + col("offset") + 1)
        .filter((line_no == 1) | (delimiter.isNotNull() & (line != "")))
    )
    kind = (
        when(isnull("encoding"), HIDDEN)
        .when(delimiter.isNull(), UNREADABLE)
        .when(line_no == 1, HEADER)
        .when(count_fields(line, delimiter) == col("n_columns"), RECORD)
        .otherwise(MALFORMED)
    )
    fields = split_fields(line, delimiter).alias("fields")
    return lines.select(
        *FILE_LAYOUT, "places", line_no, line, fields, kind.alias("kind")
    )


def colocate_lines_by_file(lines: DataFrame) -> DataFrame:
    """Colocate each file's lines in one partition; requires the partitioning from `parse_lines`.

    Single-block files are already colocated. Only multi-block files and any files that share their
    hash bucket are shuffled. The input is read several times, so `materialize` it first.
    """
    bucket = pmod(xxhash64("file_id"), lit(_FILE_BUCKETS))
    overflow_lines = lines.filter(col("line_no") > LINES_PER_BLOCK)
    multi_block_buckets = broadcast(
        overflow_lines.select(bucket.alias("_bucket")).distinct()
    )
    bucket_matches = bucket == col("_bucket")
    to_shuffle, colocated = (
        lines.join(multi_block_buckets, bucket_matches, how) for how in ("semi", "anti")
    )
    return to_shuffle.repartition(
        get_shuffle_partitions(lines.sparkSession), "file_id"
    ).union(colocated)


def _column_position(header_name: str) -> Column:
    return col("places")[list(KNOWN_COLUMNS).index(header_name)]


def has_column(header_name: str) -> Column:
    """Return whether a parsed line's file contains the given known column."""
    return zeroifnull(_column_position(header_name)) > 0


def with_known_columns(lines: DataFrame) -> DataFrame:
    """Replace `fields` with the known columns as strings, null if empty or absent.

    Only rejected lines retain `line`. Jobs that derive several outputs from the lines should
    materialize this result so that the files are read and parsed only once.
    """
    values = [
        nullif(get("fields", _column_position(header_name) - 1), lit("")).alias(column)
        for header_name, column in KNOWN_COLUMNS.items()
    ]
    line = when(col("kind").isin(*REJECTED), col("line")).alias("line")
    return lines.select(*FILE_LAYOUT, "places", "line_no", "kind", line, *values)


def filter_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the data records from the output of `with_known_columns`."""
    return lines.filter(col("kind") == RECORD).select(
        *RECORD_KEY, *extra_columns, *KNOWN_COLUMNS.values()
    )


def with_typed_measurements(records: DataFrame) -> DataFrame:
    """Parse measurements as doubles; values that are not plain decimal numbers become null."""
    return records.withColumns({name: plain_number(name) for name in MEASUREMENTS})


def typed_records(lines: DataFrame) -> DataFrame:
    """Extract records with the known columns and numeric measurements from parsed lines."""
    return with_typed_measurements(filter_records(with_known_columns(lines)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines and the first line of each unreadable or hidden file, with reasons."""
    rejected = lines.filter(col("kind").isin(*REJECTED))
    return rejected.select(
        "file_id", "file_name", "line_no", col("kind").alias("reason"), "line"
    )
