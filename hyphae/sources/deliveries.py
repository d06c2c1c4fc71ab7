"""Read delivered files, one row per file: `file_id`, `file_name`, `received_at` and `file_bytes`.

Files arrive either individually in a directory or packed into a Parquet table, which avoids listing
millions of small files. A path ending in `.parquet` is treated as a packed table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, timestamp_millis, xxhash64

from hyphae.operators.parsing import parse_lines
from hyphae.schema import TABLE_SCHEMAS
from hyphae.sources import files
from hyphae.sources.tables import (
    create_small_df,
    get_stream_batch_bytes,
    stream_parquet,
    table_path,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def inbox_path(data_dir: str, inbox: str | None = None) -> str:
    """Return `inbox` if given, otherwise the path of the packed `raw_files` input table."""
    return str(inbox) if inbox else table_path(data_dir, "raw_files")


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _binary_files_to_deliveries(binary_files_df: DataFrame) -> DataFrame:
    """Convert to deliveries, hashing path and modification time so IDs are stable across runs."""
    return binary_files_df.select(
        shiftrightunsigned(xxhash64("path", "modificationTime"), 1).alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def read_skipped_deliveries(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the empty and hidden files that Spark skips, or None. Hidden files get null bytes."""
    skipped_files = (
        []
        if _is_parquet_path(files.require_path(spark, path))
        else files.unread_files(spark, path)
    )
    rows = [
        dict(file._asdict(), content=None if file.is_hidden else b"")
        for file in skipped_files
    ]
    if not rows:
        return None
    skipped_df = create_small_df(
        spark, rows, "path string, modified bigint, content binary"
    )
    return _binary_files_to_deliveries(
        skipped_df.withColumn("modificationTime", timestamp_millis("modified"))
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a path recursively; raise FileNotFoundError if it does not exist."""
    if _is_parquet_path(files.require_path(spark, path)):
        return spark.read.schema(TABLE_SCHEMAS["raw_files"]).parquet(path)
    deliveries_df = _binary_files_to_deliveries(
        spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    )
    skipped_df = read_skipped_deliveries(spark, path)
    return deliveries_df if skipped_df is None else deliveries_df.union(skipped_df)


def read_lines(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Read and parse the lines of all files at `inbox_path`."""
    return parse_lines(read_deliveries(spark, inbox_path(data_dir, inbox)))


def stream_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Stream existing and newly arriving files from a path."""
    if _is_parquet_path(files.require_path(spark, path)):
        return stream_parquet(spark, path, TABLE_SCHEMAS["raw_files"])
    binary_files_df = spark.readStream.load(
        path,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxBytesPerTrigger=get_stream_batch_bytes(spark),
    )
    return _binary_files_to_deliveries(binary_files_df)
