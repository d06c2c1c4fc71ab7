"""Batch and streaming readers for the input tables, and helpers for building small DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hyphae.schema import TABLE_SCHEMAS
from hyphae.session import prepare
from hyphae.sources import files

BATCH_BYTES_SETTING = "spark.hyphae.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<name>.parquet`, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        prepare(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def get_stream_batch_bytes(spark: SparkSession) -> str:
    """Return the byte limit per micro-batch, which lets a backlog be committed incrementally."""
    return spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path."""
    if files.is_file(spark, files.require_path(spark, path)):
        # The file stream source needs a directory or a glob, so express a single file as a glob.
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_stream_batch_bytes(spark)
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(
        prepare(spark), table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return a StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics, that needs no Python worker to read."""
    struct_type = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def create_days_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a single `day` column from a few dates."""
    return create_small_df(spark, [{"day": day} for day in days], "day date")
