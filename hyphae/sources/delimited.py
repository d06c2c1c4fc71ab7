"""Read large single-schema Parquet or delimited text datasets with Spark's splittable readers.

For an inbox of files whose layouts differ, see `deliveries`.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    char_length,
    col,
    decode,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from hyphae.functions.fields import detect_delimiter
from hyphae.functions.names import tidy_name
from hyphae.functions.values import plain_number
from hyphae.operators.columns import get_string_columns, normalize_column_names
from hyphae.schema import MEASUREMENTS
from hyphae.session import materialize
from hyphae.sources import files

log = logging.getLogger(__name__)


def _detect_common_encoding(lines_df: DataFrame, path: str) -> str:
    is_valid = is_valid_utf8("value")
    non_ascii_df = lines_df.filter(
        ~is_valid | (octet_length("value") > char_length("value"))
    )
    encodings_df = non_ascii_df.groupBy("_metadata.file_path").agg(
        bool_and(is_valid).alias("is_utf8")
    )
    example_paths = dict(
        encodings_df.groupBy("is_utf8").agg(F.min("file_path")).collect()
    )
    if len(example_paths) > 1:
        raise ValueError(
            f"{path} mixes UTF-8 ({example_paths[True]}) with Latin-1 ({example_paths[False]})"
        )
    return "ISO-8859-1" if False in example_paths else "UTF-8"


def read_delimited(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read a file or a directory of same-schema files as string columns, adding `source_file`.

    The delimiter is detected from the header unless specified. A file is decoded as UTF-8 if it is
    entirely valid UTF-8, and as Latin-1 otherwise. Mixed encodings raise an error immediately;
    mismatched headers only fail once the rows are read.
    """
    lines_df = spark.read.text(files.require_path(spark, path))
    encoding = _detect_common_encoding(lines_df, path)
    header = decode(col("value").cast("binary"), encoding)
    delimiter_col = lit(delimiter) if delimiter else detect_delimiter(header)
    layout = lines_df.limit(1).select(delimiter_col.alias("delimiter")).first()
    if layout is None or layout.delimiter is None:
        raise ValueError(f"no known delimiter splits the header of {path}")
    df = spark.read.csv(
        path,
        sep=layout.delimiter,
        encoding=encoding,
        header=True,
        escape='"',
        enforceSchema=False,
    )
    return df.select("*", col("_metadata.file_path").alias("source_file"))


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first candidate path that exists."""
    for path in map(str, candidates):
        if files.exists(spark, path):
            log.info("reading observations from %s", path)
            return path
    raise FileNotFoundError(
        f"none of these sources is there: {', '.join(map(str, candidates))}"
    )


def read_observations(
    spark: SparkSession, path: str, rename: Callable[[str], str] = tidy_name
) -> DataFrame:
    """Read Parquet or delimited text with normalized names, numeric measurements and an `id`."""
    if files.is_parquet_dataset(spark, files.require_path(spark, path)):
        df = normalize_column_names(spark.read.parquet(path), rename)
    else:
        df = normalize_column_names(read_delimited(spark, path), rename)
    string_measurements = [
        name for name in get_string_columns(df) if name in MEASUREMENTS
    ]
    df = df.withColumns({name: plain_number(name) for name in string_measurements})
    if "id" in df.columns:
        return df
    # Generated IDs depend on read order, so materialize them before any downstream use.
    return materialize(df.withColumn("id", monotonically_increasing_id()))
