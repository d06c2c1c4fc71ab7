"""Shape validation, schema inference and data quality checks for parsed source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    replace,
    size,
    transform,
    when,
)

from hyphae.functions.fields import delimiter_name, join_fields
from hyphae.functions.names import (
    TARGET_NAMES,
    normalize_name,
    resolve_alias,
    replace_hyphens,
    worded,
)
from hyphae.functions.values import is_plain_number, true_condition_names
from hyphae.operators.parsing import FILE_LAYOUT, HEADER, MALFORMED, RECORD, has_column
from hyphae.operators.quality import ShapeConstraints
from hyphae.schema import MEASUREMENTS

# Column types from narrowest to widest; a column has the widest type of any of its fields.
_TYPES = ("empty", "integer", "double", "string")

REQUIRED_COLUMNS = ("class", *MEASUREMENTS)


def _is_line_kind(kind: str) -> Column:
    return col("kind") == kind


def source_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's layout, record count and malformed line count."""
    return lines_df.groupBy(*FILE_LAYOUT).agg(
        count_if(_is_line_kind(RECORD)).alias("n_rows"),
        count_if(_is_line_kind(MALFORMED)).alias("n_bad_lines"),
    )


def _summarize_files(lines_df: DataFrame) -> DataFrame:
    n_empty = size("fields") - size(array_remove("fields", ""))
    targets = lit(list(TARGET_NAMES))
    target_positions = transform(
        "fields", lambda name: array_position(targets, normalize_name(name))
    )
    best_position = when(
        _is_line_kind(HEADER), array_min(array_remove(target_positions, 0))
    )
    return (
        lines_df.groupBy("file_id", "file_name", "encoding", "delimiter")
        .agg(
            F.max(when(_is_line_kind(HEADER), size("fields")).otherwise(0)).alias(
                "n_columns"
            ),
            count_if(_is_line_kind(RECORD)).alias("n_rows"),
            count_if(_is_line_kind(MALFORMED)).alias("n_bad_lines"),
            F.sum(when(_is_line_kind(RECORD), n_empty).otherwise(0)).alias(
                "n_empty_fields"
            ),
            get(targets, F.max(best_position).cast("int") - 1).alias("target_column"),
        )
        .withColumn("delimiter", delimiter_name(col("delimiter")))
    )


def validate_files(lines_df: DataFrame, constraints: ShapeConstraints) -> DataFrame:
    """Return each file's encoding, delimiter, shape, target column and failed checks."""
    has_class = coalesce(
        col("target_column").isin("class", "class_encoded"), lit(False)
    )
    failed_checks = constraints.failed_checks(
        col("n_rows"), col("n_columns"), has_class
    )
    checked_df = _summarize_files(lines_df).withColumn("failed_checks", failed_checks)
    return checked_df.withColumn("passed", size("failed_checks") == 0)


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name variants, non-empty value count and inferred type per file and column."""
    field = col("field")
    raw_name = col("raw_name")
    fields_df = lines_df.filter(col("kind").isin(HEADER, RECORD)).select(
        "file_id",
        _is_line_kind(HEADER).alias("in_header"),
        posexplode("fields").alias("place", "field"),
    )
    type_index = (
        when(col("in_header") | (field == ""), _TYPES.index("empty"))
        .when(~is_plain_number(field), _TYPES.index("string"))
        .when(field.contains("."), _TYPES.index("double"))
        .otherwise(_TYPES.index("integer"))
    )
    # Use the name as a grouping key so the first aggregation, over every field, stays hash-based.
    partial_stats_df = (
        fields_df.withColumns(
            {"raw_name": when(col("in_header"), field), "type_no": type_index}
        )
        .groupBy("file_id", "place", "raw_name")
        .agg(
            count_if(col("type_no") > 0).alias("n_filled"),
            F.max("type_no").alias("type_no"),
        )
    )
    column_stats_df = partial_stats_df.groupBy("file_id", "place").agg(
        F.max(raw_name).alias("raw_name"),
        F.sum("n_filled").alias("n_filled"),
        get(lit(list(_TYPES)), F.max("type_no")).alias("inferred_type"),
    )
    return column_stats_df.select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        raw_name,
        normalize_name(raw_name).alias("column_name"),
        worded(raw_name).alias("word_name"),
        "n_filled",
        "inferred_type",
    )


def standardize_lines(lines_df: DataFrame) -> DataFrame:
    """Rewrite headers and records as comma-separated lines with normalized header names."""
    normalized_names = transform(
        "fields", lambda name: resolve_alias(replace_hyphens(name))
    )
    line = col("line")
    needs_no_quotes = ~line.contains('"') & (
        (col("delimiter") == ",") | ~line.contains(",")
    )
    standardized_line = (
        when(_is_line_kind(HEADER), join_fields(normalized_names))
        .when(~_is_line_kind(RECORD), line)
        .when(needs_no_quotes, replace(line, col("delimiter"), lit(",")))
        .otherwise(join_fields(col("fields")))
    )
    return lines_df.select(
        "file_id", "file_name", "line_no", "kind", standardized_line.alias("line")
    )


def missing_required_columns() -> Column:
    """Return an array of the required columns missing from a parsed header's or line's file."""
    return true_condition_names({name: ~has_column(name) for name in REQUIRED_COLUMNS})


def rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return files that are unreadable, hidden or missing a required column, with the reason."""
    reason = (
        when(_is_line_kind(HEADER), "missing_columns")
        .otherwise(col("kind"))
        .alias("reason")
    )
    missing = missing_required_columns().alias("missing_columns")
    files_df = lines_df.filter(col("line_no") == 1).select(
        "file_id", "file_name", reason, missing
    )
    return files_df.filter(size("missing_columns") > 0)
