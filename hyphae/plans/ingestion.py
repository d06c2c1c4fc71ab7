"""Ingestion jobs for raw delimited files.

Every job reads the `inbox` directory, or the `raw_files` table if no directory is given.

Files are decoded as UTF-8 if all bytes are valid, and as Latin-1 otherwise. The delimiter is the
first of semicolon, comma and tab that splits the header; if none does, the file is unreadable. A
record is a data line with the same field count as the header. Files whose names start with `_` or
`.` are skipped and reported in the same way as unreadable files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hyphae.operators import file_checks, parsing, quality
from hyphae.operators.parsing import RECORD_KEY
from hyphae.operators.quality import ShapeConstraints
from hyphae.session import materialize, run_concurrently
from hyphae.sources.deliveries import inbox_path, read_lines
from hyphae.sources.outputs import Workspace


def ingest_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Read files of any known delimiter, encoding and column order into one typed table.

    Writes the records to `staging`, unreadable files and malformed lines to `quarantine`, and each
    file with its counts to `source_files`. Without a single record the job fails and leaves
    `staging` as it was.
    """
    workspace = Workspace(spark, output_dir)
    lines_df = materialize(
        parsing.with_known_columns(read_lines(spark, data_dir, inbox))
    )
    source_files_df, _ = workspace.save_all(
        source_files=file_checks.source_files(lines_df),
        quarantine=parsing.rejected_lines(lines_df),
    )
    if source_files_df.filter(col("n_rows") > 0).isEmpty():
        raise ValueError(f"no records found in {inbox_path(data_dir, inbox)}")
    return workspace.save(
        "staging", parsing.with_typed_measurements(parsing.filter_records(lines_df))
    )


def file_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    gate: ShapeConstraints = ShapeConstraints(),
) -> DataFrame:
    """Validate each file's size and target column, and write the results to `gate_report`.

    Lets an operator reject a delivery before anything is loaded. Every file, even if unreadable,
    gets one row with its detected format and the names of any failed checks.
    """
    report_df = file_checks.validate_files(read_lines(spark, data_dir, inbox), gate)
    return (
        Workspace(spark, output_dir)
        .save("gate_report", report_df, "json")
        .drop("file_name")
    )


def infer_file_schemas(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Infer each file's schema to distinguish numeric from text columns and detect schema drift.

    Each column gets the narrowest type (empty, integer, double or string) that fits all its values,
    so a single non-numeric value shows up as a type change. Column names are returned in three
    forms: raw, normalized, and restricted to word characters.
    """
    return file_checks.infer_schemas(read_lines(spark, data_dir, inbox))


def rewrite_files_standard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Rewrite every readable file as comma-separated UTF-8 with a normalized header.

    Writes one file per `file_id` partition under `rewritten`, and lists rejected files and lines
    in `left_out`. Returns the rewritten lines with their source line numbers.
    """
    workspace = Workspace(spark, output_dir)
    lines_df = materialize(
        file_checks.standardize_lines(read_lines(spark, data_dir, inbox))
    )
    workspace.save("left_out", parsing.rejected_lines(lines_df))
    is_valid_line = col("kind").isin(parsing.HEADER, parsing.RECORD)
    rewritten_df = lines_df.filter(is_valid_line).select(*RECORD_KEY, "line")
    partitioned_df = parsing.colocate_lines_by_file(rewritten_df)
    sorted_df = partitioned_df.sortWithinPartitions(*RECORD_KEY).drop("line_no")
    sorted_df.write.mode("overwrite").partitionBy("file_id").text(
        workspace.path("rewritten")
    )
    return rewritten_df


def validate_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate records in two stages, promote the valid ones and return each record's result.

    Files missing the class column or a measurement column are reported in `file_alerts`; the rest
    are loaded into `staging`. Row-level rules then route each record to `production` or
    `quarantine` with idempotent appends, and `rule_report` counts the violations per rule.
    """
    workspace = Workspace(spark, output_dir)
    rules = quality.observation_rules()
    lines_df = materialize(
        parsing.with_known_columns(read_lines(spark, data_dir, inbox))
    )
    workspace.table("file_alerts").append_missing(
        file_checks.rejected_files(lines_df), ["file_id"]
    )

    has_required_columns = size(file_checks.missing_required_columns()) == 0
    records_df = parsing.filter_records(lines_df.filter(has_required_columns))
    checked_df = quality.apply_rules(records_df, rules).withColumn(
        "promoted", size("violations") == 0
    )
    staged_df = workspace.save("staging", checked_df)

    valid_df = parsing.with_typed_measurements(staged_df.filter("promoted")).drop(
        "violations", "promoted"
    )
    invalid_df = staged_df.filter("NOT promoted")
    production_table = workspace.table("production")
    run_concurrently(
        partial(production_table.append_missing, valid_df, RECORD_KEY),
        partial(workspace.table("quarantine").append_missing, invalid_df, RECORD_KEY),
        partial(
            workspace.save,
            "rule_report",
            quality.count_violations_per_rule(staged_df, rules),
            "csv",
        ),
    )
    loaded_df = production_table.read().join(valid_df, list(RECORD_KEY), "left_semi")
    n_valid, n_loaded = run_concurrently(valid_df.count, loaded_df.count)
    if n_loaded != n_valid:
        raise RuntimeError(
            f"production holds {n_loaded} rows for {n_valid} promoted records"
        )
    return staged_df.select(*RECORD_KEY, "violations", "promoted")
