"""Profiling jobs and data quality checks for stored data and serving inputs."""

from pyspark.sql import DataFrame, SparkSession

from hyphae.functions.values import poisonous_label
from hyphae.operators import membership, profiling, quality
from hyphae.operators.cleaning import SAMPLED_COLUMNS
from hyphae.operators.predictions import served
from hyphae.schema import (
    DENSE_FEATURES,
    FEATURES,
    FLAGS,
    MEASUREMENTS,
    SERVED_CATEGORIES,
    SPARSE_COLUMNS,
    TEXT_COLUMNS,
)
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table

_PROFILED_COLUMNS = (*FEATURES, "class_label")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholders per column, ranking columns by descending null count.

    Identifies features that are too sparse to train on. Placeholders (blanks, `nan` and `?`) are
    counted separately because a plain null count misses them.
    """
    return profiling.null_profile(
        read_table(spark, data_dir, "specimens"), _PROFILED_COLUMNS
    )


def completeness_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each data version before and after cleaning.

    `empty_columns` reveals loads that lost a column. Nulls and placeholders both count as missing.
    The post-cleaning ratio excludes sparse columns and treats imputed columns as complete.
    """
    return profiling.completeness(
        read_table(spark, data_dir, "specimens"),
        ["data_version"],
        FEATURES,
        dropped=SPARSE_COLUMNS,
        filled=(*SAMPLED_COLUMNS, *FLAGS),
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and data versions for each combination of null features.

    Co-occurring nulls suggest a form or source that lacks those fields, rather than random missing
    values. Only nulls count as missing here, and complete rows have an empty pattern.
    """
    specimens = read_table(spark, data_dir, "specimens")
    return profiling.missing_patterns(specimens, FEATURES, "data_version")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, shares and frequency ranks for each text column, including nulls.

    Values are matched exactly, so typos and spelling variants appear as a long tail. Shares are
    relative to the column's non-null row count.
    """
    return profiling.ranked_categories(
        read_table(spark, data_dir, "specimens"), TEXT_COLUMNS
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every feature and the class label.

    Reports the mode for text columns, and the mean, sample standard deviation, min, max and
    interpolated quartiles for measurements. Use it to explore a new dataset and as a baseline for
    later ones.
    """
    return profiling.describe(
        read_table(spark, data_dir, "specimens"), _PROFILED_COLUMNS
    )


def daily_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile serving measurements by day, using approximate quartiles and distinct counts.

    A cheap way to detect unit changes or stuck sensors. Counts, min and max are exact. Quartiles
    have a rank error of at most 0.1% and distinct counts are accurate to a few percent. Non-finite
    values are excluded.
    """
    inputs = served(
        read_table(spark, data_dir, "prediction_logs"), "day", *MEASUREMENTS
    )
    return profiling.sketch_profile(inputs, ["day"], MEASUREMENTS)


def measurement_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of each measurement over its full range.

    Shows the distribution before outlier filtering. Empty bins are included, and a value on a bin
    edge belongs to the upper bin.
    """
    return profiling.histograms(
        read_table(spark, data_dir, "specimens"), MEASUREMENTS, bins
    )


def training_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the size and null rate of each experiment's training set and report class balance.

    Intended to run before training. A set is `ok` if it has at least 100 rows and under 20% null
    values outside the sparse columns. Specimens are not deduplicated.
    """
    specimens = read_table(spark, data_dir, "specimens").select(
        "id",
        quality.count_nulls(DENSE_FEATURES).alias("n_null"),
        poisonous_label("class_label").alias("label"),
    )
    members = read_table(spark, data_dir, "split_members")
    train_df = membership.member_rows(
        membership.select_members(members, splits=["train"]), specimens
    )
    return quality.check_training_data(train_df, len(DENSE_FEATURES), ["experiment_id"])


def profile_expectations_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each day's serving inputs against the ranges and values of the stored data.

    Writes the expectations to `expected_ranges` and `expected_values`, and the results to
    `validation_results`.
    """
    workspace = Workspace(spark, output_dir)
    specimens = read_table(spark, data_dir, "specimens")
    expected_ranges = workspace.save(
        "expected_ranges", quality.expected_ranges(specimens, MEASUREMENTS)
    )
    expected_values = workspace.save(
        "expected_values", quality.expected_values(specimens, SERVED_CATEGORIES)
    )
    logs = read_table(spark, data_dir, "prediction_logs")
    inputs = served(logs, "day", *MEASUREMENTS, *SERVED_CATEGORIES).drop("id")
    results = quality.check_expectations(
        inputs, ["day"], expected_ranges, expected_values, SERVED_CATEGORIES
    )
    return workspace.save("validation_results", results)
