"""Upsert experiment updates and summarize processing steps and tracked runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from hyphae.functions.metrics import OVERFITTING_LIMIT, PASS_ACCURACY, recommendation
from hyphae.functions.statistics import round_for_comparison
from hyphae.functions.values import plain_number

DEFAULT_STATUS = "created"

# Parameters and metrics logged by model runs.
MODEL_PARAMS = ("model_type", "n_estimators", "max_depth", "learning_rate")
MODEL_METRICS = ("accuracy", "precision", "recall", "f1_score", "auc", "train_accuracy")

_UPDATE_ORDER = ("submitted_at", "update_id")
_ENTRY_ORDER = ("logged_at", "entry_id")


def insert_or_touch(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Insert new experiments from their first update; only advance `updated_at` on existing ones."""
    insert_values = struct(
        "experiment_name",
        "description",
        coalesce("status", lit(DEFAULT_STATUS)).alias("status"),
        col("submitted_at").alias("created_at"),
    )
    deduplicated_df = (
        updates_df.filter(isnotnull("experiment_id"))
        .groupBy("experiment_id")
        .agg(
            min_by(insert_values, struct(*_UPDATE_ORDER)).alias("first"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    is_new = isnull("is_stored")
    insert_only_columns = [
        when(is_new, col("first")[name]).otherwise(col(name)).alias(name)
        for name in ("experiment_name", "description", "status", "created_at")
    ]
    return (
        existing_df.withColumn("is_stored", lit(True))
        .join(deduplicated_df, "experiment_id", "full")
        .select(
            "experiment_id",
            *insert_only_columns,
            greatest("updated_at", "last_submitted_at").alias("updated_at"),
            is_new.alias("inserted"),
        )
    )


def get_latest_statuses(updates_df: DataFrame) -> DataFrame:
    """Return each experiment's latest update (`newest`), first submission time and update count."""
    return updates_df.groupBy("experiment_id").agg(
        F.max(struct(*_UPDATE_ORDER, "status")).alias("newest"),
        F.min("submitted_at").alias("first_submitted_at"),
        count("*").alias("n_updates"),
    )


def apply_status_updates(existing_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the merged row for each experiment in the output of `get_latest_statuses`.

    An existing status is only overwritten by a strictly newer update.
    """
    submitted_at = col("newest.submitted_at")
    is_stale_update = col("updated_at") >= submitted_at
    updated_columns = {
        "status": when(is_stale_update, col("status")).otherwise(col("newest.status")),
        "created_at": coalesce("created_at", "first_submitted_at"),
        "updated_at": greatest("updated_at", submitted_at),
    }
    merged_df = statuses_df.join(existing_df, "experiment_id", "left").withColumns(
        updated_columns
    )
    return merged_df.select(*existing_df.columns, "n_updates")


def step_statistics(lineage_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Aggregate step attempts into success rate, duration and input/output row counts per group."""
    succeeded = col("status") == "success"
    succeeded_with_counts = (
        succeeded & isnotnull("input_records") & isnotnull("output_records")
    )
    records_in, records_out = (
        F.sum(when(succeeded_with_counts, col(name)).otherwise(0))
        for name in ("input_records", "output_records")
    )
    seconds = col("processing_time").cast("double")
    return lineage_df.groupBy(*by).agg(
        count("*").alias("n_attempts"),
        count_if(succeeded).alias("n_success"),
        count_if(col("status") == "failed").alias("n_failed"),
        (count_if(succeeded) / count("*")).alias("success_rate"),
        avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
        records_in.alias("records_in"),
        records_out.alias("records_out"),
        try_divide(records_out, records_in).alias("retention"),
    )


def run_records(experiments_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Summarize each experiment's attempts, completed steps, timing and latest attempt status."""
    end_micros = unix_micros("created_at")
    start_micros = end_micros - (zeroifnull("processing_time") * 1_000_000).cast(
        "bigint"
    )
    step_stats_df = lineage_df.groupBy(
        "experiment_id", "processing_step", "status"
    ).agg(
        count("*").alias("n"),
        F.min(start_micros).alias("started"),
        F.max(struct(end_micros.alias("ended"), "id")).alias("last"),
    )
    status = col("status")
    step = col("processing_step")
    run_start = F.min("started")
    run_end = F.max("last.ended")
    summary_df = step_stats_df.groupBy("experiment_id").agg(
        F.sum("n").alias("n_attempts"),
        F.sum(when(status == "failed", col("n"))).alias("n_failed"),
        sort_array(collect_set(when(status == "success", step))).alias(
            "steps_completed"
        ),
        timestamp_micros(run_start).alias("start_time"),
        timestamp_micros(run_end).alias("end_time"),
        ((run_end - run_start) / 1e6).alias("elapsed_seconds"),
        max_by(step, "last").alias("last_step"),
        max_by(status, "last").alias("last_status"),
    )
    return (
        experiments_df.select("experiment_id", "experiment_name")
        .join(summary_df, "experiment_id", "left")
        .fillna(0, ["n_attempts", "n_failed"])
        .withColumn("steps_completed", coalesce("steps_completed", array()))
    )


def _is_entry(kind: str, *keys: str) -> Column:
    return (col("entry_kind") == kind) & col("entry_key").isin(*keys)


def compare_runs(entries_df: DataFrame) -> DataFrame:
    """Pivot entries to one row per model run with the latest value of each parameter and metric."""

    def get_latest(kind: str, key: str, column: str = "entry_value") -> Column:
        return max_by(column, when(_is_entry(kind, key), struct(*_ENTRY_ORDER)))

    overfitting_gap = col("train_accuracy") - col("accuracy")
    return (
        entries_df.filter(
            _is_entry("param", *MODEL_PARAMS) | _is_entry("metric", *MODEL_METRICS)
        )
        .groupBy("run_id")
        .agg(
            bool_or(_is_entry("param", "model_type")).alias("is_model_run"),
            *(
                get_latest("param", "model_type", c).alias(c)
                for c in ("experiment_id", "run_name")
            ),
            *(get_latest("param", key).alias(key) for key in MODEL_PARAMS),
            *(
                plain_number(get_latest("metric", key)).alias(key)
                for key in MODEL_METRICS
            ),
        )
        .filter("is_model_run")
        .drop("is_model_run")
        .withColumn("overfitting_gap", overfitting_gap)
        .withColumn(
            "overfitting_warning",
            round_for_comparison(overfitting_gap) > OVERFITTING_LIMIT,
        )
    )


def get_best_runs(entries_df: DataFrame) -> DataFrame:
    """Return each experiment's best run by latest logged accuracy; ties go to the earliest entry."""
    accuracy = plain_number("entry_value").alias("accuracy")
    candidates_df = (
        entries_df.filter(_is_entry("metric", "accuracy"))
        .groupBy("run_id")
        .agg(
            F.max(struct(*_ENTRY_ORDER, "experiment_id", "run_name", accuracy)).alias(
                "last"
            )
        )
        .select("run_id", "last.*")
        .dropna(subset=["experiment_id", "accuracy"])
    )
    best_run = min_by(
        struct("run_id", "run_name", col("accuracy").alias("best_accuracy")),
        struct(-col("accuracy"), *_ENTRY_ORDER),
    )
    return (
        candidates_df.groupBy("experiment_id")
        .agg(count("*").alias("n_candidates"), best_run.alias("best"))
        .select("experiment_id", "n_candidates", "best.*")
        .withColumn("evaluation_passed", col("best_accuracy") > PASS_ACCURACY)
        .withColumn("recommendation", recommendation(col("best_accuracy")))
    )
