"""Streaming monitoring metrics over the prediction logs."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    try_divide,
    unix_micros,
    window,
)

from hyphae.functions.metrics import (
    ACCURACY_TARGET,
    RECALL_TARGET,
    Confusion,
    confusion_matrix_counts,
)
from hyphae.functions.statistics import round_for_comparison
from hyphae.functions.values import MICROS_PER_DAY, utc_day
from hyphae.operators.columns import count_values, unpivot_strings
from hyphae.operators.drift import SHIFT_THRESHOLD, CategoryBaseline
from hyphae.operators.joins import Lookup
from hyphae.operators.predictions import is_judged, with_outcomes
from hyphae.schema import SERVED_CATEGORIES, TABLE_SCHEMAS
from hyphae.session import materialize
from hyphae.sources.outputs import (
    Table,
    Workspace,
    partition_by_bucket,
    partition_by_day,
    partition_by_month,
)
from hyphae.sources.tables import create_days_df, read_table, stream_table
from hyphae.streaming.runner import append_new_records, run_stream

_DAILY_SCHEMA = (
    "day date, model_type string, n_rows bigint, n_poisonous bigint, positive_rate double, "
    "mean_probability double, n_late bigint"
)
_SLIDING_SCHEMA = (
    "day date, window_start timestamp, model_type string, n_rows bigint, accuracy double, "
    "recall double, below_target boolean"
)
_SESSIONS_SCHEMA = "model_version string, first_at timestamp, last_at timestamp, n_rows bigint, n_poisonous bigint"
_ALERTS_SCHEMA = (
    "day date, feature string, n_values bigint, n_unseen bigint, distance double"
)

DayReader = Callable[[set[date]], DataFrame]


def _stream_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "prediction_logs")


def _store_unique_predictions(
    workspace: Workspace, name: str, batch_df: DataFrame, *columns: str
) -> tuple[set[date], DayReader]:
    """Store `columns` deduplicated by `id`; return the batch's days and a day-partition reader."""
    projected_df = with_outcomes(batch_df).select("id", "day", *columns)
    seen_table = workspace.table(
        f"seen/{name}",
        schema=projected_df.schema,
        partitioning=partition_by_day(col("day")),
    )
    return (
        set(append_new_records(seen_table, projected_df, "id")),
        seen_table.read_partitions,
    )


def _get_daily_table(workspace: Workspace, name: str, schema: str) -> Table:
    return workspace.table(
        name, schema=schema, partitioning=partition_by_month(col("day"))
    )


def stream_daily_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts, poisonous rate and mean probability per model type in `daily_figures`.

    These metrics need no ground-truth labels, so they are the earliest sign of a change in model
    behaviour. A late-arriving row counts towards the day it was served, and also in `n_late`.
    """
    workspace = Workspace(spark, output_dir)
    name = "daily_figures"
    table = _get_daily_table(workspace, name, _DAILY_SCHEMA)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        days, read_days = _store_unique_predictions(
            workspace, name, batch_df, "model_type", "pred", "proba_1", "logged_at"
        )
        metrics_df = (
            read_days(days)
            .groupBy("day", "model_type")
            .agg(
                count("*").alias("n_rows"),
                F.sum("pred").alias("n_poisonous"),
                avg("pred").alias("positive_rate"),
                avg("proba_1").alias("mean_probability"),
                count_if(utc_day("logged_at") > col("day")).alias("n_late"),
            )
        )
        table.merge(metrics_df, create_days_df(spark, days))

    run_stream(
        _stream_prediction_logs(spark, data_dir), workspace, name, process_batch, every
    )
    return table.read()


def _compute_sliding_metrics(df: DataFrame) -> DataFrame:
    counts = Confusion.from_columns()
    recall = try_divide(counts.tp, counts.support)
    is_below_target = (counts.accuracy < ACCURACY_TARGET) | (
        recall < RECALL_TARGET
    ).eqNullSafe(True)
    return (
        df.groupBy(window("created_at", "24 hours", "6 hours"), "model_type")
        .agg(*confusion_matrix_counts())
        .select(
            utc_day("window.start").alias("day"),
            col("window.start").alias("window_start"),
            "model_type",
            counts.total.alias("n_rows"),
            counts.accuracy.alias("accuracy"),
            recall.alias("recall"),
            is_below_target.alias("below_target"),
        )
    )


def _with_adjacent_days(days: set[date], offset_days: int) -> set[date]:
    return days | {day + timedelta(days=offset_days) for day in days}


def stream_sliding_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain accuracy and poisonous recall in `sliding_accuracy` (24-hour window, 6-hour slide).

    Rows logged more than a day after they were served go to `late_rows` instead. Lateness is based
    on the row's own timestamps rather than a watermark, so arrival order cannot change the result.
    """
    workspace = Workspace(spark, output_dir)
    name = "sliding_accuracy"
    table = _get_daily_table(workspace, name, _SLIDING_SCHEMA)
    late_table = workspace.table(
        "late_rows",
        schema=TABLE_SCHEMAS["prediction_logs"],
        partitioning=partition_by_month(utc_day("created_at")),
    )
    is_late = unix_micros("logged_at") - unix_micros("created_at") > MICROS_PER_DAY

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_new_records(late_table, batch_df.filter(is_late), "id")
        on_time_df = batch_df.filter(~is_late)
        days, read_days = _store_unique_predictions(
            workspace, name, on_time_df, "created_at", "model_type", "label", "pred"
        )
        # A row's windows start on its day or the day before, and each extends into the next day.
        start_days = _with_adjacent_days(days, -1)
        metrics_df = _compute_sliding_metrics(
            read_days(_with_adjacent_days(start_days, 1))
        )
        table.merge(
            metrics_df.filter(col("day").isin(start_days)),
            create_days_df(spark, start_days),
        )

    run_stream(
        _stream_prediction_logs(spark, data_dir).filter(is_judged()),
        workspace,
        name,
        process_batch,
        every,
    )
    return table.read().drop("day")


def _merge_slots_into_sessions(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    version_window = Window.partitionBy("model_version").orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(version_window)
    )
    return (
        slots_df.withColumn("is_new", gap_micros > gap_minutes * 60 * 10**6)
        .withColumn("session_no", count_if("is_new").over(version_window))
        .groupBy("model_version", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_poisonous").alias("n_poisonous"),
        )
    )


def stream_serving_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Maintain sessions per model version in `serving_sessions`, split on gaps over `gap_minutes`.

    `serving_slots` has one row per version and slot, a tumbling window of that length. Rows in a
    slot always share a session, so each batch merges adjacent slots for the affected versions. A
    late row can merge two sessions, and even the busiest version adds only a few dozen slots a day.
    """
    workspace = Workspace(spark, output_dir)
    name = "serving_sessions"
    slots_table = _get_daily_table(
        workspace, "serving_slots", f"day date, {_SESSIONS_SCHEMA}"
    )
    table = workspace.table(
        name, schema=_SESSIONS_SCHEMA, partitioning=partition_by_bucket("model_version")
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        days, read_days = _store_unique_predictions(
            workspace, name, batch_df, "model_version", "created_at", "pred"
        )
        slots_df = materialize(
            read_days(days)
            .groupBy(
                "day", "model_version", window("created_at", f"{gap_minutes} minutes")
            )
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("n_rows"),
                F.sum("pred").alias("n_poisonous"),
            )
        )
        slots_table.merge(slots_df, create_days_df(spark, days))
        version_lookup = Lookup(slots_df.select("model_version").distinct())
        affected_slots_df = version_lookup.join(
            slots_table.read(), ["model_version"], "left_semi"
        )
        table.merge(
            _merge_slots_into_sessions(affected_slots_df, gap_minutes),
            version_lookup.facts,
        )

    stream_df = _stream_prediction_logs(spark, data_dir).filter(
        isnotnull("model_version")
    )
    run_stream(stream_df, workspace, name, process_batch, every)
    return table.read()


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `drift_alerts` for days whose category distributions drift from the training data.

    Each batch re-evaluates only the affected days, so later rows can clear an alert as well as
    raise one.
    """
    workspace = Workspace(spark, output_dir)
    name = "drift_alerts"
    baseline = CategoryBaseline(
        read_table(spark, data_dir, "specimens"), SERVED_CATEGORIES
    )
    table = _get_daily_table(workspace, name, _ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        days, read_days = _store_unique_predictions(
            workspace, name, batch_df, *SERVED_CATEGORIES
        )
        counts_df = count_values(
            unpivot_strings(read_days(days), SERVED_CATEGORIES, ["day"])
        )
        distances_df = baseline.compare(counts_df, ["day"]).withColumnRenamed(
            "full_distance", "distance"
        )
        table.merge(
            distances_df.filter(round_for_comparison("distance") > SHIFT_THRESHOLD),
            create_days_df(spark, days),
        )

    run_stream(
        _stream_prediction_logs(spark, data_dir), workspace, name, process_batch, every
    )
    return table.read()
