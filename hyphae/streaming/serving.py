"""Streaming inference on incoming files and requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hyphae.functions.values import utc_day
from hyphae.learning.saved_model import SavedModels
from hyphae.operators import parsing, requests
from hyphae.operators.predictions import label_text
from hyphae.operators.registry import PRODUCTION
from hyphae.plans.analytics import copy_predictions_to_analytics
from hyphae.schema import TABLE_SCHEMAS
from hyphae.session import materialize, run_concurrently
from hyphae.sources.deliveries import (
    inbox_path,
    stream_deliveries,
    read_skipped_deliveries,
)
from hyphae.sources.outputs import Workspace, partition_by_day, partition_by_month
from hyphae.sources.tables import create_days_df, stream_table
from hyphae.streaming.runner import run_stream

PREDICTION_LOG = "prediction_log"

_PREDICTIONS_SCHEMA = "file_id bigint, line_no int, file_name string, pred int, proba_0 double, proba_1 double"
_QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['predict_requests']}, reason string"
_TOTALS_SCHEMA = "day date, n_total bigint, n_successful bigint, n_failed bigint"


def stream_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every record of each incoming file and append the results to `predictions`.

    Unreadable files and malformed lines go to `quarantine` and do not stop the stream. Both tables
    are partitioned by batch. The file source skips empty and hidden files, so any that are in the
    inbox at startup are recorded in `unread_files`.
    """
    workspace = Workspace(spark, output_dir)
    path = inbox_path(data_dir, inbox)
    models = SavedModels.load(spark, data_dir, model_path)
    predictions = workspace.table("predictions", schema=_PREDICTIONS_SCHEMA)
    quarantine = workspace.table("quarantine")
    if (skipped_df := read_skipped_deliveries(spark, path)) is not None:
        rejected_df = parsing.rejected_lines(parsing.parse_lines(skipped_df))
        workspace.table("unread_files").append_missing(rejected_df, ["file_id"])

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        lines_df = materialize(
            parsing.with_known_columns(parsing.parse_lines(batch_df))
        )
        records_df = parsing.with_typed_measurements(
            parsing.filter_records(lines_df, "file_name")
        )
        run_concurrently(
            partial(
                quarantine.part("batch", batch_name).replace,
                parsing.rejected_lines(lines_df),
            ),
            partial(
                predictions.part("batch", batch_name).replace,
                models.score(records_df, PRODUCTION),
            ),
        )

    run_stream(
        stream_deliveries(spark, path), workspace, "score_files", process_batch, every
    )
    return predictions.read()


def _build_prediction_logs(models: SavedModels, validated_df: DataFrame) -> DataFrame:
    """Score the valid single requests and add the `prediction_logs` columns."""
    return models.score(
        requests.observations(validated_df, requests.SINGLE), PRODUCTION
    ).withColumns(
        {
            "id": col("request_id"),
            "prediction_label": label_text(col("pred")),
            "prediction_probability": col("proba_1"),
            "model_type": lit("boosted_trees"),
            "model_version": lit(models.version_of(PRODUCTION)),
            "ground_truth": lit(None),
            "created_at": col("received_at"),
            "logged_at": col("received_at"),
        }
    )


def stream_serve_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each valid single request once and append it to `prediction_log` with its raw features.

    The log uses the `prediction_logs` schema so the nightly copy can read it. Invalid requests go
    to `quarantine`, and `request_totals` holds daily counts of valid and invalid requests.
    """
    workspace = Workspace(spark, output_dir)
    models = SavedModels.load(spark, data_dir, model_path)
    served_date = utc_day("created_at")
    received_date = utc_day("received_at")
    prediction_log, quarantine, totals = (
        workspace.table(name, schema=schema, partitioning=partitioning)
        for name, schema, partitioning in (
            (
                PREDICTION_LOG,
                TABLE_SCHEMAS["prediction_logs"],
                partition_by_day(served_date),
            ),
            ("quarantine", _QUARANTINE_SCHEMA, partition_by_day(received_date)),
            ("request_totals", _TOTALS_SCHEMA, partition_by_month(col("day"))),
        )
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        validated_df = materialize(requests.validate(batch_df.distinct()))
        days = quarantine.partitions_of(validated_df)
        invalid_df = requests.invalid_requests(validated_df)
        run_concurrently(
            partial(
                prediction_log.append_missing,
                _build_prediction_logs(models, validated_df),
                ["id"],
                days,
            ),
            partial(quarantine.append_missing, invalid_df, ["request_id"], days),
        )
        served_df = prediction_log.read_partitions(days).select(
            served_date.alias("day"), lit(True).alias("ok")
        )
        outcomes_df = served_df.union(
            quarantine.read_partitions(days).select(received_date, lit(False))
        )
        daily_counts_df = outcomes_df.groupBy("day").agg(
            count("*").alias("n_total"),
            count_if("ok").alias("n_successful"),
            count_if(~col("ok")).alias("n_failed"),
        )
        totals.merge(daily_counts_df, create_days_df(spark, days))

    stream_df = stream_table(spark, data_dir, "predict_requests")
    run_stream(
        stream_df.filter(col("route") == requests.SINGLE),
        workspace,
        "serving",
        process_batch,
        every,
    )
    log_df = prediction_log.read().drop("model_version", "ground_truth", "logged_at")
    return log_df.withColumnRenamed("id", "request_id")


def serve_log_and_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Serve the available requests, then run the nightly copy of the log to the analytics table.

    The two stages are `stream_serve_and_log` and `copy_predictions_to_analytics`; either can be run
    or resumed independently in the same `output_dir`. Returns the analytics table.
    """
    workspace = Workspace(spark, output_dir)
    stream_serve_and_log(spark, data_dir, workspace.root, model_path=model_path)
    log_path = workspace.path(PREDICTION_LOG)
    return copy_predictions_to_analytics(
        spark, data_dir, workspace.root, log_path=log_path
    )
