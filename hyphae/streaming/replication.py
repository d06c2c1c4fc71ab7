"""Incrementally update tables from streams of predictions, registry calls and status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hyphae.functions.values import utc_day
from hyphae.operators import experiments, registry
from hyphae.operators.joins import Lookup
from hyphae.sources.outputs import Workspace, partition_by_bucket, partition_by_day
from hyphae.sources.tables import read_table, stream_table
from hyphae.streaming.runner import append_new_records, run_stream

_MODEL_STATE_SCHEMA = (
    "model_name string, n_versions bigint, production_version string, production_since timestamp, "
    "staging_version string, staging_since timestamp, n_rejected bigint"
)


def stream_exactly_once_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each logged prediction to `analytics_log` exactly once, even if late or redelivered.

    Batches are deduplicated against the target table, so even a lost checkpoint causes no
    duplicates. Duplicates fall on the same day, so only the affected day partitions are checked.
    """
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "prediction_logs").withColumn(
        "day", utc_day("created_at")
    )
    table = workspace.table(
        "analytics_log",
        schema=stream_df.schema,
        partitioning=partition_by_day(col("day")),
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_new_records(table, batch_df, "id")

    run_stream(stream_df, workspace, "analytics_log", process_batch, every)
    return table.read()


def _append_and_read_history(
    workspace: Workspace,
    table_name: str,
    batch_df: DataFrame,
    dedup_key: str,
    entity_key: str,
) -> tuple[DataFrame, DataFrame]:
    """Append a batch's new records and return its distinct entity keys and their full history."""
    history_table = workspace.table(
        table_name, schema=batch_df.schema, partitioning=partition_by_bucket(entity_key)
    )
    buckets = append_new_records(history_table, batch_df, dedup_key)
    affected_keys = Lookup(batch_df.select(entity_key).distinct())
    return affected_keys.facts, affected_keys.join(
        history_table.read_partitions(buckets), [entity_key], "left_semi"
    )


def stream_registry_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each model's production and staging version in `model_state`.

    A late-arriving call can change which subsequent calls are accepted, so all calls are stored in
    `registry_calls` and each batch recomputes the state of the affected models.
    """
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "registry_events").drop("metrics")
    by_model = partition_by_bucket("model_name")
    state_table = workspace.table(
        "model_state", schema=_MODEL_STATE_SCHEMA, partitioning=by_model
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        affected_models_df, calls_df = _append_and_read_history(
            workspace, "registry_calls", batch_df, "event_id", "model_name"
        )
        state_table.merge(
            registry.get_model_states(registry.resolve_calls(calls_df)),
            affected_models_df,
        )

    run_stream(stream_df, workspace, "model_state", process_batch, every)
    return state_table.read()


def stream_experiment_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest status per experiment into `current_experiments`, in any arrival order.

    The table is seeded from `experiments`, and `status_changes` stores the full change history. A
    change applies only if it was submitted after the row was last updated, so a late-arriving
    change never overwrites a newer one. It still counts toward `n_updates`.
    """
    workspace = Workspace(spark, output_dir)
    experiments_df = read_table(spark, data_dir, "experiments")
    initial_df = experiments_df.withColumn("n_updates", lit(0).cast("bigint"))
    table = workspace.table(
        "current_experiments",
        schema=initial_df.schema,
        partitioning=partition_by_bucket("experiment_id"),
    )
    if not table.exists():
        table.replace(initial_df)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        affected_ids_df, history_df = _append_and_read_history(
            workspace, "status_changes", batch_df, "update_id", "experiment_id"
        )
        latest_statuses_df = experiments.get_latest_statuses(history_df)
        table.merge(
            experiments.apply_status_updates(experiments_df, latest_statuses_df),
            affected_ids_df,
        )

    updates_df = (
        stream_table(spark, data_dir, "experiment_updates")
        .select("update_id", "experiment_id", "status", "submitted_at")
        .dropna(subset=["experiment_id", "status"])
    )
    run_stream(updates_df, workspace, "current_experiments", process_batch, every)
    return table.read().select("experiment_id", "status", "updated_at", "n_updates")
