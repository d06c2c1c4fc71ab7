"""Jobs that derive model registry state from its event log and audit serving against it.

See `hyphae.operators.registry` for the rules that accept or reject a call.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hyphae.operators import registry
from hyphae.operators.predictions import served
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table


def _events(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    events = read_table(spark, data_dir, "registry_events")
    return (
        events if model_name is None else events.filter(col("model_name") == model_name)
    )


def _read_resolved_calls(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    return registry.resolve_calls(_events(spark, data_dir, model_name))


def registry_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the registry event log and return every model version with its final status.

    Writes `model_versions`, each model's staging and production version to `model_pointers`, and
    rejected calls with their rejection reason to `rejected_calls`.
    """
    calls = _read_resolved_calls(spark, data_dir)
    versions, _, _ = Workspace(spark, output_dir).save_all(
        model_versions=registry.get_version_states(calls),
        model_pointers=registry.get_model_states(calls),
        rejected_calls=calls.filter(isnotnull("rejection")),
    )
    return versions


def production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each model version was in production, flagging rollbacks.

    Supports point-in-time lookups of the production version. Promoting the version that is already
    in production does not start a new interval, and the current interval is open-ended.
    """
    return registry.get_production_intervals(_read_resolved_calls(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered metrics between consecutive versions of each model.

    Shows regressions between releases. Versions are ordered by their latest registration, and only
    metrics that are numeric in both are compared. The percentage change from 0 is infinite.
    """
    return registry.compare_with_previous_versions(_events(spark, data_dir))


def compare_staging_to_production(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Compare the registered metrics of each model's staging and production versions.

    With `model_name`, pass two `versions` to use as production and staging, in that order. An
    unknown model or version returns no rows. The percentage change from 0 is infinite.
    """
    events = _events(spark, data_dir, model_name)
    if not versions:
        version_pairs = registry.get_model_states(
            registry.resolve_calls(events)
        ).selectExpr(
            "model_name",
            "production_version AS previous_version",
            "staging_version model_version",
        )
        comparison_df = registry.compare_version_pairs(events, version_pairs)
    elif model_name is not None and len(versions) == 2:
        comparison_df = registry.compare_named_versions(events, model_name, *versions)
    else:
        raise ValueError("name one model and two of its versions")
    return comparison_df.select(
        "model_name",
        "metric",
        col("previous_version").alias("production_version"),
        col("model_version").alias("staging_version"),
        col("previous_value").alias("production_value"),
        col("new_value").alias("staging_value"),
        "absolute_difference",
        "relative_difference_pct",
        "improved",
    )


def list_model_versions(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """List versions and their status for one or all models, ordered by first registration."""
    versions = registry.get_ordered_versions(
        _read_resolved_calls(spark, data_dir, model_name)
    )
    output_columns = (
        "model_name",
        "version_no",
        "model_version",
        "first_registered_at",
        "status",
    )
    return versions.select(*output_columns).orderBy("model_name", "version_no")


def serving_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by model version and its registry stage at prediction time.

    The stage is production, staging, inactive or unregistered. The last two mean that a server is
    running a model that has been retired or is unknown to the registry.
    """
    logs = read_table(spark, data_dir, "prediction_logs").filter(
        isnotnull("model_version")
    )
    predictions = served(logs, "model_version", "created_at")
    return (
        registry.get_stage_at_serving_time(
            predictions, _read_resolved_calls(spark, data_dir)
        )
        .groupBy("model_version", "served_as")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def current_model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current production and staging versions with their registered metrics.

    A lookup table for deployment tools and dashboards, with one row per model and stage that has
    ever had a version assigned. Missing or non-numeric metrics are null.
    """
    return registry.get_current_stage_versions(
        _read_resolved_calls(spark, data_dir), ["accuracy", "f1_score", "roc_auc"]
    )
