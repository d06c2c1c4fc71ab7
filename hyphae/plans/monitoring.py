"""Monitoring jobs that detect feature drift and performance degradation in served models."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    current_timestamp,
    inline,
    isnotnull,
    lit,
    when,
)

from hyphae.functions.metrics import Confusion
from hyphae.functions.statistics import SIGNIFICANCE_LEVEL, round_for_comparison
from hyphae.functions.values import utc_midnight
from hyphae.operators import drift, evaluation, membership, registry, roc
from hyphae.operators.columns import count_values, record, unpivot_strings
from hyphae.operators.joins import Lookup
from hyphae.operators.predictions import judged, served
from hyphae.schema import FEATURES, MEASUREMENTS, SERVED_CATEGORIES
from hyphae.session import materialize, run_concurrently
from hyphae.sources.outputs import Workspace, partition_by_month
from hyphae.sources.tables import create_days_df, read_table

MONITORED_FEATURES = (*MEASUREMENTS, *SERVED_CATEGORIES)


def _read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def monitor_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Check all serving inputs for drift from the training data, and report the current accuracy.

    Writes the JSON `monitoring_summary` with a classification report, appends the metrics to
    `monitoring_history` and, if any feature drifted, writes them to the CSV `drift_metrics`.
    """
    workspace = Workspace(spark, output_dir)
    now = datetime.now(UTC)
    inputs_df = materialize(
        served(_read_logs(spark, data_dir), *MONITORED_FEATURES, "label", "pred")
    )
    counts = Confusion.from_columns()
    performance_df = evaluation.confusion_counts(
        inputs_df.filter(col("label").isin(0, 1))
    ).select(
        when(counts.total > 0, counts.accuracy),
        evaluation.build_classification_report_rows(counts),
    )
    report_df, (accuracy, class_report) = run_concurrently(
        partial(
            drift.drift_report,
            _read_specimens(spark, data_dir),
            inputs_df,
            MONITORED_FEATURES,
            threshold,
        ),
        performance_df.first,
    )
    report_df = materialize(
        report_df.withColumn("current_accuracy", lit(accuracy).cast("double"))
    )

    drifted_features = sorted(
        row.feature for row in report_df.filter("drifted").collect()
    )
    if drifted_features:
        workspace.save("drift_metrics", report_df, "csv")
    summary = {
        "monitored_at": now.isoformat(),
        "current_accuracy": accuracy,
        "class_report": [row.asDict() for row in class_report],
        "drifted_features": drifted_features,
        "num_drifted": len(drifted_features),
    }
    workspace.save_document("monitoring_summary", summary)
    workspace.table("monitoring_history").append(
        report_df.withColumn("recorded_at", lit(now))
    )
    return report_df


def numeric_drift_daily(
    spark: SparkSession, data_dir: str, threshold: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each day's numeric inputs with the training data using the Kolmogorov-Smirnov test.

    Input drift degrades a model and is detectable long before ground-truth labels arrive. The KS
    statistic is exact; drift is flagged when the p-value is below `threshold`.
    """
    inputs_df = served(_read_logs(spark, data_dir), "day", *MEASUREMENTS)
    specimens_df = _read_specimens(spark, data_dir)
    return drift.ks_against_baseline(
        specimens_df, inputs_df, ["day"], MEASUREMENTS, threshold
    )


def categorical_drift_daily(
    spark: SparkSession, data_dir: str, threshold: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each day's categorical input distributions with the training data.

    `drift_score` sums the absolute differences in relative frequency over categories present in
    both datasets, and `full_distance` over all categories. The p-value is a heuristic, not a
    statistical test: at the default threshold it flags only columns that have no values in common
    with the training data, for example after an encoding change.
    """
    inputs_df = served(_read_logs(spark, data_dir), "day", *SERVED_CATEGORIES)
    counts_df = count_values(unpivot_strings(inputs_df, SERVED_CATEGORIES, ["day"]))
    baseline = drift.CategoryBaseline(
        _read_specimens(spark, data_dir), SERVED_CATEGORIES
    )
    return baseline.compare(counts_df, ["day"], threshold).drop("n_values", "n_unseen")


def drift_between_versions(
    spark: SparkSession, data_dir: str, threshold: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Measure each feature's drift between consecutive data versions.

    Detects a distribution shift in a load before a model is trained on it. Versions are ordered by
    name; numeric and categorical features use the same tests as the two daily drift jobs.
    """
    specimens_df = _read_specimens(spark, data_dir)
    return drift.compute_drift_from_previous_version(
        specimens_df, "data_version", FEATURES, threshold
    )


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate numeric feature drift from the training data for each model version.

    This is a cheap way to find versions serving unusual traffic. The Kolmogorov-Smirnov statistic
    is within 0.005 of the exact value, and both sample sizes are exact.
    """
    logs_df = _read_logs(spark, data_dir).filter(isnotnull("model_version"))
    inputs_df = served(logs_df, "model_version", *MEASUREMENTS)
    return drift.approximate_ks(
        _read_specimens(spark, data_dir), inputs_df, ["model_version"], MEASUREMENTS
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric feature distributions between each experiment's train and test sets.

    An unbiased split gives matching distributions, so a Kolmogorov-Smirnov p-value below 0.05 casts
    doubt on the split and on the test metrics.
    """
    members_df = read_table(spark, data_dir, "split_members")
    split_df = membership.train_and_test_sets(
        members_df, _read_specimens(spark, data_dir)
    )
    ks_results_df = drift.ks_test_by_condition(
        split_df, col("split") == "train", ["experiment_id"], MEASUREMENTS
    )
    return ks_results_df.withColumnsRenamed(
        {"n_reference": "n_train", "n_current": "n_test"}
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, time range and version count of served categories unseen in training.

    Models treat these values as unknown, so each is either a typo to fix upstream or a reason to
    retrain. `share` is the fraction of all predictions.
    """
    logs_df = _read_logs(spark, data_dir)
    unpivoted_df = unpivot_strings(
        logs_df, SERVED_CATEGORIES, ["id", "model_version", "created_at"]
    )
    # Unseen values are rare, so deduplicate after filtering instead of across all rows.
    return (
        drift.CategoryBaseline(_read_specimens(spark, data_dir), SERVED_CATEGORIES)
        .unseen(unpivoted_df)
        .distinct()
        .groupBy(col("column_name").alias("feature"), col("value").alias("category"))
        .agg(
            count("*").alias("n_rows"),
            (count("*") / served(logs_df).agg(count("*")).scalar()).alias("share"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            count_distinct("model_version").alias("n_versions"),
        )
    )


def record_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Record each model's accuracy, F1 and AUC for one UTC day, or all days, in `metrics_history`.

    Rerunning a day overwrites its rows and leaves other days unchanged. Returns the full history.
    """
    logs_df = _read_logs(spark, data_dir).filter(isnotnull("model_version"))
    if day is not None:
        start = utc_midnight(lit(day))
        end = utc_midnight(lit(day) + 1)
        logs_df = logs_df.filter(
            (col("created_at") >= start) & (col("created_at") < end)
        )
    model_lookup = Lookup(
        registry.map_versions_to_models(read_table(spark, data_dir, "registry_events"))
    )
    labeled_df = model_lookup.join(
        judged(logs_df, "model_version", "day", "proba_1"), ["model_version"]
    )
    metrics_df = roc.metrics_with_auc(labeled_df, ["model_name", "day"]).select(
        "model_name",
        "day",
        "n_rows",
        "accuracy",
        "f1_score",
        col("auc").alias("roc_auc"),
        current_timestamp().alias("recorded_at"),
    )
    metrics_df = materialize(metrics_df)
    history_table = Workspace(spark, output_dir).table(
        "metrics_history",
        schema=metrics_df.schema,
        partitioning=partition_by_month(col("day")),
    )
    days_df = (
        metrics_df.select("day").distinct()
        if day is None
        else create_days_df(spark, [day])
    )
    return history_table.merge(metrics_df, days_df).read().drop("recorded_at")


def performance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return alerts for days on which a version's accuracy, F1 or AUC degraded.

    A metric triggers an alert when it falls more than `tolerance` below its registered value.
    Alerts not already in the `alerts` table are appended to it.
    """
    group_by = ["model_version", "day"]
    logs_df = _read_logs(spark, data_dir).filter(isnotnull("model_version"))
    daily_metrics_df = roc.metrics_with_auc(
        judged(logs_df, *group_by, "proba_1"), group_by
    )
    live_metrics = {
        "accuracy": col("accuracy"),
        "f1_score": when(col("tn") < col("n_rows"), col("f1_score")),
        "roc_auc": col("auc"),
    }
    registered_df = registry.get_registered_metrics(
        read_table(spark, data_dir, "registry_events")
    ).select(
        "model_version",
        *(col("figures")[name].alias(f"registered_{name}") for name in live_metrics),
    )
    metric_structs = [
        record(
            metric=name,
            n_rows=col("n_rows"),
            live_value=value,
            registered_value=col(f"registered_{name}"),
        )
        for name, value in live_metrics.items()
    ]
    alerts_df = materialize(
        Lookup(registered_df)
        .join(daily_metrics_df, ["model_version"])
        .select(*group_by, inline(array(*metric_structs)))
        .filter(
            round_for_comparison(col("registered_value") - col("live_value"))
            > tolerance
        )
    )
    Workspace(spark, output_dir).table("alerts").append_missing(
        alerts_df, [*group_by, "metric"]
    )
    return alerts_df
