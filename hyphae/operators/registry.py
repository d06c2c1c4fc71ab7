"""Derive model registry state from the registry event log.

Events are applied per model in order of `event_at`, then `event_id`. A promotion is accepted only
for a previously registered version; a production event without a version resolves to the most
recently staged version. The log can be heavily skewed toward one model, so nothing here replays a
model's events in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hyphae.functions.documents import numeric_members
from hyphae.operators.columns import with_columns_evaluated_once, record
from hyphae.operators.joins import Lookup
from hyphae.operators.ordering import (
    get_last_row_per_key,
    add_row_numbers,
    ordered_scan,
)
from hyphae.session import materialize

REGISTER = "register"
STAGING = "staging"
PRODUCTION = "production"

ORDER = ["event_at", "event_id"]
_MODEL_KEY = ["model_name"]
_VERSION_KEY = ["model_name", "model_version"]


def _event_sort_key() -> Column:
    return struct(*ORDER)


def _is_event_kind(kind: str) -> Column:
    return col("event_kind") == kind


def _is_accepted(kind: str) -> Column:
    return _is_event_kind(kind) & isnull("rejection")


def get_registrations(events: DataFrame) -> DataFrame:
    """Return the registration events that specify a version."""
    return events.filter(_is_event_kind(REGISTER) & isnotnull("model_version"))


def resolve_calls(events: DataFrame) -> DataFrame:
    """Deduplicate events, resolve their versions and add a `rejection` reason (null if accepted)."""
    version = col("model_version")
    first_registered = (
        get_registrations(events)
        .groupBy(*_VERSION_KEY)
        .agg(F.min(_event_sort_key()).alias("since"))
    )
    is_registered = coalesce(col("since") < _event_sort_key(), lit(False))
    events_with_staged = ordered_scan(
        Lookup(first_registered).join(events.distinct(), _VERSION_KEY, "left"),
        _MODEL_KEY,
        ORDER,
        previous={"staged": when(_is_event_kind(STAGING) & is_registered, version)},
    )
    uses_staged_version = _is_event_kind(PRODUCTION) & version.isNull()
    rejection = (
        when(~col("event_kind").isin(REGISTER, STAGING, PRODUCTION), "unknown_call")
        .when(uses_staged_version, when(isnull("staged"), "nothing_in_staging"))
        .when(version.isNull(), "no_version_given")
        .when(~_is_event_kind(REGISTER) & ~is_registered, "version_not_registered")
    )
    resolved_version = when(uses_staged_version, col("staged")).otherwise(version)
    resolved_events = events_with_staged.withColumns(
        {"rejection": rejection, "model_version": resolved_version}
    )
    return materialize(resolved_events.select(*events.columns, "rejection"))


def get_model_states(resolved_events: DataFrame) -> DataFrame:
    """Return each model's current production and staging versions with their promotion times."""

    def latest_accepted_event(kind: str) -> Column:
        return F.max(when(_is_accepted(kind), struct(*ORDER, "model_version"))).alias(
            kind
        )

    is_rejected = col("event_kind").isin(STAGING, PRODUCTION) & isnotnull("rejection")
    per_version = resolved_events.groupBy(*_VERSION_KEY).agg(
        bool_or(_is_accepted(REGISTER)).alias("is_registered"),
        latest_accepted_event(PRODUCTION),
        latest_accepted_event(STAGING),
        count_if(is_rejected).alias("n_rejected"),
    )
    stage_aggs = [
        F.max(stage)[field].alias(f"{stage}_{suffix}")
        for stage in (PRODUCTION, STAGING)
        for suffix, field in (("version", "model_version"), ("since", "event_at"))
    ]
    return per_version.groupBy(*_MODEL_KEY).agg(
        count_if("is_registered").alias("n_versions"),
        *stage_aggs,
        F.sum("n_rejected").alias("n_rejected"),
    )


def _get_stage_transitions(resolved_events: DataFrame, *stages: str) -> DataFrame:
    """Return the promotions that change a stage's version, with the prior version in `displaced`."""
    promotions = resolved_events.filter(
        col("event_kind").isin(*stages) & isnull("rejection")
    )
    with_previous = ordered_scan(
        promotions.select(*_VERSION_KEY, "event_kind", *ORDER),
        [*_MODEL_KEY, "event_kind"],
        ORDER,
        previous={"displaced": col("model_version")},
    )
    return with_previous.filter(~col("displaced").eqNullSafe(col("model_version")))


def get_version_states(resolved_events: DataFrame) -> DataFrame:
    """Return every registered version with its current status.

    The status comes from the latest event affecting the version: either one of its own events, or
    the promotion of another version that replaced it in production and archived it.
    """
    status = when(_is_event_kind(REGISTER), "registered").otherwise(col("event_kind"))
    accepted_events = resolved_events.filter(isnull("rejection")).withColumn(
        "status", status
    )
    archive_events = _get_stage_transitions(resolved_events, PRODUCTION).select(
        *_MODEL_KEY,
        *ORDER,
        col("displaced").alias("model_version"),
        lit("archived").alias("status"),
    )
    latest_registration = F.max(
        when(_is_event_kind(REGISTER), struct(*ORDER, "metrics"))
    )
    versions = (
        accepted_events.unionByName(archive_events.dropna(), allowMissingColumns=True)
        .groupBy(*_VERSION_KEY)
        .agg(
            max_by("status", _event_sort_key()).alias("status"),
            latest_registration["event_at"].alias("registered_at"),
            latest_registration["metrics"].alias("metrics"),
        )
    )
    stage_versions = get_model_states(resolved_events).select(
        *_MODEL_KEY, "staging_version", "production_version"
    )
    stage_flags = [
        col("model_version").eqNullSafe(col(f"{stage}_version")).alias(f"is_{stage}")
        for stage in (STAGING, PRODUCTION)
    ]
    return (
        Lookup(stage_versions)
        .join(versions, _MODEL_KEY)
        .select(*versions.columns, *stage_flags)
    )


def get_current_stage_versions(
    resolved_events: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Return the current version in each model's `stage`, with the requested registered metrics."""
    promotions = resolved_events.filter(
        _is_accepted(STAGING) | _is_accepted(PRODUCTION)
    )
    stage_versions = get_last_row_per_key(
        promotions, [*_MODEL_KEY, "event_kind"], ORDER
    ).select(
        *_VERSION_KEY,
        col("event_kind").alias("stage"),
        col("event_at").alias("promoted_at"),
    )
    joined = stage_versions.join(
        get_last_row_per_key(get_registrations(resolved_events), _VERSION_KEY, ORDER),
        _VERSION_KEY,
    )
    return with_columns_evaluated_once(
        joined, numbers=numeric_members("metrics")
    ).select(
        *_MODEL_KEY,
        "stage",
        "model_version",
        "promoted_at",
        col("event_at").alias("registered_at"),
        *(col("numbers")[name].alias(name) for name in metric_names),
    )


def get_production_intervals(resolved_events: DataFrame) -> DataFrame:
    """Return the time intervals during which each version was in production."""
    first_promoted = (
        resolved_events.filter(_is_accepted(PRODUCTION))
        .groupBy(*_VERSION_KEY)
        .agg(F.min(_event_sort_key()).alias("debut"))
    )
    intervals = ordered_scan(
        _get_stage_transitions(resolved_events, PRODUCTION),
        _MODEL_KEY,
        ORDER,
        following={"valid_to": col("event_at")},
    )
    return (
        Lookup(first_promoted)
        .join(intervals, _VERSION_KEY)
        .select(
            "event_id",
            *_VERSION_KEY,
            col("event_at").alias("valid_from"),
            "valid_to",
            col("displaced").alias("archived_version"),
            (col("debut") < _event_sort_key()).alias("is_rollback"),
        )
    )


def get_stage_at_serving_time(
    predictions: DataFrame, resolved_events: DataFrame
) -> DataFrame:
    """Count predictions by `model_version` and `created_at`, with the as-of stage in `served_as`.

    Registry changes become +1/-1 deltas on each version's stage counters. These are unioned with
    the predictions, and their running sums over time give the stage without a range join.
    """
    stages = {"production": PRODUCTION, "staging": STAGING, "inactive": REGISTER}
    deltas = array(
        record(model_version=col("model_version"), change=1),
        record(model_version=col("displaced"), change=-1),
    )
    changes = (
        _get_stage_transitions(resolved_events, STAGING, PRODUCTION)
        .select("event_kind", "event_at", inline(deltas))
        .dropna()
        .unionByName(
            get_registrations(resolved_events).select(
                "event_kind", "event_at", "model_version", lit(1).alias("change")
            )
        )
        .withColumnRenamed("event_at", "created_at")
    )
    prediction_counts = predictions.groupBy("model_version", "created_at").agg(
        count("*").alias("n_rows")
    )
    timeline = ordered_scan(
        prediction_counts.unionByName(changes, allowMissingColumns=True),
        ["model_version"],
        ["created_at"],
        running={
            name: when(_is_event_kind(kind), col("change"))
            for name, kind in stages.items()
        },
    )
    served_as = coalesce(*(when(col(s) > 0, s) for s in stages), lit("unregistered"))
    prediction_rows = timeline.filter(isnotnull("n_rows"))
    return prediction_rows.select(
        *prediction_counts.columns, served_as.alias("served_as")
    )


def compare_metrics(pairs: DataFrame) -> DataFrame:
    """Return one comparison row per numeric metric in both `metrics` and `previous_metrics`."""
    parsed = with_columns_evaluated_once(
        pairs,
        earlier=numeric_members("previous_metrics"),
        later=numeric_members("metrics"),
    )
    old = col("earlier")[col("metric")]
    new = col("new_value")
    pct_change = when(old == 0, float("inf")).otherwise(100.0 * (new - old) / old)
    return (
        parsed.select("*", explode("later").alias("metric", "new_value"))
        .filter(old.isNotNull())
        .select(
            *_VERSION_KEY,
            "metric",
            "previous_version",
            old.alias("previous_value"),
            "new_value",
            (new - old).alias("absolute_difference"),
            pct_change.alias("relative_difference_pct"),
            (new > old).alias("improved"),
        )
    )


def compare_version_pairs(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the latest registered metrics of each (`previous_version`, `model_version`) pair."""
    latest = get_last_row_per_key(
        get_registrations(events), _VERSION_KEY, ORDER
    ).select(*_VERSION_KEY, "metrics")
    previous = latest.toDF(*_MODEL_KEY, "previous_version", "previous_metrics")
    return compare_metrics(
        pairs.join(latest, _VERSION_KEY).join(previous, previous.columns[:2])
    )


def compare_named_versions(
    events: DataFrame, model_name: str, previous_version: str, version: str
) -> DataFrame:
    """Compare the metrics of two versions of a model, returning no rows if either is unknown."""
    pair = record(
        model_name=model_name, previous_version=previous_version, model_version=version
    )
    return compare_version_pairs(
        events, events.sparkSession.range(1).select(inline(array(pair)))
    )


def get_ordered_versions(resolved_events: DataFrame) -> DataFrame:
    """Return `get_version_states` with `version_no`, numbered per model by first registration."""
    first_registered = (
        get_registrations(resolved_events)
        .groupBy(*_VERSION_KEY)
        .agg(F.min(_event_sort_key()).alias("first"))
    )
    numbered = add_row_numbers(
        first_registered.select(*_VERSION_KEY, "first.*"),
        _MODEL_KEY,
        ORDER,
        "version_no",
    )
    versions = numbered.withColumnRenamed("event_at", "first_registered_at").drop(
        "event_id"
    )
    return versions.join(get_version_states(resolved_events), _VERSION_KEY)


def compare_with_previous_versions(events: DataFrame) -> DataFrame:
    """Compare each version's metrics with those of the model's previously registered version."""
    latest = get_last_row_per_key(
        get_registrations(events).drop("event_kind"), _VERSION_KEY, ORDER
    )
    version_struct = record(
        previous_version=col("model_version"), previous_metrics=col("metrics")
    )
    pairs = ordered_scan(
        latest, _MODEL_KEY, ORDER, previous={"predecessor": version_struct}
    )
    return compare_metrics(pairs.select(*_VERSION_KEY, "metrics", "predecessor.*"))


def map_versions_to_models(events: DataFrame) -> DataFrame:
    """Map each version to the model under which it was first registered."""
    first_model_name = min_by("model_name", _event_sort_key()).alias("model_name")
    return get_registrations(events).groupBy("model_version").agg(first_model_name)


def get_registered_metrics(events: DataFrame) -> DataFrame:
    """Return each version's latest registered numeric metrics in the map column `figures`."""
    latest = get_last_row_per_key(get_registrations(events), ["model_version"], ORDER)
    return latest.select("model_version", numeric_members("metrics").alias("figures"))
