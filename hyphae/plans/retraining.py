"""Model retraining triggered by feature drift or accuracy degradation in serving."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from hyphae.functions.documents import numeric_members
from hyphae.functions.metrics import ACCURACY_TARGET
from hyphae.functions.values import flag_value, utc_day
from hyphae.learning.datasets import labelled_specimens
from hyphae.learning.models import Model, RandomForest, TrainingSet
from hyphae.learning.registry import ModelRegistry
from hyphae.operators import drift, registry
from hyphae.operators.columns import count_values, unpivot_strings
from hyphae.operators.joins import Lookup
from hyphae.operators.predictions import judged, served
from hyphae.operators.splitting import side, split_by_hash
from hyphae.schema import FLAGS, MEASUREMENTS, SERVED_CATEGORIES, SERVED_FEATURES
from hyphae.session import materialize, run_concurrently
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table, create_small_df

_DECISION_SCHEMA = (
    "day date, n_judged bigint, accuracy double, expected_accuracy double, "
    "drifted array<string>, retrained boolean, model_version string, n_train bigint, "
    "n_holdout bigint, challenger_accuracy double, incumbent_accuracy double, promoted boolean"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining thresholds and holdout settings for evaluating the challenger.

    A day with at least `min_judged` labeled rows triggers retraining if accuracy is more than
    `accuracy_drop` below the registered accuracy, or if a feature drifts that was not drifting when
    the incumbent was promoted. With large samples any difference is statistically significant, so
    a numeric feature's KS statistic must also exceed `min_gap`. Each attempt holds out
    `holdout_share` of the rows served in the last `recent_days` days. Attempts are at least
    `pause_days` apart; the default allows one per day.
    """

    accuracy_drop: float = 0.05
    min_gap: float = 0.1
    min_judged: int = 30
    pause_days: int = 1
    recent_days: int = 7
    holdout_share: float = 0.3

    def calls_for_retraining(self, signals: dict, history: Sequence[dict]) -> bool:
        """Return whether a day's signals trigger retraining, given the previous decisions."""
        elapsed_days = (
            (signals["day"] - past["day"]).days for past in history if past["retrained"]
        )
        in_cooldown = any(days < self.pause_days for days in elapsed_days)
        if in_cooldown or signals["n_judged"] < max(self.min_judged, 1):
            return False
        known_drift = next(
            (past["drifted"] for past in reversed(history) if past["promoted"]), []
        )
        has_degraded = (
            signals["accuracy"] < signals["expected_accuracy"] - self.accuracy_drop
        )
        return has_degraded or not set(signals["drifted"]) <= set(known_drift)


def _cast_flags_to_numeric(df: DataFrame) -> DataFrame:
    """Cast flags to numbers so the store's strings and the log's booleans are comparable."""
    return df.withColumns({name: flag_value(name) for name in FLAGS})


def _is_logged_on_time() -> Column:
    """Check that a row was logged by the decision cutoff: the end of the UTC day it was served."""
    return utc_day("logged_at") <= utc_day("created_at")


def _get_labeled_predictions(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Return labeled predictions with `pred` renamed to `incumbent` and an `expected` accuracy.

    `expected` comes from the model version's first registration, and is null if the version had
    not been registered by the day of the prediction.
    """
    first = F.min(struct(*registry.ORDER, "metrics"))
    registered_df = (
        registry.get_registrations(events)
        .groupBy("model_version")
        .agg(first.alias("first"))
    )
    registered_df = registered_df.select(
        "model_version",
        utc_day("first.event_at").alias("promised_on"),
        numeric_members("first.metrics")["accuracy"].alias("expected"),
    )
    df = judged(
        logs, "day", "created_at", "logged_at", "model_version", *SERVED_FEATURES
    )
    df = _cast_flags_to_numeric(df).withColumnRenamed("pred", "incumbent")
    expected = when(col("promised_on") <= col("day"), col("expected"))
    joined_df = Lookup(registered_df).join(df, ["model_version"], "left")
    return materialize(joined_df.withColumn("expected", expected).drop("promised_on"))


def _replace_incumbent(df: DataFrame, model: Model, accuracy: float) -> DataFrame:
    """Rescore the labeled rows with a promoted model, updating `incumbent` and `expected`."""
    incumbent_columns = {"incumbent": col("pred"), "expected": lit(accuracy)}
    return materialize(
        model.score(df).withColumns(incumbent_columns).select(*df.columns)
    )


def _get_drifted_features_by_day(
    stored: DataFrame, logs: DataFrame, min_gap: float
) -> dict[date, list]:
    measurements_df = served(logs, "day", *MEASUREMENTS)
    numeric_drift_df = drift.ks_against_baseline(
        stored, measurements_df, ["day"], MEASUREMENTS
    )
    unpivoted_df = unpivot_strings(
        served(logs, "day", *SERVED_CATEGORIES), SERVED_CATEGORIES, ["day"]
    )
    baseline = drift.CategoryBaseline(stored, SERVED_CATEGORIES)
    categorical_drift_df = baseline.compare(count_values(unpivoted_df), ["day"])
    drift_flags_df = categorical_drift_df.select("day", "feature", "drifted").union(
        numeric_drift_df.select(
            "day", "feature", col("drifted") & (col("ks_stat") > min_gap)
        )
    )
    drifted_features = sort_array(collect_list(when(col("drifted"), col("feature"))))
    return dict(drift_flags_df.groupBy("day").agg(drifted_features).collect())


def _accuracy_expr(prediction_column: str) -> Column:
    return avg((col(prediction_column) == col("label")).cast("double"))


def _compute_daily_accuracy(df: DataFrame) -> dict[date, dict]:
    on_time_df = df.filter(_is_logged_on_time())
    daily_df = on_time_df.groupBy("day").agg(
        count("*").alias("n_judged"),
        _accuracy_expr("incumbent").alias("accuracy"),
        coalesce(avg("expected"), lit(ACCURACY_TARGET)).alias("expected_accuracy"),
    )
    return {row.day: row.asDict() for row in daily_df.collect()}


def _train_and_evaluate_challenger(
    stored: DataFrame,
    labeled_df: DataFrame,
    day: date,
    policy: RetrainingPolicy,
    forest: RandomForest,
) -> tuple[Model, dict]:
    """Train on data available by the end of `day`; compare to the incumbent on a recent holdout."""
    is_recent = col("day") > day - timedelta(days=policy.recent_days)
    hash_split = split_by_hash(
        ["id"], {"test": policy.holdout_share}, purpose="holdout"
    )
    as_of_df = labeled_df.filter((utc_day("logged_at") <= day) & (col("day") <= day))
    as_of_df = as_of_df.withColumn(
        "split", when(is_recent, hash_split).otherwise("train")
    )

    stored_df = stored.withColumn("is_new", lit(False))
    new_df = (
        side(as_of_df, "train")
        .withColumn("is_new", lit(True))
        .select(*stored_df.columns)
    )
    training_set = TrainingSet(
        stored_df.union(new_df), SERVED_FEATURES, ["is_new", "id"]
    )
    challenger = training_set.fit(forest)
    comparison_df = challenger.score(side(as_of_df, "test")).agg(
        count("*").alias("n_holdout"),
        _accuracy_expr("pred").alias("challenger_accuracy"),
        _accuracy_expr("incumbent").alias("incumbent_accuracy"),
        (_accuracy_expr("pred") > _accuracy_expr("incumbent"))
        .eqNullSafe(True)
        .alias("promoted"),
    )
    return challenger, {
        "n_train": training_set.n_rows,
        **comparison_df.first().asDict(),
    }


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RetrainingPolicy = RetrainingPolicy(),
    forest: RandomForest = RandomForest(n_estimators=50, max_depth=10),
    model_name: str = "edibility_retrained",
) -> DataFrame:
    """Process serving days in order, retraining on feature drift or accuracy degradation.

    Each decision uses only the rows logged by the end of that day, so late-arriving data never
    changes it. A challenger is trained on the stored specimens and the predictions labeled so far.
    It is always registered, but promoted only if it outperforms the incumbent: the registry's
    production model or, if there is none, the logged predictions. Returns one row per day with its
    signals and decision, also saved to `retraining_decisions`; later runs resume after the last
    saved day.
    """
    workspace = Workspace(spark, output_dir)
    model_registry = ModelRegistry(workspace.within("registry"), model_name)
    decisions_table = workspace.table("retraining_decisions", schema=_DECISION_SCHEMA)
    stored = _cast_flags_to_numeric(
        labelled_specimens(spark, data_dir, SERVED_FEATURES)
    )
    logs = read_table(spark, data_dir, "prediction_logs")
    labeled_df, drift_by_day, production_version = run_concurrently(
        partial(
            _get_labeled_predictions,
            logs,
            read_table(spark, data_dir, "registry_events"),
        ),
        partial(
            _get_drifted_features_by_day,
            stored,
            logs.filter(_is_logged_on_time()),
            policy.min_gap,
        ),
        model_registry.current,
    )
    if production_version:
        labeled_df = _replace_incumbent(
            labeled_df,
            model_registry.load(production_version),
            model_registry.metrics(production_version)["accuracy"],
        )
    accuracy_by_day = _compute_daily_accuracy(labeled_df)

    decisions = [
        row.asDict() for row in decisions_table.read().orderBy("day").collect()
    ]
    n_existing = len(decisions)
    for day in sorted({*drift_by_day, *accuracy_by_day}):
        if decisions and day <= decisions[-1]["day"]:
            continue
        decision = {"day": day, "n_judged": 0, "retrained": False, "promoted": False}
        decision.update(accuracy_by_day.get(day, {}), drifted=drift_by_day.get(day, []))
        if policy.calls_for_retraining(decision, decisions):
            challenger, outcome = _train_and_evaluate_challenger(
                stored, labeled_df, day, policy, forest
            )
            version = model_registry.register(
                challenger, {"accuracy": outcome["challenger_accuracy"]}
            )
            decision.update(outcome, retrained=True, model_version=version)
            if outcome["promoted"]:
                model_registry.promote_to_production(version)
                labeled_df = _replace_incumbent(
                    labeled_df, challenger, outcome["challenger_accuracy"]
                )
                accuracy_by_day = _compute_daily_accuracy(labeled_df)
        decisions.append(decision)
    return decisions_table.append(
        create_small_df(spark, decisions[n_existing:], _DECISION_SCHEMA)
    ).read()
