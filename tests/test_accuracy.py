"""Held-out accuracy tests for the training jobs. Use `-m full_size` to test full-size models."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, isnotnull

from hyphae.functions.values import poisonous_label
from hyphae.learning.models import BoostedTrees, LogisticRegression, RandomForest
from hyphae.plans import (
    daily,
    exploration,
    promotion,
    release,
    retraining,
    training,
    tuning,
)
from hyphae.plans.ingestion import ingest_raw_files
from tests.support import read_rows

ACCURACY = "avg(int(pred = label))"
IS_FOREST = "model_type = 'random_forest'"

# Checks on each job's result, as (row filter, metric expression, minimum value).
METRIC_THRESHOLDS = {
    daily.daily_training_run: [("split = 'test'", ACCURACY, 0.90)],
    exploration.explore_train_assess: [("true", "min(accuracy)", 0.90)],
    release.configured_run_and_promote: [("true", "min(accuracy)", 0.90)],
    training.train_experiment_models: [
        (IS_FOREST, ACCURACY, 0.90),
        (f"NOT {IS_FOREST}", ACCURACY, 0.8),
    ],
    training.train_best_of_two: [
        (IS_FOREST, "min(accuracy)", 0.88),
        ("true", "min(accuracy)", 0.8),
    ],
    training.train_boosted_report: [
        ("true", "min(accuracy)", 0.90),
        ("true", "min(auc)", 0.95),
    ],
    tuning.grid_search_forest: [("is_best", "min(mean_accuracy)", 0.90)],
    tuning.feature_importance_top20: [("true", "min(reduced_accuracy)", 0.90)],
    training.train_multiclass_model: [
        ("split = 'test'", "avg(int(pred = season))", 0.75)
    ],
    training.load_and_train_experiment: [
        ("split = 'test'", "avg(int(int(forest_proba_1 > 0.5) = label))", 0.90),
        ("split = 'test'", "avg(int(int(regression_proba_1 > 0.5) = label))", 0.75),
    ],
    retraining.retrain_on_drift: [("retrained", "avg(challenger_accuracy)", 0.90)],
}

SMALL_BOOSTED_TREES = BoostedTrees(n_estimators=10, learning_rate=0.3)
SMALL_MODELS = {
    "forest": RandomForest(n_estimators=15),
    "regression": LogisticRegression(40),
}
SMALL_MODEL_OVERRIDES = {
    daily.daily_training_run: {"trees": SMALL_BOOSTED_TREES},
    exploration.explore_train_assess: {"trees": SMALL_BOOSTED_TREES},
    release.configured_run_and_promote: {
        "config": {
            "boosted_trees": {"n_estimators": 10},
            "logistic_regression": {"max_iter": 40},
        }
    },
    tuning.feature_importance_top20: {"trees": SMALL_BOOSTED_TREES},
    training.load_and_train_experiment: SMALL_MODELS,
    promotion.score_with_promoted_model: {
        "boosted": SMALL_BOOSTED_TREES,
        **SMALL_MODELS,
    },
    retraining.retrain_on_drift: {
        "forest": SMALL_MODELS["forest"],
        "policy": retraining.RetrainingPolicy(pause_days=20),
    },
}


@pytest.fixture(
    scope="module", params=["few", pytest.param("all", marks=pytest.mark.full_size)]
)
def results(request, spark, sample_dir):
    """Run the jobs concurrently and return their futures, keyed by job.

    The small-model run skips jobs not in `SMALL_MODEL_OVERRIDES`, which are tested separately.
    """
    job_kwargs = (
        SMALL_MODEL_OVERRIDES
        if request.param == "few"
        else dict.fromkeys([*SMALL_MODEL_OVERRIDES, *METRIC_THRESHOLDS], {})
    )
    with ThreadPoolExecutor(len(job_kwargs)) as pool:
        return {
            job: pool.submit(job, spark, sample_dir, **kwargs)
            for job, kwargs in job_kwargs.items()
        }


def test_models_meet_metric_thresholds_on_held_out_data(results):
    for job in results.keys() & METRIC_THRESHOLDS.keys():
        for row_filter, metric_expr, threshold in METRIC_THRESHOLDS[job]:
            metric_value = (
                results[job]
                .result()
                .filter(row_filter)
                .agg(expr(metric_expr))
                .first()[0]
            )
            assert metric_value >= threshold, job.__name__


def test_promoted_models_meet_accuracy_thresholds_on_ingested_files(
    spark, sample_dir, results
):
    records_df = ingest_raw_files(spark, sample_dir).filter(isnotnull("class_label"))
    labels_df = records_df.select(
        "file_id", "line_no", poisonous_label("class_label").alias("label")
    )
    scored_df = results[promotion.score_with_promoted_model].result()
    by_promotion = scored_df.join(labels_df, ["file_id", "line_no"]).groupBy(
        "promotion_no"
    )
    accuracies = dict(by_promotion.agg(expr(ACCURACY)).collect())
    assert all(
        accuracies[promotion_no] >= threshold
        for promotion_no, threshold in {1: 0.78, 2: 0.88, 3: 0.9, 4: 0.9}.items()
    )


def test_top20_features_are_selected_from_full_feature_set(sample_dir, results):
    top_features = results[tuning.feature_importance_top20].result().collect()
    feature_names = {
        row["feature_name"] for row in read_rows(sample_dir, "model_features")
    }
    assert (
        len(feature_names) == 75
        and len(feature_names & {row.feature_name for row in top_features}) == 20
    )
    remaining_importance = 1 - sum(row.importance for row in top_features)
    assert 0 < remaining_importance <= 55 * min(row.importance for row in top_features)


def test_retraining_requires_drift_or_accuracy_drop_and_promotes_only_better_models(
    results,
):
    for day in results[retraining.retrain_on_drift].result().collect():
        if day.retrained:
            assert day.drifted or day.accuracy < day.expected_accuracy - 0.05
        assert day.promoted == (
            day.retrained and day.challenger_accuracy > day.incumbent_accuracy
        )
