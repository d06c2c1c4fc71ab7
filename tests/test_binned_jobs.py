"""Tests that training jobs fit all tree models on binned blocks above the row count threshold."""

import pytest
from pyspark.ml import classification

from hyphae.learning.models import (
    BINNED_ABOVE_SETTING,
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    RandomForest,
)
from hyphae.plans import (
    daily,
    exploration,
    promotion,
    release,
    retraining,
    training,
    tuning,
)
from hyphae.session import scoped_settings
from tests.support import append_rows, read_rows
from tests.test_ensembles import forbid_spark_ml_fits

FOREST = RandomForest(3, 2)
REGRESSION = LogisticRegression(3)
TREE = DecisionTree(2)
BOOSTED = BoostedTrees(2, 2, sample=0.9)


@pytest.fixture(autouse=True)
def binned(spark, monkeypatch):
    forbid_spark_ml_fits(monkeypatch)
    with scoped_settings(spark, {BINNED_ABOVE_SETTING: "0"}):
        yield


@pytest.fixture
def scored_in_batches(monkeypatch):
    for algorithm in ("GBT", "RandomForest", "DecisionTree"):
        model_class = getattr(classification, f"{algorithm}ClassificationModel")
        monkeypatch.setattr(model_class, "transform", lambda *_: pytest.fail("slow"))


def test_challenger_trains_on_stored_and_served_rows(spark, odd_dir):
    retrain_once_policy = retraining.RetrainingPolicy(
        accuracy_drop=-1.0, min_judged=1, pause_days=100_000
    )
    daily_df = retraining.retrain_on_drift(
        spark, odd_dir, None, retrain_once_policy, FOREST
    )
    (retraining_run,) = daily_df.filter("retrained").collect()
    assert retraining_run.model_version and retraining_run.n_train >= 240


@pytest.mark.usefixtures("scored_in_batches")
def test_forest_and_regression_share_train_test_split(spark, odd_dir):
    rows = training.train_best_of_two(
        spark, odd_dir, None, FOREST, REGRESSION
    ).collect()
    assert [(row.n_train, row.n_test) for row in rows] == [(192, 48)] * 2
    assert sum(row.is_best for row in rows) == 1


def test_grid_search_evaluates_each_fold_and_saves_model(spark, odd_dir, out):
    trials = tuning.grid_search_forest(
        spark, odd_dir, out.root, [2], [2], n_folds=2
    ).collect()
    assert sorted((row.fold_no, row.n_test) for row in trials) == [(1, 120), (2, 120)]
    assert out.has_document("model/model")


def test_boosted_report_confusion_matrix_covers_all_test_rows(spark, odd_dir):
    (report,) = training.train_boosted_report(spark, odd_dir, None, BOOSTED).collect()
    assert report.tp + report.fp + report.tn + report.fn == report.n_test == 48


def test_all_model_types_are_served_from_registry(spark, odd_dir):
    tree_configs = {"tree": TREE, "forest": FOREST, "boosted": BOOSTED}
    scored_df = promotion.score_with_promoted_model(
        spark, odd_dir, regression=REGRESSION, **tree_configs
    )
    row_counts = dict(
        scored_df.filter("proba_1 BETWEEN 0 AND 1")
        .groupBy("promotion_no")
        .count()
        .collect()
    )
    assert row_counts == dict.fromkeys([1, 2, 3, 4], row_counts[1])


@pytest.mark.usefixtures("scored_in_batches")
def test_daily_run_scores_all_cleaned_records(spark, odd_dir, out):
    scored_df = daily.daily_training_run(
        spark, odd_dir, out.root, run_name="day", trees=BOOSTED
    )
    cleaned_df = out.within("day").table("cleaned").read()
    assert scored_df.filter("proba_1 BETWEEN 0 AND 1").count() == cleaned_df.count() > 0


@pytest.mark.usefixtures("scored_in_batches")
def test_release_registers_all_configured_models(spark, odd_dir):
    config = {
        "boosted_trees": {"n_estimators": 2, "max_depth": 2},
        "decision_tree": {"max_depth": 2},
        "logistic_regression": {"max_iter": 3},
    }
    rows = release.configured_run_and_promote(spark, odd_dir, config=config).collect()
    assert sorted(row.model_type for row in rows) == sorted(config)


@pytest.mark.usefixtures("scored_in_batches")
def test_assessment_confusion_matrix_covers_all_test_rows(spark, odd_dir):
    (report,) = exploration.explore_train_assess(
        spark, odd_dir, trees=BOOSTED
    ).collect()
    assert report.tp + report.fp + report.tn + report.fn == report.n_test > 0


def test_experiment_scores_test_rows_with_both_models(spark, odd_dir):
    scored_df = training.train_experiment_models(
        spark, odd_dir, None, "constant", FOREST, REGRESSION
    )
    assert {row.model_type for row in scored_df.collect()} == {
        "random_forest",
        "logistic_regression",
    }


def test_season_probabilities_sum_to_one(spark, odd_dir, data_dir):
    indexed_rows = enumerate(read_rows(odd_dir, "specimens"))
    append_rows(
        data_dir,
        "specimens",
        [dict(row, season=training.SEASONS[i % 4]) for i, row in indexed_rows],
    )
    rows = training.train_multiclass_model(spark, data_dir, forest=FOREST).collect()
    probability_sums = [
        sum(row[f"p_{season}"] for season in training.SEASONS) for row in rows
    ]
    assert probability_sums == pytest.approx([1] * 240)
