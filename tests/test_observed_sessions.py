"""Test that models still work after observing metrics makes the Spark session non-serialisable."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from hyphae.learning.models import (
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    RandomForest,
    TrainingSet,
)
from hyphae.llm.url_filter import fit_url_model, classify_urls
from hyphae.plans import promotion, retraining, training, tuning
from tests.support import read_rows

FOREST = RandomForest(3, 2)
REGRESSION = LogisticRegression(3)


@pytest.fixture(scope="module", autouse=True)
def observed(spark):
    spark.range(1).observe(Observation(), count("*")).collect()


@pytest.mark.parametrize(
    "recipe", [FOREST, REGRESSION], ids=lambda recipe: recipe.model_type
)
def test_newly_fitted_model_scores_rows(spark, recipe):
    df = spark.range(200).selectExpr(
        "id", "int(id % 2) AS label", "double(id % 2) AS size"
    )
    predictions = TrainingSet(df, ["size"]).fit(recipe).score(df).collect()
    assert len(predictions) == 200 and all(row.pred == row.label for row in predictions)


def test_newly_fitted_url_model_classifies_pages(spark):
    # The URLs are synthetic test data.
    urls = [
        (1, "http://casino.example/bets", True),
        (2, "http://library.example/books", False),
    ]
    pages_df = spark.createDataFrame(
        urls, "page_id long, url string, blocked boolean"
    ).coalesce(1)
    verdicts_df = classify_urls(pages_df, fit_url_model(pages_df)).select(
        "page_id", "verdict"
    )
    assert dict(verdicts_df.collect()) == {1: "block", 2: "allow"}


def test_both_models_score_experiment_test_set(spark, odd_dir):
    scored_df = training.train_experiment_models(
        spark, odd_dir, None, "constant", FOREST, REGRESSION
    )
    assert {row.model_type for row in scored_df.collect()} == {
        "random_forest",
        "logistic_regression",
    }


def test_load_and_train_does_not_call_observe(spark, odd_dir, out, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "observe", lambda *_: pytest.fail("observed")
    )
    models = {"forest": FOREST, "regression": REGRESSION}
    rows = training.load_and_train_experiment(
        spark, odd_dir, out.root, **models
    ).collect()
    assert len(rows) == out.table("extracted").read().count() > 0
    assert all(
        0 <= row.forest_proba_1 <= 1 and 0 <= row.regression_proba_1 <= 1
        for row in rows
    )


def test_logistic_regression_computes_objective(spark, odd_dir):
    coefficients = tuning.fit_logistic_regression(
        spark, odd_dir, regression=REGRESSION
    ).collect()
    assert len(coefficients) == len(read_rows(odd_dir, "model_features")) + 1
    assert all(row.objective > 0 for row in coefficients)


def test_grid_search_scores_every_fold(spark, odd_dir):
    trials = tuning.grid_search_forest(
        spark, odd_dir, None, [2], [2], n_folds=2
    ).collect()
    assert sorted((row.fold_no, row.n_test) for row in trials) == [(1, 120), (2, 120)]


def test_all_model_types_are_evaluated_and_promoted(spark, odd_dir):
    trees = {"tree": DecisionTree(2), "forest": FOREST, "boosted": BoostedTrees(1, 2)}
    scored_df = promotion.score_with_promoted_model(
        spark, odd_dir, regression=REGRESSION, **trees
    )
    row_counts = dict(scored_df.groupBy("promotion_no").count().collect())
    assert row_counts == dict.fromkeys([1, 2, 3, 4], row_counts[1])


def test_challenger_is_compared_and_registered(spark, odd_dir):
    single_run_policy = retraining.RetrainingPolicy(
        accuracy_drop=-1.0, min_judged=1, pause_days=100_000
    )
    daily_df = retraining.retrain_on_drift(
        spark, odd_dir, None, single_run_policy, FOREST
    )
    (attempt,) = daily_df.filter("retrained").collect()
    assert attempt.model_version and attempt.n_train >= len(
        read_rows(odd_dir, "specimens")
    )
