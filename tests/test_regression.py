"""Test the block-based logistic regression used for large training sets. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml import classification

from hyphae.learning import binning
from hyphae.learning.models import LogisticRegression, TrainingSet
from tests.test_ensembles import (
    INPUTS,
    chances,
    fit_binned,
    specimens,
    with_edge_case_inputs,
)


@pytest.mark.parametrize("inputs", [INPUTS, ["ring"]], ids=["mixed", "one_category"])
def test_converges_to_spark_ml_solution_in_few_iterations(spark, monkeypatch, inputs):
    df = specimens(spark)
    training_set = TrainingSet(df, inputs)
    edge_case_df = with_edge_case_inputs(df)
    reference_model = training_set.fit(LogisticRegression(tolerance=1e-13))
    monkeypatch.setattr(
        classification.LogisticRegression, "fit", lambda *_: pytest.fail("slow")
    )
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 1000)
    model = fit_binned(spark, training_set, LogisticRegression(max_iter=10))
    actual = chances(model, edge_case_df)
    assert model.feature_names == reference_model.feature_names
    assert actual == pytest.approx(chances(reference_model, edge_case_df), abs=1e-5)
    assert actual == pytest.approx(
        chances(replace(model, scorer=None), edge_case_df), abs=1e-12
    )


def test_single_class_is_predicted_with_probability_one(spark):
    df = specimens(spark, 200).filter("label = 1")
    model = fit_binned(spark, TrainingSet(df, INPUTS), LogisticRegression())
    assert {row.proba_1 for row in model.score(df).collect()} == {1.0}
