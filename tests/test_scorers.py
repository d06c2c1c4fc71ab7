"""Tests for batch scoring with shallow trees, using synthetic data."""

from dataclasses import replace

import pytest

from hyphae.learning import scorers, trees
from hyphae.learning.models import BoostedTrees, TrainingSet
from tests.test_ensembles import (
    INPUTS,
    chances,
    fit_binned,
    specimens,
    with_edge_case_inputs,
)


def test_boosted_trees_score_without_tree_traversal(spark, monkeypatch):
    df = specimens(spark)
    model = fit_binned(spark, TrainingSet(df, INPUTS), BoostedTrees(2, max_depth=6))
    edge_case_df = with_edge_case_inputs(df)
    expected = chances(replace(model, scorer=None), edge_case_df)

    encoded_df, input_cols, read_features = model.encoder.for_tasks(edge_case_df)
    (batch,) = (
        encoded_df.orderBy("id")
        .select(*input_cols)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    for module in (scorers, trees):
        monkeypatch.setattr(
            module, "leaves", lambda *_: pytest.fail("slow"), raising=False
        )
    assert model.scorer(read_features(batch.columns)) == pytest.approx(
        expected, abs=1e-12
    )
