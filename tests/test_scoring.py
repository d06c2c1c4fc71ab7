"""Tests for batch and request scoring: outputs, validation and A/B routing."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from hyphae.learning.saved_model import SavedModels
from hyphae.plans import scoring, shared_sql
from hyphae.sources.tables import read_table, table_path
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    make_timestamp,
    rows_of,
    run_sql,
    read_rows,
)


def test_scores_files_with_given_model_and_rerun_overwrites_csv(
    spark, odd_dir, data_dir, out, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text("Cap-Shape;stem_width\ncafé;900\n", "latin-1")
    (inbox / "b.csv").write_text("stem_width,class,cap_shape\n900,p,café\n", "utf-8")
    model_paths = [
        table_path(odd_dir, name) for name in ("model_nodes", "model_features")
    ]
    for _ in range(2):
        scored_df = scoring.batch_score_files(
            spark, data_dir, out.root, str(inbox), *model_paths
        )
    first, second = scored_df.drop("file_id").collect()
    assert first == second
    assert spark.read.csv(out.path("predictions"), header=True).count() == 2
    for file in Path(out.path("predictions")).glob("*.csv"):
        assert file.read_text().startswith("file_id,line_no,pred,proba_0,proba_1\n")


def test_raw_and_encoded_datasets_produce_same_scores(spark, odd_dir, out, tmp_path):
    raw_df = spark.sql(
        "SELECT '7' AS id, 'Tan' AS habitat, 2.0 AS stem_width, 'no' AS has_ring"
    )
    raw_path = out.table("raw").replace(raw_df).path
    encoded_path = tmp_path / "encoded.csv"
    encoded_path.write_text(
        "habitat_Tan,stem_width,id,x,cap_diameter,stem_height\nTrue,2,7,y,4.5,4.5\n"
    )
    expected = rows_of(scoring.batch_score_table(spark, odd_dir, source=raw_path))
    scored_df = scoring.batch_score_table(
        spark, odd_dir, encoded_source=str(encoded_path)
    )
    assert_same_rows(scored_df, expected)


def test_scoring_fails_on_missing_or_incomplete_model(spark, odd_dir, data_dir):
    with pytest.raises(FileNotFoundError):
        scoring.batch_score_table(spark, odd_dir, model_path=str(data_dir))
    append_rows(data_dir, "model_nodes", [])
    with pytest.raises(ValueError, match="no production model"):
        scoring.batch_score_table(
            spark, odd_dir, model_path=table_path(data_dir, "model_nodes")
        )
    append_rows(data_dir, "model_features", read_rows(odd_dir, "model_features")[:1])
    with pytest.raises(ValueError, match="the feature list lacks"):
        scoring.batch_score_table(
            spark, odd_dir, features_path=table_path(data_dir, "model_features")
        )


def test_invalid_requests_are_quarantined_with_reason(spark, odd_dir, data_dir, out):
    # Synthetic request bodies, each failing a different validation check.
    reasons = {
        None: "no_body",
        '{"items": [{}': "not_a_json_object",
        '{"items": []}': "no_items",
        '{"items": [{}, 7]}': "malformed_item",
        '{"items": [{}, {"stem_width": "wide"}]}': "wrong_type",
    }
    requests = [
        dict(request_id=i, route="raw_batch", body=body, received_at=make_timestamp())
        for i, body in enumerate([*reasons, '{"items": [{}]}'])
    ]
    append_rows(data_dir, "predict_requests", requests * 2)
    for name in ("model_nodes", "model_features"):
        append_rows(data_dir, name, read_rows(odd_dir, name))
    assert scoring.score_raw_requests(spark, data_dir, out.root).count() == 1
    quarantined = index_by_key(out.table("quarantine").read(), "body")
    assert {body: row["reason"] for body, row in quarantined.items()} == reasons


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_requests_are_routed_evenly_and_scored_once_by_assigned_variant(
    request, spark, out, tables
):
    input_dir = request.getfixturevalue(tables)
    routed = index_by_key(
        scoring.ab_route_requests(spark, input_dir, out.root), "request_id"
    )
    variant_scores_sql = f"""
        WITH {shared_sql.REQUEST_ITEMS},
        {shared_sql.model_inputs_cte("(FROM observations WHERE route = 'single')")},
        {shared_sql.model_scores_cte("production")}, {shared_sql.model_scores_cte("staging")}
        SELECT row_key[1] AS request_id, 'production' AS variant, pred, proba_1 FROM production
        UNION ALL SELECT row_key[1], 'staging', pred, proba_1 FROM staging"""
    scored = run_sql(input_dir, variant_scores_sql).to_pylist()
    expected = [
        row for row in scored if row["variant"] == routed[row["request_id"]]["variant"]
    ]
    assert_same_rows(routed.values(), expected)
    assert_same_rows(scoring.ab_route_requests(spark, input_dir, out.root), expected)
    n_staging = Counter(row["variant"] for row in expected)["staging"]
    assert abs(n_staging - len(routed) / 2) <= 2.5 * math.sqrt(len(routed))


def reference_shapley_values(models, inputs):
    """Compute exact Shapley values by evaluating every coalition of source columns."""
    features = models.inputs.features
    nodes = models.nodes_of("production")
    source_cols = sorted({feature.source_column for feature in features})
    coalitions = np.arange(2 ** len(source_cols))
    in_coalition = {
        name: coalitions >> i & 1 == 1 for i, name in enumerate(source_cols)
    }
    baseline = [0 if f.feature_kind == "dummy" else f.fill_value for f in features]
    masked_inputs = {
        f.feature_name: np.where(in_coalition[f.source_column], *values)
        for f, *values in zip(features, inputs, baseline)
    }

    def evaluate_subtree(tree_id, node_id):
        node = nodes[tree_id, node_id]
        if node.is_leaf:
            return node.leaf_value
        child_values = evaluate_subtree(tree_id, 2 * node_id), evaluate_subtree(
            tree_id, 2 * node_id + 1
        )
        return np.where(
            masked_inputs[node.feature_name] < node.threshold, *child_values
        )

    margins = sum(evaluate_subtree(*node_key) for node_key in nodes if node_key[1] == 1)
    n = len(source_cols)
    weights = np.array([1 / (n * math.comb(n - 1, size)) for size in range(n)])
    for i, name in enumerate(source_cols):
        without_col = coalitions[~in_coalition[name]]
        marginal_gains = margins[without_col + 2**i] - margins[without_col]
        yield name, (
            marginal_gains @ weights[np.bitwise_count(without_col)],
            margins[0],
            margins[-1],
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_contributions_match_shapley_values_and_are_additive(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    explanations = scoring.explain_predictions(spark, input_dir).toPandas()
    totals = explanations.groupby("id").agg({"contribution": "sum", "margin": "max"})
    assert len(totals) == len(read_rows(input_dir, "specimens"))
    assert np.allclose(
        totals.contribution, totals.margin - explanations.base_margin[0], atol=1e-9
    )

    models = SavedModels.load(spark, input_dir)
    encoded_df = models.inputs.encode(read_table(spark, input_dir, "specimens"))
    actual = explanations.set_index(["id", "source_column"], verify_integrity=True)
    for key, *inputs in encoded_df.select("id", *models.inputs.slots.values()).take(12):
        for name, expected in reference_shapley_values(models, inputs):
            assert tuple(actual.loc[key, name]) == pytest.approx(expected, abs=1e-9)
