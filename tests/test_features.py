"""Tests for feature encoding."""

import pytest

from hyphae.learning import features
from hyphae.learning.features import Encoder, InputSummary


def test_low_cardinality_feature_is_encoded_without_join(spark):
    # Synthetic categories, including one that is not valid UTF-8.
    categories_expr = "array(NULL, '', 'it\\'s', 'woods', string(X'FF'), 'unseen')"
    df = spark.range(6).selectExpr(
        "id", f"{categories_expr}[int(id)] AS habitat", "int(id % 2) AS label"
    )
    encoder = Encoder.with_dummies(InputSummary.of(df.filter("id < 5"), ["habitat"]))
    encoded_df, _, index_cols = encoder.in_columns(df)
    assert dict(encoded_df.select("id", *index_cols).collect()) == {
        i: i for i in range(6)
    }
    assert "Join" not in encoded_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sent_bytes, is_joined", [(2**16, False), (10, True)])
def test_executor_side_encoding_matches_join_encoding(
    spark, monkeypatch, sent_bytes, is_joined
):
    monkeypatch.setattr(features, "_SENT_BYTES", sent_bytes)
    # Synthetic categories, including one that is not valid UTF-8.
    edge_case_expr = "array(NULL, '', ' missing', '=', string(X'FF'))[int(id)]"
    habitat_expr = f"IF(id < 5, {edge_case_expr}, string(id)) AS habitat"
    df = spark.range(60).selectExpr("id", habitat_expr, "int(id % 2) AS label")
    encoder = Encoder.with_dummies(InputSummary.of(df.filter("id < 58"), ["habitat"]))
    joined_df, _, index_cols = encoder.in_columns(df)
    encoded_df, input_cols, read_indices = encoder.for_tasks(df)
    ids, *input_arrays = encoded_df.select("id", *input_cols).toArrow().columns
    assert dict(zip(ids.to_pylist(), *read_indices(input_arrays))) == dict(
        joined_df.select("id", *index_cols).collect()
    )
    assert (
        "Join" in encoded_df._jdf.queryExecution().executedPlan().toString()
    ) == is_joined
