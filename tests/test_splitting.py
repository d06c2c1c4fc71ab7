"""Tests that dataset splits have the expected sizes and are independent of data layout."""

import math
from collections import Counter
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from hyphae.operators import splitting as operators
from hyphae.operators.splitting import THREE_WAY_FRACTIONS, split_exactly
from hyphae.plans import splitting
from hyphae.schema import FEATURES
from hyphae.sources.store import Store
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    label_of,
    rows_of,
    read_rows,
)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 15, 1001])
def test_exact_splits_have_exact_sizes(spark, n_rows):
    sizes = Counter(
        row.split
        for row in split_exactly(
            spark.range(n_rows), ["id"], THREE_WAY_FRACTIONS
        ).collect()
    )
    assert sizes["test"] == math.ceil(n_rows / 5)
    assert sizes["validation"] == min(math.ceil(n_rows / 10), n_rows - sizes["test"])
    assert sizes.total() == n_rows


@pytest.mark.parametrize("tenths", [2, 3])
def test_stratum_quotas_are_within_one_row_of_proportional_allocation(tenths):
    for sizes in product([1, 2, 7, 10, 23, 90, 104], repeat=4):
        quotas = operators.allocate_to_strata(tenths / 10, dict(enumerate(sizes)))
        n_held_out = sum(quotas.values())
        assert n_held_out == math.ceil(sum(sizes) * tenths / 10)
        for stratum, size in enumerate(sizes):
            assert abs(quotas[stratum] - size * tenths / 10) < 1
            assert abs(quotas[stratum] - n_held_out * size / sum(sizes)) < 1


def test_multi_pass_counting_for_large_tables_produces_same_split(spark, monkeypatch):
    df = spark.range(5000).withColumn("label", nullif(col("id") % 3, lit(2)))
    expected = rows_of(split_exactly(df, ["id"], THREE_WAY_FRACTIONS, "label"))
    monkeypatch.setattr(operators, "_LISTED_DRAWS", 1)
    assert_same_rows(
        split_exactly(df.repartition(7), ["id"], THREE_WAY_FRACTIONS, "label"), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_stratified_split_preserves_class_balance(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    specimens = read_rows(input_dir, "specimens")
    assignments = index_by_key(splitting.split_stratified(spark, input_dir))
    label_counts = Counter(map(label_of, specimens))
    test_rows = [row for row in specimens if assignments[row["id"]]["split"] == "test"]
    assert len(test_rows) == math.ceil(len(specimens) / 5) and len(assignments) == len(
        specimens
    )
    for label, count in Counter(map(label_of, test_rows)).items():
        assert abs(count - len(test_rows) * label_counts[label] / len(specimens)) <= 1
    test_counts_by_version = Counter(row["data_version"] for row in test_rows)
    for version, size in Counter(row["data_version"] for row in specimens).items():
        assert size < 1000 or abs(test_counts_by_version[version] / size - 0.2) <= 0.06
    assert (
        index_by_key(splitting.split_stratified(spark, input_dir, seed=1))
        != assignments
    )


def test_incremental_split_keeps_assignments_and_adds_members_only_for_new_rows(
    spark, sample_dir, data_dir, out
):
    specimens = read_rows(sample_dir, "specimens")
    append_rows(data_dir, "split_members", read_rows(sample_dir, "split_members"))
    append_rows(data_dir, "specimens", specimens[::2])
    first_run = index_by_key(
        splitting.split_stable_incremental(spark, data_dir, out.root)
    )
    append_rows(data_dir, "specimens", specimens[1::2])
    second_run = index_by_key(
        splitting.split_stable_incremental(spark, data_dir, out.root)
    )

    assert all(second_run[key] == row for key, row in first_run.items())
    sizes = Counter(row["split"] for row in second_run.values())
    n = len(specimens)
    for name, fraction in {"train": 0.7, **THREE_WAY_FRACTIONS}.items():
        assert abs(sizes[name] - n * fraction) <= 6 * math.sqrt(
            n * fraction * (1 - fraction)
        )
    members = index_by_key(
        Store(spark, data_dir, out.root).table("split_members").read()
    ).values()
    new_members = index_by_key(
        (row for row in members if row["experiment_id"] == "stable_split"), "feature_id"
    )
    assert {k: row["split_name"] for k, row in new_members.items()} == {
        k: row["split"] for k, row in second_run.items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_exported_files_round_trip_and_are_overwritten_on_rerun(
    request, spark, out, tables
):
    input_dir = request.getfixturevalue(tables)
    splitting.export_train_test_files(spark, input_dir, out.root, test_share=0.5)
    exported = rows_of(splitting.export_train_test_files(spark, input_dir, out.root))
    sizes = Counter(row.pop("split") for row in exported)
    expected = [
        {
            n: float(row[n]) if isinstance(row[n], Decimal) else row[n]
            for n in ("id", *FEATURES)
        }
        | {"class_encoded": label_of(row)}
        for row in read_rows(input_dir, "specimens")
    ]
    assert_same_rows(exported, expected)
    assert sizes["test"] == math.ceil(len(expected) * 3 / 10)
    assert out.load_document("shapes")["X_train"] == [sizes["train"], 20]
    labels_df = spark.read.csv([out.path("y_train"), out.path("y_test")], header=True)
    assert len(index_by_key(labels_df)) == len(expected)
    for file in Path(out.path("y_test")).glob("*.csv"):
        assert file.read_text().startswith("id,class_encoded\n")


def test_filters_rows_by_experiment_and_split(spark, odd_dir):
    all_splits_df = splitting.get_experiment_split_rows(spark, odd_dir)
    expected = rows_of(
        all_splits_df.filter("experiment_id = 'small' AND split_name = 'test'")
    )
    assert_same_rows(
        splitting.get_experiment_split_rows(spark, odd_dir, "small", "test"), expected
    )
    with pytest.raises(ValueError, match="unknown split"):
        splitting.get_experiment_split_rows(spark, odd_dir, "small", "holdout")
