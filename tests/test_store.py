"""Tests for store job outputs, including idempotency and recovery from interruption."""

import statistics
from collections import Counter

import pytest

from hyphae.operators.cleaning import Standardizer
from hyphae.plans import store, store_sql
from hyphae.schema import FEATURES, MEASUREMENTS
from hyphae.sources.outputs import Table
from hyphae.sources.store import STORE_KEYS, Store
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    label_of,
    make_timestamp,
    rows_of,
    run_sql,
    read_rows,
)


def test_setup_rerun_loads_only_new_rows(spark, odd_dir, data_dir, out):
    for batch in range(2):
        for name in STORE_KEYS:
            append_rows(data_dir, name, read_rows(odd_dir, name)[batch::2])
        summary_df = store.verify_store_tables(spark, data_dir, out.root)
    assert_same_rows(summary_df, run_sql(odd_dir, store_sql.STORE_SUMMARY).to_pylist())


def test_setup_rerun_does_not_restore_deleted_rows(spark, odd_dir, out):
    def get_row_counts():
        summary_df = store.verify_store_tables(spark, odd_dir, out.root)
        return dict(summary_df.select("table_name", "n_rows").collect())

    before = get_row_counts()
    n_members = store.delete_versions_cascade(spark, odd_dir, out.root).count()
    n_specimens = spark.read.parquet(out.path("specimens")).count()
    assert n_specimens < before["specimens"] and n_members < before["split_members"]
    assert get_row_counts() == before | {
        "specimens": n_specimens,
        "split_members": n_members,
    }


def reference_standardize(values, is_categorical):
    non_null = [value for value in values if value is not None]
    if not non_null:
        return values
    fill_value = (
        min(statistics.multimode(non_null))
        if is_categorical
        else statistics.median(non_null)
    )
    imputed = [fill_value if value is None else value for value in values]
    codes = {value: code for code, value in enumerate(sorted(set(non_null)))}
    encoded = [float(codes[value] if is_categorical else value) for value in imputed]
    mean = statistics.fmean(encoded)
    stddev = statistics.pstdev(encoded)
    return [(x - mean) / (stddev or 1) for x in encoded]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_feature_store_is_loaded_once_per_version(request, spark, out, tables):
    input_dir = request.getfixturevalue(tables)
    specimens = read_rows(input_dir, "specimens")
    expected = [dict(id=row["id"], class_encoded=label_of(row)) for row in specimens]
    for name in FEATURES:
        scaled = reference_standardize(
            [row[name] for row in specimens], name not in MEASUREMENTS
        )
        for row, value in zip(expected, scaled):
            row[name] = value
    for row in expected:
        row["cap_to_stem_ratio"] = row["cap_diameter"] / (row["stem_height"] + 1e-8)
        row["stem_volume_proxy"] = row["stem_width"] * row["stem_height"]

    loaded = rows_of(store.load_feature_store(spark, input_dir, out.root, "v9"))
    assert_same_rows(store.load_feature_store(spark, input_dir, out.root, "v9"), loaded)
    sizes = Counter(row.pop("split") for row in loaded)
    assert_same_rows(loaded, expected)
    for name, fraction in {"train": 0.7, "test": 0.2, "validation": 0.1}.items():
        assert abs(sizes[name] - fraction * len(specimens)) <= 2
    for name in ("features", "feature_members"):
        assert out.table(name).read().count() == len(specimens)

    lineage_df = Store(spark, input_dir, out.root).table("data_lineage").read()
    steps = index_by_key(
        lineage_df.filter("experiment_id = 'exp_v9'"), "processing_step"
    )
    assert {
        name: (s["input_records"], s["output_records"]) for name, s in steps.items()
    } == (
        dict.fromkeys(["transform", "load", "split"], (len(specimens), len(specimens)))
    )
    assert set(Standardizer.load(out.within("state/v9")).moments) == set(FEATURES)


def test_split_copy_is_complete_idempotent_and_preserves_existing_rows(
    spark, odd_dir, out
):
    store.append_splits_with_new_ids(spark, odd_dir, out.root, data_version="copy")
    copies = rows_of(
        store.append_splits_with_new_ids(spark, odd_dir, out.root, None, "copy")
    )
    before = index_by_key(read_rows(odd_dir, "specimens"))
    data_store = Store(spark, odd_dir, out.root)
    after = index_by_key(data_store.table("specimens").read())

    assert len(after) == len(before) + len(copies)
    assert all(after[key] == row for key, row in before.items())
    for copy in copies:
        new_row = after[copy["new_id"]]
        source_row = before[copy["source_id"]]
        assert new_row["data_version"] == "copy" and all(
            new_row[n] == source_row[n] for n in FEATURES
        )
    members = index_by_key(data_store.table("split_members").read()).values()
    sizes = Counter(
        row["split_name"] for row in members if row["experiment_id"] == "exp_copy"
    )
    assert out.load_document("copied_sizes") == {"data_version": "copy", **sizes}


@pytest.mark.parametrize("n_appends", [0, 1, 2])
def test_rerun_completes_interrupted_copy_of_edge_case_members(
    spark, data_dir, out, monkeypatch, n_appends
):
    # Synthetic members: a duplicate, a specimen in both splits, and null and unknown specimen IDs.
    assignments = [
        (2, "train"),
        (2, "train"),
        (1, "train"),
        (2, "test"),
        (None, "test"),
        (9, "test"),
    ]
    members = [
        dict(
            id=i,
            feature_id=key,
            experiment_id="x",
            split_name=split,
            created_at=make_timestamp(),
        )
        for i, (key, split) in enumerate(assignments)
    ]
    specimens = [
        dict(id=key, data_version="v1", created_at=make_timestamp())
        for key in (1, 2, 3)
    ]
    append_rows(data_dir, "split_members", members)
    append_rows(data_dir, "specimens", specimens)
    original_append = Table.append
    completed_appends = []

    def append_or_interrupt(table, df, **options):
        if len(completed_appends) < n_appends:
            completed_appends.append(original_append(table, df, **options))
        if len(completed_appends) == n_appends:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_interrupt)
        store.append_splits_with_new_ids(spark, data_dir, out.root, data_version="copy")
    copies_df = store.append_splits_with_new_ids(
        spark, data_dir, out.root, data_version="copy"
    )
    actual = sorted(
        copies_df.select("new_id", "source_id", "split_name", "class_label").collect()
    )
    assert actual == [
        (4, 1, "train", None),
        (5, 2, "train", None),
        (6, 2, "test", None),
    ]


def test_interrupted_cascade_delete_creates_no_orphans_and_can_be_retried(
    spark, odd_dir, out, monkeypatch
):
    data_store = Store(spark, odd_dir, out.root)
    original_replace = Table.replace

    def count_orphans():
        ids_df = data_store.table("specimens").read().selectExpr("id AS feature_id")
        return (
            data_store.table("split_members")
            .read()
            .join(ids_df, "feature_id", "left_anti")
            .count()
        )

    def replace_and_interrupt(table, df):
        original_replace(table, df)
        raise InterruptedError

    n_orphans = count_orphans()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", replace_and_interrupt)
        store.delete_versions_cascade(spark, odd_dir, out.root)
    assert count_orphans() == n_orphans

    expected = run_sql(odd_dir, store_sql.REMAINING_MEMBERS).to_pylist()
    for _ in range(2):
        assert_same_rows(
            store.delete_versions_cascade(spark, odd_dir, out.root), expected
        )
    versions = {
        row.data_version for row in data_store.table("specimens").read().collect()
    }
    assert versions == {"v3", "V1", "v1 ", "é"}


def test_experiment_upsert_is_idempotent(spark, odd_dir, out):
    first_run = rows_of(
        store.upsert_experiments(spark, odd_dir, out.root).drop("inserted")
    )
    assert (
        store.upsert_experiments(spark, odd_dir, out.root).filter("inserted").isEmpty()
    )
    assert_same_rows(
        Store(spark, odd_dir, out.root).table("experiments").read(), first_run
    )
    updates = read_rows(odd_dir, "experiment_updates")
    unassigned_ids = {
        row["update_id"] for row in updates if row["experiment_id"] is None
    }
    assert (
        index_by_key(out.table("unassigned_updates").read(), "update_id").keys()
        == unassigned_ids
    )
