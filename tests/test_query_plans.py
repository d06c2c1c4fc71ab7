"""Test query plans for column pruning, predicate pushdown and unnecessary data movement."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from hyphae.learning.saved_model import SavedModels
from hyphae.operators.columns import deduplicate_by_key
from hyphae.operators.ordering import add_row_numbers
from hyphae.plans import (
    evaluation,
    ingestion,
    monitoring,
    scoring,
    splitting,
    store,
    tracking,
)
from hyphae.session import scoped_settings
from hyphae.sources.tables import read_table
from tests.support import get_physical_plan


def find_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


@pytest.fixture
def kept_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or saved during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    save = DataFrameWriter.save

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    def save_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        save(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


def find_column_scans(column, plans):
    return re.findall(rf"ReadSchema: .*\b{column}:", "".join(plans))


def test_version_metrics_prunes_columns_and_pushes_down_label_filter(spark, small_dir):
    plan = get_physical_plan(evaluation.version_metrics(spark, small_dir))
    assert find_scanned_columns(plan) == {
        "id",
        "prediction_label",
        "model_version",
        "ground_truth",
    }
    assert "In(ground_truth, [0,1])" in plan


def test_experiment_and_entry_key_filters_are_pushed_down(spark, small_dir):
    members_plan = get_physical_plan(
        splitting.get_experiment_split_rows(spark, small_dir, "x", "test")
    )
    assert (
        "EqualTo(experiment_id,x)" in members_plan
        and "EqualTo(split_name,test)" in members_plan
    )
    best_model_plan = get_physical_plan(
        tracking.best_model_per_experiment(spark, small_dir)
    )
    assert (
        "EqualTo(entry_key,accuracy)" in best_model_plan
        and "Window" not in best_model_plan
    )


def test_scoring_avoids_shuffles_and_python_udfs(spark, small_dir):
    specimens_df = read_table(spark, small_dir, "specimens")
    scored_df = SavedModels.load(spark, small_dir).score(specimens_df, "production")
    plan = get_physical_plan(scored_df.select("id", "pred"))
    assert not re.search(
        "Exchange|Python|Arrow", plan
    ) and "veil_type" not in find_scanned_columns(plan)


def test_stratified_split_avoids_sorts_and_shuffles(spark, small_dir):
    assert not re.search(
        "Exchange|Sort", get_physical_plan(splitting.split_stratified(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", [ingestion.ingest_raw_files, ingestion.validate_and_promote]
)
def test_raw_file_bytes_are_scanned_once(spark, small_dir, kept_plans, job):
    job(spark, small_dir)
    assert len(find_column_scans("file_bytes", kept_plans)) == 1


def test_add_row_numbers_shuffles_rows_once(spark, kept_plans):
    numbered_df = add_row_numbers(
        spark.range(99).selectExpr("id", "-id AS cargo"), [], ["id"], "no"
    )
    plans = "".join([*kept_plans, get_physical_plan(numbered_df)])
    assert len(re.findall(r"\) Exchange\nInput .*cargo", plans)) == 1


def test_monitoring_report_scans_and_deduplicates_log_once(
    spark, small_dir, kept_plans
):
    monitoring.monitor_model_report(spark, small_dir)
    (log_plan,) = [plan for plan in kept_plans if "prediction_logs" in plan]
    assert "HashAggregate" in log_plan and "SortAggregate" not in log_plan


def test_request_counters_do_not_shuffle_request_bodies(spark, small_dir, monkeypatch):
    monkeypatch.setattr("hyphae.session.fills_the_cores", lambda scan: True)
    plan = get_physical_plan(scoring.request_counters(spark, small_dir))
    assert not re.search(r"\) Exchange\nInput .*\b(body|items)#", plan)


def find_broadcast_keys(plans):
    return re.findall(
        r"\) BroadcastExchange\nInput .*\b((?:[a-z]+_)?id)#", "".join(plans)
    )


def test_append_splits_does_not_broadcast_ids(spark, odd_dir, kept_plans):
    copies_df = store.append_splits_with_new_ids(spark, odd_dir)
    assert find_broadcast_keys([*kept_plans, get_physical_plan(copies_df)]) == []


def find_column_shuffles(column, plans):
    return re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans))


def test_append_splits_shuffles_features_once_without_shuffling_members(
    spark, odd_dir, kept_plans
):
    store.append_splits_with_new_ids(spark, odd_dir)
    *_, copies_plan, members_plan = kept_plans
    assert len(find_column_shuffles("habitat", kept_plans)) == 1
    assert "LeftAnti" not in copies_plan and "Exchange" not in members_plan


def test_store_setup_rerun_does_not_broadcast_existing_keys(
    spark, odd_dir, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    is_empty = dataframe_cls.isEmpty

    def is_empty_spy(df):
        plans.append(get_physical_plan(df))
        return is_empty(df)

    monkeypatch.setattr(dataframe_cls, "isEmpty", is_empty_spy)
    store.verify_store_tables(spark, odd_dir)
    assert len(plans) == 4 and find_broadcast_keys(plans) == []


def test_missing_rows_are_found_without_broadcasting_table(spark, out):
    missing_df = (
        out.table("held").replace(spark.range(5)).missing(spark.range(7), ["id"])
    )
    assert find_broadcast_keys([get_physical_plan(missing_df)]) == []
    assert sorted(row.id for row in missing_df.collect()) == [5, 6]


def test_split_audit_does_not_broadcast_specimen_ids(spark, odd_dir):
    assert (
        find_broadcast_keys(
            [get_physical_plan(splitting.split_integrity_audit(spark, odd_dir))]
        )
        == []
    )


def test_deduplication_bounds_partition_size(spark):
    duplicated_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id DIV 2 AS id", "'x' AS habitat"
    )
    with scoped_settings(spark, {"spark.hyphae.dedupRowsPerTask": "1000"}):
        deduped_df = deduplicate_by_key(duplicated_df, ["id"])
    operators = re.findall(
        r"\) (Exchange|HashAggregate)\n", get_physical_plan(deduped_df)
    )
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
    counts_df = (
        deduped_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = dict(counts_df.collect()).values()
    assert sum(sizes) == 20_000 and max(sizes) <= 1000


@pytest.mark.parametrize("hot_day", ["0", "NULL"])
def test_deduplication_partitions_by_day_and_splits_skewed_day(spark, hot_day):
    duplicated_df = spark.range(20_000).selectExpr("id DIV 2 AS id")
    skewed_df = duplicated_df.selectExpr(
        "id", f"if(id % 2 = 0, {hot_day}, id % 20) AS day"
    )
    with scoped_settings(spark, {"spark.hyphae.dedupRowsPerTask": "2000"}):
        deduped_df = deduplicate_by_key(skewed_df, ["id", "day"], apart_by="day")
    counts_df = (
        deduped_df.selectExpr("spark_partition_id() AS task", "day")
        .groupBy("task", "day")
        .count()
    )
    partition_ids, _, sizes = zip(*counts_df.collect())
    assert len(set(partition_ids)) == len(partition_ids) == 15
    assert sum(sizes) == 10_000 and max(sizes) <= 1100
