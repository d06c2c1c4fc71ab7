"""Test approximate metrics against exact values, and persisted monitoring reports and history."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hyphae.operators import drift, roc
from hyphae.plans import evaluation, monitoring, profiling, registry
from hyphae.schema import MEASUREMENTS
from hyphae.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    make_timestamp,
    rows_of,
    read_rows,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def read_unique_predictions(folder):
    return {row["id"]: row for row in read_rows(folder, "prediction_logs")}.values()


def group_measurements(rows, key_func):
    """Return sorted finite values keyed by (group, measurement)."""
    grouped = defaultdict(list)
    for row in rows:
        for name in MEASUREMENTS:
            if row[name] is not None and math.isfinite(row[name]):
                grouped[key_func(row), name].append(float(row[name]))
    return {key: np.sort(values) for key, values in grouped.items()}


def exact_auc(positives, negatives):
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


@parametrize_datasets
def test_approx_daily_profile_is_within_error_bounds(request, spark, tables):
    folder = request.getfixturevalue(tables)
    exact = group_measurements(
        read_unique_predictions(folder), lambda row: row["created_at"].date()
    )
    for row in profiling.daily_profile_approx(spark, folder).collect():
        values = exact.pop((row.day, row.feature))
        n = len(values)
        n_distinct = len(set(values))
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        assert abs(row.n_distinct - n_distinct) <= max(2, n_distinct / 10)
        for level, quantile in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert np.sum(values < quantile) <= (level + 0.01) * n + 1
            assert np.sum(values <= quantile) >= (level - 0.01) * n - 1
    assert not exact


@parametrize_datasets
def test_approx_drift_is_within_half_a_percent(request, spark, tables):
    folder = request.getfixturevalue(tables)
    reference = group_measurements(read_rows(folder, "specimens"), lambda row: "all")
    versioned = (
        row
        for row in read_unique_predictions(folder)
        if row["model_version"] is not None
    )
    current = group_measurements(versioned, lambda row: row["model_version"])
    for row in monitoring.numeric_drift_approx(spark, folder).collect():
        samples = reference["all", row.feature], current.pop(
            (row.model_version, row.feature)
        )
        ref_cdf, cur_cdf = (
            np.searchsorted(s, np.concatenate(samples), "right") / len(s)
            for s in samples
        )
        assert [row.n_reference, row.n_current] == list(map(len, samples))
        assert row.ks_stat == pytest.approx(np.abs(ref_cdf - cur_cdf).max(), abs=0.005)
    assert not current


@parametrize_datasets
def test_approx_weekly_auc_is_within_error_bound(request, spark, tables):
    folder = request.getfixturevalue(tables)
    weekly_scores = defaultdict(lambda: ([], []))
    for row in read_unique_predictions(folder):
        probability = row["prediction_probability"]
        day = row["created_at"].date()
        if (
            row["ground_truth"] in (0, 1)
            and probability is not None
            and 0 <= probability <= 1
        ):
            week_start = day - timedelta(days=day.weekday())
            weekly_scores[row["model_type"], week_start][row["ground_truth"]].append(
                probability
            )
    for row in evaluation.roc_auc_approx(spark, folder).collect():
        negatives, positives = weekly_scores.pop((row.model_type, row.week_start))
        assert (row.n_positive, row.n_negative) == (len(positives), len(negatives))
        expected = exact_auc(positives, negatives) if positives and negatives else None
        assert row.auc == pytest.approx(expected, abs=0.003)
    assert not weekly_scores


def test_approx_auc_distinguishes_nearly_equal_probabilities(spark):
    scored_df = spark.range(4000).selectExpr(
        "0 AS part",
        "int(id % 2) AS label",
        "0.5D + (id + id % 2 * 900) * 1e-12 AS proba_1",
    )
    rows = scored_df.collect()
    expected = exact_auc(
        *([row.proba_1 for row in rows if row.label == label] for label in (1, 0))
    )
    assert roc.approximate_auc(scored_df, ["part"]).first().auc == pytest.approx(
        expected, abs=0.003
    )


def test_identical_distributions_have_no_drift(spark, odd_dir):
    df = read_table(spark, odd_dir, "specimens").select(
        "stem_width", "habitat", "veil_type"
    )
    report = index_by_key(drift.drift_report(df, df.union(df)), "feature")
    scores = {name: row["drift_score"] for name, row in report.items()}
    assert scores == {"stem_width": 0.0, "habitat": 0.0, "veil_type": None}


def test_report_appends_history_and_writes_drift_metrics_only_on_drift(
    spark, odd_dir, out
):
    monitoring.monitor_model_report(spark, odd_dir, out.root, threshold=0.0)
    assert not out.table("drift_metrics").exists()
    report = rows_of(monitoring.monitor_model_report(spark, odd_dir, out.root))

    assert_same_rows(out.table("drift_metrics", format="csv").read(), report)
    summary = out.load_document("monitoring_summary")
    assert summary["drifted_features"] == sorted(
        row["feature"] for row in report if row["drifted"]
    )
    assert [row["report_row"] for row in summary["class_report"]][:2] == [
        "edible",
        "poisonous",
    ]
    history_df = out.table("monitoring_history").read().groupBy("recorded_at").count()
    assert [row["count"] for row in history_df.collect()] == [11, 11]


def test_daily_metrics_rerun_overwrites_only_target_day(spark, odd_dir, data_dir, out):
    logs = read_rows(odd_dir, "prediction_logs")
    day = make_timestamp(days=1).date()
    append_rows(data_dir, "registry_events", read_rows(odd_dir, "registry_events"))
    append_rows(data_dir, "prediction_logs", logs[:500])
    initial = rows_of(monitoring.record_daily_metrics(spark, data_dir, out.root))
    complete = rows_of(monitoring.record_daily_metrics(spark, odd_dir))
    expected = [r for r in initial if r["day"] != day] + [
        r for r in complete if r["day"] == day
    ]
    assert_same_rows(
        monitoring.record_daily_metrics(spark, odd_dir, out.root, day), expected
    )


def test_rerun_does_not_store_duplicate_alerts(spark, odd_dir, out):
    monitoring.performance_alerts(spark, odd_dir, out.root, tolerance=0.4)
    alerts = rows_of(monitoring.performance_alerts(spark, odd_dir, out.root))
    assert_same_rows(out.table("alerts").read(), alerts)


def test_registry_replay_writes_pointers_and_rejection_reasons(spark, data_dir, out):
    calls = [
        ("production", None),
        ("staging", "a"),
        ("register", "a"),
        ("register", None),
    ]
    calls += [
        ("staging", "a"),
        ("production", None),
        ("register", "b"),
        ("production", "b"),
    ]
    events = [
        dict(
            event_id=i,
            model_name="m",
            event_kind=kind,
            model_version=version,
            event_at=make_timestamp(),
        )
        for i, (kind, version) in enumerate(calls)
    ]
    for _ in range(2):
        append_rows(data_dir, "registry_events", events)
        versions_df = registry.registry_replay(spark, data_dir, out.root)
        statuses = sorted(versions_df.select("model_version", "status").collect())
        assert statuses == [("a", "archived"), ("b", "production")]
    (pointers,) = out.table("model_pointers").read().collect()
    assert (pointers.staging_version, pointers.production_version) == ("a", "b")
    assert sorted(
        out.table("rejected_calls").read().select("event_id", "rejection").collect()
    ) == [
        (0, "nothing_in_staging"),
        (1, "version_not_registered"),
        (3, "no_version_given"),
    ]
