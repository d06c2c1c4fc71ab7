"""Test jobs on small synthetic tables against manually calculated results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from hyphae.plans import (
    evaluation,
    ingestion,
    monitoring,
    preparation,
    profiling,
    registry,
    scoring,
    splitting,
    tracking,
)
from tests.support import append_rows, assert_same_rows, make_timestamp


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row), **constants) for row in rows]


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def encoded(*items):
    return json.dumps({"items": [{"features": features} for features in items]})


TABLES = {
    "raw_files": [
        {"file_id": 1, "file_bytes": b" Cap-Size ;n;odd (?)\n1;2;\n1.5;?;\n"}
    ],
    "specimens": table(
        "id stem_width habitat class_label data_version",
        (1, 1, "heath", "e", "v1"),
        (2, 3, "Wood", "p", "v1"),
        (3, 5, "heath", "p", "v2"),
        (4, 7, "?", "p", "v2"),
        (5, None, None, "e", "v2"),
    ),
    "split_members": table(
        "id feature_id split_name",
        *[(1, 1, "train"), (2, 2, "train"), (3, 2, "train"), (4, 9, "train")],
        *[(5, 3, "test"), (6, 5, "test")],
        experiment_id="x",
    ),
    "experiments": table("experiment_id", ["x"], ["idle"]),
    "model_features": table(
        "feature_name feature_no source_column feature_kind category fill_value",
        ("stem_width", 0, "stem_width", "measure", "", 2.5),
        ("habitat_heath", 1, "habitat", "dummy", "heath", 0.0),
    ),
    # Production predicts poisonous at stem width >= 2; staging at >= 4, with higher confidence.
    "model_nodes": table(
        "model_stage node_no is_leaf feature_name threshold leaf_value",
        ("production", 1, False, "stem_width", 2.0, 0.0),
        *[
            ("production", 2, True, "", 0.0, -1.0),
            ("production", 3, True, "", 0.0, 1.0),
        ],
        ("staging", 1, False, "stem_width", 4.0, 0.0),
        *[("staging", 2, True, "", 0.0, -2.0), ("staging", 3, True, "", 0.0, 2.0)],
        tree_no=0,
    ),
    "predict_requests": table(
        "request_id body received_at",
        *[
            (
                1,
                encoded({"stem_width": "3", "STEM_WIDTH": 1}, {"stem_width": None}),
                make_timestamp(),
            )
        ]
        * 2,
        (2, encoded({"habitat_heath": "1"}), make_timestamp(days=1)),
        route="encoded_batch",
    ),
    "prediction_logs": table(
        "id model_version prediction_label prediction_probability ground_truth stem_width habitat",
        *[(1, "a", "Poisonous", 0.9, 1, 2.0, "heath")] * 2,
        (2, "a", "Poisonous", 0.9, 0, 8.0, "heath"),
        (3, "a", "Poisonous", 0.6, 1, math.inf, "wood"),
        (4, "a", "Edible", 0.1, 0, None, None),
        (5, "b", "Edible", 0.0, 1, 9.0, "wood"),
        model_type="trees",
        created_at=make_timestamp(hours=5),
    ),
    "registry_events": table(
        "event_id event_kind model_version metrics event_at",
        (1, "register", "b", '{"accuracy": 0.5, "loss": 0}', make_timestamp(hours=1)),
        (2, "production", "b", None, make_timestamp(hours=2)),
        (3, "register", "a", '{"accuracy": 0.75, "loss": 1}', make_timestamp(hours=3)),
        (4, "staging", "a", None, make_timestamp(hours=4)),
        (5, "production", None, None, make_timestamp(hours=6)),
        (6, "staging", "b", None, make_timestamp(hours=7)),
        model_name="m",
    ),
    "data_lineage": table(
        "id source_file processing_step status metadata processing_time created_at",
        (
            1,
            "raw",
            "extract",
            "success",
            '{"output": "mid"}',
            Decimal(4),
            make_timestamp(seconds=10),
        ),
        (
            2,
            "mid",
            "load",
            "success",
            '{"output": "end"}',
            Decimal(1),
            make_timestamp(seconds=20),
        ),
        (
            3,
            "other",
            "load",
            "failed",
            '{"output": "end"}',
            Decimal(3),
            make_timestamp(seconds=30),
        ),
        experiment_id="x",
        input_records=10,
        output_records=8,
    ),
    "run_entries": table(
        "entry_id run_id parent_run_id entry_kind entry_key entry_value",
        (1, "top", None, "metric", "accuracy", "0.85"),
        (2, "child", "top", "param", "model_type", "trees"),
        (3, "child", "top", "metric", "accuracy", "0.99"),
        (4, "child", "top", "metric", "accuracy", "0.75"),
        (5, "child", "top", "metric", "train_accuracy", "1"),
        experiment_id="x",
        logged_at=make_timestamp(),
    ),
}

WIDTH = "feature = 'stem_width'"
HABITAT = "feature = 'habitat'"
TWO_COLUMN_FILTER = "column_name IN ('habitat', 'stem_width')"
Z = -0.75 / math.sqrt(0.6 * 0.4 * 1.25)

# Maps each job to (row filter, selected columns, *expected rows).
CASES = {
    ingestion.infer_file_schemas: (
        "true",
        "column_name word_name n_filled inferred_type",
        ("cap_size", "Cap_Size", 2, "double"),
        ("n", "n", 2, "string"),
        ("odd (?)", "odd", 0, "empty"),
    ),
    profiling.null_profile: (
        TWO_COLUMN_FILTER,
        "column_name n_null n_placeholder null_pct null_rank",
        ("habitat", 1, 1, 20.0, 19),
        ("stem_width", 1, 0, 20.0, 20),
    ),
    profiling.completeness_by_version: (
        "true",
        "data_version completeness_before completeness_after",
        ("v1", 4 / 40, 14 / 28),
        ("v2", 3 / 60, 18 / 42),
    ),
    profiling.missing_patterns: (
        "true",
        "n_missing n_rows share n_versions",
        (18, 4, 0.8, 2),
        (20, 1, 0.2, 1),
    ),
    profiling.category_counts: (
        TWO_COLUMN_FILTER,
        "category n_rows share frequency_rank",
        ("heath", 2, 0.5, 1),
        ("?", 1, 0.25, 2),
        ("Wood", 1, 0.25, 3),
        (None, 1, None, 4),
    ),
    profiling.describe_columns: (
        TWO_COLUMN_FILTER,
        "n_distinct top_value mean_value std_value q25 q75",
        (3, "heath", None, None, None, None),
        (4, None, 4.0, math.sqrt(20 / 3), 2.5, 5.5),
    ),
    profiling.measurement_histograms: (
        "n_rows > 0",
        "bin_no bin_low",
        (0, 1.0),
        (10, 3.0),
        (20, 5.0),
        (29, 6.8),
    ),
    profiling.training_sanity_checks: (
        "true",
        "n_rows null_pct poisonous_share ok",
        (3, 1200 / 14, 2 / 3, False),
    ),
    profiling.profile_expectations_check: (
        "NOT success",
        "feature n_rows n_null n_nonfinite n_unexpected",
        ("stem_width", 5, 1, 1, 2),
        ("habitat", 5, 1, 0, 2),
    ),
    preparation.rare_category_map: (
        "category = 'heath'",
        "n_rows is_rare mapped_to n_rows_after",
        (2, True, "Other", 5),
    ),
    preparation.outlier_filter_by_version: ("kept", "id", (1,), (2,), (3,), (4,), (5,)),
    preparation.fit_label_encoders: (
        TWO_COLUMN_FILTER,
        "category code",
        ("?", 0),
        ("Wood", 1),
        ("heath", 2),
    ),
    preparation.apply_fitted_state: (
        "id < 5",
        "id habitat stem_width n_unseen",
        (1, 2, -1.0, 0),
        (2, 2, 2.0, 0),
        (3, 0, 0.0, 1),
        (4, 2, 0.0, 0),
    ),
    preparation.scale_per_experiment: (
        "true",
        "feature_id stem_width",
        (3, 3.0),
        (5, None),
    ),
    splitting.split_integrity_audit: (
        "true",
        "experiment_id n_members n_orphans n_train n_test n_repeats trainable",
        ("x", 6, 1, 2, 2, 1, True),
        ("idle", 0, 0, 0, 0, 0, False),
    ),
    scoring.score_encoded_requests: (
        "true",
        "request_id item_no n_absent n_ignored pred proba_1",
        (1, 0, 1, 1, 1, sigmoid(1)),
        (1, 1, 2, 0, 0, sigmoid(-1)),
    ),
    scoring.request_counters: (
        "true",
        "n_total n_failed n_items running_total running_failed",
        (1, 0, 2, 1, 0),
        (1, 1, 0, 2, 1),
    ),
    scoring.shadow_model_comparison: (
        "true",
        "data_version both_right only_production_right staging_missed staging_better",
        ("v1", 1, 1, 1, False),
        ("v2", 2, 0, 0, True),
    ),
    scoring.deployment_gate: (
        "true",
        "n_test train_accuracy accuracy overfitting_gap failed_checks deployment_ready",
        (2, 0.5, 1.0, -0.5, [], True),
    ),
    scoring.explain_predictions: (
        "contribution != 0",
        "id source_column contribution base_margin margin",
        (1, "stem_width", -2.0, 1.0, -1.0),
    ),
    evaluation.confusion_matrix: (
        "model_version = 'a'",
        "actual predicted n_rows row_pct",
        (0, 0, 1, 50.0),
        (0, 1, 1, 50.0),
        (1, 0, 0, 0.0),
        (1, 1, 2, 100.0),
    ),
    evaluation.version_metrics: (
        "true",
        "model_version accuracy precision recall f1_score mcc precision_weighted",
        ("a", 0.75, 2 / 3, 1.0, 0.8, 2 / math.sqrt(12), 5 / 6),
        ("b", *[0.0] * 6),
    ),
    evaluation.class_report: (
        "true",
        "report_row recall support",
        ("edible", 0.5, 2),
        ("poisonous", 2 / 3, 3),
        ("macro_avg", 7 / 12, 5),
        ("weighted_avg", 0.6, 5),
    ),
    evaluation.roc_auc_by_version: (
        "true",
        "model_version auc",
        ("a", 2.5 / 4),
        ("b", None),
    ),
    evaluation.roc_curve_points: (
        "true",
        "threshold tp fp",
        (0.9, 1, 1),
        (0.6, 2, 1),
        (0.1, 2, 2),
        (0.0, 3, 2),
    ),
    evaluation.calibration_curve: (
        "model_version = 'a'",
        "bin_no n_rows positive_share calibration_error",
        (0, 1, 0.0, 0.3),
        (5, 1, 1.0, 0.3),
        (8, 2, 0.5, 0.3),
    ),
    evaluation.production_readiness: (
        "true",
        "positive_rate avg_confidence high_confidence_rate stability_score production_ready",
        (0.75, 0.625, 0.75, 1.0, False),
        (0.0, 0.0, 1.0, 0.5, False),
    ),
    evaluation.recall_target_threshold: (
        "true",
        "threshold precision accuracy meets_accuracy_target",
        (0.6, 2 / 3, 0.75, False),
        (0.0, 1.0, 1.0, True),
    ),
    evaluation.model_scorecard: (
        "true",
        "accuracy auc calibration_quality performance_band calibration_band",
        (0.6, 2.5 / 6, 1 - 1.25 / 3, "amber", "red"),
    ),
    evaluation.ab_test_versions: (
        "true",
        "model_version control_version control_accuracy z_score p_value verdict",
        ("b", "a", 0.75, Z, math.erfc(-Z / math.sqrt(2)), "undecided"),
    ),
    monitoring.numeric_drift_daily: (
        WIDTH,
        "n_reference n_current ks_stat",
        (4, 3, 2 / 3),
    ),
    monitoring.categorical_drift_daily: (
        HABITAT,
        "n_shared drift_score p_value full_distance",
        (1, 0.0, 0.9, 1.0),
    ),
    monitoring.drift_between_versions: (
        "drift_score IS NOT NULL",
        "data_version previous_version feature drift_score drifted",
        ("v2", "v1", "stem_width", 1.0, False),
        ("v2", "v1", "habitat", 0.0, False),
    ),
    monitoring.train_test_drift: (
        WIDTH,
        "n_train n_test ks_stat drifted",
        (2, 1, 1.0, False),
    ),
    monitoring.unseen_category_report: (
        "true",
        "category n_rows share n_versions",
        ("wood", 2, 0.4, 2),
    ),
    registry.current_model_stages: (
        "true",
        "stage model_version promoted_at accuracy f1_score",
        ("production", "a", make_timestamp(hours=6), 0.75, None),
        ("staging", "b", make_timestamp(hours=7), 0.5, None),
    ),
    registry.production_history: (
        "true",
        "model_version valid_to archived_version",
        ("b", make_timestamp(hours=6), None),
        ("a", None, "b"),
    ),
    registry.compare_model_versions: (
        "true",
        "model_version metric relative_difference_pct",
        ("a", "accuracy", 50.0),
        ("a", "loss", math.inf),
    ),
    registry.compare_staging_to_production: (
        "true",
        "production_version staging_version metric absolute_difference improved",
        ("a", "b", "accuracy", -0.25, False),
        ("a", "b", "loss", -1.0, False),
    ),
    registry.list_model_versions: (
        "true",
        "version_no model_version status",
        (1, "b", "staging"),
        (2, "a", "production"),
    ),
    registry.serving_version_audit: (
        "true",
        "model_version served_as n_rows",
        ("a", "staging", 4),
        ("b", "production", 1),
    ),
    tracking.lineage_step_stats: (
        "true",
        "processing_step success_rate avg_seconds records_in retention",
        ("extract", 1.0, 4.0, 10, 0.8),
        ("load", 0.5, 2.0, 10, 0.8),
    ),
    tracking.lineage_trace_origins: (
        "true",
        "artifact origin hops",
        ("mid", "raw", 1),
        ("end", "raw", 2),
    ),
    tracking.experiment_run_records: (
        "true",
        "experiment_id n_failed steps_completed elapsed_seconds last_status",
        ("x", 1, ["extract", "load"], 24.0, "failed"),
        ("idle", 0, [], None, None),
    ),
    tracking.run_comparison_table: (
        "true",
        "run_id accuracy overfitting_gap overfitting_warning",
        ("child", 0.75, 0.25, True),
    ),
    tracking.best_model_per_experiment: (
        "true",
        "n_candidates run_id best_accuracy recommendation",
        (2, "top", 0.85, "Review"),
    ),
    tracking.run_tree_rollup: (
        "true",
        "run_id top_run_id depth n_descendants n_entries",
        ("top", "top", 0, 1, 5),
        ("child", "top", 1, 0, 4),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("literal")
    for name, rows in TABLES.items():
        append_rows(input_dir, name, rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_job(job):
        condition, columns, *_ = CASES[job]
        return (
            job(spark, folder)
            .filter(condition)
            .select(columns.split())
            .toArrow()
            .to_pylist()
        )

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in CASES}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(results, job):
    _, columns, *expected_rows = CASES[job]
    assert_same_rows(results[job].result(), table(columns, *expected_rows))


def test_version_comparison_accepts_any_pair_and_is_empty_for_unknown_versions(
    spark, folder
):
    comparison_df = registry.compare_staging_to_production(
        spark, folder, "m", ["b", "a"]
    )
    changes = dict(comparison_df.select("metric", "relative_difference_pct").collect())
    assert changes == {"accuracy": 50.0, "loss": math.inf}
    for model, versions in (("m", ["b", "c"]), ("other", ["b", "a"])):
        assert registry.compare_staging_to_production(
            spark, folder, model, versions
        ).isEmpty()
