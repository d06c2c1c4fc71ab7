"""Tests for run tracking, failure handling and resumption in multi-stage pipelines."""

import statistics
from collections import Counter

import pytest
from pyspark.errors import IllegalArgumentException

from hyphae.learning.models import (
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    RandomForest,
)
from hyphae.learning.registry import ModelRegistry
from hyphae.plans import ingestion_sql
from hyphae.plans.daily import daily_training_run, score_with_daily_model
from hyphae.plans.exploration import explore_train_assess
from hyphae.plans.promotion import (
    score_with_production_model,
    score_with_promoted_model,
)
from hyphae.plans.release import configured_run_and_promote
from hyphae.plans.retraining import retrain_on_drift
from hyphae.schema import MEASUREMENTS
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    make_timestamp,
    rows_of,
    run_sql,
)

TWO_TREES = BoostedTrees(n_estimators=2, max_depth=3)


def get_run_statuses(workspace):
    """Return the name and status of each tracked run, in completion order."""
    status_df = workspace.table("run_entries").read().filter("entry_key = 'status'")
    return [
        (row.run_name, row.entry_value)
        for row in status_df.orderBy("entry_id").collect()
    ]


def test_daily_run_resumes_from_failed_stage(spark, odd_dir, out):
    with pytest.raises(IllegalArgumentException):
        daily_training_run(
            spark, odd_dir, out.root, run_name="d", trees=BoostedTrees(max_depth=-1)
        )
    rows = rows_of(
        daily_training_run(spark, odd_dir, out.root, run_name="d", trees=TWO_TREES)
    )
    assert get_run_statuses(out) == [
        *((stage, "finished") for stage in ("extract", "transform", "load")),
        *((stage, "failed") for stage in ("train", "daily_training")),
        *((stage, "finished") for stage in ("train", "evaluate", "daily_training")),
    ]

    labelled_files_join = (
        " SEMI JOIN (FROM headers WHERE 'class' IN names) USING (file_id)"
    )
    inliers = records = run_sql(
        odd_dir, ingestion_sql.STAGED_RECORDS + labelled_files_join
    ).to_pylist()
    for name in MEASUREMENTS:
        non_null = [row[name] for row in records if row[name] is not None]
        mean = statistics.fmean(non_null)
        threshold = 2.5 * statistics.pstdev(non_null)
        inliers = [
            row
            for row in inliers
            if row[name] is None or abs(row[name] - mean) < threshold
        ]
    probabilities = {(row["file_id"], row["line_no"]): row["proba_1"] for row in rows}
    assert sorted(probabilities) == sorted(
        (row["file_id"], row["line_no"]) for row in inliers
    )
    test_counts = Counter(row["label"] for row in rows if row["split"] == "test")
    for label, size in Counter(row["label"] for row in rows).items():
        assert abs(test_counts[label] - size / 5) <= 1
    assert {row["recommendation"] for row in rows} == {"Review"}

    rescored = score_with_daily_model(spark, odd_dir, f"{out.root}/d").collect()
    assert len(rescored) == run_sql(odd_dir, ingestion_sql.STAGED_RECORDS).num_rows
    assert (
        probabilities.items()
        <= {(r.file_id, r.line_no): r.proba_1 for r in rescored}.items()
    )


def test_daily_run_warns_on_small_training_set(spark, data_dir, tmp_path, caplog):
    inbox = tmp_path / "few.csv"
    inbox.write_text("class;stem-width\n" + "p;9\ne;1\n" * 5)
    scored_df = daily_training_run(spark, data_dir, inbox=str(inbox), trees=TWO_TREES)
    assert "training on 8 rows" in caplog.text
    assert [row.recommendation for row in scored_df.collect()] == ["Deploy"] * 10


def test_exploration_uses_first_existing_source_and_writes_reports(
    spark, data_dir, out, tmp_path
):
    source = tmp_path / "observations.csv"
    lines = [f"{'ep'[i % 2]};{i % 2 + i % 3 / 9};1;2;t;heath" for i in range(200)]
    header = "class;cap-diameter;stem-height;stem-width;has-ring;habitat"
    source.write_text("\n".join([header, *lines, "p;99;1;2;t;heath"]))
    sources = [str(tmp_path / "absent.csv"), str(source)]
    (assessment,) = explore_train_assess(
        spark, data_dir, out.root, sources, trees=TWO_TREES
    ).collect()

    assert assessment[:6] == (200, 60, 30, 0, 30, 0) and assessment.deployment_ready
    assert [name for name, _ in get_run_statuses(out)][:5] == [
        "load",
        "profile",
        "clean",
        "train",
        "assess",
    ]
    source_entry = (
        out.table("run_entries").read().filter("entry_key = 'data_source'").first()
    )
    assert source_entry.entry_value == str(source)
    quality_reports = [
        out.load_document(f"gate_{phase}_cleaning") for phase in ("before", "after")
    ]
    assert [(report["n_rows"], report["passed"]) for report in quality_reports] == [
        (201, True),
        (200, True),
    ]
    assert out.table("top_importances", format="csv").read().first() == (
        "cap_diameter",
        1.0,
    )
    summary = out.table("summary", format="csv").read().first()
    assert (summary.f1_score, summary.mcc, summary.auc, summary.stability_score) == (
        1,
        1,
        1,
        1,
    )
    assert all(
        out.table(n).exists()
        for n in ("column_summary", "null_counts", "confusion_matrix")
    )
    assert out.has_document("column_types") and out.has_document("model/model")


def test_release_promotes_best_model_and_archives_previous_version(
    spark, small_dir, out, tmp_path
):
    config = tmp_path / "release.toml"
    config.write_text("test_share = 0.25\n[boosted_trees]\nn_estimators = 2\n")
    first_release = index_by_key(
        configured_run_and_promote(spark, small_dir, out.root, str(config)),
        "model_type",
    )
    best_type = max(
        sorted(first_release), key=lambda name: first_release[name]["accuracy"]
    )
    assert {(row["n_train"], row["n_test"]) for row in first_release.values()} == {
        (900, 300)
    }
    assert Counter(row["stage"] for row in first_release.values()) == {
        "production": 1,
        "staging": 2,
    }
    assert first_release[best_type]["stage"] == "production"

    second_release_df = configured_run_and_promote(
        spark, small_dir, out.root, str(config), "register"
    )
    old_version = first_release[best_type]["model_version"]
    new_version = index_by_key(second_release_df, "model_type")[best_type][
        "model_version"
    ]
    registry = ModelRegistry(out.within("registry"), "edibility")
    assert (
        index_by_key(registry.versions(), "model_version")[old_version]["status"]
        == "archived"
    )
    assert (
        registry.current() == new_version
        and registry.load().params["model_type"] == best_type
    )
    assert {
        row.absolute_difference
        for row in registry.compare(old_version, new_version).collect()
    } == {0}
    with pytest.raises(ValueError, match="has no version"):
        registry.promote_to_production("unheard of")
    records = (
        out.table("run_records", format="json").read().orderBy("started_at").collect()
    )
    assert [len(record.stages_completed) for record in records] == [4, 1]


def test_release_records_failed_stage_and_rejects_unknown_settings(
    spark, small_dir, out
):
    with pytest.raises(FileNotFoundError):
        configured_run_and_promote(spark, small_dir, out.root, stage="train")
    (record,) = out.table("run_records", format="json").read().collect()
    assert (record.status, record.stages_completed) == ("failed", [])
    with pytest.raises(ValueError, match="unknown stage"):
        configured_run_and_promote(spark, small_dir, out.root, stage="deploy")
    with pytest.raises(ValueError, match="unknown settings"):
        configured_run_and_promote(
            spark, small_dir, out.root, {"decision_tree": {"depth": 3}}
        )


def test_each_promotion_switches_scoring_model(spark, odd_dir, out):
    with pytest.raises(ValueError, match="nothing in production"):
        score_with_production_model(spark, odd_dir, out.path("registry"))
    estimators = LogisticRegression(5), DecisionTree(3), RandomForest(3, 3), TWO_TREES
    scored_df = score_with_promoted_model(
        spark, odd_dir, out.root, None, "edibility", *estimators
    )
    promotions = scored_df.groupBy("promotion_no", "model_type", "model_version")
    summaries = sorted(promotions.agg({"proba_1": "sum"}).collect())
    assert [row.model_type for row in summaries] == [
        estimator.model_type for estimator in estimators
    ]
    assert len({round(row[-1], 6) for row in summaries}) == 4
    assert (
        scored_df.count() == 4 * run_sql(odd_dir, ingestion_sql.STAGED_RECORDS).num_rows
    )

    registry = ModelRegistry(out.within("registry"), "edibility")
    versions = index_by_key(registry.versions(), "model_version")
    stages = [versions[row.model_version]["status"] for row in summaries]
    assert stages == ["archived", "archived", "archived", "production"]
    latest_scores = rows_of(scored_df.filter("promotion_no = 4").drop("promotion_no"))
    assert_same_rows(
        score_with_production_model(spark, odd_dir, out.path("registry")), latest_scores
    )


class TestRetraining:
    """Uses synthetic daily logs: the model starts accurate, then misclassifies ringed specimens."""

    def served(self, day, is_wrong, logged_on=None):
        return [
            dict(
                id=1000 * (logged_on or day) + i,
                has_ring=i % 2 == 1,
                ground_truth=i % 2,
                prediction_label="Poisonous" if i % 2 and not is_wrong else "Edible",
                created_at=make_timestamp(days=day, minutes=i),
                logged_at=make_timestamp(days=logged_on or day, minutes=i),
            )
            for i in range(60)
        ]

    def decide(self, spark, data_dir, out):
        return sorted(
            retrain_on_drift(
                spark, data_dir, out.root, forest=RandomForest(1)
            ).collect()
        )

    @pytest.fixture(autouse=True)
    def tables(self, data_dir):
        specimens = [
            dict(id=i, has_ring="ft"[i % 2], class_label="ep"[i % 2]) for i in range(40)
        ]
        append_rows(data_dir, "specimens", specimens)
        append_rows(data_dir, "registry_events", [])
        append_rows(
            data_dir,
            "raw_files",
            [dict(file_id=1, file_bytes=b"has-ring;x\nyes;1\nf;1")],
        )
        for day in range(3):
            append_rows(data_dir, "prediction_logs", self.served(day, is_wrong=day > 0))

    def test_drift_triggers_retraining_and_late_data_does_not_change_decisions(
        self, spark, data_dir, out
    ):
        append_rows(
            data_dir, "prediction_logs", self.served(0, is_wrong=True, logged_on=4)
        )
        decisions = self.decide(spark, data_dir, out)
        assert [
            (row.n_judged, row.accuracy, row.retrained, row.promoted)
            for row in decisions
        ] == [(60, 1.0, False, False), (60, 0.5, True, True), (60, 1.0, False, False)]
        assert decisions[1].n_train + decisions[1].n_holdout == 40 + 2 * 60
        assert self.decide(spark, data_dir, out) == decisions

        registry_path = out.path("registry")
        model_name = "edibility_retrained"
        scored = sorted(
            score_with_production_model(
                spark, data_dir, registry_path, model_name
            ).collect()
        )
        assert [(row.model_version, row.pred) for row in scored] == [
            (decisions[1].model_version, 1),
            (decisions[1].model_version, 0),
        ]

    def test_later_run_does_not_promote_unless_challenger_beats_production(
        self, spark, data_dir, out
    ):
        production_version = self.decide(spark, data_dir, out)[1].model_version
        for day in (3, 4):
            unlearnable_logs = [
                row | {"ground_truth": 0} for row in self.served(day, is_wrong=False)
            ]
            append_rows(data_dir, "prediction_logs", unlearnable_logs)
        for day in self.decide(spark, data_dir, out)[3:]:
            assert day.retrained and not day.promoted
            assert day.challenger_accuracy <= day.incumbent_accuracy
        assert (
            ModelRegistry(out.within("registry"), "edibility_retrained").current()
            == production_version
        )
