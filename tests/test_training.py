"""The training jobs with small ensembles: sizes, consistency, held-out accuracy and saved files."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from hyphae.learning.datasets import load_encoded_specimens, labelled_specimens
from hyphae.learning.features import Encoder, InputSummary
from hyphae.learning.models import (
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    Model,
    RandomForest,
    TrainingSet,
)
from hyphae.learning.saved_model import FeatureList
from hyphae.operators.experiments import compare_runs
from hyphae.operators.splitting import side, split_exactly
from hyphae.plans import ingestion_sql, scoring, splitting, training, tuning
from hyphae.schema import FEATURES, MEASUREMENTS
from tests.support import (
    append_rows,
    assert_same_rows,
    index_by_key,
    label_of,
    rows_of,
    run_sql,
    read_rows,
)
from tests.test_store import reference_standardize

SMALL_BOOSTED_TREES = BoostedTrees(n_estimators=12, learning_rate=0.3, sample=0.9)
SMALL_FOREST = RandomForest(n_estimators=15)


def accuracy(rows, label_col="label"):
    return statistics.fmean(row["pred"] == row[label_col] for row in rows)


def test_experiment_models_are_accurate_saved_and_logged(spark, sample_dir, out):
    scored_df = training.train_experiment_models(
        spark, sample_dir, out.root, forest=SMALL_FOREST
    )
    split_members, specimens = (
        read_rows(sample_dir, name) for name in ("split_members", "specimens")
    )
    largest_experiment_id = statistics.mode(
        row["experiment_id"] for row in split_members
    )
    test_members = [
        row
        for row in split_members
        if (row["experiment_id"], row["split_name"]) == (largest_experiment_id, "test")
    ]
    test_ids = index_by_key(specimens).keys() & {
        row["feature_id"] for row in test_members
    }
    runs = index_by_key(compare_runs(out.table("run_entries").read()), "model_type")
    for model_type, min_accuracy in {
        "random_forest": 0.90,
        "logistic_regression": 0.78,
    }.items():
        scored_by_id = index_by_key(scored_df.where(scored_df.model_type == model_type))
        assert (
            scored_by_id.keys() == test_ids
            and accuracy(scored_by_id.values()) >= min_accuracy
        )
        for metrics in (
            runs[model_type],
            out.load_document("model_metrics")[model_type],
        ):
            assert metrics["accuracy"] == pytest.approx(accuracy(scored_by_id.values()))
        model = Model.load(out.within(f"models/{model_type}"))
        rescored_by_id = index_by_key(
            model.score(labelled_specimens(spark, sample_dir, FEATURES))
        )
        assert all(
            rescored_by_id[key]["proba_1"] == row["proba_1"]
            for key, row in scored_by_id.items()
        )


def test_experiment_requires_train_and_test_rows_but_not_validation(
    spark, odd_dir, caplog
):
    for experiment_id, missing_split in {
        "train only": "test",
        "test only": "train",
    }.items():
        with pytest.raises(ValueError, match=f"no {missing_split} rows"):
            training.train_experiment_models(
                spark, odd_dir, experiment_id=experiment_id
            )
    scored_df = training.train_experiment_models(
        spark, odd_dir, None, "constant", SMALL_FOREST
    )
    assert scored_df.count() == 2 and "no validation rows" in caplog.text


def test_trains_on_experiment_created_by_split_job(spark, odd_dir, out):
    assignments = index_by_key(
        splitting.split_stable_incremental(spark, odd_dir, out.root)
    )
    scored_df = training.train_experiment_models(
        spark,
        odd_dir,
        out.root,
        "stable_split",
        RandomForest(2, 2),
        LogisticRegression(3),
    )
    test_ids = {key for key, row in assignments.items() if row["split"] == "test"}
    assert {row.id for row in scored_df.collect()} == test_ids


def test_ingested_records_are_stored_scaled_and_split_before_training(
    spark, odd_dir, out
):
    models = {"forest": RandomForest(2, 2), "regression": LogisticRegression(3)}
    stored_df = training.load_and_train_experiment(
        spark, odd_dir, out.root, None, "e", **models
    )
    rows = rows_of(stored_df)
    labelled_files_join = (
        " SEMI JOIN (FROM headers WHERE 'class' IN names) USING (file_id)"
    )
    records = run_sql(
        odd_dir, ingestion_sql.STAGED_RECORDS + labelled_files_join
    ).to_pylist()
    expected = [
        {n: r[n] for n in ("file_id", "line_no")} | {"label": label_of(r)}
        for r in records
    ]
    for name in FEATURES:
        scaled_values = reference_standardize(
            [row[name] for row in records], name not in MEASUREMENTS
        )
        for row, value in zip(expected, scaled_values):
            row[name] = value
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in rows), expected
    )

    split_sizes = Counter(row["split"] for row in rows)
    for name, fraction in {"train": 0.7, "test": 0.2, "validation": 0.1}.items():
        assert abs(split_sizes[name] - fraction * len(rows)) <= 2
    test_rows = [
        dict(row, pred=row["forest_proba_1"] > 0.5)
        for row in rows
        if row["split"] == "test"
    ]
    metrics = out.load_document("model_metrics")["random_forest"]
    assert (metrics["n_train"], metrics["accuracy"]) == (
        split_sizes["train"],
        accuracy(test_rows),
    )
    lineage_steps = (
        out.table("data_lineage")
        .read()
        .where("experiment_id = 'e'")
        .orderBy("id")
        .collect()
    )
    assert [(step.processing_step, step.output_records) for step in lineage_steps] == [
        (name, len(rows)) for name in ("extract", "transform", "load", "split")
    ]


def test_rare_categories_remain_predictive_in_large_dataset(spark):
    df = spark.range(2_000_000).selectExpr(
        "id",
        "if(id < 3000, concat('rare', id DIV 1500), string(id % 99)) AS habitat",
        "int(if(id < 3000, id DIV 1500, id % 2)) AS label",
    )
    feature_names = Encoder.with_dummies(
        InputSummary.of(df, ["habitat"])
    ).feature_names()
    assert len(feature_names) == 101 and {"habitat=rare0", "habitat=rare1"} <= set(
        feature_names
    )
    tree = TrainingSet(df, ["habitat"]).fit(DecisionTree(max_depth=2))
    rare_scores_df = (
        tree.score(df.where("id < 3000")).select("habitat", "proba_1").distinct()
    )
    assert sorted(rare_scores_df.collect()) == [("rare0", 0.0), ("rare1", 1.0)]


def test_fit_is_independent_of_partitioning(spark, odd_dir):
    df = labelled_specimens(spark, odd_dir, FEATURES)
    input_dfs = df, df.repartition(5, "habitat")
    baseline_model, repartitioned_model = (
        TrainingSet(input_df, FEATURES).fit(SMALL_FOREST) for input_df in input_dfs
    )
    assert_same_rows(baseline_model.score(df), rows_of(repartitioned_model.score(df)))


def test_best_of_two_selects_more_accurate_model(spark, sample_dir, out):
    comparison_df = training.train_best_of_two(
        spark, sample_dir, out.root, SMALL_FOREST
    )
    regression, forest = sorted(comparison_df.collect())
    assert {(row.n_train, row.n_test) for row in (forest, regression)} == {(9600, 2400)}
    assert forest.accuracy >= 0.88 and regression.accuracy >= 0.80
    assert (
        forest.is_best
        == (forest.n_correct >= regression.n_correct)
        != regression.is_best
    )
    assert all(
        out.has_document(f"models/{row.model_type}/model")
        for row in (forest, regression)
    )


def test_boosted_report_matches_confusion_counts_and_artifacts(spark, sample_dir, out):
    (report,) = training.train_boosted_report(
        spark, sample_dir, out.root, SMALL_BOOSTED_TREES
    ).collect()
    n_poisonous = sum(map(label_of, read_rows(sample_dir, "specimens")))
    assert report.tp + report.fp + report.tn + report.fn == report.n_test == 2400
    assert abs(report.tp + report.fn - n_poisonous / 5) <= 1
    assert report.accuracy == pytest.approx((report.tp + report.tn) / 2400)
    assert report.accuracy >= 0.90 and report.auc >= 0.95

    roc_points = sorted(
        out.table("roc_points", format="csv").read().select("fpr", "tpr").collect()
    )
    fpr, tpr = zip((0.0, 0.0), *roc_points)
    assert np.trapezoid(tpr, fpr) == pytest.approx(report.auc)
    confusion_cells = sorted(
        out.table("confusion_matrix", format="csv").read().collect()
    )
    assert [cell.n_rows for cell in confusion_cells] == [
        report.tn,
        report.fp,
        report.fn,
        report.tp,
    ]
    assert out.load_document("report_metrics")["accuracy"] == report.accuracy
    model_metadata = out.load_document("model/model")
    assert (
        len(model_metadata["feature_names"]) == report.n_features
        and model_metadata["example_rows"]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_logistic_regression_converges_to_newton_method_optimum(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    features = FeatureList.load(spark, data_dir)
    encoded_pdf = (
        load_encoded_specimens(spark, data_dir, features).drop("id").toPandas()
    )
    y = encoded_pdf.pop("label").to_numpy()
    x = np.c_[np.ones(len(encoded_pdf)), encoded_pdf]
    penalty_mask = np.r_[0, np.ones(len(features.names))]

    def objective(w):
        return np.sum(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty_mask @ w**2 / 2

    newton_weights = np.zeros(len(penalty_mask))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        hessian = (x.T * p * (1 - p)) @ x + np.diag(penalty_mask)
        newton_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) + penalty_mask * newton_weights
        )

    coefficient_rows = index_by_key(
        tuning.fit_logistic_regression(spark, data_dir), "feature_name"
    )
    fitted_objective = objective(
        np.array(
            [
                coefficient_rows[n]["coefficient"]
                for n in ("(intercept)", *features.names)
            ]
        )
    )
    assert coefficient_rows["(intercept)"]["objective"] == pytest.approx(
        fitted_objective, rel=1e-9
    )
    assert fitted_objective == pytest.approx(objective(newton_weights), rel=2e-5)


def test_logistic_regression_returns_no_rows_for_single_class(spark, odd_dir, data_dir):
    append_rows(
        data_dir, "specimens", filter(label_of, read_rows(odd_dir, "specimens"))
    )
    append_rows(data_dir, "model_features", read_rows(odd_dir, "model_features"))
    assert tuning.fit_logistic_regression(spark, data_dir).isEmpty()


def test_grid_search_reuses_folds_and_refits_with_best_params(spark, sample_dir, out):
    cv_results = tuning.grid_search_forest(
        spark, sample_dir, out.root, (4, 10), (2, 8)
    ).collect()
    folds = {(row.fold_no, row.n_test) for row in cv_results}
    assert (
        len(cv_results) == 12
        and len(folds) == 3
        and sum(size for _, size in folds) == 12_000
    )
    assert all(0.28 <= size / 12_000 <= 0.39 for _, size in folds)

    best_results = [row for row in cv_results if row.is_best]
    best_accuracy = max(row.mean_accuracy for row in cv_results)
    assert len(best_results) == 3 and best_accuracy >= 0.90
    assert statistics.fmean(
        row.n_correct / row.n_test for row in best_results
    ) == pytest.approx(best_accuracy)
    refitted_forest = Model.load(out.within("model")).classifier
    assert (refitted_forest.getNumTrees, refitted_forest.getMaxDepth()) == (
        best_results[0].n_trees,
        best_results[0].max_depth,
    )
    assert compare_runs(out.table("run_entries").read()).count() == 4


def test_feature_importances_are_ranked_normalized_and_match_feature_list(
    spark, odd_dir
):
    trees = BoostedTrees(n_estimators=2, max_depth=3)
    importances = sorted(
        tuning.feature_importance_top20(spark, odd_dir, trees=trees).collect()
    )
    assert [row.importance_rank for row in importances] == list(range(1, 21))
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.feature_name)
    )
    assert {row.feature_name for row in importances} == set(
        FeatureList.load(spark, odd_dir).names
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert {row.top_dominance for row in importances} == {importances[0].importance}


def test_exported_model_matches_fitted_scores_and_preserves_other_stage(
    spark, odd_dir, out
):
    trees = BoostedTrees(n_estimators=3, max_depth=4)
    with pytest.raises(ValueError, match="held-out accuracy"):
        training.export_serving_model(
            spark, odd_dir, out.root, "production", trees, 0.99
        )
    assert not out.table("model_nodes").exists()
    nodes_df = training.export_serving_model(
        spark, odd_dir, out.root, "production", trees, 0.0
    )
    staging_nodes = [
        row
        for row in read_rows(odd_dir, "model_nodes")
        if row["model_stage"] == "staging"
    ]
    assert nodes_df.where("model_stage = 'staging'").count() == len(staging_nodes)

    actual_df = scoring.batch_score_table(spark, odd_dir, None, out.path("model_nodes"))
    features = FeatureList.load(spark, odd_dir)
    encoded_df = load_encoded_specimens(spark, odd_dir, features)
    split_df = split_exactly(encoded_df, ["id"], {"test": 0.2}, stratify="label")
    model = TrainingSet(side(split_df, "train"), list(features.slots.values())).fit(
        trees
    )
    expected_df = model.score(split_df).select("id", "pred", "proba_1")
    assert_same_rows(actual_df.drop("proba_0"), rows_of(expected_df))


def test_multiclass_model_outputs_season_probabilities_and_metrics(
    spark, sample_dir, out
):
    rows = rows_of(
        training.train_multiclass_model(
            spark, sample_dir, out.root, forest=SMALL_FOREST
        )
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    true_counts, pred_counts = (
        Counter(row[name] for row in test_rows) for name in ("season", "pred")
    )
    for season, size in Counter(row["season"] for row in rows).items():
        assert abs(true_counts[season] - 0.3 * size) <= 1
    for row in rows:
        probabilities = [row[f"p_{season}"] for season in training.SEASONS]
        assert sum(probabilities) == pytest.approx(1)
        assert row["confidence"] == row[f"p_{row['pred']}"] == max(probabilities)

    n = len(test_rows)
    test_accuracy = accuracy(test_rows, "season")
    variance_terms = (
        n * n - sum(count**2 for count in counts.values())
        for counts in (true_counts, pred_counts)
    )
    mcc = (
        test_accuracy * n * n
        - sum(true_counts[s] * pred_counts[s] for s in true_counts)
    ) / math.sqrt(math.prod(variance_terms))
    metrics = out.table("test_metrics", format="json").read().first()
    assert test_accuracy >= 0.75 and metrics.auc_weighted > 0.9
    assert (metrics.accuracy, metrics.mcc) == pytest.approx((test_accuracy, mcc))
    assert metrics.largest_class_share == pytest.approx(max(pred_counts.values()) / n)
    confusion_df = out.table("confusion_matrix", format="csv").read()
    confusion_counts = Counter(
        {(actual, pred): n_rows for actual, pred, n_rows in confusion_df.collect()}
    )
    assert confusion_counts == Counter(
        (row["season"], row["pred"]) for row in test_rows
    )
