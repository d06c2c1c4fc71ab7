"""Tests for binned tree training, which is used for large training sets. All data is synthetic."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import classification

from hyphae.learning import binning, ensembles
from hyphae.learning.export import export_nodes
from hyphae.learning.models import (
    BINNED_ABOVE_SETTING,
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    Model,
    RandomForest,
    TrainingSet,
)
from hyphae.learning.trees import Tree, build_leaf_finder, leaves
from hyphae.session import scoped_settings

INPUTS = ["size", "width", "ring", "colour"]


def specimens(spark, n_rows=3000, n_classes=2):
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id",
        "pmod(hash(id, 1), 997) / 10 AS size",
        "double(pmod(hash(id, 2), 7)) AS width",
        "string(pmod(hash(id, 3), 4)) AS ring",
        "string(pmod(hash(id, 4), 9)) AS colour",
    )
    signal = "size + 5 * width + 25 * (int(ring) % 2) + 15 * (int(colour) % 3)"
    noisy_signal = f"{signal} + pmod(hash(id, 5), 40)"
    return df.selectExpr("*", f"int(({noisy_signal}) * {n_classes} / 225) AS label")


def fit_binned(spark, train, model_config):
    with scoped_settings(spark, {BINNED_ABOVE_SETTING: "0"}):
        return train.fit(model_config)


def chances(model, df):
    return np.array([row.chances for row in sorted(model.chances(df).collect())])


def forbid_spark_ml_fits(monkeypatch):
    for name in ("GBTClassifier", "RandomForestClassifier", "DecisionTreeClassifier"):
        monkeypatch.setattr(
            getattr(classification, name), "fit", lambda *_: pytest.fail("slow")
        )


def assert_fit_matches_spark_ml(spark, model_config, n_classes=2):
    df = specimens(spark, n_classes=n_classes)
    train = TrainingSet(df, INPUTS, n_classes=n_classes)
    spark_ml_model = train.fit(model_config)
    binned_model = fit_binned(spark, train, model_config)
    assert chances(binned_model, df) == pytest.approx(
        chances(spark_ml_model, df), abs=1e-6
    )
    assert dict(binned_model.importances()) == pytest.approx(
        dict(spark_ml_model.importances()), abs=1e-6
    )


def test_boosted_tree_probabilities_and_importances_match_spark_ml(spark):
    assert_fit_matches_spark_ml(spark, BoostedTrees(n_estimators=3, max_depth=3))


@pytest.mark.parametrize("n_classes", [2, 4])
def test_decision_tree_classifier_matches_spark_ml(spark, n_classes):
    assert_fit_matches_spark_ml(spark, DecisionTree(max_depth=4), n_classes)


def test_task_functions_unpickle_without_package_installed(tmp_path):
    task_functions = (
        binning._pieces,
        binning._merge_into_blocks,
        ensembles._class_counts,
        ensembles._target_sums,
    )
    unpickle_script = "import pickle, sys; sys.modules['hyphae'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(task_functions)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=payload, cwd=tmp_path, check=True
    )


def test_forest_on_large_dataset_is_binned_bootstrapped_and_saved(
    spark, out, monkeypatch
):
    forbid_spark_ml_fits(monkeypatch)
    model_config = RandomForest(n_estimators=5, max_depth=5, min_leaf_rows=50)
    model = TrainingSet(specimens(spark, 260_000), INPUTS).fit(model_config)
    model.save(out)
    loaded_model = Model.load(out)
    df = specimens(spark)
    assert (
        loaded_model.classifier.getNumTrees,
        loaded_model.classifier.getMaxDepth(),
    ) == (5, 5)
    assert (chances(loaded_model, df) == chances(model, df)).all()
    assert loaded_model.score(df).selectExpr("avg(int(pred = label))").first()[0] > 0.85

    nodes = spark.read.parquet(out.path("classifier") + "/stages/*/data").select(
        "nodeData.*"
    )
    nodes = nodes.collect()
    bootstrap_sizes = {node.rawCount for node in nodes if node.id == 0}
    assert len(bootstrap_sizes) == 5 and all(
        abs(n_rows - 260_000) < 2600 for n_rows in bootstrap_sizes
    )
    assert min(node.rawCount for node in nodes) >= 50


def test_subsampled_boosting_is_independent_of_partitioning_and_block_size(
    spark, monkeypatch
):
    forbid_spark_ml_fits(monkeypatch)
    df = specimens(spark)
    model_config = BoostedTrees(n_estimators=3, max_depth=2, sample=0.7)
    baseline_model = fit_binned(spark, TrainingSet(df, INPUTS), model_config)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 1000)
    repartitioned_model = fit_binned(
        spark, TrainingSet(df.repartition(5, "colour"), INPUTS), model_config
    )
    assert (chances(baseline_model, df) == chances(repartitioned_model, df)).all()


def test_checkpointing_preserves_trees_and_unpersists_blocks(spark, monkeypatch):
    forbid_spark_ml_fits(monkeypatch)
    train = TrainingSet(specimens(spark), INPUTS[:2])
    model_config = BoostedTrees(4, max_depth=2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    expected = export_nodes(spark, fit_binned(spark, train, model_config), INPUTS[:2])
    monkeypatch.setattr(ensembles, "_TREES_PER_CHECKPOINT", 2)
    assert (
        export_nodes(spark, fit_binned(spark, train, model_config), INPUTS[:2])
        == expected
    )
    assert len(expected) == 4 * 7 and set(get_cached_rdds()) <= initial_rdd_ids


@pytest.mark.parametrize("recipe", [RandomForest(2, 2), BoostedTrees(2, 2)])
def test_null_features_and_single_class_produce_single_leaf_trees(
    spark, monkeypatch, recipe
):
    forbid_spark_ml_fits(monkeypatch)
    df = spark.range(0, 40, 1, 1).selectExpr("id", "double(NULL) AS size", "1 AS label")
    model = fit_binned(spark, TrainingSet(df, ["size"]), recipe)
    assert model.classifier.totalNumNodes == 2
    assert {row.pred for row in model.score(df).collect()} == {1}


def test_boosting_pass_sums_maximum_gradients_exactly():
    n_rows = 2 * binning._BLOCK_ROWS
    bins = binning.Bins(["ring"], [], 2, *np.array([[2], [0], [1]]))
    blocks = [
        binning.Block(
            codes=np.full((1, n_rows), label, np.uint8),
            labels=np.full(n_rows, label, np.uint8),
            hashes=np.arange(n_rows, dtype=np.uint32),
            margins=np.full(n_rows, margin, np.float32),
        )
        for label, margin in [(0, 50), (1, -50)] * 10
    ]
    tree = Tree(bins, 2, regression=True)
    (histograms,) = ensembles._target_sums(
        np.uint32(1), 1.0, tree.routes(), tree.open, blocks
    )
    quantized_sum = 10 * n_rows * round(4 / ensembles._TARGET_STEP)
    assert histograms.tolist() == [
        [[[10 * n_rows, -quantized_sum], [10 * n_rows, quantized_sum]]]
    ]


def test_feature_packing_does_not_change_boosted_trees(spark, monkeypatch):
    df = specimens(spark)
    original_boost = ensembles._boost
    column_counts = []

    def boost_spy(blocks, bins, estimator):
        column_counts.append(len(blocks.first().codes))
        return original_boost(blocks, bins, estimator)

    monkeypatch.setattr(ensembles, "_boost", boost_spy)
    train = TrainingSet(df, INPUTS[:3])
    model_config = BoostedTrees(3, max_depth=3, sample=0.8)
    packed_model = fit_binned(spark, train, model_config)
    monkeypatch.setattr(binning, "_PACKED_CODES", 1)
    unpacked_model = fit_binned(spark, train, model_config)
    assert column_counts == [1, 3]
    assert (chances(packed_model, df) == chances(unpacked_model, df)).all()


@pytest.mark.parametrize("n_wanted", [1, 8, 9, 32, 64, 65])
def test_per_column_leaf_lookup_matches_tree_traversal(n_wanted):
    rng = np.random.default_rng(n_wanted)
    bins = binning.Bins(
        INPUTS[:3], [], 32, *np.array([[32, 20, 7], [0, 0, 1], [1, 32, 1]])
    )
    tree = Tree(bins, 2, regression=True)
    for _ in range(7):
        histograms = rng.integers(1, 99, (len(tree.open), 3, 32, 2)).astype(float)
        histograms *= (np.arange(32) < bins.sizes[:, None])[..., None]
        tree.split(histograms, tree.candidates([0], 3), 1)
    codes = rng.integers(0, [[640], [7]], (2, 5000)).astype(np.uint16)
    target_leaves = rng.permutation(tree.open)[:n_wanted]
    index_by_leaf = {leaf: i for i, leaf in enumerate(target_leaves)}
    expected = [
        index_by_leaf.get(leaf, n_wanted) for leaf in leaves(tree.routes(), codes)
    ]
    assert (
        np.minimum(
            build_leaf_finder(tree.routes(), target_leaves)(codes), n_wanted
        ).tolist()
        == expected
    )


def with_edge_case_inputs(df):
    """Inject nulls, NaNs, an unseen category and values exactly on split thresholds."""
    return df.selectExpr(
        "id",
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE size END AS size",
        "width + id % 2 / 2 AS width",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN 'unseen' ELSE ring END AS ring",
        "colour",
    )


def is_scored_in_batches(model, df):
    return (
        "ArrowEvalPython"
        in model.chances(df)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "recipe, n_classes", [(RandomForest(4, 4), 4), (BoostedTrees(2, 3), 2)]
)
def test_batch_scoring_probabilities_match_spark_ml(spark, recipe, n_classes):
    df = specimens(spark, n_classes=n_classes)
    model = fit_binned(spark, TrainingSet(df, INPUTS, n_classes=n_classes), recipe)
    edge_case_df = with_edge_case_inputs(df)
    assert is_scored_in_batches(model, edge_case_df)
    expected = chances(replace(model, scorer=None), edge_case_df)
    assert chances(model, edge_case_df) == pytest.approx(expected, abs=1e-12)


def test_forest_grid_trains_once_and_matches_separate_fits(spark, monkeypatch):
    df = specimens(spark)
    original_grow = ensembles._grow_forest
    grow_calls = []
    monkeypatch.setattr(
        ensembles,
        "_grow_forest",
        lambda *args: grow_calls.append(1) or original_grow(*args),
    )
    train = TrainingSet(df, INPUTS)
    with scoped_settings(spark, {BINNED_ABOVE_SETTING: "0"}):
        models = list(train.fit_forests([2, 3], [2, 4]))
    assert len(grow_calls) == 1
    for model, hyperparams in zip(
        models, [(2, 2), (2, 4), (3, 2), (3, 4)], strict=True
    ):
        standalone_model = fit_binned(spark, train, RandomForest(*hyperparams))
        assert model.params == standalone_model.params
        assert (chances(model, df) == chances(standalone_model, df)).all()


def test_all_model_types_use_batch_scoring_after_reload(spark, out):
    df = specimens(spark)
    train = TrainingSet(df, INPUTS)
    edge_case_df = with_edge_case_inputs(df)
    for model_config in (
        LogisticRegression(),
        DecisionTree(3),
        RandomForest(2, 3),
        BoostedTrees(2, 2),
    ):
        model = fit_binned(spark, train, model_config)
        model.save(out)
        loaded_model = Model.load(out)
        assert is_scored_in_batches(loaded_model, edge_case_df)
        assert (
            chances(loaded_model, edge_case_df) == chances(model, edge_case_df)
        ).all()
