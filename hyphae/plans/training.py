"""Jobs that train and evaluate models on the stored specimens."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    get,
    lit,
    zeroifnull,
)

from hyphae.functions.metrics import PASS_ACCURACY
from hyphae.learning.datasets import (
    load_encoded_specimens,
    select_labelled,
    labelled_specimens,
)
from hyphae.learning.export import export_nodes
from hyphae.learning.feature_store import SCALED_FEATURES, FeatureStore
from hyphae.learning.models import (
    FULL_BOOSTING,
    BoostedTrees,
    LogisticRegression,
    Model,
    RandomForest,
    ClassifierSpec,
    TrainingSet,
)
from hyphae.learning.saved_model import SavedModels
from hyphae.learning.tracking import Lineage, Run, timestamp_name, tracked
from hyphae.operators import evaluation, membership, parsing, roc
from hyphae.operators.columns import cast_to_double
from hyphae.operators.encoding import BASIC_CATEGORIES
from hyphae.operators.ordering import add_row_numbers
from hyphae.operators.parsing import RECORD_KEY
from hyphae.operators.registry import STAGING
from hyphae.operators.splitting import side, split_exactly
from hyphae.schema import DENSE_FEATURES, FEATURES, MEASUREMENTS, TABLE_SCHEMAS
from hyphae.session import materialize, hint_sort_merge_join, run_concurrently
from hyphae.sources.deliveries import inbox_path, read_lines
from hyphae.sources.outputs import Workspace
from hyphae.sources.store import Store
from hyphae.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

SEASONS = ("autumn", "spring", "summer", "winter")
EXPERIMENT_FOREST = RandomForest(n_estimators=100, max_depth=10, min_leaf_rows=2)

_COMPARISON_SCHEMA = (
    "model_type string, n_train bigint, n_test bigint, n_correct bigint, accuracy double, "
    "is_best boolean"
)
_REPORT_SCHEMA = (
    "n_train bigint, n_test bigint, n_features int, tp bigint, fp bigint, tn bigint, fn bigint, "
    "accuracy double, precision_weighted double, recall_weighted double, f1_weighted double, "
    "auc double"
)


def _fit_evaluate_and_save(
    recipe: ClassifierSpec,
    train: TrainingSet,
    test: DataFrame,
    workspace: Workspace,
    parent: Run,
) -> tuple[DataFrame, dict]:
    """Fit, evaluate and save a model in a child run; return the scored test rows and metrics."""
    with parent.child(recipe.model_type) as run:
        run.log_params(recipe.params())
        model = train.fit(recipe)
        scored = materialize(model.score(test).select("id", "label", "proba_1", "pred"))
        metrics = evaluation.compute_holdout_metrics(scored, train.n_rows)
        run.log_metrics(metrics)
        model.save(workspace.within(f"models/{recipe.model_type}"), metrics=metrics)
    return scored, {"model_type": recipe.model_type, **metrics}


def _load_experiment_rows(
    store: Store, experiment_id: str | None
) -> tuple[DataFrame, Sequence[str]]:
    """Return an experiment's rows and the names of its feature columns.

    The rows include `id`, `label` and `split`, and are unique within each split.
    """
    feature_store = FeatureStore(store.workspace)
    if experiment_id is not None and feature_store.members(experiment_id).exists():
        df = feature_store.rows_of(experiment_id).withColumnRenamed(
            "class_encoded", "label"
        )
        return df, SCALED_FEATURES
    members = membership.select_members(store.read("split_members"), experiment_id)
    splits = members.selectExpr("feature_id AS id", "split_name AS split").distinct()
    return (
        hint_sort_merge_join(splits).join(
            select_labelled(store.read("specimens"), FEATURES), "id"
        ),
        FEATURES,
    )


def train_experiment_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_id: str | None = None,
    forest: RandomForest = EXPERIMENT_FOREST,
    regression: LogisticRegression = LogisticRegression(),
) -> DataFrame:
    """Fit a random forest and a logistic regression on a stored train split; score the test split.

    Defaults to the largest experiment in `split_members`; `experiment_id` can name any experiment
    that a job has added to the store in `output_dir`. Saves each model under `models` and their
    metrics as `model_metrics`.
    """
    store = Store(spark, data_dir, output_dir)
    workspace = store.workspace
    experiment_id = experiment_id or membership.largest_experiment(
        store.read("split_members")
    )
    df, feature_cols = _load_experiment_rows(store, experiment_id)
    df = materialize(df)
    split_sizes = dict(df.groupBy("split").count().collect())
    for split_name in ("train", "test"):
        if split_name not in split_sizes:
            raise ValueError(f"experiment {experiment_id} has no {split_name} rows")
    if "validation" not in split_sizes:
        log.warning("experiment %s has no validation rows", experiment_id)

    train = TrainingSet(side(df, "train"), feature_cols)
    test = side(df, "test")
    with tracked(workspace, "experiment_models", experiment_id) as run:
        fit = partial(
            _fit_evaluate_and_save,
            train=train,
            test=test,
            workspace=workspace,
            parent=run,
        )
        results = run_concurrently(partial(fit, forest), partial(fit, regression))
    workspace.save_document(
        "model_metrics", {metrics["model_type"]: metrics for _, metrics in results}
    )

    def format_predictions(scored: DataFrame, metrics: dict) -> DataFrame:
        model_type = lit(metrics["model_type"])
        experiment = lit(experiment_id)
        tagged_df = scored.withColumns(
            {"model_type": model_type, "experiment_id": experiment}
        )
        return tagged_df.select(
            "model_type", "id", "experiment_id", "label", "proba_1", "pred"
        )

    return reduce(DataFrame.union, (format_predictions(*result) for result in results))


def load_and_train_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    experiment_id: str | None = None,
    data_version: str | None = None,
    forest: RandomForest = EXPERIMENT_FOREST,
    regression: LogisticRegression = LogisticRegression(),
) -> DataFrame:
    """Ingest the labelled input files into the store, split them, and train on the stored data.

    The records become a data version of scaled features, as in `load_feature_store`, and
    `train_experiment_models` then looks them up by experiment id. Returns every stored record
    with its split and both models' predicted probabilities.
    """
    data_version = data_version or timestamp_name()
    experiment_id = experiment_id or f"exp_{data_version}"
    store = Store(spark, data_dir, output_dir)
    workspace = store.workspace
    feature_store = FeatureStore(store.workspace)
    extracted = workspace.table("extracted").part("data_version", data_version)

    with Lineage(store.table("data_lineage"), experiment_id) as lineage:
        if not extracted.exists():
            with lineage.step(
                "extract", inbox_path(data_dir, inbox), extracted.path
            ) as step:
                lines = read_lines(spark, data_dir, inbox).filter(
                    parsing.has_column("class")
                )
                extracted.replace(
                    add_row_numbers(parsing.typed_records(lines), [], RECORD_KEY, "id")
                )
                step.input_records = step.output_records = extracted.read().count()
        feature_store.add_version(
            extracted.read(), extracted.path, data_version, lineage
        )
        feature_store.add_split(data_version, experiment_id, lineage)

    train_experiment_models(
        spark, data_dir, workspace.root, experiment_id, forest, regression
    )
    version_df = feature_store.rows_of(experiment_id).filter(
        col("data_version") == data_version
    )
    df = version_df.selectExpr(
        *RECORD_KEY, *SCALED_FEATURES, "class_encoded AS label", "split"
    )
    for name, spec in {"forest": forest, "regression": regression}.items():
        model = Model.load(workspace.within(f"models/{spec.model_type}"))
        df = (
            model.score(df).drop("pred").withColumnRenamed("proba_1", f"{name}_proba_1")
        )
    return df


def train_best_of_two(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest = RandomForest(n_estimators=100, max_depth=12),
    regression: LogisticRegression = LogisticRegression(),
) -> DataFrame:
    """Compare a random forest and a logistic regression on a few features and one 80/20 split.

    This is a quick sanity check that a new store's data has predictive signal. Ties go to the
    random forest. Each model is logged as a run and saved under `models`.
    """
    workspace = Workspace(spark, output_dir)
    feature_cols = (*MEASUREMENTS, *BASIC_CATEGORIES)
    df = split_exactly(
        labelled_specimens(spark, data_dir, feature_cols), ["id"], {"test": 0.2}
    )
    train = TrainingSet(side(df, "train"), feature_cols)
    test = side(df, "test")
    with tracked(workspace, "best_of_two") as run:
        fit = partial(
            _fit_evaluate_and_save,
            train=train,
            test=test,
            workspace=workspace,
            parent=run,
        )
        results = run_concurrently(partial(fit, forest), partial(fit, regression))
    model_metrics = [metrics for _, metrics in results]
    best = max(model_metrics, key=lambda metrics: metrics["n_correct"])
    records = [{**metrics, "is_best": metrics is best} for metrics in model_metrics]
    return create_small_df(spark, records, _COMPARISON_SCHEMA)


def train_boosted_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: BoostedTrees = FULL_BOOSTING,
) -> DataFrame:
    """Fit boosted trees on a stratified 80/20 split and report test set metrics.

    Reuses the `processed` table if it exists. Writes `report_metrics`, `confusion_matrix`,
    `roc_points` and `model`, which includes a few example inputs.
    """
    workspace = Workspace(spark, output_dir)
    load_specimens = partial(labelled_specimens, spark, data_dir, DENSE_FEATURES)
    processed = workspace.reuse_or_save("processed", load_specimens)
    df = split_exactly(processed, ["id"], {"test": 0.2}, stratify="label")
    train = TrainingSet(side(df, "train"), DENSE_FEATURES)
    model = train.fit(trees)

    scored = materialize(
        model.score(side(df, "test")).select("label", "pred", "proba_1")
    )
    metrics = evaluation.compute_holdout_metrics(scored, train.n_rows)
    poisonous_fraction = (metrics["tp"] + metrics["fn"]) / metrics["n_test"]
    metrics["n_features"] = len(model.feature_names)
    metrics["test_class_balance"] = {
        "0": 1 - poisonous_fraction,
        "1": poisonous_fraction,
    }
    workspace.save_document("report_metrics", metrics)
    workspace.save_all(
        "csv",
        confusion_matrix=evaluation.confusion_matrix(scored),
        roc_points=roc.roc_points(scored),
    )
    examples = [
        row.asDict() for row in side(df, "train").select(*DENSE_FEATURES).take(5)
    ]
    model.save(workspace.within("model"), metrics=metrics, example_rows=examples)
    return create_small_df(spark, [metrics], _REPORT_SCHEMA)


def export_serving_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = STAGING,
    trees: BoostedTrees = BoostedTrees(n_estimators=40, max_depth=5, learning_rate=0.2),
    min_accuracy: float = PASS_ACCURACY,
    model_path: str | None = None,
) -> DataFrame:
    """Fit boosted trees and export them under `stage` to the table that the scoring jobs read.

    Uses the features in `model_features`. Metrics on a stratified 20% holdout are saved as
    `export_metrics`; if accuracy is below `min_accuracy`, the model is not exported. The other
    stage keeps its trees, read from the input table or from `model_path`. Returns `model_nodes`,
    whose directory can be passed to any scoring job as its `model_path`.
    """
    workspace = Workspace(spark, output_dir)
    saved_models = SavedModels.load(spark, data_dir, model_path)
    encoded = load_encoded_specimens(spark, data_dir, saved_models.inputs)
    df = split_exactly(encoded, ["id"], {"test": 0.2}, stratify="label")
    model = TrainingSet(
        side(df, "train"), list(saved_models.inputs.slots.values())
    ).fit(trees)
    metrics = evaluation.compute_accuracy_summary(model.score(side(df, "test")))
    workspace.save_document("export_metrics", {"model_stage": stage, **metrics})
    if metrics["accuracy"] < min_accuracy:
        raise ValueError(
            f"held-out accuracy is {metrics['accuracy']:.3f}, under {min_accuracy}"
        )

    nodes = [node.asDict() for node in saved_models.nodes if node.model_stage != stage]
    nodes += (
        dict(n, model_stage=stage)
        for n in export_nodes(spark, model, saved_models.inputs.names)
    )
    numbered = [
        dict(node, node_id=node_id) for node_id, node in enumerate(nodes, start=1)
    ]
    return workspace.save(
        "model_nodes", create_small_df(spark, numbered, TABLE_SCHEMAS["model_nodes"])
    )


def train_multiclass_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "season",
    classes: Sequence[str] = SEASONS,
    forest: RandomForest = RandomForest(n_estimators=100, max_depth=10),
) -> DataFrame:
    """Train a multiclass model for `target` on the other features, with a stratified 70/30 split.

    Rows whose target is not in `classes` are excluded. Writes `test_metrics` and
    `confusion_matrix`, and returns every remaining row with its per-class probabilities.
    """
    workspace = Workspace(spark, output_dir)
    class_names = lit(list(classes))
    feature_cols = [name for name in DENSE_FEATURES if name != target]
    filtered_df = read_table(spark, data_dir, "specimens").filter(
        col(target).isin(*classes)
    )
    label = (array_position(class_names, col(target)) - 1).alias("label")
    df = cast_to_double(filtered_df, feature_cols).select(
        "id", target, *feature_cols, label
    )
    df = split_exactly(df, ["id"], {"test": 0.3}, stratify=target)
    model = TrainingSet(side(df, "train"), feature_cols, n_classes=len(classes)).fit(
        forest
    )

    probabilities = col("chances")
    confidence = array_max("chances")
    prediction = element_at(
        class_names, array_position(probabilities, confidence).cast("int")
    )
    scored = model.chances(df).select(
        "id",
        target,
        "split",
        *(
            zeroifnull(get(probabilities, i)).alias(f"p_{name}")
            for i, name in enumerate(classes)
        ),
        prediction.alias("pred"),
        confidence.alias("confidence"),
    )
    scored = materialize(scored)
    test = side(scored, "test").withColumnRenamed(target, "label")
    workspace.save("test_metrics", evaluation.multiclass_metrics(test, classes), "json")
    workspace.save(
        "confusion_matrix", evaluation.multiclass_confusion(test, classes), "csv"
    )
    return scored
