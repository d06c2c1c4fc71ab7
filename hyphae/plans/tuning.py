"""Jobs for hyperparameter tuning and feature selection."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hyphae.learning.datasets import load_encoded_specimens, labelled_specimens
from hyphae.learning.models import (
    TOP_FEATURES,
    BoostedTrees,
    LogisticRegression,
    Model,
    RandomForest,
    TrainingSet,
)
from hyphae.learning.saved_model import FeatureList
from hyphae.learning.tracking import tracked
from hyphae.operators.evaluation import compute_accuracy_summary
from hyphae.operators.splitting import side, split_exactly
from hyphae.schema import DENSE_FEATURES
from hyphae.session import run_concurrently
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import create_small_df

_COEFFICIENTS_SCHEMA = "feature_name string, coefficient double, objective double"
_GRID_SCHEMA = (
    "n_trees int, max_depth int, fold_no int, n_test bigint, n_correct bigint, accuracy double, "
    "mean_accuracy double, is_best boolean"
)
_IMPORTANCES_SCHEMA = (
    "importance_rank int, feature_name string, importance double, top_dominance double, "
    "reduced_accuracy double"
)


def fit_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regression: LogisticRegression = LogisticRegression(tolerance=1e-7),
) -> DataFrame:
    """Fit a regularized logistic regression on all specimens; return coefficients and objective.

    Uses the features in `model_features`. Returns an empty DataFrame without fitting if there are
    fewer than two classes. The fitted model is saved as `model`.
    """
    features = FeatureList.load(spark, data_dir)
    df = load_encoded_specimens(spark, data_dir, features)
    if df.select("label").distinct().count() < 2:
        return create_small_df(spark, [], _COEFFICIENTS_SCHEMA)
    train = TrainingSet(df, list(features.slots.values()))
    model = replace(train.fit(regression), feature_names=features.names)

    weights = model.classifier.coefficients.toArray()
    objective = (
        train.log_loss(model) + regression.penalty * float(weights @ weights) / 2
    )
    model.save(Workspace(spark, output_dir).within("model"), objective=objective)
    coefficients = {"(intercept)": model.classifier.intercept}
    coefficients.update(zip(features.names, weights.tolist()))
    records = [
        {"feature_name": name, "coefficient": value, "objective": objective}
        for name, value in coefficients.items()
    ]
    return create_small_df(spark, records, _COEFFICIENTS_SCHEMA)


def _evaluate_fold(
    rows: DataFrame, fold_no: int, sizes: Sequence[int], depths: Sequence[int]
) -> list[dict]:
    """Evaluate every hyperparameter combination on one fold after training on the other folds."""
    train = TrainingSet(rows.filter(col("split") != fold_no), DENSE_FEATURES)
    trials = []
    for model in train.fit_forests(set(sizes), set(depths)):
        n_trees = model.params["n_estimators"]
        depth = model.params["max_depth"]
        scored = model.score(side(rows, fold_no))
        trials.append(
            {
                "n_trees": n_trees,
                "max_depth": depth,
                "fold_no": fold_no,
                **compute_accuracy_summary(scored),
            }
        )
    return trials


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: Sequence[int] = (50, 100),
    max_depths: Sequence[int] = (6, 10),
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate random forests over a grid of tree counts and depths, using the same folds.

    Each combination is logged as a run. The best one (ties go to fewer trees, then lower depth) is
    refitted on all rows and saved as `model`.
    """
    workspace = Workspace(spark, output_dir)
    folds = range(1, n_folds + 1)
    df = labelled_specimens(spark, data_dir, DENSE_FEATURES)
    df = split_exactly(
        df, ["id"], dict.fromkeys(folds[:-1], 1 / n_folds), rest=folds[-1]
    )

    with tracked(workspace, "grid_search") as search_run:
        fold_tasks = [
            partial(_evaluate_fold, df, fold_no, n_trees, max_depths)
            for fold_no in folds
        ]
        trials: dict[RandomForest, list[dict]] = {}
        for trial in chain.from_iterable(run_concurrently(*fold_tasks)):
            trials.setdefault(
                RandomForest(trial["n_trees"], trial["max_depth"]), []
            ).append(trial)

        mean_scores = {}
        for forest, forest_trials in trials.items():
            scores = {
                f"fold_{trial['fold_no']}_accuracy": trial["accuracy"]
                for trial in forest_trials
            }
            mean_scores[forest] = fmean(scores.values())
            with search_run.child(forest.model_type) as run:
                run.log_params(forest.params())
                run.log_metrics({"accuracy": mean_scores[forest], **scores})

        best = min(
            mean_scores,
            key=lambda spec: (
                -round(mean_scores[spec], 12),
                spec.n_estimators,
                spec.max_depth,
            ),
        )
        best_model = TrainingSet(df, DENSE_FEATURES).fit(best)
        best_model.save(workspace.within("model"), mean_accuracy=mean_scores[best])

    records = [
        {**trial, "mean_accuracy": mean_scores[forest], "is_best": forest == best}
        for forest, forest_trials in trials.items()
        for trial in forest_trials
    ]
    return create_small_df(spark, records, _GRID_SCHEMA)


def feature_importance_top20(
    spark: SparkSession,
    data_dir: str,
    top: int = TOP_FEATURES,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Return the top features by split gain in boosted trees, and test accuracy using only those.

    A second model is fitted on the `top` features to show whether the others need to be collected
    at all. Both models are trained on the same random 70% of the specimens.
    """
    features = FeatureList.load(spark, data_dir)
    df = split_exactly(
        load_encoded_specimens(spark, data_dir, features), ["id"], {"test": 0.3}
    )

    def fit(names: Sequence[str]) -> Model:
        train = TrainingSet(side(df, "train"), [features.slots[name] for name in names])
        return replace(train.fit(trees), feature_names=names)

    top_importances = fit(features.names).importances()[:top]
    reduced_model = fit([name for name, _ in top_importances])
    summary_metrics = {
        "top_dominance": top_importances[0][1],
        "reduced_accuracy": compute_accuracy_summary(
            reduced_model.score(side(df, "test"))
        )["accuracy"],
    }
    records = [
        {
            "importance_rank": rank,
            "feature_name": name,
            "importance": importance,
            **summary_metrics,
        }
        for rank, (name, importance) in enumerate(top_importances, start=1)
    ]
    return create_small_df(spark, records, _IMPORTANCES_SCHEMA)
