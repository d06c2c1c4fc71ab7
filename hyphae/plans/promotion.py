"""Batch scoring with the current production version from the model registry."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hyphae.learning.datasets import labelled_specimens
from hyphae.learning.models import (
    BoostedTrees,
    DecisionTree,
    LogisticRegression,
    RandomForest,
    ClassifierSpec,
    TrainingSet,
)
from hyphae.learning.registry import DEFAULT_MODEL_NAME, ModelRegistry
from hyphae.operators import evaluation, parsing
from hyphae.operators.splitting import side, split_exactly
from hyphae.schema import DENSE_FEATURES
from hyphae.session import materialize, run_concurrently
from hyphae.sources.deliveries import read_lines
from hyphae.sources.outputs import Workspace

_PREDICTIONS_SCHEMA = "file_id bigint, line_no int, model_type string, model_version string, proba_1 double, pred int"


def _score_records(
    registry: ModelRegistry, records: DataFrame, workspace: Workspace
) -> DataFrame:
    version = registry.in_production()
    model = registry.load(version)
    scored_df = model.score(records).withColumn(
        "model_type", lit(model.params["model_type"])
    )
    predictions_table = workspace.table("predictions", schema=_PREDICTIONS_SCHEMA)
    predictions_table.part("model_version", version).replace(scored_df)
    return predictions_table.read().filter(col("model_version") == version)


def score_with_production_model(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score input files with the registry's production version, regardless of model type.

    `registry_dir` is the `registry` directory of any job that promotes models. Raises an error if
    the model has no production version there. Nothing is fitted and no records are dropped.
    Overwrites this version's partition of `predictions`.
    """
    registry = ModelRegistry(Workspace(spark, registry_dir), model_name)
    records = parsing.typed_records(read_lines(spark, data_dir, inbox))
    return _score_records(registry, records, Workspace(spark, output_dir))


def score_with_promoted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    regression: LogisticRegression = LogisticRegression(max_iter=200),
    tree: DecisionTree = DecisionTree(max_depth=12),
    forest: RandomForest = RandomForest(n_estimators=100, max_depth=10),
    boosted: BoostedTrees = BoostedTrees(
        n_estimators=100, max_depth=6, learning_rate=0.1
    ),
) -> DataFrame:
    """Train one model of each type, then promote each in turn and score the input files with it.

    All models train on the same 70% of the specimens and are registered with their holdout
    accuracy. Scoring loads the model from the registry, as `score_with_production_model` does, so
    the rows for each `promotion_no` show how that promotion changes the predictions.
    """
    workspace = Workspace(spark, output_dir)
    registry = ModelRegistry(workspace.within("registry"), model_name)
    specimens = labelled_specimens(spark, data_dir, DENSE_FEATURES)
    split_df = split_exactly(specimens, ["id"], {"test": 0.3})
    training_set = TrainingSet(side(split_df, "train"), DENSE_FEATURES)
    records = materialize(parsing.typed_records(read_lines(spark, data_dir, inbox)))

    def fit_and_register(spec: ClassifierSpec) -> str:
        model = training_set.fit(spec)
        return registry.register(
            model,
            evaluation.compute_accuracy_summary(model.score(side(split_df, "test"))),
        )

    training_tasks = [
        partial(fit_and_register, spec) for spec in (regression, tree, forest, boosted)
    ]
    scored_dfs = []
    for promotion_no, version in enumerate(run_concurrently(*training_tasks), start=1):
        registry.promote_to_production(version)
        predictions = _score_records(registry, records, workspace)
        scored_dfs.append(
            predictions.select(lit(promotion_no).alias("promotion_no"), "*")
        )
    return reduce(DataFrame.union, scored_dfs)
