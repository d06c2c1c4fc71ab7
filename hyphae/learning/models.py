"""Spark ML classifier specs, model training, and fitted models bundled with their encoders."""

import math
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, greatest, lit, log1p, zeroifnull

from hyphae.functions.draws import SEED
from hyphae.functions.sql_text import quoted
from hyphae.learning.ensembles import fit_trees
from hyphae.learning.features import TREE_BINS, Encoder, InputSummary
from hyphae.learning.regression import (
    MAX_WEIGHTS,
    LinearScorer,
    as_spark_regression,
    fit_linear,
)
from hyphae.learning.scorers import Scorer, TreeScorer, probabilities_column
from hyphae.learning.trees import Tree, as_spark_model
from hyphae.session import fit_serializable_model, materialize, get_int_setting
from hyphae.sources.outputs import Workspace

# Number of features listed in a feature importance report.
TOP_FEATURES = 20

ROWS_PER_TASK_SETTING = "spark.hyphae.trainingRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Minimum partition count for small datasets, reduced if the partitions would be too small.
_MIN_TASKS = 8
_MIN_ROWS_PER_TASK = 5000

# Above this row count, trees and regressions with categorical features are fitted on blocks. Each
# pass has a higher fixed overhead than in Spark ML but a much lower cost per row.
BINNED_ABOVE_SETTING = "spark.hyphae.binnedTrainingAbove"
DEFAULT_BINNED_ABOVE = 250_000


class ClassifierSpec:
    """A classifier type and its hyperparameters."""

    model_type: ClassVar[str]
    needs_dummies: ClassVar[bool] = False

    def estimator(self, n_rows: int, max_bins: int) -> Estimator:
        """Build the Spark ML estimator for the given training row count and bins per feature."""
        raise NotImplementedError

    def params(self) -> dict:
        """Return the parameters to log for a run."""
        return {"model_type": self.model_type, **asdict(self)}


@dataclass(frozen=True)
class BoostedTrees(ClassifierSpec):
    """Gradient-boosted trees; `sample` is the fraction of rows per tree and features per split."""

    model_type = "boosted_trees"
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    sample: float = 1.0
    seed: int = SEED

    def estimator(self, n_rows: int, max_bins: int) -> Estimator:
        return classification.GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.sample,
            featureSubsetStrategy=str(self.sample) if self.sample < 1 else "all",
            maxBins=max_bins,
            seed=self.seed,
        )


# Boosting configuration used by the report and the scheduled run.
FULL_BOOSTING = BoostedTrees(
    n_estimators=300, max_depth=6, learning_rate=0.1, sample=0.9
)


@dataclass(frozen=True)
class RandomForest(ClassifierSpec):
    """A random forest for binary or multiclass classification."""

    model_type = "random_forest"
    n_estimators: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    seed: int = SEED

    def estimator(self, n_rows: int, max_bins: int) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            cacheNodeIds=True,
            maxBins=max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class DecisionTree(ClassifierSpec):
    """A single decision tree."""

    model_type = "decision_tree"
    max_depth: int = 12
    seed: int = SEED

    def estimator(self, n_rows: int, max_bins: int) -> Estimator:
        return classification.DecisionTreeClassifier(
            maxDepth=self.max_depth, maxBins=max_bins, seed=self.seed
        )


@dataclass(frozen=True)
class LogisticRegression(ClassifierSpec):
    """Minimises total log loss plus `penalty` / 2 times the squared L2 norm of unscaled weights."""

    model_type = "logistic_regression"
    needs_dummies = True
    max_iter: int = 1000
    penalty: float = 1.0
    tolerance: float = 1e-6

    def estimator(self, n_rows: int, max_bins: int) -> Estimator:
        # Spark averages the loss over rows, so divide the penalty by the row count to match.
        return classification.LogisticRegression(
            family="binomial",
            maxIter=self.max_iter,
            regParam=self.penalty / n_rows,
            standardization=False,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class Model:
    """A fitted classifier and its feature encoder.

    A model fitted on blocks has a `scorer` and only needs converting to Spark ML to be saved.
    """

    encoder: Encoder
    as_classifier: Callable[[], Transformer]
    feature_names: Sequence[str]
    params: dict
    scorer: Scorer | None = None

    @property
    def classifier(self) -> Transformer:
        """The equivalent Spark ML model."""
        return self.as_classifier()

    def chances(self, df: DataFrame) -> DataFrame:
        """Add `chances`, an array of class probabilities."""
        if self.scorer:
            encoded_df, input_cols, read = self.encoder.for_tasks(df)
            probabilities = probabilities_column(self.scorer, read, input_cols).alias(
                "chances"
            )
            return encoded_df.select(*map(quoted, df.columns), probabilities)
        probabilities = vector_to_array("probability").alias("chances")
        scored_df = self.classifier.transform(self.encoder.transform(df))
        return scored_df.select(*map(quoted, df.columns), probabilities)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class 1 probability `proba_1`, and `pred`, which is 1 if it exceeds 0.5."""
        scored_df = self.chances(df).withColumn(
            "proba_1", zeroifnull(get("chances", 1))
        )
        return scored_df.withColumn("pred", (col("proba_1") > 0.5).cast("int")).drop(
            "chances"
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of total split gain, descending; empty if linear."""
        if not hasattr(self.classifier, "featureImportances"):
            return []
        importances = zip(
            self.feature_names, self.classifier.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def save(self, workspace: Workspace, **metadata) -> None:
        """Save the model, with its feature list, parameters and `metadata` in `model.json`."""
        PipelineModel([self.classifier]).write().overwrite().save(
            workspace.path("classifier")
        )
        self.encoder.save(workspace)
        manifest = {"feature_names": list(self.feature_names), "params": self.params}
        if self.scorer:
            manifest["scored_in_batches"] = True
        workspace.save_document("model", manifest | metadata)

    @classmethod
    def load(cls, workspace: Workspace) -> "Model":
        """Load the model last saved in `workspace`."""
        manifest = workspace.load_document("model")
        (classifier,) = PipelineModel.load(workspace.path("classifier")).stages
        feature_names = manifest["feature_names"]
        params = manifest["params"]
        encoder, scorer = Encoder.load(workspace), None
        if manifest.get("scored_in_batches"):
            scorer = _load_scorer(workspace, classifier, encoder)
        return cls(encoder, lambda: classifier, feature_names, params, scorer)


def _load_scorer(
    workspace: Workspace, classifier: Transformer, encoder: Encoder
) -> Scorer:
    if isinstance(classifier, classification.LogisticRegressionModel):
        sizes = list(encoder.sizes.values())
        unseen_indices = len(encoder.means) + np.cumsum([size - 1 for size in sizes])
        weights = np.insert(classifier.coefficients.toArray(), unseen_indices, 0)
        return LinearScorer(np.r_[classifier.intercept, weights], sizes)
    df = workspace.spark.read.parquet(
        f"{workspace.path('classifier')}/stages/0_{classifier.uid}/data"
    )
    is_ensemble = "nodeData" in df.columns
    df = df.selectExpr(
        *(["treeID", "nodeData.*"] if is_ensemble else ["0 AS treeID", "*"])
    )
    is_boosted = isinstance(classifier, classification.GBTClassificationModel)
    weights = list(classifier.treeWeights) if is_boosted else None
    return TreeScorer(df.select("*", "split.*").drop("split").toArrow(), weights)


class TrainingSet:
    """Training data with a zero-based `label`, encoded once and reused across model fits."""

    def __init__(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        key: Sequence[str] = ("id",),
        n_classes: int = 2,
    ):
        self._summary = InputSummary.of(df, input_cols)
        self.n_rows = self._summary.n_rows
        self._key, self._n_classes = key, n_classes
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        self._rows = df.withMetadata("label", label_metadata)
        self._encoders: dict[bool, Encoder] = {}
        self._encoded: dict[bool, DataFrame] = {}
        self._encoding = {one_hot: threading.RLock() for one_hot in (False, True)}

    def fit(self, spec: ClassifierSpec) -> Model:
        """Fit one model. Safe to call concurrently."""
        encoder = self._encoder(spec.needs_dummies)
        if self._is_binned(spec):
            return self._of_trees(spec, self._grow(spec))
        estimator = self._estimator(spec)
        feature_names = encoder.feature_names()
        if self._suits_newton(spec):
            if scorer := fit_linear(estimator, self._rows, encoder, self.n_rows):
                convert = partial(
                    as_spark_regression, self._rows.sparkSession, estimator, scorer
                )
                return Model(
                    encoder, cache(convert), feature_names, spec.params(), scorer
                )
        classifier = fit_serializable_model(
            estimator, self._vectors(spec.needs_dummies)
        )
        return Model(encoder, lambda: classifier, feature_names, spec.params())

    def fit_forests(
        self, tree_counts: Collection[int], depths: Collection[int]
    ) -> Iterator[Model]:
        """Yield the forest that `fit` would return for each combination of tree count and depth.

        In binned training, a tree's random sampling depends only on its index and depth level.
        Smaller forests are therefore built by truncating the first trees of the largest forest
        instead of retraining.
        """
        all_trees = None
        for spec in (
            RandomForest(n_trees, depth) for n_trees in tree_counts for depth in depths
        ):
            # A single-tree forest considers all features, so it cannot reuse a larger forest.
            if spec.n_estimators <= 1 or not self._is_binned(spec):
                yield self.fit(spec)
                continue
            largest_spec = replace(
                spec, n_estimators=max(tree_counts), max_depth=max(depths)
            )
            all_trees = all_trees or self._grow(largest_spec)
            trees = [
                tree.down_to(spec.max_depth) for tree in all_trees[: spec.n_estimators]
            ]
            yield self._of_trees(spec, trees)

    def log_loss(self, model: Model) -> float:
        """Return the total training log loss of a logistic regression fitted on this dataset."""
        margin = vector_to_array("rawPrediction")[1]
        softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
        scored_df = model.classifier.transform(self._vectors(one_hot=True))
        return scored_df.agg(F.sum(softplus - col("label") * margin)).first()[0]

    def _estimator(self, spec: ClassifierSpec) -> Estimator:
        sizes = self._encoder(spec.needs_dummies).sizes
        return spec.estimator(self.n_rows, max([TREE_BINS, *sizes.values()]))

    def _grow(self, spec: ClassifierSpec) -> list[Tree]:
        estimator = self._estimator(spec)
        encoder = self._encoder(one_hot=False)
        return fit_trees(
            estimator, self._rows, encoder, self._key, self.n_rows, self._n_classes
        )

    def _of_trees(self, spec: ClassifierSpec, trees: Sequence[Tree]) -> Model:
        encoder = self._encoder(one_hot=False)
        weights = None
        if isinstance(spec, BoostedTrees):
            weights = [1.0] + [spec.learning_rate] * (len(trees) - 1)
        scorer = TreeScorer(
            pa.concat_tables(t.nodes(i) for i, t in enumerate(trees)), weights
        )
        convert = partial(
            as_spark_model, self._rows.sparkSession, self._estimator(spec), trees
        )
        return Model(
            encoder, cache(convert), encoder.feature_names(), spec.params(), scorer
        )

    def _is_large(self) -> bool:
        limit = get_int_setting(
            self._rows.sparkSession, BINNED_ABOVE_SETTING, DEFAULT_BINNED_ABOVE
        )
        return self.n_rows > limit

    def _is_binned(self, spec: ClassifierSpec) -> bool:
        return self._is_large() and getattr(spec, "max_depth", 0) > 0

    def _suits_newton(self, spec: ClassifierSpec) -> bool:
        """Return whether to use the Newton solver.

        It requires regularisation, without which one-hot weights have no unique optimum.
        """
        if not (
            isinstance(spec, LogisticRegression)
            and spec.penalty > 0
            and self._is_large()
        ):
            return False
        encoder = self._encoder(one_hot=True)
        n_slots = sum(encoder.sizes.values())
        return self._n_classes == 2 and 0 < n_slots < MAX_WEIGHTS - len(encoder.means)

    def _encoder(self, one_hot: bool) -> Encoder:
        with self._encoding[one_hot]:
            if one_hot not in self._encoders:
                if one_hot:
                    self._encoders[one_hot] = Encoder.with_dummies(self._summary)
                else:
                    self._encoders[one_hot] = Encoder.for_trees(
                        self._summary, self._n_classes
                    )
            return self._encoders[one_hot]

    def _vectors(self, one_hot: bool) -> DataFrame:
        with self._encoding[one_hot]:
            if one_hot not in self._encoded:
                encoded_df = self._encoder(one_hot).transform(self._rows)
                self._encoded[one_hot] = self._dealt_out(encoded_df)
            return self._encoded[one_hot]

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition the vectors to at most about `spark.hyphae.trainingRowsPerTask` rows each.

        Spark ML samples per partition. Partitioning and sorting by key makes training reproducible
        regardless of input layout or cluster size.
        """
        per_task = get_int_setting(
            df.sparkSession, ROWS_PER_TASK_SETTING, DEFAULT_ROWS_PER_TASK
        )
        min_tasks = min(_MIN_TASKS, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK))
        partitioned_df = df.repartition(
            max(math.ceil(self.n_rows / per_task), min_tasks), *self._key
        )
        return materialize(
            partitioned_df.sortWithinPartitions(*self._key).select("label", "features")
        )
