"""Logistic regression for large datasets using Newton's method, with one aggregation per step.

With rare categorical levels, Spark ML's solver needs hundreds of passes over the data. Aggregating
the Hessian as well reaches the same minimum in about ten.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hyphae.learning.binning import Block, build_cached_blocks, take_unchecked
from hyphae.learning.features import Encoder, InputReader
from hyphae.learning.scorers import binary_probabilities
from hyphae.session import new_checkpoint_path

# Each task holds a Hessian entry per pair of weights, so wider models fall back to Spark ML.
MAX_WEIGHTS = 2000


@dataclass(frozen=True)
class LinearScorer:
    """A `Scorer` for logistic regression.

    `weights` holds the intercept, one weight per numeric feature, then `sizes[i]` weights for
    categorical feature `i`.
    """

    weights: np.ndarray
    sizes: Sequence[int]

    @property
    def spans(self) -> list[slice]:
        """Slices of `weights`: the intercept and numeric features, then each categorical one."""
        ends = np.cumsum([len(self.weights) - sum(self.sizes), *self.sizes]).tolist()
        return [slice(start, end) for start, end in zip([0, *ends], ends)]

    def log_odds(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of class 1, given numeric inputs followed by category slots."""
        numeric_span, *categorical_spans = self.spans
        logits = np.full(len(inputs[0]), self.weights[0])
        for weight, values in zip(self.weights[1 : numeric_span.stop], inputs):
            logits += weight * values
        for span, slots in zip(categorical_spans, inputs[numeric_span.stop - 1 :]):
            logits += take_unchecked(self.weights[span], slots)
        return logits

    def __call__(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        return binary_probabilities(self.log_odds(inputs))


def fit_linear(
    estimator: LogisticRegression, df: DataFrame, encoder: Encoder, n_rows: int
) -> LinearScorer | None:
    """Minimise the estimator's objective; return None on single-class data or numeric overflow."""
    encoded_df, cols, read = encoder.for_tasks(df)
    means = np.array([*encoder.means.values()])
    sizes = list(encoder.sizes.values())
    initial_model = LinearScorer(np.zeros(1 + len(means) + sum(sizes)), sizes)
    blocks = build_cached_blocks(
        partial(_build_block, read, means), encoded_df.select("label", *cols), n_rows
    )
    try:
        model = _minimise_loss(blocks, initial_model, estimator, n_rows)
    finally:
        blocks.unpersist()
    if model:
        model.weights[0] -= model.weights[1 : 1 + len(means)] @ means
    return model


def _build_block(read: InputReader, means: np.ndarray, batch: pa.RecordBatch) -> Block:
    """Convert an Arrow batch to a training block.

    Numeric features are mean-centred for numerical stability, which only shifts the intercept.
    """
    inputs = read(batch.columns[1:])
    labels = batch["label"].to_numpy()
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("a logistic regression needs labels of 0 and 1")
    centred = (
        np.reshape(inputs[: len(means)], (len(means), len(labels))) - means[:, None]
    )
    slots = np.array(inputs[len(means) :], np.uint16)
    return Block(numbers=centred, slots=slots, labels=labels.astype(np.uint8))


def _minimise_loss(
    blocks: RDD, model: LinearScorer, estimator: LogisticRegression, n_rows: int
) -> LinearScorer | None:
    penalties = np.r_[
        0, np.full(len(model.weights) - 1, estimator.getRegParam() * n_rows)
    ]
    best_objective = np.inf
    step = np.zeros(len(model.weights))
    for iteration in range(estimator.getMaxIter() + 1):
        candidate = replace(model, weights=model.weights - step)
        sums = blocks.mapPartitions(partial(_loss_sums, candidate)).treeReduce(np.add)
        loss = sums[-1, -1]
        gradient = sums[-1, :-1]
        hessian = np.triu(sums[:-1, :-1])
        if not np.isfinite(sums).all() or (
            iteration == 0 and abs(gradient[0]) == n_rows / 2
        ):
            return None
        objective = loss + penalties @ candidate.weights**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        model, best_objective = candidate, objective
        gradient = gradient + penalties * model.weights
        step = np.linalg.solve(
            hessian + np.triu(hessian, 1).T + np.diag(penalties), gradient
        )
        if gradient @ step <= estimator.getTol() * objective:
            return replace(model, weights=model.weights - step)
    return model


def _loss_sums(model: LinearScorer, blocks: Iterator[Block]) -> Iterator[np.ndarray]:
    """Yield a partition's log loss, gradient and Hessian packed into one matrix.

    The upper triangle holds the Hessian; the last row holds the gradient followed by the loss.
    """
    numeric_span, *categorical_spans = model.spans
    sums = np.zeros((len(model.weights) + 1,) * 2)
    for block in blocks:
        slots = block.slots.astype(np.intp)
        logits = model.log_odds([*block.numbers, *slots])
        proba_0, proba_1 = binary_probabilities(logits).T
        residuals = proba_1 - block.labels
        variances = proba_0 * proba_1
        design_matrix = np.vstack([np.ones(len(logits)), block.numbers])
        weighted = design_matrix * variances
        sums[-1, -1] += (np.logaddexp(0, logits) - block.labels * logits).sum()
        sums[-1, numeric_span] += design_matrix @ residuals
        sums[numeric_span, numeric_span] += weighted @ design_matrix.T
        categoricals = list(zip(categorical_spans, slots, model.sizes))
        for span, feature_slots, size in categoricals:
            level_sums = [np.bincount(feature_slots, terms, size) for terms in weighted]
            sums[-1, span] += np.bincount(feature_slots, residuals, size)
            sums[numeric_span, span] += level_sums
            sums[span, span] += np.diag(level_sums[0])
        for (span_a, slots_a, size_a), (span_b, slots_b, size_b) in combinations(
            categoricals, 2
        ):
            pair_sums = np.bincount(
                slots_a * size_b + slots_b, variances, size_a * size_b
            )
            sums[span_a, span_b] += pair_sums.reshape(size_a, size_b)
    yield sums


def as_spark_regression(
    spark: SparkSession, estimator: LogisticRegression, model: LinearScorer
) -> LogisticRegressionModel:
    """Convert to a Spark ML model via its saved format, the only way to set weights from Python."""
    path = new_checkpoint_path(spark)
    metadata = {
        "class": "org.apache.spark.ml.classification.LogisticRegressionModel",
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "timestamp": 0,
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "defaultParamMap": {},
    }
    metadata_df = spark.createDataFrame(pa.table({"value": [json.dumps(metadata)]}))
    metadata_df.coalesce(1).write.text(f"{path}/metadata")

    # Each categorical feature's last slot is for unseen values and has no dummy variable.
    weights = np.delete(
        model.weights, [0, *(span.stop - 1 for span in model.spans[1:])]
    )
    schema = StructType.fromDDL(
        "numClasses int, numFeatures int, isMultinomial boolean"
    )
    schema.add("interceptVector", VectorUDT()).add("coefficientMatrix", MatrixUDT())
    params = DenseVector(model.weights[:1]), DenseMatrix(1, len(weights), weights, True)
    model_df = spark.sparkContext.parallelize(
        [(2, len(weights), False, *params)], 1
    ).toDF(schema)
    columns = (
        "numClasses",
        "numFeatures",
        "interceptVector",
        "coefficientMatrix",
        "isMultinomial",
    )
    model_df.select(*columns).write.parquet(f"{path}/data")
    return LogisticRegressionModel.load(path)
