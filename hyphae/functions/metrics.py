"""Classification metrics as column expressions over confusion matrix counts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide, when

from hyphae.functions.statistics import round_for_comparison

# Confusion matrix cells as (true class, predicted class); 1 is poisonous.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Performance targets for a served model.
ACCURACY_TARGET = 0.90
RECALL_TARGET = 0.95

# Accuracy must exceed these thresholds to pass evaluation and to recommend deployment.
PASS_ACCURACY = 0.8
DEPLOY_ACCURACY = 0.9

# Maximum amount by which training accuracy may exceed test accuracy.
OVERFITTING_LIMIT = 0.10

# A prediction is confident if its poisonous-class probability is outside this range.
CONFIDENT_BELOW = 0.2
CONFIDENT_ABOVE = 0.8


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_matrix_counts() -> list[Column]:
    """Return the tp, fp, tn and fn aggregates over the `label` and `pred` columns."""
    return [
        count_if((col("label") == label) & (col("pred") == pred)).alias(cell)
        for cell, (label, pred) in CONFUSION_MATRIX_CELLS.items()
    ]


def is_confident(probability: Column) -> Column:
    """Check whether the poisonous-class probability is beyond either confidence threshold."""
    return (probability > CONFIDENT_ABOVE) | (probability < CONFIDENT_BELOW)


def recommendation(accuracy: Column) -> Column:
    """Return `Deploy` or `Review` based on test accuracy."""
    return when(accuracy > DEPLOY_ACCURACY, "Deploy").otherwise("Review")


def traffic_light_status(metric: Column | str) -> Column:
    """Rate a metric as green above 0.8, amber above 0.6 and red otherwise."""
    value = round_for_comparison(metric)
    return when(value > 0.8, "green").when(value > 0.6, "amber").otherwise("red")


@dataclass(frozen=True)
class Confusion:
    """One-vs-rest confusion matrix counts and the metrics derived from them."""

    tp: Column
    fp: Column
    tn: Column
    fn: Column

    @classmethod
    def from_columns(cls) -> "Confusion":
        """Build a confusion matrix from the tp, fp, tn and fn columns."""
        return cls(*(col(cell) for cell in CONFUSION_MATRIX_CELLS))

    def flipped(self) -> "Confusion":
        """Return the counts with the positive and negative classes swapped."""
        return Confusion(tp=self.tn, fp=self.fn, tn=self.tp, fn=self.fp)

    @property
    def total(self) -> Column:
        return self.tp + self.fp + self.tn + self.fn

    @property
    def support(self) -> Column:
        return self.tp + self.fn

    @property
    def accuracy(self) -> Column:
        return safe_divide(self.tp + self.tn, self.total)

    @property
    def precision(self) -> Column:
        return safe_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return safe_divide(self.tp, self.support)

    @property
    def f1_score(self) -> Column:
        return safe_divide(self.tp * 2, self.tp * 2 + self.fp + self.fn)

    @property
    def mcc(self) -> Column:
        """Matthews correlation coefficient, computed in doubles to avoid bigint overflow."""
        tp, fp, tn, fn = (
            count.cast("double") for count in (self.tp, self.fp, self.tn, self.fn)
        )
        return safe_divide(
            tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        )

    def macro(self, metric: str) -> Column:
        """Return the unweighted average of a metric over both classes."""
        return (getattr(self, metric) + getattr(self.flipped(), metric)) / 2

    def weighted(self, metric: str) -> Column:
        """Return the support-weighted average of a metric over both classes."""
        other = self.flipped()
        weighted_sum = (
            getattr(self, metric) * self.support
            + getattr(other, metric) * other.support
        )
        return safe_divide(weighted_sum, self.total)

    def figures(self) -> dict[str, Column]:
        """Return all metrics, keyed by output column name."""
        return {
            "n_rows": self.total,
            "accuracy": self.accuracy,
            "precision": self.precision,
            "recall": self.recall,
            "f1_score": self.f1_score,
            "mcc": self.mcc,
            "precision_weighted": self.weighted("precision"),
            "recall_weighted": self.weighted("recall"),
            "f1_weighted": self.weighted("f1_score"),
        }
