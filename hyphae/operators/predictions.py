"""Base views of the prediction log for evaluation and monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hyphae.functions.values import utc_day

# Predicted class labels as stored in the log.
POISONOUS = "Poisonous"
EDIBLE = "Edible"


def label_text(pred: Column) -> Column:
    """Convert a predicted class to the label used in the log."""
    return when(pred == 1, POISONOUS).otherwise(EDIBLE)


def is_judged() -> Column:
    """Return whether the caller reported a ground truth label."""
    return col("ground_truth").isin(0, 1)


def has_probability() -> Column:
    """Return whether the logged probability is in [0, 1] rather than null, NaN or a percentage."""
    return col("prediction_probability").between(0.0, 1.0)


def with_outcomes(logs: DataFrame) -> DataFrame:
    """Add `day`, `label`, `pred` and `proba_1` (null unless the probability is in [0, 1])."""
    return logs.withColumns(
        {
            "day": utc_day("created_at"),
            "label": col("ground_truth"),
            "pred": (col("prediction_label") == POISONOUS).cast("int"),
            "proba_1": when(has_probability(), col("prediction_probability")),
        }
    )


def served(logs: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given columns for each prediction, deduplicating repeat deliveries.

    Rows with the same ID are exact duplicates, so only the selected columns need to be shuffled.
    """
    return with_outcomes(logs).select("id", *columns).distinct()


def judged(logs: DataFrame, *columns: str) -> DataFrame:
    """Return the `served` predictions that have ground truth, including `label` and `pred`."""
    return served(logs.filter(is_judged()), *columns, "label", "pred")


def get_labeled_with_probability(logs: DataFrame, *columns: str) -> DataFrame:
    """Return the `judged` predictions that have a valid probability, including `proba_1`."""
    return judged(logs.filter(has_probability()), *columns, "proba_1")
