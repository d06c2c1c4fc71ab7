"""ROC curves, AUC and threshold selection for scored rows in the format used by `evaluation`."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from hyphae.functions.metrics import (
    ACCURACY_TARGET,
    CONFUSION_MATRIX_CELLS,
    RECALL_TARGET,
    Confusion,
    confusion_matrix_counts,
)
from hyphae.operators.columns import record
from hyphae.operators.ordering import RANGE_ID_COLUMN, ordered_scan, assign_range_ids

# Number of quantiles per class sketch, each with a rank error of at most 1 / _SKETCH_ACCURACY.
# This bounds the error in each class's CDF by 0.0015, and therefore the AUC error by 0.003.
_SKETCH_QUANTILES = 500
_SKETCH_ACCURACY = 2000


def _sum_preceding(
    count: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Return the running sum of `count`, excluding the current row."""
    return (
        F.sum(count).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - count
    )


def metrics_with_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute confusion matrix metrics, any additional `sums` and the exact ROC AUC in one pass.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. Pairs are never materialized: they are counted within each probability range,
    and the range totals give the counts across ranges. Rows with a null probability are included
    in the confusion matrix metrics but not the AUC.
    """
    sums = sums or {}
    sum_aggs = [
        F.sum(name).alias(name)
        for name in (*CONFUSION_MATRIX_CELLS, *sums, "n_positive", "n_negative")
    ]
    positives = col("n_positive").cast("double")
    negatives = col("n_negative")
    confusion = Confusion.from_columns()
    has_probability = isnotnull("proba_1")
    per_probability = (
        scored.groupBy(*group_cols, "proba_1")
        .agg(
            *confusion_matrix_counts(),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
        .withColumn("n_positive", when(has_probability, confusion.support).otherwise(0))
        .withColumn(
            "n_negative",
            when(has_probability, confusion.flipped().support).otherwise(0),
        )
    )
    concordant_in_range = positives * (
        _sum_preceding(negatives, [RANGE_ID_COLUMN, *group_cols], "proba_1")
        + negatives / 2
    )
    per_range = (
        assign_range_ids(per_probability, group_cols, ["proba_1"])
        .withColumn("wins", concordant_in_range)
        .groupBy(RANGE_ID_COLUMN, *group_cols)
        .agg(F.sum("wins").alias("wins"), *sum_aggs)
    )
    per_group = (
        per_range.withColumn(
            "wins",
            col("wins")
            + positives * _sum_preceding(negatives, group_cols, RANGE_ID_COLUMN),
        )
        .groupBy(*group_cols)
        .agg(F.sum("wins").alias("wins"), *sum_aggs)
    )
    auc = try_divide("wins", positives * negatives)
    return per_group.withColumns({**confusion.figures(), "auc": auc}).drop("wins")


def approximate_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate AUC to within 0.003 from one quantile sketch per class, without sorting the input."""
    quantile_levels = expr(
        f"array({', '.join(f'{(k + 0.5) / _SKETCH_QUANTILES}D' for k in range(_SKETCH_QUANTILES))})"
    )

    def build_class_sketch(label: int) -> Column:
        probability = when(col("label") == label, col("proba_1"))
        quantiles = percentile_approx(probability, quantile_levels, _SKETCH_ACCURACY)
        return transform(
            quantiles, lambda quantile: record(label=label, proba_1=quantile)
        )

    sketches = scored.groupBy(*group_cols).agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
        concat(build_class_sketch(1), build_class_sketch(0)).alias("stand_ins"),
    )
    group_and_count_cols = [*group_cols, "n_positive", "n_negative"]
    positives = col("positives")
    negatives = col("negatives")
    return (
        sketches.select(*group_and_count_cols, inline_outer("stand_ins"))
        .groupBy(*group_and_count_cols, "proba_1")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
        .withColumn(
            "wins",
            positives
            * (_sum_preceding(negatives, group_cols, "proba_1") + negatives / 2),
        )
        .groupBy(*group_and_count_cols)
        .agg((F.sum("wins") / _SKETCH_QUANTILES**2).alias("auc"))
    )


def roc_points(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, TPR and FPR with each distinct probability as `threshold`."""
    per_threshold = scored.groupBy(*group_cols, col("proba_1").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    points = ordered_scan(
        per_threshold.withColumn("descending", -col("threshold")),
        group_cols,
        ["descending"],
        running={"tp": positives, "fp": negatives},
        totals={"n_positive": positives, "n_negative": negatives},
    )
    return points.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        (col("n_negative") - col("fp")).alias("tn"),
        (col("n_positive") - col("tp")).alias("fn"),
        try_divide("tp", "n_positive").alias("tpr"),
        try_divide("fp", "n_negative").alias("fpr"),
    )


def _meets_ratio(count: Column, total: Column, min_ratio: float) -> Column:
    """Check count / total >= min_ratio using integer arithmetic."""
    exact_ratio = Fraction(str(min_ratio))
    return count * exact_ratio.denominator >= total * exact_ratio.numerator


def find_threshold_for_recall(
    scored: DataFrame,
    group_cols: Sequence[str],
    target_recall: float = RECALL_TARGET,
    target_accuracy: float = ACCURACY_TARGET,
) -> DataFrame:
    """Return the highest threshold that meets the target recall, with the metrics it achieves."""
    confusion = Confusion.from_columns()
    return (
        roc_points(scored, group_cols)
        .filter(
            (confusion.support > 0)
            & _meets_ratio(confusion.tp, confusion.support, target_recall)
        )
        .groupBy(*group_cols)
        .agg(F.max(struct("threshold", *CONFUSION_MATRIX_CELLS)).alias("highest"))
        .select(*group_cols, "highest.*")
        .select(
            *group_cols,
            "threshold",
            confusion.recall.alias("recall"),
            confusion.precision.alias("precision"),
            confusion.accuracy.alias("accuracy"),
            confusion.fn.alias("n_missed"),
            _meets_ratio(
                confusion.tp + confusion.tn, confusion.total, target_accuracy
            ).alias("meets_accuracy_target"),
        )
    )
