"""Classification metrics for model predictions.

Input rows have the true class in `label`, the predicted class in `pred` and, where a metric needs
it, the probability of class 1 in `proba_1`. Functions that take `by` compute metrics per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    min_by,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from hyphae.functions.metrics import (
    CONFUSION_MATRIX_CELLS,
    CONFIDENT_ABOVE,
    OVERFITTING_LIMIT,
    Confusion,
    confusion_matrix_counts,
    is_confident,
    safe_divide,
    traffic_light_status,
)
from hyphae.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    normal_p_value,
    round_for_comparison,
    two_proportion_z,
    zero_below,
)
from hyphae.functions.values import sum_columns, count_true, true_condition_names
from hyphae.operators.columns import aggregate_and_explode, record
from hyphae.operators.joins import Lookup
from hyphae.operators.roc import metrics_with_auc
from hyphae.session import materialize

CALIBRATION_BINS = 10
_CLASS_METRICS = ("precision", "recall", "f1_score")


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix counts (tp, fp, tn and fn) for each group."""
    return predictions_df.groupBy(*by).agg(*confusion_matrix_counts())


def binary_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix counts and all metrics from `Confusion.figures`."""
    return confusion_counts(predictions_df, by).withColumns(
        Confusion.from_columns().figures()
    )


def compute_accuracy_summary(predictions_df: DataFrame) -> dict:
    """Return the row count, number of correct predictions and accuracy."""
    is_correct = col("pred") == col("label")
    n_test, n_correct = predictions_df.agg(count("*"), count_if(is_correct)).first()
    return {
        "n_test": n_test,
        "n_correct": n_correct,
        "accuracy": n_correct / max(n_test, 1),
    }


def compute_holdout_metrics(predictions_df: DataFrame, n_train: int) -> dict:
    """Return one model's row counts and test set metrics in the format logged by a run."""
    # Group by a constant-valued column to keep the scan's windows partitioned.
    metrics_df = metrics_with_auc(
        predictions_df.withColumn("is_judged", isnotnull("label")), ["is_judged"]
    )
    metrics = (
        metrics_df.filter("is_judged")
        .drop("is_judged", "n_positive", "n_negative")
        .first()
    )
    counts = {
        "n_train": n_train,
        "n_test": metrics.n_rows,
        "n_correct": metrics.tp + metrics.tn,
    }
    return counts | {
        name: value for name, value in metrics.asDict().items() if name != "n_rows"
    }


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per confusion matrix cell with its count and percentage of the true class."""
    counts = Confusion.from_columns()
    support_by_class = {1: counts.support, 0: counts.flipped().support}
    cells = [
        record(
            actual=actual,
            predicted=predicted,
            n_rows=col(cell),
            row_pct=safe_divide(col(cell) * 100.0, support_by_class[actual]),
        )
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]
    return confusion_counts(predictions_df, by).select(*by, inline(array(*cells)))


def build_classification_report_rows(counts: Confusion) -> Column:
    """Build an array of per-class, macro and weighted precision, recall, F1 and support."""
    classes = {"edible": counts.flipped(), "poisonous": counts}
    averages = {"macro_avg": counts.macro, "weighted_avg": counts.weighted}
    report_rows = [
        record(
            report_row=name,
            **{m: getattr(cm, m) for m in _CLASS_METRICS},
            support=cm.support,
        )
        for name, cm in classes.items()
    ] + [
        record(
            report_row=name,
            **{m: average(m) for m in _CLASS_METRICS},
            support=counts.total,
        )
        for name, average in averages.items()
    ]
    return array(*report_rows)


def class_report(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the report from `build_classification_report_rows`, exploded into rows."""
    report_rows = build_classification_report_rows(Confusion.from_columns())
    return confusion_counts(predictions_df, by).select(*by, inline(report_rows))


def _probability_bins(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each group into up to ten right-closed probability bins; the first includes 0."""
    probability = col("proba_1")
    bin_index = count_true(
        probability > k / CALIBRATION_BINS for k in range(1, CALIBRATION_BINS)
    )
    bins_df = predictions_df.groupBy(*by, bin_index.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg(probability).alias("mean_probability"),
        var_pop(probability).alias("variance"),
        avg("label").alias("positive_share"),
        F.sum("pred").alias("n_flagged"),
        count_if(is_confident(probability)).alias("n_confident"),
    )
    return bins_df.withColumn(
        "gap", F.abs(col("mean_probability") - col("positive_share"))
    )


def calibration_curve(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return predicted and observed rates per non-empty bin, and their mean absolute difference."""
    calibration_error = zero_below(avg("gap").over(Window.partitionBy(*by)), 1e-9)
    return _probability_bins(predictions_df, by).select(
        *by,
        "bin_no",
        "n_rows",
        "mean_probability",
        "positive_share",
        calibration_error.alias("calibration_error"),
    )


def assess_readiness(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return prediction statistics, the stability check pass rate and production readiness."""
    n = col("n_rows")
    bin_mean = col("mean_probability")
    window = Window.partitionBy(*by)
    bins_df = _probability_bins(predictions_df, by).withColumn(
        "mean", F.sum(n * bin_mean).over(window) / F.sum(n).over(window)
    )
    positive_rate = F.sum("n_flagged") / F.sum(n)
    mean_squared_deviation = col("variance") + (bin_mean - col("mean")) ** 2
    metrics = {
        "positive_rate": positive_rate,
        "prediction_variance": positive_rate * (1.0 - positive_rate),
        "avg_confidence": F.max("mean"),
        "confidence_variance": F.sum(n * mean_squared_deviation) / F.sum(n),
        "high_confidence_rate": F.sum("n_confident") / F.sum(n),
    }
    stats_df = bins_df.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        *(zero_below(metric, 1e-12).alias(name) for name, metric in metrics.items()),
        zero_below(avg("gap"), 1e-12).alias("calibration_error"),
    )
    checks = [
        round_for_comparison(F.abs(col("positive_rate") - 0.5)) < 0.3,
        round_for_comparison("high_confidence_rate") > 0.7,
        round_for_comparison("prediction_variance") < 0.3,
        (round_for_comparison("avg_confidence") > 0.3)
        & (round_for_comparison("avg_confidence") < 0.7),
    ]
    stability = count_true(checks) / len(checks)
    return stats_df.select(
        *by,
        "n_rows",
        *metrics,
        stability.alias("stability_score"),
        "calibration_error",
        ((stability > 0.7) & (round_for_comparison("calibration_error") < 0.1)).alias(
            "production_ready"
        ),
    )


def deployment_checks(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return test metrics, the train/test accuracy gap and any failed deployment checks.

    The input must have a `split` column set to "train" or "test".
    """
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    label, pred = col("label"), col("pred")
    counts_df = predictions_df.groupBy(*by).agg(
        count_if(is_train).alias("n_train"),
        count_if(is_train & (label == pred)).alias("n_train_correct"),
        count_if(is_test & is_confident(col("proba_1"))).alias("n_confident"),
        *(
            count_if(is_test & (label == actual) & (pred == predicted)).alias(cell)
            for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
        ),
    )
    test_confusion = Confusion.from_columns()
    train_accuracy = safe_divide(col("n_train_correct"), col("n_train"))
    metrics_df = counts_df.select(
        *by,
        "n_train",
        *CONFUSION_MATRIX_CELLS,
        test_confusion.total.alias("n_test"),
        train_accuracy.alias("train_accuracy"),
        test_confusion.accuracy.alias("accuracy"),
        test_confusion.precision.alias("precision"),
        test_confusion.recall.alias("recall"),
        safe_divide(col("n_confident"), test_confusion.total).alias(
            "high_confidence_rate"
        ),
        (train_accuracy - test_confusion.accuracy).alias("overfitting_gap"),
    )
    failure_conditions = {
        "accuracy": round_for_comparison("accuracy") <= 0.95,
        "precision": round_for_comparison("precision") <= 0.95,
        "recall": round_for_comparison("recall") <= 0.95,
        "overfitting": round_for_comparison("overfitting_gap") >= OVERFITTING_LIMIT,
        "confidence": round_for_comparison("high_confidence_rate") <= 0.8,
    }
    checked_df = metrics_df.withColumn(
        "failed_checks", true_condition_names(failure_conditions)
    )
    return checked_df.withColumn("deployment_ready", size("failed_checks") == 0)


def scorecard(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return five core metrics, plus their mean and calibration quality with a status band each."""
    core_metrics = ["accuracy", "precision", "recall", "f1_score", "auc"]
    calibration_df = (
        _probability_bins(predictions_df, by)
        .groupBy(*by)
        .agg((1.0 - avg("gap")).alias("calibration_quality"))
    )
    mean_score = sum_columns(map(zeroifnull, core_metrics)) / count_true(
        map(isnotnull, core_metrics)
    )
    return (
        metrics_with_auc(predictions_df, by)
        .join(calibration_df, list(by))
        .select(
            *by,
            *core_metrics,
            mean_score.alias("overall_performance"),
            "calibration_quality",
            traffic_light_status(mean_score).alias("performance_band"),
            traffic_light_status("calibration_quality").alias("calibration_band"),
        )
    )


def compare_with_control(
    predictions_df: DataFrame, group_col: str, variant_col: str
) -> DataFrame:
    """Z-test each variant's accuracy against the control, the group's most frequent variant."""
    counts_df = materialize(
        predictions_df.groupBy(group_col, variant_col).agg(
            count("*").alias("n_rows"),
            count_if(col("label") == col("pred")).alias("n_correct"),
        )
    )
    n, n_correct = col("n_rows"), col("n_correct")
    most_frequent = min_by(
        record(name=col(variant_col), n=n, hits=n_correct), struct(-n, variant_col)
    )
    control_lookup = Lookup(
        counts_df.groupBy(group_col).agg(most_frequent.alias("control"))
    )
    control, z = col("control"), col("z_score")
    comparison_df = (
        control_lookup.join(counts_df, [group_col])
        .filter(col(variant_col) != control["name"])
        .select(
            group_col,
            variant_col,
            control["name"].alias("control_version"),
            "n_rows",
            (n_correct / n).alias("accuracy"),
            control["n"].alias("control_rows"),
            (control["hits"] / control["n"]).alias("control_accuracy"),
            two_proportion_z(n_correct, n, control["hits"], control["n"]).alias(
                "z_score"
            ),
        )
    )
    verdict = (
        when(col("p_value") >= SIGNIFICANCE_LEVEL, "undecided")
        .when(z > 0, "better")
        .otherwise("worse")
    )
    return comparison_df.withColumn("p_value", normal_p_value(z)).withColumn(
        "verdict", verdict
    )


def multiclass_confusion(
    predictions_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Count rows for every pair of true and predicted classes, including zero counts."""
    label, pred = col("label"), col("pred")
    cells = [
        record(actual=a, predicted=p, n_rows=count_if((label == a) & (pred == p)))
        for a in classes
        for p in classes
    ]
    return aggregate_and_explode(predictions_df, [], cells)


def multiclass_metrics(predictions_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one row of support-weighted metrics, Matthews correlation and confidence statistics.

    `label` and `pred` hold class names, `p_<class>` holds each class's probability and `confidence`
    is the highest of those probabilities. Classes are evaluated one-vs-rest.
    """
    one_vs_rest = [
        record(
            class_name=name,
            label=(col("label") == name).cast("int"),
            pred=(col("pred") == name).cast("int"),
            proba_1=col(f"p_{name}"),
        )
        for name in classes
    ]
    is_predicted = col("pred") == 1
    probability = col("proba_1")
    class_metrics_df = metrics_with_auc(
        predictions_df.select(inline(array(*one_vs_rest))),
        ["class_name"],
        sums={
            "confidence": when(is_predicted, probability),
            "n_confident": (is_predicted & (probability > CONFIDENT_ABOVE)).cast("int"),
        },
    )
    support = (col("tp") + col("fn")).cast("double")
    n_pred = (col("tp") + col("fp")).cast("double")
    n = F.sum(support)
    variance_product = (n * n - F.sum(n_pred * n_pred)) * (
        n * n - F.sum(support * support)
    )
    auc_support = F.sum(when(isnotnull("auc"), support))
    return class_metrics_df.agg(
        n.cast("bigint").alias("n_rows"),
        safe_divide(F.sum("tp"), n).alias("accuracy"),
        safe_divide(F.sum(support * col("precision")), n).alias("precision_weighted"),
        safe_divide(F.sum(support * col("recall")), n).alias("recall_weighted"),
        safe_divide(F.sum(support * col("f1_score")), n).alias("f1_weighted"),
        try_divide(F.sum(support * col("auc")), auc_support).alias("auc_weighted"),
        safe_divide(
            F.sum("tp") * n - F.sum(support * n_pred), sqrt(variance_product)
        ).alias("mcc"),
        safe_divide(F.sum("confidence"), n).alias("avg_confidence"),
        safe_divide(F.sum("n_confident"), n).alias("high_confidence_rate"),
        safe_divide(F.max(n_pred), n).alias("largest_class_share"),
    )
