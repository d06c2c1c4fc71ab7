"""Evaluation jobs for served models, using the ground-truth labels reported by callers.

Only labeled predictions (those with a reported label of 0 or 1) are evaluated, and duplicate
deliveries are removed. Probability-based jobs also exclude probabilities outside [0, 1], and
per-version jobs exclude predictions with a null model version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, trunc

from hyphae.functions.metrics import (
    ACCURACY_TARGET,
    CONFUSION_MATRIX_CELLS,
    RECALL_TARGET,
)
from hyphae.operators import evaluation, roc
from hyphae.operators.predictions import judged, get_labeled_with_probability
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table

_BY_TYPE = ["model_type"]
_BY_VERSION = ["model_version"]


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def _read_versioned_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_logs(spark, data_dir).filter(isnotnull("model_version"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version, as counts and row percentages.

    The type of error matters: a false negative (poisonous predicted as edible) costs far more than
    a false positive. Zero-count cells are included, and `row_pct` is relative to the actual class.
    """
    labeled_df = judged(_read_versioned_logs(spark, data_dir), *_BY_VERSION)
    return evaluation.confusion_matrix(labeled_df, _BY_VERSION)


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, MCC, and binary and weighted precision, recall and F1 per model version.

    Use this table to rank versions. Binary metrics treat poisonous as the positive class; weighted
    metrics average both classes by support. Undefined ratios are reported as 0.
    """
    labeled_df = judged(_read_versioned_logs(spark, data_dir), *_BY_VERSION)
    return evaluation.binary_metrics(labeled_df, _BY_VERSION).drop(
        *CONFUSION_MATRIX_CELLS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report (precision, recall, F1 and support) for each model type.

    High overall accuracy can hide a weak class, so the report has one row per class, followed by
    the unweighted (`macro_avg`) and support-weighted (`weighted_avg`) averages.
    """
    return evaluation.class_report(
        judged(_read_logs(spark, data_dir), *_BY_TYPE), _BY_TYPE
    )


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version, or null if only one class is present.

    AUC measures how well probabilities rank poisonous above edible, independent of the threshold.
    Probabilities are not binned, and ties count as 0.5.
    """
    labeled_df = get_labeled_with_probability(
        _read_versioned_logs(spark, data_dir), *_BY_VERSION
    )
    metrics_df = roc.metrics_with_auc(labeled_df, _BY_VERSION)
    return metrics_df.select(*_BY_VERSION, "n_positive", "n_negative", "auc")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model type, with one point per distinct probability.

    To support threshold selection, each point includes the number of poisonous (`tp`) and edible
    (`fp`) specimens flagged at that threshold. A rate is null if its class never occurs.
    """
    labeled_df = get_labeled_with_probability(_read_logs(spark, data_dir), *_BY_TYPE)
    return roc.roc_points(labeled_df, _BY_TYPE).drop("tn", "fn")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model type and UTC week.

    Intended for trend lines: it avoids sorting the predictions and is within 0.003 of the exact
    AUC. Weeks begin on Monday.
    """
    labeled_df = get_labeled_with_probability(
        _read_logs(spark, data_dir), *_BY_TYPE, "day"
    )
    weekly_df = labeled_df.withColumn("week_start", trunc("day", "week"))
    return roc.approximate_auc(weekly_df, [*_BY_TYPE, "week_start"])


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin calibration curve for each model version.

    A predicted probability is only reliable if it matches the observed fraction of poisonous
    specimens. `calibration_error` is the unweighted mean absolute difference over non-empty bins.
    """
    labeled_df = get_labeled_with_probability(
        _read_versioned_logs(spark, data_dir), *_BY_VERSION
    )
    return evaluation.calibration_curve(labeled_df, _BY_VERSION)


def production_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model version meets the production stability and calibration criteria.

    Four checks cover predicted class balance, prediction variance, the high-confidence rate and
    the mean probability. A version is ready if it passes at least three and its calibration error
    is below 0.1.
    """
    labeled_df = get_labeled_with_probability(
        _read_versioned_logs(spark, data_dir), *_BY_VERSION
    )
    return evaluation.assess_readiness(labeled_df, _BY_VERSION)


def recall_target_threshold(
    spark: SparkSession,
    data_dir: str,
    recall: float = RECALL_TARGET,
    accuracy: float = ACCURACY_TARGET,
) -> DataFrame:
    """Find the highest decision threshold that meets the recall target for each model version.

    Missing a poisonous specimen is the dangerous error, so recall takes priority. Each row reports
    precision and accuracy at that threshold, and whether the accuracy target is met. Versions with
    no poisonous specimens are omitted.
    """
    labeled_df = get_labeled_with_probability(
        _read_versioned_logs(spark, data_dir), *_BY_VERSION
    )
    return roc.find_threshold_for_recall(labeled_df, _BY_VERSION, recall, accuracy)


def model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one summary row per model type and write the result to the CSV report `scorecard`.

    For a quick overview, the mean of the five main metrics and the calibration quality are each
    rated green above 0.8, amber above 0.6 and red otherwise.
    """
    labeled_df = get_labeled_with_probability(_read_logs(spark, data_dir), *_BY_TYPE)
    return Workspace(spark, output_dir).save(
        "scorecard", evaluation.scorecard(labeled_df, _BY_TYPE), "csv"
    )


def ab_test_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's accuracy with the control, the most used version of its model type.

    Versions with small samples often differ by chance, so a two-sided z-test is applied at the 5%
    significance level. P-values are not corrected for multiple comparisons.
    """
    labeled_df = judged(
        _read_versioned_logs(spark, data_dir), "model_type", "model_version"
    )
    return evaluation.compare_with_control(labeled_df, "model_type", "model_version")
