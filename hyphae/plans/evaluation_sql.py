"""DuckDB SQL reference queries for the `evaluation` jobs."""

from hyphae.plans.shared_sql import (
    CONFUSION_COUNTS,
    PREDICTIONS,
    auc,
    expand_template,
    safe_divide,
)

_CLASS_METRICS = ('"precision"', "recall", "f1_score")


def _per_class_ctes(source: str, group_by: str) -> str:
    return f"""
counts AS (SELECT {group_by}, {CONFUSION_COUNTS} FROM {source} GROUP BY {group_by}),
per_class AS (
    SELECT *, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
           {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score, tp + fn AS support,
           (tp + tn) / (tp + fp + tn + fn) AS accuracy
    FROM (
        SELECT {group_by}, 'poisonous' AS report_row, tp, fp, tn, fn FROM counts
        UNION ALL
        SELECT {group_by}, 'edible', tn, fn, tp, fp FROM counts
    )
)"""


def _calibration_bins_cte(source: str, group_by: str) -> str:
    return f"""
bins AS (
    SELECT {group_by}, len(list_filter(range(1, 10), lambda k: p > k / 10))::INT AS bin_no,
           count(*) AS n_rows, avg(p) AS mean_probability, avg(label) AS positive_share
    FROM {source} WHERE p IS NOT NULL GROUP BY ALL
),
errors AS (
    SELECT {group_by}, avg(abs(mean_probability - positive_share)) AS gap FROM bins GROUP BY ALL
)"""


CONFUSION_CELLS = f"""
WITH {PREDICTIONS},
counted AS (
    SELECT model_version, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS n_rows
    FROM (SELECT model_version, {CONFUSION_COUNTS} FROM versioned GROUP BY model_version)
)
SELECT *,
       {safe_divide("100 * n_rows", "sum(n_rows) OVER (PARTITION BY model_version, actual)")} AS row_pct
FROM counted
"""

VERSION_METRICS = f"""
WITH {PREDICTIONS}, {_per_class_ctes("versioned", "model_version")}
SELECT model_version, tp + fp + tn + fn AS n_rows, accuracy, "precision", recall, f1_score,
       {safe_divide("tp * tn - fp * fn", "sqrt(1e0 * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))")}
           AS mcc,
       sum("precision" * support) OVER classes / n_rows AS precision_weighted,
       sum(recall * support) OVER classes / n_rows AS recall_weighted,
       sum(f1_score * support) OVER classes / n_rows AS f1_weighted
FROM per_class WINDOW classes AS (PARTITION BY model_version) QUALIFY report_row = 'poisonous'
"""

CLASS_REPORT = f"""
WITH {PREDICTIONS}, {_per_class_ctes("judged", "model_type")}
SELECT model_type, report_row, "precision", recall, f1_score, support FROM per_class
UNION ALL
SELECT model_type, 'macro_avg', {expand_template("avg(@)", _CLASS_METRICS)}, sum(support)::BIGINT
FROM per_class GROUP BY model_type
UNION ALL
SELECT model_type, 'weighted_avg', {expand_template("sum(@ * support) / sum(support)", _CLASS_METRICS)},
       sum(support)::BIGINT
FROM per_class GROUP BY model_type
"""

AUC_BY_VERSION = f"WITH {PREDICTIONS} {auc('versioned', 'model_version')}"

ROC_POINTS = f"""
WITH {PREDICTIONS}
SELECT DISTINCT model_type, p AS threshold,
       (sum(label) OVER at_least)::BIGINT AS tp, (sum(1 - label) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(label) OVER of_type, 0) AS tpr,
       fp / nullif(sum(1 - label) OVER of_type, 0) AS fpr
FROM judged WHERE p IS NOT NULL
WINDOW of_type AS (PARTITION BY model_type), at_least AS (PARTITION BY model_type ORDER BY p DESC)
"""

CALIBRATION_BINS = f"""
WITH {PREDICTIONS}, {_calibration_bins_cte("versioned", "model_version")}
SELECT bins.*, if(gap < 1e-9, 0, gap) AS calibration_error
FROM bins JOIN errors USING (model_version)
"""

READINESS = f"""
WITH {PREDICTIONS}, {_calibration_bins_cte("versioned", "model_version")}
SELECT model_version, count(*) AS n_rows, avg(pred) AS positive_rate,
       positive_rate * (1 - positive_rate) AS prediction_variance, avg(p) AS avg_confidence,
       if(var_pop(p) < 1e-12, 0, var_pop(p)) AS confidence_variance,
       avg((p > 0.8 OR p < 0.2)::INT) AS high_confidence_rate,
       ((round(abs(positive_rate - 0.5), 9) < 0.3)::INT
        + (round(high_confidence_rate, 9) > 0.7)::INT
        + (round(prediction_variance, 9) < 0.3)::INT
        + (round(avg_confidence, 9) > 0.3 AND round(avg_confidence, 9) < 0.7)::INT
       ) / 4 AS stability_score,
       if(gap < 1e-12, 0, gap) AS calibration_error,
       stability_score > 0.7 AND round(gap, 9) < 0.1 AS production_ready
FROM versioned JOIN errors USING (model_version) WHERE p IS NOT NULL GROUP BY model_version, gap
"""

RECALL_THRESHOLDS = f"""
WITH {PREDICTIONS},
cut_offs AS (
    SELECT DISTINCT model_version, p AS threshold, sum(label) OVER at_least AS tp,
           count(*) OVER at_least AS n_flagged, sum(label) OVER of_version AS n_positive,
           count(*) OVER of_version AS n, n - (n_flagged - tp) - (n_positive - tp) AS n_correct
    FROM versioned WHERE p IS NOT NULL
    WINDOW of_version AS (PARTITION BY model_version),
           at_least AS (PARTITION BY model_version ORDER BY p DESC)
)
SELECT model_version, threshold, tp / n_positive AS recall, tp / n_flagged AS "precision",
       n_correct / n AS accuracy, (n_positive - tp)::BIGINT AS n_missed,
       10 * n_correct >= 9 * n AS meets_accuracy_target
FROM cut_offs WHERE n_positive > 0 AND 100 * tp >= 95 * n_positive
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_version)
"""

_BAND = "if(round(@, 9) > 0.8, 'green', if(round(@, 9) > 0.6, 'amber', 'red'))"

SCORECARD = f"""
WITH {PREDICTIONS}, {_calibration_bins_cte("judged", "model_type")},
{_per_class_ctes("(FROM judged WHERE p IS NOT NULL)", "model_type")}
SELECT model_type, accuracy, "precision", recall, f1_score, auc,
       list_avg([accuracy, "precision", recall, f1_score, auc]) AS overall_performance,
       1 - gap AS calibration_quality,
       {expand_template(_BAND, ["overall_performance"])} AS performance_band,
       {expand_template(_BAND, ["calibration_quality"])} AS calibration_band
FROM per_class JOIN errors USING (model_type)
JOIN ({auc("judged", "model_type")}) USING (model_type)
WHERE report_row = 'poisonous'
"""

# The normal tail is integrated by Simpson's rule, in 20,000 steps over ten standard deviations.
CONTROL_COMPARISONS = f"""
WITH {PREDICTIONS},
tallies AS (
    SELECT model_type, model_version, count(*) AS n, count(*) FILTER (label = pred) AS hits,
           row_number() OVER (PARTITION BY model_type ORDER BY n DESC, model_version) AS place
    FROM versioned GROUP BY model_type, model_version
),
compared AS (
    SELECT model_type, v.model_version, c.model_version AS control_version, v.n AS n_rows,
           v.hits / v.n AS accuracy, c.n AS control_rows, c.hits / c.n AS control_accuracy,
           (v.hits + c.hits) / (v.n + c.n) AS pooled,
           sqrt(pooled * (1 - pooled) * (1 / v.n + 1 / c.n)) AS spread,
           {safe_divide("accuracy - control_accuracy", "spread")} AS z_score
    FROM tallies v JOIN tallies c USING (model_type) WHERE c.place = 1 AND v.place > 1
),
tails AS (
    SELECT *, 2 / sqrt(2 * pi()) / 6000 * list_sum(list_transform(range(20000), lambda k:
        if(k = 0, 1, 2 + 2 * (k % 2)) * exp(-pow(abs(z_score) + k / 2000, 2) / 2))) AS tail
    FROM compared
)
SELECT * EXCLUDE (pooled, spread, tail), if(tail < 1e-300, 0, least(tail, 1)) AS p_value,
       CASE WHEN tail >= 0.05 THEN 'undecided' WHEN z_score > 0 THEN 'better' ELSE 'worse' END
           AS verdict
FROM tails
"""
