"""DuckDB SQL reference queries for the `monitoring` jobs."""

from hyphae.plans.shared_sql import (
    CONFUSION_COUNTS,
    EXPERIMENT_SETS,
    PREDICTIONS,
    REGISTRY_CALLS,
    auc,
    parse_json_number,
    numbers,
    parse_strict_json,
    unpivot_text_columns,
)
from hyphae.schema import FEATURES, MEASUREMENTS, SERVED_CATEGORIES, TEXT_FEATURES

_SAMPLE_GROUP_KEYS = "part, is_current"
_MONITORED_FEATURES = [*MEASUREMENTS, *SERVED_CATEGORIES]

# Both drift tests compare current rows with reference rows within each `part` of `samples`.
KS_TESTS = f"""
counted AS (
    SELECT part, feature, value, count(*) FILTER (NOT is_current) AS n_equal,
           count(*) FILTER (is_current) AS m_equal
    FROM ({numbers("samples", _SAMPLE_GROUP_KEYS)}) GROUP BY ALL
),
steps AS (
    SELECT part, feature, (sum(n_equal) OVER whole)::BIGINT AS n, sum(n_equal) OVER upto AS n_upto,
           (sum(m_equal) OVER whole)::BIGINT AS m, sum(m_equal) OVER upto AS m_upto
    FROM counted WINDOW whole AS (PARTITION BY part, feature), upto AS (whole ORDER BY value)
),
gaps AS (
    SELECT part, feature, n, m, max(abs(n_upto / n - m_upto / m)) AS ks_stat
    FROM steps WHERE n > 0 AND m > 0 GROUP BY ALL
),
ks_tests AS (
    SELECT *, CASE WHEN ks_stat = 0 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value
    FROM (
        SELECT *, 2 * list_sum(list_transform(range(1, 2000), lambda k:
            pow(-1, k - 1) * exp(-2 * pow(k * ks_stat, 2) * n * m / (n + m)))) AS series
        FROM gaps
    )
)"""


def share_tests(columns: tuple[str, ...]) -> str:
    """Build the `share_tests` CTE, which compares current and reference category distributions."""
    return f"""
shares AS (
    SELECT part, feature, count(*) FILTER (NOT is_current) AS n, count(*) FILTER (is_current) AS m,
           abs(n / sum(n) OVER whole - m / sum(m) OVER whole) AS difference
    FROM ({unpivot_text_columns("samples", _SAMPLE_GROUP_KEYS, columns)})
    GROUP BY part, feature, value WINDOW whole AS (PARTITION BY part, feature)
),
share_tests AS (
    SELECT part, feature, count(*) FILTER (n > 0 AND m > 0) AS n_shared,
           coalesce(sum(difference) FILTER (n > 0 AND m > 0), 1) AS drift_score,
           CASE WHEN n_shared = 0 THEN 1e-3 WHEN round(drift_score, 9) > 0.2 THEN 1e-1 ELSE 9e-1 END
               AS p_value,
           sum(difference) AS full_distance, sum(m)::BIGINT AS n_values,
           sum(if(n = 0, m, 0))::BIGINT AS n_unseen
    FROM shares GROUP BY part, feature HAVING sum(n) > 0 AND sum(m) > 0
)"""


_BOTH_TESTS = """(
    SELECT part, feature, ks_stat AS drift_score, p_value FROM ks_tests
    UNION ALL
    SELECT part, feature, drift_score, p_value FROM share_tests
)"""

DAILY_SAMPLES = f"""{PREDICTIONS},
samples AS (
    SELECT day AS part, true AS is_current, * FROM logs
    UNION ALL BY NAME
    SELECT unnest((SELECT list(DISTINCT day) FROM logs)) AS part, false AS is_current, *
    FROM specimens
)"""

MONITORING_REPORT = f"""
WITH {PREDICTIONS},
samples AS (
    SELECT 0 AS part, true AS is_current, * FROM logs
    UNION ALL BY NAME
    SELECT 0 AS part, false AS is_current, * FROM specimens
),
{KS_TESTS}, {share_tests(SERVED_CATEGORIES)}
SELECT feature, drift_score, p_value, coalesce(p_value < 0.05, false) AS drifted,
       (sum(drifted::INT) OVER ())::INT AS num_drifted,
       (SELECT avg((label = pred)::INT) FROM judged) AS current_accuracy
FROM (SELECT unnest({_MONITORED_FEATURES}) AS feature) LEFT JOIN {_BOTH_TESTS} USING (feature)
"""

DAILY_NUMERIC_DRIFT = f"""
WITH {DAILY_SAMPLES}, {KS_TESTS}
SELECT part AS day, feature, n AS n_reference, m AS n_current, ks_stat, p_value,
       p_value < 0.05 AS drifted
FROM ks_tests
"""

DAILY_CATEGORICAL_DRIFT = f"""
WITH {DAILY_SAMPLES}, {share_tests(SERVED_CATEGORIES)}
SELECT part AS day, feature, n_shared, drift_score, p_value, p_value < 0.05 AS drifted,
       full_distance
FROM share_tests
"""

VERSION_DRIFT = f"""
WITH successions AS (
    SELECT data_version AS part, lag(data_version) OVER (ORDER BY data_version) AS previous_version
    FROM specimens GROUP BY data_version QUALIFY previous_version IS NOT NULL
),
samples AS (
    SELECT true AS is_current, * FROM successions JOIN specimens ON data_version = part
    UNION ALL
    SELECT false, * FROM successions JOIN specimens ON data_version = previous_version
),
{KS_TESTS}, {share_tests(TEXT_FEATURES)}
SELECT part AS data_version, feature, previous_version, drift_score, p_value,
       coalesce(p_value < 0.05, false) AS drifted,
       (sum(drifted::INT) OVER (PARTITION BY part))::INT AS num_drifted
FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM successions)
LEFT JOIN {_BOTH_TESTS} USING (part, feature)
"""

TRAIN_TEST_DRIFT = f"""
WITH {EXPERIMENT_SETS},
samples AS (
    SELECT experiment_id AS part, split_name = 'test' AS is_current, * FROM experiment_sets
),
{KS_TESTS}
SELECT part AS experiment_id, feature, n AS n_train, m AS n_test, ks_stat, p_value,
       p_value < 0.05 AS drifted
FROM ks_tests
"""

UNSEEN_CATEGORIES = f"""
WITH {PREDICTIONS}
SELECT feature, value AS category, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM logs) AS share, min(created_at) AS first_seen,
       max(created_at) AS last_seen, count(DISTINCT model_version) AS n_versions
FROM ({unpivot_text_columns("logs", "created_at, model_version")})
ANTI JOIN ({unpivot_text_columns("specimens")}) USING (feature, value)
GROUP BY feature, value
"""


def _daily_metrics_cte(source: str, group_by: str) -> str:
    return f"""
daily AS (
    SELECT {group_by}, day, tp + fp + tn + fn AS n_rows, (tp + tn) / n_rows AS accuracy,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, auc AS roc_auc
    FROM (SELECT {group_by}, day, {CONFUSION_COUNTS} FROM {source} GROUP BY {group_by}, day)
    LEFT JOIN ({auc(source, f"{group_by}, day")}) USING ({group_by}, day)
)"""


METRICS_HISTORY = f"""
WITH {PREDICTIONS}, {REGISTRY_CALLS},
owners AS (
    SELECT model_version, arg_min(model_name, turn) AS model_name FROM registrations GROUP BY ALL
),
{_daily_metrics_cte("(FROM judged JOIN owners USING (model_version))", "model_name")}
SELECT * REPLACE (coalesce(f1_score, 0) AS f1_score) FROM daily
"""

PERFORMANCE_ALERTS = f"""
WITH {PREDICTIONS}, {REGISTRY_CALLS}, {_daily_metrics_cte("versioned", "model_version")},
promised AS (
    SELECT model_version, {parse_strict_json("metrics")} AS figures
    FROM registrations QUALIFY turn = max(turn) OVER (PARTITION BY model_version)
),
live AS (
    SELECT model_version, day, unnest(['accuracy', 'f1_score', 'roc_auc']) AS metric, n_rows,
           unnest([accuracy, f1_score, roc_auc]) AS live_value
    FROM daily
)
SELECT live.*, {parse_json_number("json_extract(figures, '$.' || metric)")} AS registered_value
FROM live JOIN promised USING (model_version) WHERE round(registered_value - live_value, 9) > 0.05
"""
