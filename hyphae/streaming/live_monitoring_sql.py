"""DuckDB SQL for the expected output of the `live_monitoring` streams after processing all input."""

from hyphae.plans.monitoring_sql import DAILY_SAMPLES, share_tests
from hyphae.plans.shared_sql import PREDICTIONS, utc_date
from hyphae.schema import SERVED_CATEGORIES

_MICROS_PER_HOUR = 3_600_000_000

DAILY_METRICS = f"""
WITH {PREDICTIONS}
SELECT day, model_type, count(*) AS n_rows, sum(pred)::BIGINT AS n_poisonous,
       avg(pred) AS positive_rate, avg(p) AS mean_probability,
       count(*) FILTER ({utc_date("logged_at")} > day) AS n_late
FROM logs GROUP BY day, model_type
"""

SLIDING_ACCURACY = f"""
WITH {PREDICTIONS},
windowed AS (
    SELECT *, epoch_us(created_at) // {6 * _MICROS_PER_HOUR} - unnest([0, 1, 2, 3]) AS window_no
    FROM judged WHERE epoch_us(logged_at) - epoch_us(created_at) <= {24 * _MICROS_PER_HOUR}
)
SELECT make_timestamptz(window_no * {6 * _MICROS_PER_HOUR}) AS window_start, model_type, count(*) AS n_rows,
       avg((label = pred)::INT) AS accuracy, avg(pred) FILTER (label = 1) AS recall,
       accuracy < 0.9 OR coalesce(recall < 0.95, false) AS below_target
FROM windowed GROUP BY window_no, model_type
"""

SERVING_SESSIONS = f"""
WITH {PREDICTIONS},
marked AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order > {_MICROS_PER_HOUR // 2}
                  AS is_new
    FROM logs WHERE model_version IS NOT NULL
    WINDOW in_order AS (PARTITION BY model_version ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY model_version ORDER BY created_at)
                  AS session_no
    FROM marked
)
SELECT model_version, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_rows,
       sum(pred)::BIGINT AS n_poisonous
FROM numbered GROUP BY model_version, session_no
"""

DRIFT_ALERTS = f"""
WITH {DAILY_SAMPLES}, {share_tests(SERVED_CATEGORIES)}
SELECT part AS day, feature, n_values, n_unseen, full_distance AS distance
FROM share_tests WHERE round(full_distance, 9) > 0.2
"""
