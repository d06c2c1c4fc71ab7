"""DuckDB reference queries for the `analytics` jobs."""

from hyphae.plans.shared_sql import LABEL, LARGEST_EXPERIMENT, utc_date
from hyphae.plans.splitting_sql import MEMBER_ROWS
from hyphae.schema import SERVED_FEATURES

_MICROS_PER_DAY = 86_400_000_000

# Each row has three candidate runs: at the start and end of its arrival day, and one day later.
ANALYTICS_PREDICTIONS = f"""
WITH runs AS (
    SELECT *, (epoch_us(logged_at) // {_MICROS_PER_DAY} + unnest([0, 1, 2])) * {_MICROS_PER_DAY} AS run_at
    FROM prediction_logs
)
SELECT id, prediction_label, prediction_probability, model_type, {", ".join(SERVED_FEATURES)},
       created_at, make_timestamptz(min(run_at)) AS copied_at
FROM runs WHERE epoch_us(logged_at) <= run_at AND epoch_us(created_at) > run_at - {_MICROS_PER_DAY}
GROUP BY ALL
"""

SPLIT_OVERVIEW = f"""
SELECT e.experiment_id, e.status, split_name, count(*) AS n_rows,
       sum({LABEL})::BIGINT AS n_poisonous,
       (SELECT count(*) FROM data_lineage l
        WHERE l.experiment_id = e.experiment_id AND l.status = 'success') AS n_steps,
       (SELECT count(DISTINCT p.id) FROM prediction_logs p
        WHERE {utc_date("p.created_at")} = {utc_date("e.created_at")}) AS n_served_that_day
FROM experiments e JOIN ({MEMBER_ROWS}) USING (experiment_id)
GROUP BY e.experiment_id, e.status, e.created_at, split_name
"""

LARGEST_EXPERIMENT_ROWS = f"{MEMBER_ROWS} AND experiment_id = {LARGEST_EXPERIMENT}"
