"""DuckDB SQL for the expected output of the `replication` streams once all input is processed."""

from hyphae.plans.shared_sql import REGISTRY_CALLS, expand_template, utc_date

_STAGE_VERSION_TEMPLATE = """
    max(p.model_version) FILTER (p.event_kind = '@') AS @_version,
    max(p.event_at) FILTER (p.event_kind = '@') AS @_since"""

ANALYTICS_LOG = (
    f"SELECT DISTINCT *, {utc_date('created_at')} AS day FROM prediction_logs"
)

MODEL_STATES = f"""
WITH {REGISTRY_CALLS}
SELECT c.model_name,
       count(DISTINCT c.model_version) FILTER (c.event_kind = 'register') AS n_versions,
       {expand_template(_STAGE_VERSION_TEMPLATE, ("production", "staging"))},
       count(*) FILTER (c.event_kind IN ('staging', 'production')) - count(a.turn) AS n_rejected
FROM calls c LEFT JOIN promotions a ON a.turn = c.turn LEFT JOIN pointers p ON p.turn = c.turn
GROUP BY c.model_name
"""

EXPERIMENT_STATUSES = """
WITH newest AS (
    SELECT experiment_id, last(status ORDER BY submitted_at, update_id) AS new_status,
           max(submitted_at) AS changed_at, count(DISTINCT update_id) AS n
    FROM experiment_updates WHERE experiment_id IS NOT NULL AND status IS NOT NULL
    GROUP BY experiment_id
)
SELECT experiment_id,
       if(updated_at IS NULL OR changed_at > updated_at, new_status, status) AS status,
       greatest(updated_at, changed_at) AS updated_at, coalesce(n, 0) AS n_updates
FROM experiments FULL JOIN newest USING (experiment_id)
"""
