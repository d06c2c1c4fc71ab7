"""DuckDB SQL reference queries for the `registry` jobs."""

from hyphae.plans.shared_sql import (
    PREDICTIONS,
    REGISTRY_CALLS,
    expand_template,
    parse_json_number,
    parse_strict_json,
)

_STAGE_TRANSITIONS = """
handovers AS (
    SELECT *, lag(model_version) OVER (PARTITION BY model_name ORDER BY turn) AS archived_version
    FROM promotions WHERE event_kind = 'production'
    QUALIFY archived_version IS DISTINCT FROM model_version
)"""
_IS_CHOSEN = """EXISTS (
    FROM pointers p
    WHERE p.model_name = r.model_name AND p.model_version = r.model_version AND p.event_kind = '@'
) AS is_@"""

VERSION_STATUSES = f"""
WITH {REGISTRY_CALLS}, {_STAGE_TRANSITIONS},
changes AS (
    SELECT model_name, model_version, turn, 'registered' AS status FROM registrations
    UNION ALL SELECT model_name, model_version, turn, event_kind FROM promotions
    UNION ALL SELECT model_name, archived_version, turn, 'archived' FROM handovers
),
statuses AS (
    SELECT model_name, model_version, arg_max(status, turn) AS status FROM changes GROUP BY ALL
)
SELECT model_name, model_version, status, event_at AS registered_at, metrics,
       {expand_template(_IS_CHOSEN, ("staging", "production"))}
FROM last_registrations r JOIN statuses USING (model_name, model_version)
"""

_METRIC_VALUE = parse_json_number(
    f"json_extract({parse_strict_json('r.metrics')}, '$.@')"
)

CURRENT_STAGE_VERSIONS = f"""
WITH {REGISTRY_CALLS}
SELECT model_name, p.event_kind AS stage, model_version, p.event_at AS promoted_at,
       r.event_at AS registered_at, {expand_template(_METRIC_VALUE + " AS @", ("accuracy", "f1_score", "roc_auc"))}
FROM pointers p JOIN last_registrations r USING (model_name, model_version)
"""

PRODUCTION_INTERVALS = f"""
WITH {REGISTRY_CALLS}, {_STAGE_TRANSITIONS}
SELECT event_id, model_name, model_version, event_at AS valid_from,
       lead(event_at) OVER (PARTITION BY model_name ORDER BY turn) AS valid_to, archived_version,
       row_number() OVER (PARTITION BY model_name, model_version ORDER BY turn) > 1 AS is_rollback
FROM handovers
"""

_VERSION_METRICS = f"""
versions AS (
    SELECT model_name, model_version, {parse_strict_json("metrics")} AS document,
           row_number() OVER (PARTITION BY model_name ORDER BY turn) AS place
    FROM last_registrations
),
figures AS (
    SELECT model_name, model_version, place, e.key AS metric, {parse_json_number("e.value")} AS figure
    FROM versions, json_each(document) e WHERE json_type(document) = 'OBJECT' AND figure IS NOT NULL
)"""
_DIFFERENCES = """b.figure - a.figure AS absolute_difference,
       if(a.figure = 0, 'inf'::DOUBLE, 100 * absolute_difference / a.figure)
           AS relative_difference_pct,
       absolute_difference > 0 AS improved"""

METRIC_CHANGES = f"""
WITH {REGISTRY_CALLS}, {_VERSION_METRICS}
SELECT model_name, b.model_version, metric, a.model_version AS previous_version,
       a.figure AS previous_value, b.figure AS new_value, {_DIFFERENCES}
FROM figures a JOIN figures b USING (model_name, metric) WHERE b.place = a.place + 1
"""

STAGED_METRIC_CHANGES = f"""
WITH {REGISTRY_CALLS}, {_VERSION_METRICS},
staged AS (FROM figures JOIN pointers USING (model_name, model_version))
SELECT model_name, metric,
       a.model_version AS production_version, b.model_version AS staging_version,
       a.figure AS production_value, b.figure AS staging_value, {_DIFFERENCES}
FROM staged a JOIN staged b USING (model_name, metric)
WHERE a.event_kind = 'production' AND b.event_kind = 'staging'
"""

ORDERED_VERSIONS = f"""
WITH {REGISTRY_CALLS}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY min(turn)) AS version_no,
       model_version, min(event_at) AS first_registered_at, status
FROM registrations JOIN ({VERSION_STATUSES}) USING (model_name, model_version)
GROUP BY model_name, model_version, status
"""

_WHEN_IN_STAGE = """WHEN EXISTS (
    FROM terms t WHERE t.event_kind = '@' AND t.model_version = l.model_version
        AND t.event_at <= created_at AND (t.ended_at IS NULL OR created_at < t.ended_at)
) THEN '@'"""

SERVED_STAGES = f"""
WITH {PREDICTIONS}, {REGISTRY_CALLS},
terms AS (
    SELECT *, lead(event_at) OVER (PARTITION BY model_name, event_kind ORDER BY turn) AS ended_at
    FROM promotions
),
audited AS (
    SELECT model_version, created_at, CASE {expand_template(_WHEN_IN_STAGE, ("production", "staging"), " ")}
        WHEN EXISTS (
            FROM registrations r
            WHERE r.model_version = l.model_version AND r.event_at <= created_at
        ) THEN 'inactive' ELSE 'unregistered' END AS served_as
    FROM logs l WHERE model_version IS NOT NULL
)
SELECT model_version, served_as, count(*) AS n_rows, min(created_at) AS first_at,
       max(created_at) AS last_at
FROM audited GROUP BY ALL
"""
