"""DuckDB reference queries for the `tracking` jobs."""

from hyphae.plans.shared_sql import (
    expand_template,
    parse_plain_decimal,
    parse_strict_json,
    utc_date,
)

_PARAMS = ("model_type", "n_estimators", "max_depth", "learning_rate")
_METRICS = ("accuracy", "precision", "recall", "f1_score", "auc", "train_accuracy")
_IS_SUCCESS_WITH_COUNTS = (
    "status = 'success' AND input_records IS NOT NULL AND output_records IS NOT NULL"
)
_LATEST_ENTRIES = """
last_entries AS (
    FROM run_entries QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, entry_kind, entry_key ORDER BY logged_at DESC, entry_id DESC)
)"""

STEP_STATISTICS = f"""
SELECT {utc_date("created_at")} AS day, processing_step, count(*) AS n_attempts,
       count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'failed') AS n_failed, n_success / n_attempts AS success_rate,
       avg(processing_time) AS avg_seconds, max(processing_time)::DOUBLE AS max_seconds,
       sum(if({_IS_SUCCESS_WITH_COUNTS}, input_records, 0))::BIGINT AS records_in,
       sum(if({_IS_SUCCESS_WITH_COUNTS}, output_records, 0))::BIGINT AS records_out,
       records_out / nullif(records_in, 0) AS retention
FROM data_lineage GROUP BY day, processing_step
"""

# Each recursive step tracks the nodes visited from its origin, so the query terminates on cycles.
ARTIFACT_ORIGINS = f"""
WITH RECURSIVE outputs AS (
    SELECT source_file, json_extract({parse_strict_json("metadata")}, '$.output') AS written
    FROM data_lineage WHERE status = 'success'
),
links AS (
    SELECT DISTINCT source_file, json_extract_string(written, '$') AS target FROM outputs
    WHERE json_type(written) = 'VARCHAR' AND source_file <> target
),
reached AS (
    SELECT DISTINCT source_file AS origin, [source_file] AS frontier, [source_file] AS seen,
           0 AS hops
    FROM links WHERE source_file NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT origin, list(DISTINCT target), seen || list(DISTINCT target), hops + 1
    FROM (SELECT *, unnest(frontier) AS source_file FROM reached) JOIN links USING (source_file)
    WHERE NOT list_contains(seen, target) GROUP BY origin, seen, hops
)
SELECT unnest(frontier) AS artifact, origin, hops FROM reached WHERE hops > 0
"""

RUN_RECORDS = """
SELECT experiment_id, experiment_name, count(l.id) AS n_attempts,
       count(*) FILTER (l.status = 'failed') AS n_failed,
       list_sort(list_distinct(list(if(l.status = 'success', processing_step, NULL))))
           AS steps_completed,
       min(l.created_at - to_microseconds(
           (coalesce(processing_time, 0)::DECIMAL(18, 4) * 1000000)::BIGINT)) AS start_time,
       max(l.created_at) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS elapsed_seconds,
       last(processing_step ORDER BY l.created_at, l.id) AS last_step,
       last(l.status ORDER BY l.created_at, l.id) AS last_status
FROM experiments LEFT JOIN data_lineage l USING (experiment_id)
GROUP BY experiment_id, experiment_name
"""

_MODEL_TYPE_FILTER = "FILTER (entry_kind = 'param' AND entry_key = 'model_type')"
_PARAM_TEMPLATE = (
    "max(entry_value) FILTER (entry_kind = 'param' AND entry_key = '@') AS @"
)
_METRIC_TEMPLATE = f"""max({parse_plain_decimal("entry_value")})
    FILTER (entry_kind = 'metric' AND entry_key = '@') AS "@\""""

RUN_COMPARISON = f"""
WITH {_LATEST_ENTRIES}
SELECT run_id, max(experiment_id) {_MODEL_TYPE_FILTER} AS experiment_id,
       max(run_name) {_MODEL_TYPE_FILTER} AS run_name,
       {expand_template(_PARAM_TEMPLATE, _PARAMS)}, {expand_template(_METRIC_TEMPLATE, _METRICS)},
       train_accuracy - accuracy AS overfitting_gap,
       round(overfitting_gap, 9) > 0.1 AS overfitting_warning
FROM last_entries GROUP BY run_id HAVING count(*) {_MODEL_TYPE_FILTER} > 0
"""

BEST_RUNS = f"""
WITH {_LATEST_ENTRIES},
candidates AS (
    SELECT *, {parse_plain_decimal("entry_value")} AS accuracy FROM last_entries
    WHERE entry_kind = 'metric' AND entry_key = 'accuracy'
)
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_candidates, run_id, run_name,
       accuracy AS best_accuracy, accuracy > 0.8 AS evaluation_passed,
       if(accuracy > 0.9, 'Deploy', 'Review') AS recommendation
FROM candidates WHERE accuracy IS NOT NULL AND experiment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY experiment_id ORDER BY -accuracy, logged_at, entry_id)
"""

RUN_TREES = """
WITH RECURSIVE runs AS (
    SELECT run_id, last(parent_run_id ORDER BY logged_at, entry_id) AS parent,
           count(DISTINCT entry_id) AS n_entries, max(logged_at) AS last_logged_at
    FROM run_entries GROUP BY run_id
),
paths AS (
    SELECT run_id, [run_id] AS path FROM runs r WHERE NOT EXISTS (FROM runs WHERE run_id = r.parent)
    UNION ALL
    SELECT r.run_id, list_append(path, r.run_id) FROM paths p JOIN runs r ON r.parent = p.run_id
),
below AS (
    SELECT above AS run_id, count(*) - 1 AS n_descendants, sum(n_entries)::BIGINT AS n_entries,
           max(last_logged_at) AS last_logged_at
    FROM (SELECT *, unnest(path) AS above FROM paths JOIN runs USING (run_id)) GROUP BY above
)
SELECT run_id, path[1] AS top_run_id, len(path)::INT - 1 AS depth, below.* EXCLUDE (run_id)
FROM paths JOIN below USING (run_id)
"""
