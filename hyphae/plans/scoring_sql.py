"""DuckDB reference queries for the expected output of the `scoring` jobs."""

from hyphae.plans.shared_sql import (
    EXPERIMENT_SETS,
    FILE_RECORDS,
    LABEL,
    REQUEST_ITEMS,
    model_inputs_cte,
    matching_condition_names,
    model_scores_cte,
    utc_date,
)

_SPECIMEN_INPUTS = model_inputs_cte("(SELECT id AS row_key, * FROM specimens)")

FILE_PREDICTIONS = f"""
WITH {FILE_RECORDS},
{model_inputs_cte("(SELECT [file_id, line_no] AS row_key, * FROM records)")},
{model_scores_cte("production")}
SELECT row_key[1] AS file_id, row_key[2]::INT AS line_no, pred, proba_0, proba_1 FROM production
"""

TABLE_PREDICTIONS = f"""
WITH {_SPECIMEN_INPUTS}, {model_scores_cte("production")}
SELECT row_key AS id, pred, proba_0, proba_1 FROM production
"""

RAW_REQUEST_PREDICTIONS = f"""
WITH {REQUEST_ITEMS},
{model_inputs_cte("(FROM observations WHERE route = 'raw_batch')")},
{model_scores_cte("production")}
SELECT request_id, item_no, pred, proba_0, proba_1
FROM production JOIN observations USING (row_key)
"""

ENCODED_REQUEST_PREDICTIONS = f"""
WITH {REQUEST_ITEMS},
wanted AS (
    SELECT *, unnest((SELECT list(feature_name) FROM model_features)) AS key
    FROM valid_items WHERE route = 'encoded_batch'
),
inputs AS (
    SELECT row_key, key AS feature_name, type,
           CASE value WHEN 'true' THEN 1 ELSE coalesce(try_cast(value AS DOUBLE), 0) END AS x
    FROM wanted LEFT JOIN given USING (request_id, item_no, key)
),
{model_scores_cte("production")},
tallies AS (
    SELECT row_key, count(*) FILTER (coalesce(type, 'NULL') = 'NULL')::INT AS n_absent,
           count(type) AS n_listed
    FROM inputs GROUP BY row_key
)
SELECT request_id, item_no, n_absent, (len(json_keys(item)) - n_listed)::INT AS n_ignored,
       pred, proba_0, proba_1
FROM production JOIN tallies USING (row_key) JOIN valid_items USING (row_key)
"""

REQUEST_COUNTS = f"""
WITH {REQUEST_ITEMS},
daily AS (
    SELECT route, {utc_date("received_at")} AS day, count(*) AS n_total, count(n) AS n_successful,
           n_total - n_successful AS n_failed, coalesce(sum(n), 0)::BIGINT AS n_items
    FROM requests
    LEFT JOIN (SELECT request_id, count(*) AS n FROM valid_items GROUP BY ALL) USING (request_id)
    GROUP BY route, day
)
SELECT *, (sum(n_total) OVER so_far)::BIGINT AS running_total,
       (sum(n_failed) OVER so_far)::BIGINT AS running_failed
FROM daily WINDOW so_far AS (PARTITION BY route ORDER BY day)
"""

SHADOW_COMPARISON = f"""
WITH {_SPECIMEN_INPUTS}, {model_scores_cte("production")}, {model_scores_cte("staging")},
compared AS (
    SELECT data_version, {LABEL} AS label, p.pred = label AS p_right, s.pred = label AS s_right,
           abs(p.proba_1 - s.proba_1) AS gap
    FROM specimens JOIN production p ON p.row_key = id JOIN staging s ON s.row_key = id
)
SELECT data_version, count(*) AS n_rows,
       count(*) FILTER (p_right AND s_right) AS both_right,
       count(*) FILTER (p_right AND NOT s_right) AS only_production_right,
       count(*) FILTER (s_right AND NOT p_right) AS only_staging_right,
       count(*) FILTER (NOT p_right AND NOT s_right) AS both_wrong,
       count(*) FILTER (label = 1 AND NOT p_right) AS production_missed,
       count(*) FILTER (label = 1 AND NOT s_right) AS staging_missed,
       avg(gap) AS mean_probability_gap,
       only_staging_right > only_production_right AS staging_better
FROM compared GROUP BY data_version
"""

_FAILED_CHECKS = matching_condition_names(
    accuracy="round(accuracy, 9) <= 0.95",
    precision='round("precision", 9) <= 0.95',
    recall="round(recall, 9) <= 0.95",
    overfitting="round(overfitting_gap, 9) >= 0.1",
    confidence="round(high_confidence_rate, 9) <= 0.8",
)

DEPLOYMENT_CHECKS = f"""
WITH {_SPECIMEN_INPUTS}, {model_scores_cte("staging")}, {EXPERIMENT_SETS},
scored AS (
    SELECT experiment_id, split_name = 'test' AS is_test, {LABEL} AS label, pred, proba_1
    FROM experiment_sets JOIN staging ON row_key = id
),
figures AS (
    SELECT experiment_id, count(*) FILTER (is_test) AS n_test,
           avg((label = pred)::INT) FILTER (NOT is_test) AS train_accuracy,
           avg((label = pred)::INT) FILTER (is_test) AS accuracy,
           coalesce(avg(label) FILTER (is_test AND pred = 1), 0) AS "precision",
           coalesce(avg(pred) FILTER (is_test AND label = 1), 0) AS recall,
           avg((proba_1 > 0.8 OR proba_1 < 0.2)::INT) FILTER (is_test) AS high_confidence_rate,
           train_accuracy - accuracy AS overfitting_gap
    FROM scored GROUP BY experiment_id HAVING overfitting_gap IS NOT NULL
)
SELECT *, failed_checks = [] AS deployment_ready
FROM (SELECT *, {_FAILED_CHECKS} AS failed_checks FROM figures)
"""
