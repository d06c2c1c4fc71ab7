"""DuckDB reference queries for the `store` jobs."""

from hyphae.plans.shared_sql import EXPERIMENT_SETS, LARGEST_EXPERIMENT, expand_template
from hyphae.schema import MEASUREMENTS

_TABLE_SUMMARY_TEMPLATE = """
SELECT '@' AS table_name, (SELECT count(*) FROM (DESCRIBE @))::INT AS n_columns, count(*) AS n_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS n_null_cells,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       count(*) > 0 AS has_data
FROM (SELECT created_at, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM @)"""

STORE_SUMMARY = expand_template(
    _TABLE_SUMMARY_TEMPLATE,
    ("specimens", "split_members", "experiments", "data_lineage"),
    " UNION ALL ",
)

COPIED_SPLITS = f"""
WITH {EXPERIMENT_SETS}
SELECT (SELECT max(id) FROM specimens) + row_number() OVER (ORDER BY split_name DESC, id) AS new_id,
       id AS source_id, split_name, class_label, {", ".join(MEASUREMENTS)}
FROM experiment_sets WHERE experiment_id = {LARGEST_EXPERIMENT}
"""

REMAINING_MEMBERS = """
WITH dated AS (
    SELECT id, data_version, min(created_at) OVER (PARTITION BY data_version) AS begun_at
    FROM specimens
)
SELECT m.*, data_version FROM split_members m LEFT JOIN dated s ON s.id = feature_id
WHERE s.id IS NULL OR begun_at >= TIMESTAMPTZ '2024-09-15 00:00:00+00'
"""

MERGED_EXPERIMENTS = """
WITH first_updates AS (
    SELECT *, max(submitted_at) OVER (PARTITION BY experiment_id) AS last_submitted_at
    FROM experiment_updates WHERE experiment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY submitted_at, update_id) = 1
)
SELECT e.* REPLACE (greatest(updated_at, last_submitted_at) AS updated_at), false AS inserted
FROM experiments e LEFT JOIN first_updates USING (experiment_id)
UNION ALL
SELECT experiment_id, experiment_name, description, coalesce(status, 'created'), submitted_at,
       last_submitted_at, true
FROM first_updates ANTI JOIN experiments USING (experiment_id)
"""
