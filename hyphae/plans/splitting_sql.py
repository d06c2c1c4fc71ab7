"""DuckDB reference queries for the expected output of the `splitting` jobs."""

from hyphae.schema import FEATURES

MEMBER_ROWS = f"""
SELECT m.id AS member_id, experiment_id, split_name, feature_id, class_label, {", ".join(FEATURES)}
FROM split_members m JOIN specimens s ON s.id = feature_id WHERE experiment_id IS NOT NULL
"""

SPLIT_AUDIT = """
WITH listed AS (
    SELECT experiment_id, split_name, s.id AS specimen,
           count(DISTINCT split_name) OVER (PARTITION BY experiment_id, s.id) AS n_splits
    FROM split_members LEFT JOIN specimens s ON s.id = feature_id WHERE experiment_id IS NOT NULL
)
SELECT experiment_id, count(updated_at) > 0 AS is_stored, count(split_name) AS n_members,
       n_members - count(specimen) AS n_orphans,
       count(DISTINCT specimen) FILTER (split_name = 'train') AS n_train,
       count(DISTINCT specimen) FILTER (split_name = 'test') AS n_test,
       count(DISTINCT specimen) FILTER (split_name = 'validation') AS n_validation,
       count(specimen) - count(DISTINCT specimen || ' ' || split_name) AS n_repeats,
       count(DISTINCT specimen) FILTER (n_splits > 1) AS n_overlap,
       n_train > 0 AND n_test > 0 AS trainable
FROM experiments FULL JOIN listed USING (experiment_id) GROUP BY experiment_id
"""
