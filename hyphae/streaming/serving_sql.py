"""DuckDB SQL for the expected output of the `serving` streams once all input is processed."""

from hyphae.plans.scoring_sql import FILE_PREDICTIONS
from hyphae.plans.shared_sql import (
    REQUEST_ITEMS,
    expand_template,
    model_inputs_cte,
    model_scores_cte,
)
from hyphae.schema import FLAGS, MEASUREMENTS, SERVED_CATEGORIES

NAMED_FILE_PREDICTIONS = f"""
SELECT file_id, line_no, file_name, pred, proba_0, proba_1
FROM ({FILE_PREDICTIONS}) JOIN raw_files USING (file_id)
"""

PREDICTION_LOG = f"""
WITH {REQUEST_ITEMS},
{model_inputs_cte("(FROM observations WHERE route = 'single')")},
{model_scores_cte("production")}
SELECT request_id, if(pred = 1, 'Poisonous', 'Edible') AS prediction_label,
       proba_1 AS prediction_probability, 'boosted_trees' AS model_type,
       {", ".join((*SERVED_CATEGORIES, *MEASUREMENTS))}, {expand_template("@::BOOLEAN AS @", FLAGS)},
       received_at AS created_at
FROM production JOIN observations USING (row_key)
"""

COPIED_LOG = f"""
SELECT request_id AS id, * EXCLUDE (request_id),
       to_timestamp((epoch_us(created_at) + 86399999999) // 86400000000 * 86400) AS copied_at
FROM ({PREDICTION_LOG})
"""
