"""DuckDB SQL reference queries for the `preparation` jobs."""

from hyphae.plans.shared_sql import (
    EXPERIMENT_SETS,
    PREDICTIONS,
    unpivot_columns,
    expand_template,
    matching_condition_names,
    unpivot_text_columns,
)
from hyphae.schema import (
    FEATURES,
    FLAGS,
    MEASUREMENTS,
    SERVED_CATEGORIES,
    TEXT_COLUMNS,
    TEXT_FEATURES,
)

_BASIC_CATEGORIES = ("cap_shape", "cap_color", "habitat", *FLAGS)
_POOLED_COLUMNS = [name for name in SERVED_CATEGORIES if name != "gill_attachment"]
_SAFE_STDDEV = "if(min(@) = max(@), 1, stddev_pop(@))"


def _mode(source: str) -> str:
    return f"(SELECT @ FROM {source} WHERE @ IS NOT NULL GROUP BY @ ORDER BY -count(*), @ LIMIT 1)"


MODE_MEDIAN_FILLED = f"""
WITH gapped AS (
    SELECT id, {expand_template("@::DOUBLE AS @", MEASUREMENTS)}, {expand_template("nullif(@, '?') AS @", TEXT_FEATURES)}
    FROM specimens
),
with_fills AS (
    SELECT *, {expand_template("(SELECT median(@) FROM gapped) AS @_fill", MEASUREMENTS)},
           {expand_template(_mode("gapped") + " AS @_fill", TEXT_FEATURES)}
    FROM gapped
)
SELECT id, {expand_template("coalesce(@, @_fill) AS @", FEATURES)},
       {expand_template("(with_fills.@ IS NULL AND @_fill IS NOT NULL)::INT", FEATURES, " + ")} AS n_filled
FROM with_fills
"""

BASIC_MATRIX = f"""
SELECT * REPLACE (list_sort(list_filter(dummies, lambda name: name IS NOT NULL)) AS dummies)
FROM (
    SELECT id, {expand_template("coalesce(@::DOUBLE, avg(@) OVER ()) AS @", MEASUREMENTS)},
           [{expand_template("if(@ > min(@) OVER (), '@_' || @, NULL)", _BASIC_CATEGORIES)}] AS dummies,
           (3 + {expand_template("greatest(count(DISTINCT @) OVER () - 1, 0)", _BASIC_CATEGORIES, " + ")})::INT
               AS n_features
    FROM specimens
)
"""

RARE_CATEGORIES = f"""
SELECT feature AS column_name, value AS category, count(*) AS n_rows, n_rows < 1000 AS is_rare,
       if(is_rare, 'Other', value) AS mapped_to,
       (sum(n_rows) OVER (PARTITION BY feature, mapped_to))::BIGINT AS n_rows_after
FROM ({unpivot_columns("specimens", _POOLED_COLUMNS)}) GROUP BY feature, value
"""

_IS_OUTLIER = "min(@) OVER own < max(@) OVER own AND abs(@ - avg(@) OVER own) >= 2.5 * stddev_pop(@) OVER own"

OUTLIERS_BY_VERSION = f"""
WITH checked AS (
    SELECT id, data_version, {expand_template(_IS_OUTLIER + " AS @", MEASUREMENTS)}
    FROM specimens WINDOW own AS (PARTITION BY data_version)
)
SELECT *, outlying_columns = [] AS kept
FROM (
    SELECT id, data_version,
           {matching_condition_names(**{name: name for name in MEASUREMENTS})} AS outlying_columns
    FROM checked
)
"""

LABEL_CODES = f"""
SELECT feature AS column_name, value AS category,
       (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code
FROM ({unpivot_text_columns("specimens", columns=TEXT_COLUMNS)}) GROUP BY feature, value
"""

_CODE = "(SELECT code FROM codes WHERE column_name = '@' AND category = @)"
_MEDIAN = "(SELECT median(@::DOUBLE) FROM specimens)"
_MEDIAN_FILLED = f"if(isfinite(@::DOUBLE), @::DOUBLE, {_MEDIAN}) AS @"
_SCALED = (
    f"(@ - (SELECT avg(@) FROM stored)) / (SELECT {_SAFE_STDDEV} FROM stored) AS @"
)

FITTED_STATE_APPLIED = f"""
WITH {PREDICTIONS}, codes AS ({LABEL_CODES}),
stored AS (SELECT {expand_template(_MEDIAN_FILLED, MEASUREMENTS)} FROM specimens),
filled AS (
    SELECT id, {expand_template(_MEDIAN_FILLED, MEASUREMENTS)},
           {expand_template(f"coalesce(@, {_mode('specimens')}) AS @", SERVED_CATEGORIES)}
    FROM logs
),
coded AS (SELECT *, {expand_template(_CODE + " AS @_code", SERVED_CATEGORIES)} FROM filled)
SELECT id, {expand_template("coalesce(@_code, 0) AS @", SERVED_CATEGORIES)}, {expand_template(_SCALED, MEASUREMENTS)},
       {expand_template("(coded.@ IS NOT NULL AND @_code IS NULL)::INT", SERVED_CATEGORIES, " + ")} AS n_unseen
FROM coded
"""

SCALED_TEST_ROWS = f"""
WITH {EXPERIMENT_SETS},
moments AS (
    SELECT experiment_id, {expand_template(f"avg(@) AS @_mean, {_SAFE_STDDEV} AS @_deviation", MEASUREMENTS)}
    FROM experiment_sets WHERE split_name = 'train' GROUP BY experiment_id
),
scaled AS (
    SELECT experiment_id, id, {expand_template("(@ - @_mean) / @_deviation AS @", MEASUREMENTS)}
    FROM experiment_sets LEFT JOIN moments USING (experiment_id) WHERE split_name = 'test'
)
SELECT experiment_id, id AS feature_id, {expand_template("if(abs(@) < 1e-9, 0, @) AS @", MEASUREMENTS)}
FROM scaled
"""
