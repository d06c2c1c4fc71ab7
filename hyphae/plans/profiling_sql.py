"""DuckDB SQL reference queries for the `profiling` jobs."""

from hyphae.plans.shared_sql import (
    LABEL,
    PREDICTIONS,
    unpivot_columns,
    expand_template,
    matching_condition_names,
    safe_divide,
)
from hyphae.schema import (
    DENSE_FEATURES,
    FEATURES,
    FLAGS,
    MEASUREMENTS,
    SERVED_CATEGORIES,
    TEXT_COLUMNS,
)

_UNION_ALL = " UNION ALL BY NAME "
_N_PRESENT = "count(*) FILTER (trim(@::VARCHAR, ' ') NOT IN ('', 'nan', '?'))"
_IMPUTED_COLUMNS = ("cap_surface", "gill_attachment", "ring_type", *FLAGS)
_UNIMPUTED_COLUMNS = [name for name in DENSE_FEATURES if name not in _IMPUTED_COLUMNS]
_EMPTY_COLUMNS = matching_condition_names(
    **{name: expand_template(f"{_N_PRESENT} = 0", [name]) for name in FEATURES}
)
_MISSING_COUNTS = f"""
    SELECT '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_null,
           count(@) - {_N_PRESENT} AS n_placeholder
    FROM specimens"""

NULL_COUNTS = f"""
WITH counted AS ({expand_template(_MISSING_COUNTS, (*FEATURES, "class_label"), _UNION_ALL)})
SELECT *, {safe_divide("100 * n_null", "n_rows")} AS null_pct,
       (row_number() OVER (ORDER BY n_null DESC, column_name))::INT AS null_rank
FROM counted
"""

COMPLETENESS = f"""
SELECT data_version, count(*) AS n_rows,
       ({expand_template(_N_PRESENT, FEATURES, " + ")}) / (20 * n_rows) AS completeness_before,
       ({expand_template(_N_PRESENT, _UNIMPUTED_COLUMNS, " + ")} + 5 * n_rows) / (14 * n_rows) AS completeness_after,
       {_EMPTY_COLUMNS} AS empty_columns
FROM specimens GROUP BY data_version
"""

MISSING_PATTERNS = f"""
SELECT coalesce(array_to_string(missing, ','), '') AS pattern, len(missing)::INT AS n_missing,
       count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
       count(DISTINCT data_version) AS n_versions
FROM (
    SELECT data_version, {matching_condition_names(**{name: f"{name} IS NULL" for name in FEATURES})} AS missing
    FROM specimens
)
GROUP BY missing
"""

CATEGORY_COUNTS = f"""
SELECT feature AS column_name, value AS category, count(*) AS n_rows,
       nullif(count(value), 0) / sum(count(value)) OVER (PARTITION BY feature) AS share,
       (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, value NULLS LAST))::INT
           AS frequency_rank
FROM ({unpivot_columns("specimens", TEXT_COLUMNS)}) GROUP BY feature, value
"""

_TEXT_SUMMARY = """
SELECT '@' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
       first(@ ORDER BY n DESC, @) AS top_value, max(n) AS top_count
FROM (SELECT @, count(*) AS n FROM specimens WHERE @ IS NOT NULL GROUP BY @)"""
_NUMBER_SUMMARY = """
SELECT '@' AS column_name, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM (SELECT @::DOUBLE AS x FROM specimens)"""

COLUMN_SUMMARIES = (
    expand_template(_TEXT_SUMMARY, TEXT_COLUMNS, _UNION_ALL)
    + _UNION_ALL
    + expand_template(_NUMBER_SUMMARY, MEASUREMENTS, _UNION_ALL)
)

# Scale measurements by 1e6 and cast to integers so that binning is exact.
HISTOGRAMS = f"""
WITH measured AS (
    FROM ({unpivot_columns("specimens", MEASUREMENTS, value="(@::DECIMAL(18, 6) * 1000000)::BIGINT")})
    WHERE value IS NOT NULL
),
spans AS (
    SELECT feature, if(min(value) = max(value), 500000, 0) AS margin,
           min(value) - margin AS low, max(value) + margin - low AS width
    FROM measured GROUP BY feature
),
counted AS (
    SELECT feature, least(30 * (value - low) // width, 29) AS bin_no, count(*) AS n
    FROM measured JOIN spans USING (feature) GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, (low + bin_no * width / 30) / 1e6 AS bin_low,
       (low + (bin_no + 1) * width / 30) / 1e6 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) LEFT JOIN counted USING (feature, bin_no)
"""

TRAINING_DATA_CHECKS = f"""
SELECT experiment_id, count(*) AS n_rows, 100 * sum(n_null) / (14 * n_rows) AS null_pct,
       avg({LABEL}) AS poisonous_share, n_rows >= 100 AND 5 * sum(n_null) < 14 * n_rows AS ok
FROM split_members
JOIN (SELECT *, {expand_template("(@ IS NULL)::INT", DENSE_FEATURES, " + ")} AS n_null FROM specimens) s
    ON s.id = feature_id
WHERE split_name = 'train' AND experiment_id IS NOT NULL GROUP BY experiment_id
"""

_RANGE_CHECK = """
SELECT day, '@' AS feature, count(*) AS n_rows, count(*) - count(@) AS n_null,
       count(*) FILTER (NOT isfinite(@)) AS n_nonfinite,
       count(*) FILTER (isfinite(@) AND (@ BETWEEN (SELECT min(@)::DOUBLE FROM specimens)
           AND (SELECT max(@)::DOUBLE FROM specimens)) IS NOT TRUE) AS n_unexpected
FROM logs GROUP BY day"""
_VALUE_CHECK = """
SELECT day, '@' AS feature, count(*) AS n_rows, count(*) - count(@) AS n_null, 0 AS n_nonfinite,
       count(@) - count(*) FILTER (@ IN (SELECT @ FROM specimens)) AS n_unexpected
FROM logs GROUP BY day"""

EXPECTATION_RESULTS = f"""
WITH {PREDICTIONS}
SELECT *, n_nonfinite = 0 AND n_unexpected = 0 AS success
FROM ({expand_template(_RANGE_CHECK, MEASUREMENTS, _UNION_ALL)} {_UNION_ALL} {expand_template(_VALUE_CHECK, SERVED_CATEGORIES, _UNION_ALL)})
"""
