"""DuckDB SQL reference queries for the `ingestion` jobs."""

from hyphae.plans.shared_sql import (
    FILE_RECORDS,
    expand_template,
    matching_condition_names,
    parse_plain_decimal,
)
from hyphae.schema import FLAGS, MEASUREMENTS, TEXT_FEATURES

STAGED_RECORDS = f"WITH {FILE_RECORDS} FROM records"

_FAILED_CHECKS = matching_condition_names(
    enough_columns="n_columns < 6",
    enough_rows="n_rows < 101",
    has_class_column="NOT coalesce(list_has_any(names, ['class', 'class_encoded']), false)",
    not_empty="n_rows = 0",
    reasonable_size="n_rows > 100000",
)
_TARGETS = ("class_encoded", "class", "edible", "target")

FILE_GATE = f"""
WITH {FILE_RECORDS},
counted AS (
    SELECT file_id, encoding, delimiter, names, coalesce(len(names), 0)::INT AS n_columns,
           count(*) FILTER (line_no > 1 AND len(fields) = len(names)) AS n_rows,
           count(*) FILTER (len(fields) <> len(names)) AS n_bad_lines,
           coalesce(sum(len(list_filter(fields, lambda field: field = '')))
               FILTER (line_no > 1 AND len(fields) = len(names)), 0)::BIGINT AS n_empty_fields,
           CASE {expand_template("WHEN list_contains(names, '@') THEN '@'", _TARGETS, " ")} END
               AS target_column
    FROM files LEFT JOIN headers USING (file_id) LEFT JOIN lines USING (file_id)
    GROUP BY file_id, encoding, delimiter, names
)
SELECT *, failed_checks = [] AS passed
FROM (SELECT * EXCLUDE (names), {_FAILED_CHECKS} AS failed_checks FROM counted)
"""

FILE_SCHEMAS = rf"""
WITH {FILE_RECORDS},
header_fields AS (
    SELECT file_id, generate_subscripts(raw_names, 1)::INT AS column_no,
           unnest(raw_names) AS raw_name
    FROM headers
),
filled AS (
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
        FROM record_fields
    )
    WHERE field <> ''
)
SELECT file_id, column_no, raw_name, lower(replace(trim(raw_name, ' '), '-', '_')) AS column_name,
       trim(regexp_replace(raw_name, '[^\pL\pN_]+', '_', 'g'), '_') AS word_name,
       count(field) AS n_filled,
       CASE WHEN n_filled = 0 THEN 'empty'
            WHEN count({parse_plain_decimal("field")}) < n_filled THEN 'string'
            WHEN bool_or(contains(field, '.')) THEN 'double'
            ELSE 'integer' END AS inferred_type
FROM header_fields LEFT JOIN filled USING (file_id, column_no)
GROUP BY file_id, column_no, raw_name
"""

STANDARDIZED_LINES = f"""
WITH {FILE_RECORDS},
kept AS (
    SELECT file_id, line_no, fields FROM record_fields
    UNION ALL
    SELECT file_id, 1, list_transform(raw_names, lambda name: regexp_replace(
        replace(trim(name, ' '), '-', '_'), '^does_bruise_bleed$', 'does_bruise_or_bleed'))
    FROM headers
)
SELECT file_id, line_no, array_to_string(list_transform(fields, lambda field: if(
           regexp_matches(field, '[,"]'), '"' || replace(field, '"', '""') || '"', field
       )), ',') AS line
FROM kept
"""

_FLAG_WORDS = ("t", "true", "yes", "y", "1", "f", "false", "no", "n", "0")
_VIOLATIONS = matching_condition_names(
    class_set="coalesce(lower(class_label), '') NOT IN ('e', 'edible', 'p', 'poison', 'poisonous')",
    flag_set=expand_template(f"lower(@) NOT IN {_FLAG_WORDS}", FLAGS, " OR "),
    measure_type=expand_template(
        f"(@ IS NOT NULL AND {parse_plain_decimal('@')} IS NULL)", MEASUREMENTS, " OR "
    ),
    measure_range=expand_template(
        f"{parse_plain_decimal('@')} < 0 OR {parse_plain_decimal('@')} >= 10000",
        MEASUREMENTS,
        " OR ",
    ),
    too_long=expand_template("length(@) > 50", TEXT_FEATURES, " OR "),
)

RECORD_VALIDATION_RESULTS = f"""
WITH {FILE_RECORDS}
SELECT *, violations = [] AS promoted
FROM (
    SELECT file_id, line_no, {_VIOLATIONS} AS violations
    FROM text_records WHERE list_has_all(names, {["class", *MEASUREMENTS]})
)
"""
