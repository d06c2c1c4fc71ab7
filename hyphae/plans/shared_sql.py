"""Fragments of DuckDB SQL from which the `*_sql` modules state what each job returns.

The statements are written for plainness, not for speed, and share no logic with the jobs.
"""

from collections.abc import Iterable

from hyphae.schema import FEATURES, FLAGS, MEASUREMENTS, SERVED_CATEGORIES


def expand_template(template: str, names: Iterable[str], between: str = ", ") -> str:
    """The template once per name, with the name in place of every `@`."""
    return between.join(template.replace("@", name) for name in names)


def utc_date(moment: str) -> str:
    """The UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({moment}))::DATE"


def safe_divide(numerator: str, denominator: str) -> str:
    """A quotient that is 0 where the denominator is."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def parse_plain_decimal(text: str) -> str:
    """The double that a plain decimal number spells; null for any other text."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    is_plain = f"regexp_full_match(trim({text}, ' '), '{pattern}')"
    return f"if({is_plain}, try_cast({text} AS DOUBLE), NULL)"


def matching_condition_names(**conditions: str) -> str:
    """The sorted list of the names whose condition is true."""
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"list_sort(list_filter([{names}], lambda name: name IS NOT NULL))"


def parse_strict_json(text: str) -> str:
    """The text as JSON, or null. DuckDB alone would let NaN and trailing commas pass."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_lenient = rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"if(json_valid({text}) AND NOT {is_lenient}, {text}, NULL)::JSON"


def parse_json_number(value: str) -> str:
    """A JSON number as a double; null for any other JSON value."""
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {value}, NULL)::DOUBLE"


def unpivot_columns(
    source: str, columns: Iterable[str], keep: str = "", value: str = "@"
) -> str:
    """One row of `feature` and `value` per cell, null ones included."""
    return expand_template(
        f"SELECT '@' AS feature, {value} AS value, {keep} FROM {source}",
        columns,
        " UNION ALL ",
    )


def numbers(source: str, keep: str = "") -> str:
    """`cells` of the finite measurements."""
    return f"FROM ({unpivot_columns(source, MEASUREMENTS, keep, '@::DOUBLE')}) WHERE isfinite(value)"


def unpivot_text_columns(
    source: str, keep: str = "", columns: Iterable[str] = SERVED_CATEGORIES
) -> str:
    """`cells` of text that is not null."""
    return f"FROM ({unpivot_columns(source, columns, keep)}) WHERE value IS NOT NULL"


def auc(source: str, by: str) -> str:
    """The area under each group's ROC curve, from the mean ranks of its positives."""
    return f"""
    SELECT {by}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
           (sum(label * mean_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY p)
                  + (count(*) OVER (PARTITION BY {by}, p) - 1) / 2 AS mean_rank
        FROM {source} WHERE p IS NOT NULL
    )
    GROUP BY {by}"""


def model_inputs_cte(source: str) -> str:
    """`inputs`: the value `x` of every model feature for each `row_key` of raw rows."""
    return f"""
inputs AS (
    SELECT row_key, feature_name, CASE feature_kind
        WHEN 'dummy' THEN (value IS NOT DISTINCT FROM category)::DOUBLE
        WHEN 'measure' THEN coalesce(try_cast(value AS DOUBLE), fill_value)
        ELSE CASE WHEN lower(value) IN ('t', 'true', 'yes', 'y', '1') THEN 1
                  WHEN lower(value) IN ('f', 'false', 'no', 'n', '0') THEN 0
                  ELSE fill_value END
        END AS x
    FROM ({unpivot_columns(source, RAW_INPUTS, "row_key", "@::VARCHAR")})
    JOIN model_features ON source_column = feature
)"""


def model_scores_cte(stage: str) -> str:
    """A table named for the stage, with what its saved model makes of each row of `inputs`."""
    return f"""
{stage} AS (
    WITH RECURSIVE nodes AS (FROM model_nodes WHERE model_stage = '{stage}'),
    visited AS (
        SELECT row_key, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 1 AS node_no
        FROM (SELECT DISTINCT row_key FROM inputs)
        UNION ALL
        SELECT row_key, tree_no, if(x < threshold, 2 * node_no, 2 * node_no + 1)
        FROM visited JOIN nodes USING (tree_no, node_no) JOIN inputs USING (row_key, feature_name)
        WHERE NOT is_leaf
    )
    SELECT row_key, (sum(leaf_value) > 0)::INT AS pred,
           1 / (1 + exp(-sum(leaf_value))) AS proba_1, 1 - proba_1 AS proba_0
    FROM visited JOIN nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY row_key
)"""


def _split_fields(line: str, delimiter: str) -> str:
    quoted = '"((?:[^"]|"")*)"?'
    pattern = f"{delimiter}((?:{quoted})?[^{delimiter}]*)"
    inside, after = (
        f"regexp_extract(field, '(?s)^{quoted}(.*)', {group})" for group in (1, 2)
    )
    return f"""list_transform(
        regexp_extract_all('{delimiter}' || {line}, '{pattern}', 1),
        lambda field: if(field LIKE '"%', replace({inside}, '""', '"') || {after}, field))"""


RAW_INPUTS = (*SERVED_CATEGORIES, "season", *MEASUREMENTS, *FLAGS)
LABEL = "coalesce(lower(class_label) IN ('p', 'poison', 'poisonous'), false)::INT"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND pred = 1) AS tp,
    count(*) FILTER (label = 0 AND pred = 1) AS fp,
    count(*) FILTER (label = 0 AND pred = 0) AS tn,
    count(*) FILTER (label = 1 AND pred = 0) AS fn"""

PREDICTIONS = f"""
logs AS (
    SELECT DISTINCT *, {utc_date("created_at")} AS day, ground_truth AS label,
           (prediction_label = 'Poisonous')::INT AS pred,
           if(prediction_probability BETWEEN 0 AND 1, prediction_probability, NULL) AS p
    FROM prediction_logs
),
judged AS (FROM logs WHERE label IN (0, 1)),
versioned AS (FROM judged WHERE model_version IS NOT NULL)"""

EXPERIMENT_SETS = """
experiment_sets AS (
    SELECT DISTINCT experiment_id, split_name, s.*
    FROM split_members JOIN specimens s ON s.id = feature_id
    WHERE experiment_id IS NOT NULL AND split_name IN ('train', 'test')
)"""

LARGEST_EXPERIMENT = """(
    SELECT experiment_id FROM split_members WHERE experiment_id IS NOT NULL
    GROUP BY experiment_id ORDER BY count(*) DESC, experiment_id LIMIT 1
)"""

_DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t"}
_DETECT_DELIMITER_CASES = " ".join(
    f"WHEN len({_split_fields('all_lines[1]', sign)}) > 1 THEN '{name}'"
    for name, sign in _DELIMITERS.items()
)
_SPLIT_FIELDS_CASES = " ".join(
    f"WHEN '{name}' THEN {_split_fields('line', sign)}"
    for name, sign in _DELIMITERS.items()
)

FILE_RECORDS = rf"""
decoded AS (
    SELECT file_id, file_name, try(decode(file_bytes)) AS as_utf8,
           regexp_extract_all(hex(file_bytes), '..') AS byte_values
    FROM raw_files
),
split_files AS (
    SELECT file_id, file_name, if(as_utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
           regexp_split_to_array(coalesce(
               regexp_replace(as_utf8, '^\x{{FEFF}}', ''),
               array_to_string(list_transform(byte_values, lambda b: chr(('0x' || b)::INT)), '')
           ), '\r?\n') AS all_lines
    FROM decoded
),
files AS (SELECT *, CASE {_DETECT_DELIMITER_CASES} END AS delimiter FROM split_files),
lines AS (
    SELECT file_id, line_no::INT AS line_no, CASE delimiter {_SPLIT_FIELDS_CASES} END AS fields
    FROM (
        SELECT file_id, delimiter, unnest(all_lines) AS line,
               generate_subscripts(all_lines, 1) AS line_no
        FROM files WHERE delimiter IS NOT NULL
    )
    WHERE line <> ''
),
headers AS (
    SELECT file_id, fields AS raw_names, list_transform(fields, lambda name: regexp_replace(
               lower(replace(trim(name, ' '), '-', '_')),
               '^does_bruise_bleed$', 'does_bruise_or_bleed')) AS names
    FROM lines WHERE line_no = 1
),
record_fields AS (
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(names)
),
text_records AS (
    SELECT file_id, line_no, names,
           nullif(fields[list_position(names, 'class')], '') AS class_label,
           {expand_template("nullif(fields[list_position(names, '@')], '') AS @", FEATURES)}
    FROM record_fields
),
records AS (
    SELECT * EXCLUDE (names) REPLACE ({expand_template(parse_plain_decimal("@") + " AS @", MEASUREMENTS)})
    FROM text_records
)"""

REQUEST_ITEMS = f"""
documents AS (
    SELECT request_id, route, received_at, {parse_strict_json("body")} AS document
    FROM (SELECT DISTINCT * FROM predict_requests)
),
requests AS (
    SELECT *, CASE
        WHEN route = 'single' THEN [document]
        WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN NULL
        WHEN route = 'raw_batch' THEN json_extract(document, '$.items[*]')
        WHEN route = 'encoded_batch' THEN list_transform(
            json_extract(document, '$.items[*]'), lambda item: json_extract(item, '$.features'))
        END AS listed
    FROM documents
),
items AS (
    SELECT request_id, route, received_at, unnest(listed) AS item,
           generate_subscripts(listed, 1)::INT - 1 AS item_no
    FROM requests
),
given AS (
    SELECT request_id, route, item_no, e.key, e.type, json_extract_string(e.value, '$') AS value
    FROM items, json_each(item) e WHERE json_type(item) = 'OBJECT'
),
invalid AS (
    SELECT request_id FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT request_id FROM given WHERE type <> 'NULL' AND CASE
        WHEN key IN {MEASUREMENTS} AND type = 'VARCHAR' THEN {parse_plain_decimal("value")} IS NULL
        WHEN route = 'encoded_batch' THEN key IN (SELECT feature_name FROM model_features)
            AND type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
        WHEN key IN {MEASUREMENTS} THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN key IN {FLAGS} THEN type <> if(route = 'single', 'BOOLEAN', 'VARCHAR')
        WHEN key IN {SERVED_CATEGORIES} OR (key = 'season' AND route = 'raw_batch')
            THEN type <> 'VARCHAR'
        END
),
valid_items AS (
    SELECT *, [request_id, item_no] AS row_key FROM items ANTI JOIN invalid USING (request_id)
),
observations AS (
    SELECT row_key, request_id, route, received_at, item_no,
           {expand_template("json_extract_string(item, '$.@') AS @", (*SERVED_CATEGORIES, *FLAGS))},
           {expand_template("try_cast(json_extract_string(item, '$.@') AS DOUBLE) AS @", MEASUREMENTS)},
           if(route = 'raw_batch', json_extract_string(item, '$.season'), NULL) AS season
    FROM valid_items
)"""

REGISTRY_CALLS = """
calls AS (
    SELECT *, row_number() OVER (ORDER BY event_at, event_id) AS turn
    FROM (SELECT DISTINCT * FROM registry_events)
),
registrations AS (FROM calls WHERE event_kind = 'register' AND model_version IS NOT NULL),
named_promotions AS (
    FROM calls c WHERE event_kind IN ('staging', 'production') AND EXISTS (
        FROM registrations r
        WHERE r.model_name = c.model_name AND r.model_version = c.model_version AND r.turn < c.turn)
),
promotions AS (
    FROM named_promotions
    UNION ALL
    SELECT c.* REPLACE (s.model_version AS model_version)
    FROM calls c ASOF JOIN (FROM named_promotions WHERE event_kind = 'staging') s
        ON s.model_name = c.model_name AND s.turn < c.turn
    WHERE c.event_kind = 'production' AND c.model_version IS NULL
),
pointers AS (
    FROM promotions QUALIFY turn = max(turn) OVER (PARTITION BY model_name, event_kind)
),
last_registrations AS (
    FROM registrations QUALIFY turn = max(turn) OVER (PARTITION BY model_name, model_version)
)"""
