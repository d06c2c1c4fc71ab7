"""Split and join delimited lines, with the input delimiter supplied as a column.

Spark's CSV functions require a fixed delimiter and schema, but both vary between input files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Supported delimiters, in detection order.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t"}

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def _unquote_field(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def _split_raw_fields(line: Column, delimiter: Column) -> Column:
    field_pattern = format_string(
        f'%1$s((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^%1$s]*+)', delimiter
    )
    return regexp_extract_all(concat(delimiter, line), field_pattern, 1)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields. A field starting with a double quote may contain the delimiter."""
    quote_aware_fields = transform(_split_raw_fields(line, delimiter), _unquote_field)
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, delimiter)
    )


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count the fields `split_fields` would return, at a fraction of the cost."""
    n_delimiters = octet_length(line) - octet_length(replace(line, delimiter))
    quote_aware_count = array_size(_split_raw_fields(line, delimiter))
    return when(line.contains('"'), quote_aware_count).otherwise(n_delimiters + 1)


def detect_delimiter(header: Column) -> Column:
    """Return the first supported delimiter that splits the header, or null if none does."""
    candidates = DELIMITERS.values()
    return coalesce(
        *(when(count_fields(header, lit(sep)) > 1, sep) for sep in candidates)
    )


def delimiter_name(delimiter: Column) -> Column:
    """Return the name of a delimiter, such as `comma`."""
    return coalesce(*(when(delimiter == sep, name) for name, sep in DELIMITERS.items()))


def join_fields(fields: Column) -> Column:
    """Join fields into a comma-separated line, quoting only where necessary."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.contains(",") | field.contains('"'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",")
