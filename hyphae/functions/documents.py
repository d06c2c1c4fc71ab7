"""Strict JSON parsing built on Spark's variant type, which preserves each value's JSON type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    map_filter,
    schema_of_variant,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hyphae.functions.values import as_column

# Spark type names for JSON scalars.
NULL = "VOID"
STRING_TYPE = "STRING"
BOOLEAN = "BOOLEAN"
NUMERIC_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def parse_json_document(text: Column | str) -> Column:
    """Parse the entire text as one JSON value, returning a variant or null if it is malformed.

    Spark stops parsing after the first value and would accept `{} junk`. To reject trailing
    content, the text is parsed as `[<text>, <hash of text>]`: the hash is at index 1 only if exactly
    one value precedes it. Duplicate keys require a session configured by `prepare`.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    pair = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def extract_if_valid(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(sentinel_matches, try_variant_get(parsed, "$[0]", "variant"))

    return get(transform(array(pair), extract_if_valid), 0)


def members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return value.try_cast("map<string,variant>")


def get_json_type(value: Column) -> Column:
    """Return a JSON value's type without precision or scale, or VOID if it is null or missing."""
    return coalesce(substring_index(schema_of_variant(value), "(", 1), lit(NULL))


def get_json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(get_json_type(value) == STRING_TYPE, value.try_cast("string"))


def get_json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers."""
    return when(get_json_type(value).isin(*NUMERIC_TYPES), value.try_cast("double"))


def numeric_members(text: Column | str) -> Column:
    """Return top-level numeric fields as a map, or null if the text is not a valid JSON object."""
    numbers = transform_values(
        members(parse_json_document(text)), lambda _, value: get_json_number(value)
    )
    return map_filter(numbers, lambda _, number: number.isNotNull())
