"""Column expressions for parsing labels, flags, numbers, missing-value placeholders and dates."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    lower,
    timestamp_seconds,
    trim,
    unix_date,
    unix_seconds,
    when,
)

# Accepted lowercase values for class labels and boolean flags.
POISONOUS_WORDS = ("p", "poison", "poisonous")
EDIBLE_WORDS = ("e", "edible")
TRUE_WORDS = ("t", "true", "yes", "y", "1")
FALSE_WORDS = ("f", "false", "no", "n", "0")

# Strings treated as missing values after trimming.
PLACEHOLDERS = ("", "nan", "?")

_PLAIN_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 10**6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(value) if isinstance(value, str) else value


def poisonous_label(class_text: Column | str) -> Column:
    """Encode a class label as 1 for poisonous and 0 for anything else, including null."""
    return when(lower(class_text).isin(*POISONOUS_WORDS), 1).otherwise(0)


def flag_value(flag: Column | str) -> Column:
    """Parse a boolean or boolean-like string as 1 or 0, returning null if unrecognized."""
    normalized = lower(as_column(flag).cast("string"))
    return when(normalized.isin(*TRUE_WORDS), 1).when(normalized.isin(*FALSE_WORDS), 0)


def is_placeholder(
    text: Column | str, placeholders: Iterable[str] = PLACEHOLDERS
) -> Column:
    """Check whether text is a non-null placeholder for a missing value."""
    return coalesce(trim(text).isin(*placeholders), lit(False))


def is_missing(
    text: Column | str, placeholders: Iterable[str] = PLACEHOLDERS
) -> Column:
    """Check whether text is null or a placeholder."""
    return isnull(text) | is_placeholder(text, placeholders)


def is_plain_number(text: Column | str) -> Column:
    """Check whether trimmed text is an optional sign and digits with at most one decimal point."""
    return as_column(text).rlike(_PLAIN_NUMBER_PATTERN)


def plain_number(text: Column | str) -> Column:
    """Parse a plain decimal as a double, returning null for values like `3,5`, `1e3` or `inf`."""
    return when(is_plain_number(text), as_column(text).try_cast("double"))


def finite_or_null(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = as_column(number).cast("double")
    return when(F.abs(value) < float("inf"), value)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array with the names of the conditions that are true."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names)).cast("array<string>")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns, lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum_columns(when(condition, 1).otherwise(0) for condition in conditions)


def any_true(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true for each row. Never returns null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))
