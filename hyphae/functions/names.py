"""Normalize column names, both as data (file headers) and in schemas."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    translate,
    trim,
    when,
)

# Maps header aliases to canonical column names.
ALIASES = {"does_bruise_bleed": "does_bruise_or_bleed"}

# Candidate names for the target column, most specific first.
TARGET_NAMES = ("class_encoded", "class", "edible", "target")

_DIGEST_DIGITS = 10


def replace_hyphens(name: Column) -> Column:
    """Trim a name and replace hyphens with underscores, preserving case."""
    return translate(trim(name), "-", "_")


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, replacing hyphens with underscores."""
    return lower(replace_hyphens(name))


def resolve_alias(name: Column) -> Column:
    """Map an alias to its canonical column name, leaving other names unchanged."""
    return coalesce(
        *(when(name == alias, canonical) for alias, canonical in ALIASES.items()), name
    )


def worded(name: Column) -> Column:
    """Replace each run of non-word characters with an underscore, then trim outer underscores."""
    return btrim(regexp_replace(name, r"[^\p{L}\p{N}_]+", "_"), lit("_"))


def tidy_name(name: str) -> str:
    """Apply the `normalize_name` and `resolve_alias` rules to a Python string."""
    normalized = name.strip(" ").replace("-", "_").lower()
    return ALIASES.get(normalized, normalized)


def word_name(name: str) -> str:
    """Apply the `worded` rules to a Python string."""
    return re.sub(r"\W+", "_", name).strip("_")


def to_safe_column_name(name: Column) -> Column:
    """Sanitize a feature name. A hash suffix avoids collisions from case or special characters."""
    sanitized = lower(regexp_replace(name, "[^0-9A-Za-z_]", "_"))
    digest = substring(sha2(name, 256), 1, _DIGEST_DIGITS)
    return when(sanitized == name, name).otherwise(concat_ws("_", sanitized, digest))


def storable_name(name: str) -> str:
    """Apply the `to_safe_column_name` rules to a Python string."""
    sanitized = re.sub("[^0-9A-Za-z_]", "_", name).lower()
    digest = hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_DIGITS]
    return name if sanitized == name else f"{sanitized}_{digest}"
