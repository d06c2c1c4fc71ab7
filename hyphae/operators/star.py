"""Star schema for the observations: one fact table and four dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, xxhash64

DIMENSIONS = {
    "cap": ("cap_shape", "cap_surface", "cap_color"),
    "gill": ("gill_attachment", "gill_spacing", "gill_color"),
    "stem": ("stem_root", "stem_surface", "stem_color"),
    "site": ("habitat", "season"),
}


def dimension_key(dimension: str) -> Column:
    """Hash the attributes into a stable surrogate key that fact rows can derive without a join.

    Spark's hash skips nulls, so a null indicator per attribute is hashed to preserve positions.
    """
    hash_inputs = [
        expr for name in DIMENSIONS[dimension] for expr in (isnull(name), col(name))
    ]
    return xxhash64(*hash_inputs).alias(f"{dimension}_key")


def build_dimension_table(specimens: DataFrame, dimension: str) -> DataFrame:
    """Return a dimension's distinct attribute combinations with their surrogate keys."""
    attributes = DIMENSIONS[dimension]
    return (
        specimens.select(*attributes)
        .distinct()
        .select(dimension_key(dimension), *attributes)
    )


def require_distinct_keys(df: DataFrame, dimension: str) -> None:
    """Raise on a hash collision so that distinct dimension rows are never silently merged."""
    if (
        not df.distinct()
        .groupBy(f"{dimension}_key")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError(
            f"two different rows of the {dimension} dimension share a key"
        )


def build_fact_table(specimens: DataFrame) -> DataFrame:
    """Replace the specimens' dimension attributes with surrogate keys."""
    attributes = [name for names in DIMENSIONS.values() for name in names]
    return specimens.select("*", *map(dimension_key, DIMENSIONS)).drop(*attributes)
