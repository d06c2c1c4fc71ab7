"""Standard scaling and z-score outlier detection using the mean and population standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnan,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from hyphae.functions.values import finite_or_null, true_condition_names
from hyphae.operators.joins import Lookup

Z_SCORE_THRESHOLD = 2.5
RATIO_EPSILON = 1e-8

# Floating-point error can put a z-score that is exactly at the threshold this far below it.
_FLOAT_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """A column's mean and population standard deviation, as literals or column expressions."""

    mean: Column | float | None
    deviation: Column | float | None

    @classmethod
    def joined(cls, name: str) -> "Moments":
        """Reference the mean and standard deviation columns produced by `group_moments`."""
        return cls(col(f"{name}_mean"), col(f"{name}_deviation"))

    @classmethod
    def among(cls, stats: Row, name: str) -> "Moments":
        """Read a column's moments from a row of `moment_aggregates` results."""
        return cls(stats[f"{name}_mean"], stats[f"{name}_deviation"])

    def standardize(self, value: Column) -> Column:
        """Return the value's z-score; a constant column is centred but not scaled."""
        stddev = lit(self.deviation).cast("double")
        divisor = when(stddev == 0, 1.0).otherwise(stddev)
        return (value.cast("double") - lit(self.mean)) / divisor

    def is_outlying(
        self, value: Column, threshold: float = Z_SCORE_THRESHOLD
    ) -> Column:
        """Check whether |z-score| >= `threshold`; false for nulls, NaNs and constant columns."""
        is_outlier = (lit(self.deviation) > 0) & (
            F.abs(self.standardize(value)) >= threshold - _FLOAT_TOLERANCE
        )
        return coalesce(is_outlier & ~isnan(value), lit(False))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build `<column>_mean` and `<column>_deviation` aggregates over each column's finite values.

    Constant columns are detected by min == max so that their standard deviation is exactly 0.
    """
    aggregates = []
    for name in columns:
        value = finite_or_null(name)
        is_constant = F.min(value) == F.max(value)
        aggregates += [
            when(is_constant, F.min(value)).otherwise(avg(value)).alias(f"{name}_mean"),
            when(is_constant, 0.0)
            .otherwise(stddev_pop(value))
            .alias(f"{name}_deviation"),
        ]
    return aggregates


def group_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `moment_aggregates` for each group."""
    return df.groupBy(*group_cols).agg(*moment_aggregates(columns))


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's global mean and standard deviation in a single pass."""
    if not columns:
        return {}
    stats = group_moments(df, [], columns).first()
    return {name: Moments.among(stats, name) for name in columns}


def standardize(df: DataFrame, moments: Mapping[str, Moments]) -> DataFrame:
    """Centre and scale the columns listed in `moments`."""
    return df.withColumns(
        {name: m.standardize(col(name)) for name, m in moments.items()}
    )


def drop_outliers(
    df: DataFrame,
    moments: Mapping[str, Moments],
    threshold: float = Z_SCORE_THRESHOLD,
    keep_nulls: bool = True,
) -> DataFrame:
    """Drop rows with an outlier in any `moments` column, or a null unless `keep_nulls` is set."""
    for name, column_moments in moments.items():
        df = df.filter(~column_moments.is_outlying(col(name), threshold))
    return df if keep_nulls else df.dropna(subset=list(moments))


def flag_outliers_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Add `outlying_columns`, listing the columns in which a row is an outlier within its group."""
    joined = Lookup(group_moments(df, group_cols, columns)).join(df, group_cols)
    outlier_flags = {
        name: Moments.joined(name).is_outlying(col(name), threshold) for name in columns
    }
    return joined.select(
        *df.columns, true_condition_names(outlier_flags).alias("outlying_columns")
    )


def with_derived_features(df: DataFrame, epsilon: float = RATIO_EPSILON) -> DataFrame:
    """Add the cap-to-stem ratio and a proxy for stem volume."""
    return df.withColumns(
        {
            "cap_to_stem_ratio": try_divide(
                "cap_diameter", col("stem_height") + epsilon
            ),
            "stem_volume_proxy": col("stem_width") * col("stem_height"),
        }
    )
