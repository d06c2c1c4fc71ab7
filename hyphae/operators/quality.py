"""Data quality checks: shape constraints, validation rules and expectations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    size,
    when,
    zeroifnull,
)

from hyphae.functions.metrics import safe_divide
from hyphae.functions.values import (
    EDIBLE_WORDS,
    POISONOUS_WORDS,
    any_true,
    count_true,
    finite_or_null,
    flag_value,
    is_plain_number,
    true_condition_names,
    plain_number,
)
from hyphae.operators.columns import (
    aggregate_and_explode,
    count_values,
    get_numeric_columns,
    record,
    unpivot_strings,
    unpivot_values,
)
from hyphae.schema import FLAGS, MEASUREMENTS, TEXT_FEATURES

# Limits of the store's column types: decimal(10,6) and strings of up to 50 characters.
MEASUREMENT_LIMIT = 10_000
TEXT_LIMIT = 50

# A valid training set has at least this many rows and less than this percentage of null cells.
MIN_TRAINING_ROWS = 100
MAX_TRAINING_NULL_PCT = 20


@dataclass(frozen=True)
class ShapeConstraints:
    """Row and column count constraints for a dataset; `max_rows=None` means no upper limit."""

    min_rows: int = 101
    min_columns: int = 6
    max_rows: int | None = 100_000

    def failed_checks(
        self, n_rows: Column, n_columns: Column, has_class: Column
    ) -> Column:
        """Return the sorted names of the checks that a dataset of this shape fails."""
        return true_condition_names(
            {
                "enough_columns": n_columns < self.min_columns,
                "enough_rows": n_rows < self.min_rows,
                "has_class_column": ~has_class,
                "not_empty": n_rows == 0,
                "reasonable_size": n_rows > lit(self.max_rows),
            }
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Return one row with the DataFrame's shape, its failed checks and whether it passed."""
        has_class = not {"class", "class_label", "class_encoded"}.isdisjoint(df.columns)
        n_rows = count("*")
        n_columns = lit(len(df.columns))
        return df.agg(
            n_rows.alias("n_rows"),
            n_columns.alias("n_columns"),
            self.failed_checks(n_rows, n_columns, lit(has_class)).alias(
                "failed_checks"
            ),
        ).withColumn("passed", size("failed_checks") == 0)


def observation_rules() -> dict[str, Column]:
    """Return the validation rules for raw string records; each is true when violated."""
    class_label = lower(coalesce("class_label", lit("")))
    measurements = [plain_number(name) for name in MEASUREMENTS]
    return {
        "class_set": ~class_label.isin(*EDIBLE_WORDS, *POISONOUS_WORDS),
        "flag_set": any_true(
            isnotnull(name) & flag_value(name).isNull() for name in FLAGS
        ),
        "measure_type": any_true(~is_plain_number(name) for name in MEASUREMENTS),
        "measure_range": any_true(
            (value < 0) | (value >= MEASUREMENT_LIMIT) for value in measurements
        ),
        "too_long": any_true(length(name) > TEXT_LIMIT for name in TEXT_FEATURES),
    }


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `violations`, the sorted names of the rules that each row violates."""
    return df.withColumn("violations", true_condition_names(rules))


def count_violations_per_rule(checked_df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Count the checked rows that violate each rule."""
    rule_stats = [
        record(
            rule=rule,
            n_violations=count_if(array_contains("violations", rule)),
            n_checked=count("*"),
        )
        for rule in sorted(rules)
    ]
    return aggregate_and_explode(checked_df, [], rule_stats)


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return count_true(isnull(name) for name in columns)


def check_training_data(
    df: DataFrame, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Report row count, null percentage, class balance and pass/fail from `label` and `n_null`."""
    n_rows = count("*")
    n_null = zeroifnull(F.sum("n_null"))
    n_cells = n_rows * n_features
    is_valid = (n_rows >= MIN_TRAINING_ROWS) & (
        n_null * 100 < n_cells * MAX_TRAINING_NULL_PCT
    )
    return df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        safe_divide(n_null * 100.0, n_cells).alias("null_pct"),
        avg("label").alias("poisonous_share"),
        is_valid.alias("ok"),
    )


def count_invalid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and non-finite values per numeric column, omitting columns with neither."""
    column_stats = [
        record(
            column_name=name,
            n_null=count_if(isnull(name)),
            n_nonfinite=count(name) - count(finite_or_null(name)),
        )
        for name in get_numeric_columns(df, columns)
    ]
    counts = aggregate_and_explode(df, [], column_stats)
    return counts.filter(col("n_null") + col("n_nonfinite") > 0)


def expected_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum and maximum finite value of each numeric column."""
    column_stats = [
        record(
            column_name=name,
            low=F.min(finite_or_null(name)),
            high=F.max(finite_or_null(name)),
        )
        for name in columns
    ]
    return aggregate_and_explode(df, [], column_stats)


def expected_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each string column."""
    return unpivot_strings(df, columns).distinct()


def check_expectations(
    df: DataFrame,
    by: Sequence[str],
    allowed_ranges: DataFrame,
    allowed_values: DataFrame,
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Count null, non-finite and unexpected values per group and feature."""
    value = col("value")
    is_numeric = ~col("column_name").isin(*categorical_columns)

    def classify_numeric(name: str, low: float | None, high: float | None) -> Column:
        return (
            when(col(name).between(lit(low), lit(high)), "expected")
            .when(finite_or_null(name).isNotNull(), "unexpected")
            .when(isnotnull(name), "nonfinite")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    # Map numeric values to status labels so that a single value count covers all features.
    feature_exprs = {
        bounds.column_name: classify_numeric(*bounds)
        for bounds in allowed_ranges.collect()
    }
    feature_exprs |= {name: col(name) for name in categorical_columns}
    is_unknown = value.isNotNull() & isnull("known")
    is_unexpected = when(is_numeric, value == "unexpected").otherwise(is_unknown)
    return (
        count_values(unpivot_values(df, by, feature_exprs))
        .join(
            allowed_values.withColumn("known", lit(True)),
            ["column_name", "value"],
            "left",
        )
        .groupBy(*by, col("column_name").alias("feature"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(is_numeric & (value == "nonfinite")).alias("n_nonfinite"),
            count_rows_where(is_unexpected).alias("n_unexpected"),
        )
        .withColumn("success", col("n_nonfinite") + col("n_unexpected") == 0)
    )
