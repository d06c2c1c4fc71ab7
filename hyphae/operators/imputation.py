"""Impute missing values with a per-column constant or by sampling the column's observed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from hyphae.functions.draws import SEED, draw
from hyphae.functions.values import PLACEHOLDERS, finite_or_null, flag_value, is_missing
from hyphae.operators.columns import (
    count_values,
    get_numeric_columns,
    unpivot_strings,
    get_string_columns,
)
from hyphae.operators.joins import ColumnLookup
from hyphae.operators.ordering import ordered_scan
from hyphae.operators.profiling import (
    summarize_numeric_columns,
    summarize_string_columns,
)
from hyphae.session import run_concurrently

# Fallback fill value for columns with no observed values to sample from.
UNKNOWN = "Unknown"

FillValues = dict[str, str | float | None]


def _collect_fill_values(
    summary_df: DataFrame, statistic: str, columns: Sequence[str]
) -> FillValues:
    fill_values = (
        dict(summary_df.select("column_name", statistic).collect()) if columns else {}
    )
    return {name: fill_values.get(name) for name in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mode of each string column, taking the first value on a tie."""
    summary_df = summarize_string_columns(count_values(unpivot_strings(df, columns)))
    return _collect_fill_values(summary_df, "top_value", columns)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median of each numeric column."""
    return (
        _collect_fill_values(summarize_numeric_columns(df, columns), "q50", columns)
        if columns
        else {}
    )


def fit_means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mean of each numeric column."""
    means = [avg(finite_or_null(name)).alias(name) for name in columns]
    return df.agg(*means).first().asDict() if columns else {}


def fit_modes_and_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mode of each string column and the median of each numeric column."""
    modes, medians = run_concurrently(
        lambda: fit_modes(df, get_string_columns(df, columns)),
        lambda: fit_medians(df, get_numeric_columns(df, columns)),
    )
    return modes | medians


def flag_mode(column: str) -> Column:
    """Build an aggregate for the mode (1 or 0) of a flag's recognized values; ties return 0."""
    return (zeroifnull(F.sum(flag_value(column) * 2 - 1)) > 0).cast("int")


def fill(df: DataFrame, fill_values: Mapping[str, str | float | None]) -> DataFrame:
    """Fill null strings and null or non-finite numbers; numeric columns become doubles."""
    numeric_cols = get_numeric_columns(df, list(fill_values))
    return df.withColumns(
        {
            name: coalesce(
                finite_or_null(name) if name in numeric_cols else col(name), lit(value)
            )
            for name, value in fill_values.items()
        }
    )


def fit_sampling_ranges(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Assign each distinct non-missing value an index range sized by its frequency in the column.

    Each range runs from `first_ticket` to `last_ticket`, inclusive.
    """
    counts_df = count_values(unpivot_strings(df, columns)).filter(
        ~is_missing("value", placeholders)
    )
    n = col("n_rows")
    return ordered_scan(
        counts_df, ["column_name"], ["value"], running={"n_upto": n}
    ).select(
        "column_name",
        col("value").alias("donor"),
        (col("n_upto") - n).alias("first_ticket"),
        (col("n_upto") - 1).alias("last_ticket"),
    )


class SamplingImputer:
    """Impute missing values by sampling an index into the ranges from `fit_sampling_ranges`.

    To turn the range lookup into an equi-join, each column's indices are split into about as many
    buckets as it has distinct values, so a sampled index matches two candidate ranges on average.
    """

    def __init__(
        self, ranges_df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
    ):
        counts = (
            ranges_df.groupBy("column_name")
            .agg(F.max("last_ticket") + 1, count("*"))
            .collect()
        )
        self._placeholders = placeholders
        self._n_tickets = {name: n_observed for name, n_observed, _ in counts}
        self._block_width = {
            name: n_observed // n_distinct for name, n_observed, n_distinct in counts
        }

        widths = (
            when(col("column_name") == name, w) for name, w in self._block_width.items()
        )
        width = coalesce(*widths, lit(1))
        buckets = sequence(
            _range_bucket(col("first_ticket"), width),
            _range_bucket(col("last_ticket"), width),
        )
        self._holders = ColumnLookup(ranges_df.withColumn("block", explode(buckets)))

    def fill(
        self,
        df: DataFrame,
        columns: Sequence[str],
        key_columns: Sequence[str],
        seed: int = SEED,
    ) -> DataFrame:
        """Impute `columns`; sampling is deterministic given the row's `key_columns` and `seed`."""
        missing_masks = {name: is_missing(name, self._placeholders) for name in columns}
        indices = {
            name: pmod(
                draw(key_columns, f"impute {name}", seed),
                lit(self._n_tickets.get(name, 1)),
            )
            for name in columns
        }
        buckets = {
            name: when(
                missing_masks[name],
                _range_bucket(indices[name], self._block_width.get(name, 1)),
            )
            for name in columns
        }
        lower = col("first_ticket")
        upper = col("last_ticket")
        joined_df = self._holders.join(
            df,
            buckets,
            "block",
            "donor",
            accept=lambda name: indices[name].between(lower, upper),
        )
        imputed_columns = {
            name: when(mask, coalesce(f"{name}_donor", lit(UNKNOWN))).otherwise(
                col(name)
            )
            for name, mask in missing_masks.items()
        }
        return joined_df.withColumns(imputed_columns).select(*df.columns)


def _range_bucket(index: Column, width: Column | int) -> Column:
    return call_function("div", index, lit(width))
