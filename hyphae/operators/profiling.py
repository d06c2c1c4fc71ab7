"""Column profiling: missing values, frequencies, quantiles and histograms."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from hyphae.functions.metrics import safe_divide
from hyphae.functions.values import (
    sum_columns,
    finite_or_null,
    is_missing,
    is_placeholder,
    true_condition_names,
)
from hyphae.operators.columns import (
    aggregate_and_explode,
    count_values,
    get_numeric_columns,
    record,
    unpivot_numerics,
    unpivot_strings,
    unpivot_values,
    get_string_columns,
)
from hyphae.operators.ordering import ordered_scan
from hyphae.sources.tables import create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and placeholders per column in a single pass, ranking columns by null count."""
    string_columns = get_string_columns(df, columns)
    column_stats = [
        record(
            n_values=count(name),
            column_name=name,
            n_placeholder=count_if(
                is_placeholder(name) if name in string_columns else lit(False)
            ),
        )
        for name in columns
    ]
    n_null = col("n_rows") - col("line.n_values")
    return (
        df.agg(
            count("*").alias("n_rows"), sort_array(array(*column_stats)).alias("lines")
        )
        .select("n_rows", posexplode_outer("lines").alias("place", "line"))
        .select(
            "line.column_name",
            "n_rows",
            n_null.alias("n_null"),
            "line.n_placeholder",
            safe_divide(n_null * 100.0, col("n_rows")).alias("null_pct"),
            (col("place") + 1).alias("null_rank"),
        )
    )


def completeness(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    dropped: Sequence[str] = (),
    filled: Sequence[str] = (),
) -> DataFrame:
    """Compute the fraction of non-missing cells before and after dropping and imputing columns."""
    string_columns = get_string_columns(df, columns)
    missing_flags = {
        name: is_missing(name) if name in string_columns else isnull(name)
        for name in columns
    }
    missing_counts = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(count_if(flag).alias(name) for name, flag in missing_flags.items()),
    )

    def compute_completeness(included: Sequence[str], imputed: Sequence[str]) -> Column:
        n_cells = col("n_rows") * len(included)
        n_missing = sum_columns(col(name) for name in included if name not in imputed)
        return try_divide(n_cells - n_missing, n_cells)

    remaining = [name for name in columns if name not in dropped]
    is_empty = {name: col(name) == col("n_rows") for name in columns}
    return missing_counts.select(
        *by,
        "n_rows",
        compute_completeness(columns, ()).alias("completeness_before"),
        compute_completeness(remaining, filled).alias("completeness_after"),
        true_condition_names(is_empty).alias("empty_columns"),
    )


def missing_patterns(
    df: DataFrame, columns: Sequence[str], version_column: str
) -> DataFrame:
    """Count the rows and versions for each combination of null columns."""
    names = sorted(columns)
    per_version = count_values(
        df.select(version_column, *(isnull(n).alias(n) for n in names))
    )
    per_pattern = per_version.groupBy(*names).agg(
        F.sum("n_rows").alias("n_rows"), count(version_column).alias("n_versions")
    )
    null_columns = true_condition_names({name: col(name) for name in names})
    return per_pattern.select(
        array_join(null_columns, ",").alias("pattern"),
        size(null_columns).alias("n_missing"),
        "n_rows",
        (col("n_rows") / df.agg(count("*")).scalar()).alias("share"),
        "n_versions",
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and `category`, treating null as a category."""
    unpivoted = unpivot_values(df, [], {name: col(name) for name in columns})
    return count_values(
        unpivoted.select("column_name", col("value").cast("string").alias("category"))
    )


def ranked_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `count_categories` with each category's share of non-null rows and frequency rank."""
    n_non_null = when(isnotnull("category"), col("n_rows"))
    counts = count_categories(df, columns).withColumns(
        {"rarity": -col("n_rows"), "is_null": isnull("category")}
    )
    ranked = ordered_scan(
        counts,
        ["column_name"],
        ["rarity", "is_null", "category"],
        running={"rank": lit(1)},
        totals={"n_values": n_non_null},
    )
    return ranked.select(
        "column_name",
        "category",
        "n_rows",
        (n_non_null / col("n_values")).alias("share"),
        col("rank").cast("int").alias("frequency_rank"),
    )


def summarize_string_columns(value_counts: DataFrame) -> DataFrame:
    """Compute each string column's count, distinct count and mode (smallest value on ties)."""
    return value_counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        count("*").alias("n_distinct"),
        min_by("value", struct(-col("n_rows"), "value")).alias("top_value"),
        F.max("n_rows").alias("top_count"),
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and quartiles per non-empty numeric column.

    The quartiles are exact. Spark's built-in exact percentile holds all distinct values in one
    task, so this uses cumulative counts from an ordered scan instead.
    """
    value = col("value")
    frequency = col("n_rows")
    n_values = col("n_values")
    cumulative_counts = ordered_scan(
        count_values(unpivot_numerics(df, columns)),
        ["column_name"],
        ["value"],
        running={"n_upto": frequency},
        totals={"n_values": frequency, "value_sum": value * frequency},
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_upto") > position, value))

    def quantile(probability: float) -> Column:
        position = (n_values - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    mean = col("value_sum") / n_values
    sum_of_squares = when(
        count("*") > 1, F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    return cumulative_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("n_values"),
        count("*").alias("n_distinct"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics per numeric or string column, including empty columns."""
    string_stats = summarize_string_columns(
        count_values(unpivot_strings(df, get_string_columns(df, columns)))
    )
    numeric_stats = summarize_numeric_columns(df, get_numeric_columns(df, columns))
    name_rows = [{"column_name": name} for name in columns]
    return (
        create_small_df(df.sparkSession, name_rows, "column_name string")
        .join(
            string_stats.unionByName(numeric_stats, allowMissingColumns=True),
            "column_name",
            "left",
        )
        .fillna(0, ["n_values", "n_distinct"])
    )


def sketch_profile(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile columns per group: exact count, min and max; approximate quartiles and cardinality."""

    def build_column_stats(name: str) -> Column:
        value = col(name)
        quartiles = percentile_approx(value, list(QUARTILES.values()), 1000)
        hll_sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 13)
        return record(
            feature=name,
            n_values=count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            **{quartile: quartiles[i] for i, quartile in enumerate(QUARTILES)},
            n_distinct=hll_sketch_estimate(hll_sketch),
        )

    finite_df = df.withColumns({name: finite_or_null(name) for name in columns})
    return aggregate_and_explode(
        finite_df, by, map(build_column_stats, columns)
    ).filter(col("n_values") > 0)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram from each column's min to max, including empty bins.

    Decimal columns use exact arithmetic, so a value on an inner edge always falls in the upper bin.
    """
    decimal_columns = {
        name for name in columns if isinstance(df.schema[name].dataType, DecimalType)
    }
    values = {
        name: col(name) if name in decimal_columns else finite_or_null(name)
        for name in columns
    }
    bounds = df.agg(*(array(F.min(v), F.max(v)) for v in values.values())).first()

    bin_numbers = {}
    bin_rows = []
    for (name, value), (low, high) in zip(values.items(), bounds):
        if low is None:
            continue
        if low == high:
            padding = Decimal("0.5") if name in decimal_columns else 0.5
            low = low - padding
            high = high + padding
        scaled = (value - low) * bins
        span = lit(high - low)
        quotient = (
            call_function("div", scaled, span)
            if name in decimal_columns
            else scaled / span
        )
        bin_numbers[name] = when(
            value.isNotNull(), least(quotient.cast("int"), lit(bins - 1))
        )
        edges = [float(low + (high - low) * i / bins) for i in range(bins + 1)]
        bin_rows += [
            {
                "feature": name,
                "bin_no": i,
                "bin_low": edges[i],
                "bin_high": edges[i + 1],
            }
            for i in range(bins)
        ]

    counts = count_values(unpivot_values(df, [], bin_numbers)).toDF(
        "feature", "bin_no", "n_rows"
    )
    all_bins = create_small_df(
        df.sparkSession,
        bin_rows,
        "feature string, bin_no int, bin_low double, bin_high double",
    )
    return all_bins.join(counts, ["feature", "bin_no"], "left").fillna(0, ["n_rows"])
