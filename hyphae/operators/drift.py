"""Measure per-column distribution drift between two samples.

All tests start from value counts, so repeated values are aggregated before any shuffle. "Paired
counts" contain each `value` with its counts in the two samples, `n_baseline` and `n_current`.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from hyphae.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    kolmogorov_p_value,
    round_for_comparison,
)
from hyphae.functions.values import finite_or_null
from hyphae.operators.columns import (
    count_values,
    get_numeric_columns,
    record,
    unpivot_numerics,
    unpivot_strings,
    get_string_columns,
)
from hyphae.operators.joins import Lookup, with_group_totals
from hyphae.operators.ordering import ordered_scan
from hyphae.session import materialize, run_concurrently
from hyphae.sources.tables import create_small_df

# A categorical column has shifted if its summed proportion differences exceed the threshold. The
# p-values are fixed by convention for stable, shifted and disjoint (no baseline overlap) columns.
SHIFT_THRESHOLD = 0.2
P_VALUE_STABLE = 0.9
P_VALUE_SHIFTED = 0.1
P_VALUE_DISJOINT = 0.001

# With a relative rank error of at most 1 / _GRID_ACCURACY, no more than 0.005 of the baseline
# values fall between adjacent grid quantiles. This bounds the error of `approximate_ks`.
_GRID_POINTS = 250
_GRID_ACCURACY = 2000

_VALUE_KEY = ["column_name", "value"]


def pair_counts(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build paired counts from two DataFrames with `by`, `column_name`, `value` and `n_rows`."""
    count = col("n_rows")
    zero = lit(0)
    combined_df = baseline.withColumns(
        {"n_baseline": count, "n_current": zero}
    ).unionByName(current.withColumns({"n_baseline": zero, "n_current": count}))
    return _sum_paired_counts(combined_df, by)


def _sum_paired_counts(partial_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return partial_counts.groupBy(*by, *_VALUE_KEY).agg(
        F.sum("n_baseline").alias("n_baseline"), F.sum("n_current").alias("n_current")
    )


def _compute_ks_result(
    cumulative_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the KS test result from paired counts with cumulative sums and totals."""

    def cdf_diff(baseline_cumsum: Column, current_cumsum: Column) -> Column:
        return F.abs(
            baseline_cumsum / col("baseline_size")
            - current_cumsum / col("current_size")
        )

    baseline_cumsum = col("baseline_upto")
    current_cumsum = col("current_upto")
    diff_after = cdf_diff(baseline_cumsum, current_cumsum)
    diff_before = cdf_diff(
        baseline_cumsum - col("n_baseline"), current_cumsum - col("n_current")
    )
    p_value = kolmogorov_p_value(col("ks_stat"), col("n_reference"), col("n_current"))
    return (
        cumulative_df.filter((col("baseline_size") > 0) & (col("current_size") > 0))
        .groupBy(*by, col("column_name").alias("feature"))
        .agg(
            F.max("baseline_size").alias("n_reference"),
            F.max("current_size").alias("n_current"),
            F.max(greatest(diff_before, diff_after)).alias("ks_stat"),
        )
        .withColumn("p_value", p_value)
        .withColumn("drifted", col("p_value") < threshold)
    )


def ks_test(
    paired_counts: DataFrame, by: Sequence[str], threshold: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic for each group and column."""
    n_baseline = col("n_baseline")
    n_current = col("n_current")
    cumulative_df = ordered_scan(
        paired_counts,
        [*by, "column_name"],
        ["value"],
        running={"baseline_upto": n_baseline, "current_upto": n_current},
        totals={"baseline_size": n_baseline, "current_size": n_current},
    )
    return _compute_ks_result(cumulative_df, by, threshold)


def ks_test_by_condition(
    df: DataFrame, is_baseline: Column, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Run `ks_test` within each group, comparing rows where `is_baseline` is true versus false."""
    baseline_flag = is_baseline.cast("int")
    flagged_df = df.withColumns(
        {"n_baseline": baseline_flag, "n_current": 1 - baseline_flag}
    )
    long_df = unpivot_numerics(flagged_df, columns, [*by, "n_baseline", "n_current"])
    return ks_test(_sum_paired_counts(long_df, by), by)


def _compute_baseline_cumulative_counts(
    baseline: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute the baseline count, cumulative count and total at every value in either sample."""
    n_baseline = col("n_baseline")
    return ordered_scan(
        pair_counts(baseline, current.select(*baseline.columns)).drop("n_current"),
        ["column_name"],
        ["value"],
        running={"baseline_upto": n_baseline},
        totals={"baseline_size": n_baseline},
    )


def ks_against_baseline(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    threshold: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the KS test for each group in `current` against a single baseline.

    The maximum CDF difference occurs at or just before one of the group's values. The baseline is
    therefore scanned once and joined on those values instead of being replicated for each group.
    """
    counts = materialize(count_values(unpivot_numerics(current, columns, by)))
    baseline_cumulative_df = _compute_baseline_cumulative_counts(
        count_values(unpivot_numerics(baseline, columns)), counts
    )
    n_current = col("n_current")
    cumulative_df = ordered_scan(
        Lookup(baseline_cumulative_df).join(
            counts.withColumnRenamed("n_rows", "n_current"), _VALUE_KEY
        ),
        [*by, "column_name"],
        ["value"],
        running={"current_upto": n_current},
        totals={"current_size": n_current},
    )
    return _compute_ks_result(cumulative_df, by, threshold)


def _fit_quantile_bucketizer(baseline: DataFrame, columns: Sequence[str]) -> Bucketizer:
    """Build a bucket for each baseline quantile and each interval between, keeping ties exact."""
    probabilities = [i / _GRID_POINTS for i in range(_GRID_POINTS + 1)]
    splits = []
    for quantiles in baseline.approxQuantile(
        list(columns), probabilities, 1 / _GRID_ACCURACY
    ):
        edges = {edge for q in quantiles for edge in (q, math.nextafter(q, math.inf))}
        splits.append(sorted({-math.inf, *(edges or {0.0}), math.inf}))
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(columns),
        outputCols=[f"{name}_bucket" for name in columns],
        handleInvalid="keep",
    )


def approximate_ks(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Approximate `ks_against_baseline` to within 0.005 using a few hundred quantile buckets."""
    # Adding 0.0 normalizes -0.0 to 0.0, so both fall into the same bucket.
    finite_exprs = {name: finite_or_null(name) + 0.0 for name in columns}
    baseline = baseline.withColumns(finite_exprs)
    current = current.withColumns(finite_exprs)
    bucketizer = _fit_quantile_bucketizer(baseline, columns)

    def count_by_bucket(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        bucketed_df = bucketizer.transform(df).withColumns(
            {c: col(f"{c}_bucket") for c in columns}
        )
        return count_values(unpivot_numerics(bucketed_df, columns, id_cols))

    def with_cumulative_counts(
        counts: DataFrame, sample: str, group_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols, "column_name")
        total = F.sum(f"n_{sample}")
        cumsum = total.over(window.orderBy("value"))
        return counts.withColumns(
            {f"{sample}_upto": cumsum, f"{sample}_size": total.over(window)}
        )

    all_buckets_df = create_small_df(
        baseline.sparkSession,
        [
            {"column_name": name, "value": float(bucket), "n_rows": 0}
            for name, splits in zip(columns, bucketizer.getSplitsArray())
            for bucket in range(len(splits))
        ],
        "column_name string, value double, n_rows bigint",
    )
    baseline_counts = pair_counts(count_by_bucket(baseline, []), all_buckets_df).drop(
        "n_current"
    )
    current_counts = count_by_bucket(current, by).withColumnRenamed(
        "n_rows", "n_current"
    )
    # Each group and the broadcast baseline have at most a few hundred buckets per column.
    cumulative_df = with_cumulative_counts(current_counts, "current", by).join(
        broadcast(with_cumulative_counts(baseline_counts, "baseline", [])), _VALUE_KEY
    )
    return _compute_ks_result(cumulative_df, by, SIGNIFICANCE_LEVEL).drop(
        "p_value", "drifted"
    )


def _compute_proportion_distances(
    paired_counts: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute distances from paired counts with totals; baseline-only values may be omitted."""
    n_baseline = col("n_baseline")
    n_current = col("n_current")
    baseline_size = col("baseline_size")
    current_size = col("current_size")
    is_shared = (n_baseline > 0) & (n_current > 0)

    def sum_if_shared(value: Column) -> Column:
        return F.sum(when(is_shared, value).otherwise(0))

    n_shared = count_if(is_shared)
    shift = sum_if_shared(F.abs(n_baseline / baseline_size - n_current / current_size))
    n_unseen = current_size - sum_if_shared(n_current)
    n_baseline_only = baseline_size - sum_if_shared(n_baseline)
    p_value = (
        when(n_shared == 0, P_VALUE_DISJOINT)
        .when(round_for_comparison(shift) > SHIFT_THRESHOLD, P_VALUE_SHIFTED)
        .otherwise(P_VALUE_STABLE)
    )
    return (
        paired_counts.filter((baseline_size > 0) & (current_size > 0))
        .groupBy(*by, col("column_name").alias("feature"), baseline_size, current_size)
        .agg(
            n_unseen.alias("n_unseen"),
            n_shared.alias("n_shared"),
            when(n_shared == 0, 1.0).otherwise(shift).alias("drift_score"),
            p_value.alias("p_value"),
            (p_value < threshold).alias("drifted"),
            (shift + n_unseen / current_size + n_baseline_only / baseline_size).alias(
                "full_distance"
            ),
        )
        .withColumnRenamed("current_size", "n_values")
        .drop("baseline_size")
    )


def compare_category_proportions(
    paired_counts: DataFrame, by: Sequence[str], threshold: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare baseline and current category proportions for each group and column.

    `drift_score` sums the absolute proportion differences over categories in both samples, and
    `full_distance` over all categories. `n_unseen` counts current values absent from the baseline.
    """
    sizes = {"baseline_size": col("n_baseline"), "current_size": col("n_current")}
    return _compute_proportion_distances(
        with_group_totals(paired_counts, [*by, "column_name"], **sizes), by, threshold
    )


class CategoryBaseline:
    """Baseline category counts, reusable for comparisons with any number of groups."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        counts = count_values(unpivot_strings(df, columns)).withColumnRenamed(
            "n_rows", "n_baseline"
        )
        self._counts = Lookup(counts)
        size = F.sum("n_baseline").alias("baseline_size")
        # Safe to broadcast: one row per column regardless of the baseline size.
        self._sizes = broadcast(self._counts.facts.groupBy("column_name").agg(size))

    def compare(
        self,
        counts: DataFrame,
        by: Sequence[str],
        threshold: float = SIGNIFICANCE_LEVEL,
    ) -> DataFrame:
        """Compare per-group value counts to the baseline, as in `compare_category_proportions`."""
        current = counts.withColumnRenamed("n_rows", "n_current")
        totals_df = with_group_totals(
            current, [*by, "column_name"], current_size=col("n_current")
        )
        paired_counts = self._counts.join(totals_df, _VALUE_KEY, "left").join(
            self._sizes, "column_name"
        )
        return _compute_proportion_distances(paired_counts, by, threshold)

    def unseen(self, long_df: DataFrame) -> DataFrame:
        """Return the unpivoted rows whose value is absent from the baseline for that column."""
        return self._counts.join(long_df, _VALUE_KEY, "left_anti")


def _build_drift_report(
    expected_df: DataFrame,
    numeric_counts: DataFrame,
    categorical_counts: DataFrame,
    by: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Run both tests and return one row per expected group and feature, with `num_drifted`."""
    result_cols = ["feature", "drift_score", "p_value", "drifted"]
    numeric_df, categorical_df = run_concurrently(
        lambda: ks_test(numeric_counts, by, threshold).withColumnRenamed(
            "ks_stat", "drift_score"
        ),
        lambda: compare_category_proportions(categorical_counts, by, threshold),
    )
    results_df = numeric_df.select(*by, *result_cols).unionByName(
        categorical_df.select(*by, *result_cols)
    )
    report_df = expected_df.join(results_df, [*by, "feature"], "left").fillna(
        {"drifted": False}
    )
    # `collect_list` is safe here because each group has only one row per feature.
    feature_results = collect_list(struct(*report_df.columns))
    return (
        report_df.groupBy(*by)
        .agg(
            feature_results.alias("lines"),
            count_if("drifted").cast("int").alias("num_drifted"),
        )
        .select(inline("lines"), "num_drifted")
    )


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test `columns` (default: all shared columns) for drift, choosing the test by data type."""
    columns = columns or [name for name in baseline.columns if name in current.columns]
    numeric_cols = get_numeric_columns(baseline, columns)
    string_cols = get_string_columns(baseline, columns)
    samples = (baseline, current)
    return _build_drift_report(
        create_small_df(
            baseline.sparkSession, [{"feature": c} for c in columns], "feature string"
        ),
        pair_counts(
            *(count_values(unpivot_numerics(df, numeric_cols)) for df in samples)
        ),
        pair_counts(
            *(count_values(unpivot_strings(df, string_cols)) for df in samples)
        ),
        [],
        threshold,
    )


def compute_drift_from_previous_version(
    df: DataFrame,
    version_col: str,
    columns: Sequence[str],
    threshold: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Build a drift report comparing each data version with the previous one in sort order."""
    version = col(version_col)
    versions = Lookup(
        ordered_scan(
            df.select(version_col).distinct(),
            [],
            [version_col],
            previous={"previous_version": version},
            following={"next_version": version},
        )
    )

    def pair_version_counts(long_df: DataFrame) -> DataFrame:
        """Pair counts, using each version as its own current sample and the next one's baseline."""
        count = col("n_rows")
        zero = lit(0).cast("bigint")
        count_structs = array(
            record(**{version_col: version}, n_baseline=zero, n_current=count),
            record(
                **{version_col: col("next_version")}, n_baseline=count, n_current=zero
            ),
        )
        exploded_df = versions.join(count_values(long_df), [version_col]).select(
            *_VALUE_KEY, inline(count_structs)
        )
        return _sum_paired_counts(
            exploded_df.filter(version.isNotNull()), [version_col]
        )

    expected_df = versions.facts.filter(isnotnull("previous_version")).select(
        version_col, explode(lit(list(columns))).alias("feature"), "previous_version"
    )
    return _build_drift_report(
        expected_df,
        pair_version_counts(
            unpivot_numerics(df, get_numeric_columns(df, columns), [version_col])
        ),
        pair_version_counts(
            unpivot_strings(df, get_string_columns(df, columns), [version_col])
        ),
        [version_col],
        threshold,
    )
