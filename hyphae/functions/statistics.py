"""Tail probabilities and helpers for handling floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

SIGNIFICANCE_LEVEL = 0.05
_MIN_P_VALUE = 1e-300


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so summation order does not affect threshold comparisons."""
    return F.round(value, 9)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values whose magnitude is below `threshold` with exactly 0."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def _descending_sequence(n_terms: int) -> Column:
    return sequence(lit(n_terms), lit(1))


def kolmogorov_p_value(ks_statistic: Column, n: Column, m: Column) -> Column:
    """Compute the asymptotic two-sample Kolmogorov-Smirnov p-value for sample sizes n and m."""
    scaled = ks_statistic * ks_statistic * n * m / (n + m)
    series = aggregate(
        _descending_sequence(30),
        lit(0.0),
        lambda acc, k: exp(scaled * k * k * -2.0) - acc,
    )
    # Below 0.03 the series converges slowly, and the p-value is 1 to machine precision.
    return when(scaled < 0.03, 1.0).when(
        scaled.isNotNull(), zero_below(least(series * 2.0, lit(1.0)), _MIN_P_VALUE)
    )


def normal_p_value(z: Column) -> Column:
    """Compute the two-sided standard normal p-value, erfc(|z| / sqrt(2)).

    Uses a power series near zero and a continued fraction in the tails, which keeps the relative
    error low even for very small p-values.
    """
    x = F.abs(z) / math.sqrt(2.0)
    density = exp(-x * x) / math.sqrt(math.pi)
    series = aggregate(
        _descending_sequence(40),
        lit(1.0),
        lambda acc, k: acc * x * x * 2.0 / (k * 2 + 1) + 1.0,
    )
    fraction = aggregate(
        _descending_sequence(80), x, lambda acc, k: x + try_divide(k / 2.0, acc)
    )
    p_value = when(x < 2.0, 1.0 - density * x * series * 2.0).otherwise(
        density / fraction
    )
    return zero_below(p_value, _MIN_P_VALUE)


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Compute the pooled two-proportion z-score, or 0 if all trials succeed or all fail."""
    pooled_rate = (successes_a + successes_b) / (n_a + n_b)
    std_error = sqrt(pooled_rate * (1.0 - pooled_rate) * (1.0 / n_a + 1.0 / n_b))
    return coalesce(
        try_divide(successes_a / n_a - successes_b / n_b, std_error), lit(0.0)
    )
