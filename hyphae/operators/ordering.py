"""Running sums, ranks and lag/lead values over groups of any size.

A window function sorts each whole group in one task. These operators instead split the rows into
ranges of roughly equal size, scan each range independently, and add the contribution of the
preceding and following ranges from a per-range summary.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from hyphae.session import materialize, get_shuffle_partitions

RANGE_ID_COLUMN = "_slice"
_SAMPLES_PER_RANGE = 30
_EMPTY_MAPPING: Mapping[str, Column] = MappingProxyType({})


def assign_range_ids(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the ID of the range that each row falls into when sorted by `group` and `order`.

    The input is materialized and the range boundaries are fixed from a sample. Each row is then
    assigned to its range by binary search, without a shuffle.
    """
    df = materialize(df)
    sort_key = struct(*group, *order)
    n_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    fraction = min(1.0, _SAMPLES_PER_RANGE * 2**n_bits / max(df.count(), 1))
    sample = df.sample(fraction, seed=0).agg(
        sort_array(collect_list(sort_key)).alias("keys")
    )
    quantile_keys = transform(
        sequence(lit(0), lit(2**n_bits - 1)),
        lambda i: get("keys", (i / 2**n_bits * size("keys")).cast("int")),
    )
    lower_bounds = materialize(sample.select(quantile_keys)).scalar()

    result = df.withColumn(RANGE_ID_COLUMN, lit(0))
    for bit in reversed(range(n_bits)):
        in_upper_half = sort_key >= lower_bounds[col(RANGE_ID_COLUMN) + 2**bit]
        result = result.withColumn(
            RANGE_ID_COLUMN,
            col(RANGE_ID_COLUMN) + when(in_upper_half, 2**bit).otherwise(0),
        )
    return result


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, Column] = _EMPTY_MAPPING,
    totals: Mapping[str, Column] = _EMPTY_MAPPING,
    previous: Mapping[str, Column] = _EMPTY_MAPPING,
    following: Mapping[str, Column] = _EMPTY_MAPPING,
) -> DataFrame:
    """Add window-style columns computed over each group in ascending `order`.

    Each mapping goes from output column name to input expression:

    - `running`: the cumulative sum through the current row, including ties;
    - `totals`: the sum over the whole group;
    - `previous`, `following`: the nearest non-null value before or after the current row. These
      require `order` to have no ties.
    """
    group = list(group) or ["_all"]
    inputs = {**running, **totals, **previous, **following}
    staged = df.withColumns(
        {"_all": lit(0), **{f"_v_{n}": v for n, v in inputs.items()}}
    )
    staged = assign_range_ids(staged, group, order)

    def value_col(name: str) -> Column:
        return col(f"_v_{name}")

    def carry_col(name: str) -> Column:
        return col(f"_carried_{name}")

    def sort_key_if_not_null(name: str) -> Column:
        return when(value_col(name).isNotNull(), struct(*order))

    summary = staged.groupBy(RANGE_ID_COLUMN, *group).agg(
        *(F.sum(value_col(name)).alias(f"_v_{name}") for name in (*running, *totals)),
        *(
            max_by(value_col(name), sort_key_if_not_null(name)).alias(f"_v_{name}")
            for name in previous
        ),
        *(
            min_by(value_col(name), sort_key_if_not_null(name)).alias(f"_v_{name}")
            for name in following
        ),
    )
    group_window = Window.partitionBy(*group)
    preceding_ranges = group_window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_ranges = group_window.orderBy(desc(RANGE_ID_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_range_exprs = {
        **{name: F.sum(value_col(name)).over(preceding_ranges) for name in running},
        **{name: F.sum(value_col(name)).over(group_window) for name in totals},
        **{
            name: last(value_col(name), True).over(preceding_ranges)
            for name in previous
        },
        **{
            name: last(value_col(name), True).over(following_ranges)
            for name in following
        },
    }
    # Only the first and last group in a range can span other ranges, so this table has at most
    # two rows per range and is safe to broadcast.
    carry_df = summary.select(
        struct(RANGE_ID_COLUMN, *group).alias("_part"),
        count("*").over(group_window).alias("_n_slices"),
        *(
            column.alias(f"_carried_{name}")
            for name, column in cross_range_exprs.items()
        ),
    ).filter(col("_n_slices") > 1)

    range_window = Window.partitionBy(RANGE_ID_COLUMN, *group)
    running_window = range_window.orderBy(*order)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = running_window.rowsBetween(Window.unboundedPreceding, -1)
    following_rows = range_window.orderBy(*map(desc, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_range_exprs = {
        **{name: F.sum(value_col(name)).over(running_window) for name in running},
        **{name: F.sum(value_col(name)).over(total_window) for name in totals},
        **{name: last(value_col(name), True).over(preceding_rows) for name in previous},
        **{
            name: last(value_col(name), True).over(following_rows) for name in following
        },
    }
    scanned = staged.withColumns(within_range_exprs).join(
        broadcast(carry_df), struct(RANGE_ID_COLUMN, *group) == col("_part"), "left"
    )
    return scanned.select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(carry_col(name))).alias(name)
            for name in running
        ),
        *(coalesce(carry_col(name), name).alias(name) for name in totals),
        *(
            coalesce(name, carry_col(name)).alias(name)
            for name in (*previous, *following)
        ),
    )


def add_row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_column: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, beginning at `start`; `order` must have no ties."""
    numbered = ordered_scan(df, group, order, running={output_column: lit(1)})
    return numbered.withColumn(output_column, col(output_column) + (start - 1))


def get_next_id(df: DataFrame) -> int:
    """Return the maximum `id` plus one, or 1 if there are no IDs."""
    return df.agg(zeroifnull(F.max("id"))).first()[0] + 1


def get_last_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using aggregation to reduce hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in key]
    last_rows = df.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_last")
    )
    return last_rows.select(*key, "_last.*").select(*df.columns)
