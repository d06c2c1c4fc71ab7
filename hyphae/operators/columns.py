"""DataFrame column utilities for renaming, casting, aligning and unpivoting."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    current_timestamp,
    inline,
    inline_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from hyphae.functions.names import TARGET_NAMES, tidy_name
from hyphae.functions.values import finite_or_null, poisonous_label
from hyphae.session import get_parallelism, get_int_setting
from hyphae.sources.tables import create_small_df

DEDUP_ROWS_SETTING = "spark.hyphae.dedupRowsPerTask"
DEFAULT_DEDUP_ROWS = 200_000

# Storage and ingestion metadata; never used as model features.
METADATA_COLUMNS = (
    "id",
    "created_at",
    "data_version",
    "file_id",
    "line_no",
    "source_file",
)


def normalize_column_names(
    df: DataFrame, rename: Callable[[str], str] = tidy_name
) -> DataFrame:
    """Rename every column, keeping only the first when the new names collide."""
    index_by_name: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        index_by_name.setdefault(rename(name), i)
    indexed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return indexed_df.select(
        *(col(f"c{i}").alias(name) for name, i in index_by_name.items())
    )


def find_target_column(columns: Sequence[str], fall_back_to_last: bool = False) -> str:
    """Find the target column by its known names. Falling back to the last column is opt-in."""
    candidates = (*TARGET_NAMES, "class_label")
    for name in candidates:
        if name in columns:
            return name
    if fall_back_to_last and columns:
        return columns[-1]
    raise ValueError(f"no target column: expected one of {', '.join(candidates)}")


def encode_target(df: DataFrame, into: str = "class_encoded") -> DataFrame:
    """Encode the target as 1 for poisonous and 0 otherwise; numeric targets are just cast to int."""
    target = find_target_column(df.columns)
    is_string = target in get_string_columns(df)
    encoded = poisonous_label(target) if is_string else col(target).cast("int")
    return df.withColumn(target, encoded).withColumnRenamed(target, into)


def get_feature_columns(df: DataFrame, target: str) -> list[str]:
    """Return all column names except the target and metadata columns."""
    return [name for name in df.columns if name not in (*METADATA_COLUMNS, target)]


def _get_columns_of_type(
    df: DataFrame, data_type: type, subset: Sequence[str] | None
) -> list[str]:
    types = {field.name: field.dataType for field in df.schema}
    return [
        c
        for c in (types if subset is None else subset)
        if isinstance(types[c], data_type)
    ]


def get_numeric_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric column names, optionally restricted to `subset`."""
    return _get_columns_of_type(df, NumericType, subset)


def get_string_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the string column names, optionally restricted to `subset`."""
    return _get_columns_of_type(df, StringType, subset)


def cast_to_double(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Cast the numeric columns in `subset` to double."""
    numeric_cols = get_numeric_columns(df, subset)
    return df.withColumns({name: col(name).cast("double") for name in numeric_cols})


def add_load_metadata(df: DataFrame, data_version: str) -> DataFrame:
    """Add the load's `data_version` and a `created_at` timestamp."""
    return df.withColumns(
        {"data_version": lit(data_version), "created_at": current_timestamp()}
    )


def _get_dedup_partition_count(spark: SparkSession, n_rows: int) -> int:
    rows_per_task = get_int_setting(spark, DEDUP_ROWS_SETTING, DEFAULT_DEDUP_ROWS)
    return max(math.ceil(n_rows / rows_per_task), get_parallelism(spark))


def _repartition_by_group(
    df: DataFrame, key: Sequence[str], group_col: str
) -> DataFrame:
    """Hash-partition each group by key into its own size-weighted range of `_task` partition IDs."""
    spark = df.sparkSession
    hashed_df = df.withColumn("_group", xxhash64(group_col))
    group_sizes = dict(hashed_df.groupBy("_group").count().collect())
    n_rows = sum(group_sizes.values())
    n_target_partitions = _get_dedup_partition_count(spark, n_rows)
    ranges, n_partitions = [], 0
    for group, size in group_sizes.items():
        n_group_partitions = math.ceil(n_target_partitions * size / n_rows)
        ranges.append(
            {"_group": group, "_first": n_partitions, "_n_own": n_group_partitions}
        )
        n_partitions += n_group_partitions

    ranges_df = create_small_df(spark, ranges, "_group bigint, _first int, _n_own int")
    partition_id = (col("_first") + pmod(F.hash(*key), "_n_own")).alias("_task")
    assigned_df = hashed_df.join(broadcast(ranges_df), "_group", "left").select(
        *df.columns, partition_id
    )
    return assigned_df.repartitionById(max(n_partitions, 1), "_task")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], apart_by: str | None = None
) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    Under that assumption, adding string columns to the key does not change the result but lets
    Spark use hash aggregation instead of sorting. Unlike `distinct`, this preserves signed zeros.

    Each task hashes all of its rows, so the input is first counted and repartitioned by key to at
    most roughly `spark.hyphae.dedupRowsPerTask` rows per partition. `apart_by` names a key column
    whose cardinality stays low at any scale, such as a date; its values never share a partition.
    """
    dedup_cols = [*key, *get_string_columns(df)]
    if apart_by:
        return (
            _repartition_by_group(df, key, apart_by)
            .dropDuplicates(["_task", *dedup_cols])
            .drop("_task")
        )
    n_partitions = _get_dedup_partition_count(df.sparkSession, df.count())
    return df.repartition(n_partitions, *key).dropDuplicates(dedup_cols)


def record(**fields: Column | str | float | None) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def aggregate_and_explode(
    df: DataFrame, by: Sequence[str], structs: Iterable[Column]
) -> DataFrame:
    """Aggregate in one pass, emitting one row per group for each `record` in `structs`."""
    aggregated_df = df.groupBy(*by).agg(array(*structs).alias("lines"))
    return aggregated_df.select(*by, inline("lines"))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so Spark does not re-evaluate them in later filters."""
    return df.select("*", inline_outer(array(record(**columns))))


def unpivot_values(
    df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot `values` to long format with `id_cols`, `column_name` and `value`."""
    if not values:
        return df.limit(0).selectExpr(*id_cols, "'' AS column_name", "NULL AS value")
    wide_df = df.select(
        *id_cols, *(value.alias(name) for name, value in values.items())
    )
    return wide_df.unpivot(list(id_cols), list(values), "column_name", "value")


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to long format, dropping nulls."""
    long_df = unpivot_values(df, id_cols, {name: col(name) for name in columns})
    return long_df.withColumn("value", col("value").cast("string")).dropna(
        subset="value"
    )


def unpivot_numerics(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format as doubles, keeping only finite values."""
    long_df = unpivot_values(
        df, id_cols, {name: col(name).cast("double") for name in columns}
    )
    return long_df.withColumn("value", finite_or_null("value")).dropna(subset="value")


def count_values(long_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row of an unpivoted DataFrame as `n_rows`."""
    return long_df.groupBy(*long_df.columns).agg(count("*").alias("n_rows"))
