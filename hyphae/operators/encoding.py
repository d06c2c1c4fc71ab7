"""Categorical feature encoding: rare category pooling, label encoding and one-hot encoding.

Fitted mappings have one row per category and grow with the data, so they are stored as tables and
applied with joins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from hyphae.functions.names import to_safe_column_name
from hyphae.functions.sql_text import quoted, string_literal
from hyphae.functions.values import any_true, count_true
from hyphae.operators.columns import (
    count_values,
    record,
    unpivot_strings,
    get_string_columns,
)
from hyphae.operators.joins import ColumnLookup, Lookup
from hyphae.operators.ordering import add_row_numbers
from hyphae.operators.profiling import count_categories
from hyphae.session import materialize
from hyphae.sources.outputs import Table, Workspace
from hyphae.sources.tables import create_small_df

# Categories with fewer rows than this threshold are pooled into `OTHER`.
RARE_COUNT_THRESHOLD = 1000
OTHER = "Other"

# Categorical columns of the basic feature matrix, which treats flags as plain strings.
BASIC_CATEGORIES = (
    "cap_shape",
    "cap_color",
    "habitat",
    "does_bruise_or_bleed",
    "has_ring",
)


def fit_rare_map(
    df: DataFrame, columns: Sequence[str], rare_below: int = RARE_COUNT_THRESHOLD
) -> DataFrame:
    """Return each category, including null, with its count, `is_rare` flag and mapped value."""
    is_rare = col("n_rows") < rare_below
    return count_categories(df, columns).withColumns(
        {
            "is_rare": is_rare,
            "mapped_to": when(is_rare, OTHER).otherwise(col("category")),
        }
    )


def with_pooled_counts(rare_map: DataFrame) -> DataFrame:
    """Add `n_rows_after`, the row count of each mapped category after pooling."""
    rare_map = materialize(rare_map)
    is_pooled = col("mapped_to") == OTHER
    pooled_counts = (
        rare_map.filter(is_pooled)
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n_pooled"))
    )
    n_rows_after = when(is_pooled, col("n_pooled")).otherwise(col("n_rows"))
    joined_df = Lookup(pooled_counts).join(rare_map, ["column_name"], "left")
    return joined_df.select(*rare_map.columns, n_rows_after.alias("n_rows_after"))


def pool_rare_categories(
    df: DataFrame, columns: Sequence[str], rare_map: DataFrame
) -> DataFrame:
    """Replace rare and unseen categories with `OTHER`."""
    frequent_df = rare_map.filter(~col("is_rare")).select(
        "column_name", "category", "is_rare"
    )
    lookup = ColumnLookup(frequent_df)
    is_frequent = lookup.listed(get_string_columns(df, columns), "category")
    join_keys = {name: col(name) for name in columns if name not in is_frequent}
    joined_df = lookup.join(df, join_keys, "category", "is_rare")
    is_frequent |= {name: isnotnull(f"{name}_is_rare") for name in join_keys}
    pooled_exprs = {c: when(~is_frequent[c], OTHER).otherwise(col(c)) for c in columns}
    return joined_df.withColumns(pooled_exprs).select(*df.columns)


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null `category` with its `n_rows` and a zero-based `code` in sort order."""
    counts = count_values(unpivot_strings(df, columns)).withColumnRenamed(
        "value", "category"
    )
    indexed_df = add_row_numbers(counts, ["column_name"], ["category"], "code", start=0)
    return indexed_df.withColumn("code", col("code").cast("int"))


def apply_label_encoding(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame
) -> DataFrame:
    """Label-encode `columns`. Unseen values are encoded as 0 and counted in `n_unseen`."""
    lookup = ColumnLookup(codes_df.select("column_name", "category", "code"))
    joined_df = lookup.join(df, {c: col(c) for c in columns}, "category", "code")
    n_unseen = count_true(isnotnull(c) & isnull(f"{c}_code") for c in columns)
    code_exprs = {c: when(isnotnull(c), zeroifnull(f"{c}_code")) for c in columns}
    return joined_df.withColumns({**code_exprs, "n_unseen": n_unseen}).select(
        *df.columns, "n_unseen"
    )


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder that orders features as passthrough columns followed by dummy variables.

    Each column's first category in sort order is its baseline and has no dummy. `feature_list`
    holds each feature's index (`feature_no`), output column (`feature_name`) and source column
    (`column_name`). Dummies also have a `category` and a human-readable `dummy_name`.
    """

    plain: Sequence[str]
    baselines: Mapping[str, str]
    n_features: int
    feature_list: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        categorical_cols: Sequence[str],
        workspace: Workspace,
    ) -> "OneHot":
        """Fit the encoder on `df` and save its `feature_list` to `workspace`."""
        categories_df = materialize(
            unpivot_strings(df, categorical_cols)
            .distinct()
            .toDF("column_name", "category")
        )
        stats = (
            categories_df.groupBy("column_name")
            .agg(F.min("category"), count("*") - 1)
            .collect()
        )
        baselines = {name: baseline for name, baseline, _ in stats}
        baselines = {
            name: baselines[name] for name in categorical_cols if name in baselines
        }

        column = col("column_name")
        category = col("category")
        is_baseline = any_true(
            (column == c) & (category == b) for c, b in baselines.items()
        )
        dummies_df = categories_df.filter(~is_baseline).withColumns(
            {
                "dummy_name": concat_ws("_", column, category),
                "feature_name": to_safe_column_name(concat_ws("_", column, category)),
                "column_no": array_position(lit(list(categorical_cols)), column),
            }
        )
        indexed_df = add_row_numbers(
            dummies_df,
            [],
            ["column_no", "category"],
            "feature_no",
            len(passthrough_cols),
        )
        passthrough_df = create_small_df(
            df.sparkSession,
            [
                dict(feature_no=i, feature_name=c, column_name=c)
                for i, c in enumerate(passthrough_cols)
            ],
            "feature_no bigint, feature_name string, column_name string, category string, "
            "dummy_name string",
        )
        feature_list = workspace.save(
            "feature_list", passthrough_df.unionByName(indexed_df.drop("column_no"))
        )
        return cls(
            passthrough_cols,
            baselines,
            len(passthrough_cols) + sum(n for _, _, n in stats),
            feature_list,
        )

    def dummy_names(self) -> Column:
        """Return the sorted names of each row's active dummies; only valid for the fitted data."""
        names = [
            when(col(name) != baseline, concat(lit(f"{name}_"), name))
            for name, baseline in self.baselines.items()
        ]
        return sort_array(array_compact(array(*names))).cast("array<string>")

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble all inputs into a `features` struct that `read_vectors` loads as a sparse vector.

        Only active dummies are stored, so this scales to any number of categories.
        """
        indices_df = self._dummies().select("column_name", "category", "feature_no")
        join_keys = {name: col(name) for name in self.baselines}
        joined_df = ColumnLookup(indices_df).join(
            df, join_keys, "category", "feature_no"
        )
        index_exprs = [
            *map(lit, range(len(self.plain))),
            *(f"{c}_feature_no" for c in join_keys),
        ]
        indices = array_compact(array(*index_exprs)).cast("array<int>")
        passthrough = array(
            *(coalesce(col(c).cast("double"), lit(math.nan)) for c in self.plain)
        )
        vector = record(
            type=lit(0).cast("tinyint"),
            size=self.n_features,
            indices=indices,
            values=concat(
                passthrough, array_repeat(lit(1.0), size(indices) - len(self.plain))
            ),
        )
        return joined_df.select(*df.columns, vector.alias("features"))

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 column for each dummy, using the order and names in `feature_list`."""
        dummies_df = self._dummies().select(
            "feature_no", "feature_name", "column_name", "category"
        )
        dummy_exprs = [
            f"tinyint({quoted(source)} <=> {string_literal(category)}) AS {quoted(name)}"
            for _, name, source, category in sorted(dummies_df.collect())
        ]
        return df.selectExpr("*", *dummy_exprs)

    def _dummies(self) -> DataFrame:
        return self.feature_list.filter(isnotnull("category"))


def read_vectors(table: Table) -> DataFrame:
    """Read a Parquet table of `with_vector` output, loading `features` as Spark ML vectors."""
    other_fields = table.read().drop("features").schema
    schema = StructType([*other_fields, StructField("features", VectorUDT())])
    return table.spark.read.schema(schema).parquet(table.path)
