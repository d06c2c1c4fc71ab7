"""Encode raw columns as a feature vector using statistics from the training data.

Numeric columns are mean-imputed. All other columns are categorical, and each value, including null,
is a level. Levels are joined from a lookup table, so cardinality is unbounded. Low-cardinality
columns have their levels inlined in the query instead, or shipped to tasks that process arrays.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    concat,
    count,
    desc,
    expr,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    row_number,
    try_element_at,
    zeroifnull,
)

from hyphae.functions.sql_text import quoted
from hyphae.functions.values import finite_or_null, flag_value
from hyphae.operators.columns import get_numeric_columns
from hyphae.operators.joins import ColumnLookup
from hyphae.operators.ordering import add_row_numbers
from hyphae.schema import FLAGS
from hyphae.session import materialize
from hyphae.sources.outputs import Workspace

# Number of quantile bins for numeric tree splits. A categorical column gets this many bins for its
# most frequent levels, plus this many for the remaining levels, which are binned by label rate.
TREE_BINS = 32

_LEVEL_KEY = ("column_name", "_level")
# Up to this many levels, a linear search is cheaper than a join.
_MAX_INLINE_LEVELS = 32
# Maximum total size of a column's level strings for them to be shipped to tasks.
_SENT_BYTES = 64 * 2**10

# Converts each input column of a batch to an array of numeric values or category slots.
InputReader = Callable[[Sequence[pa.Array]], list[np.ndarray]]


def _level(value: Column) -> Column:
    """Convert a value to its level; non-nulls get a "=" prefix to avoid colliding with null's."""
    return coalesce(concat(lit("="), value.cast("string")), lit(" missing"))


def _number(name: str, value: Column) -> Column:
    """Cast to a finite double or null. Flags that were numeric in training may be text in serving."""
    number = finite_or_null(value.try_cast("double"))
    return coalesce(flag_value(value), number) if name in FLAGS else number


def _build_slot_maps(slots: DataFrame) -> dict[str, Column]:
    """Build a literal level-to-slot map for each low-cardinality column."""
    counts = slots.groupBy("column_name").count().collect()
    entries = {name: [] for name, n_levels in counts if n_levels <= _MAX_INLINE_LEVELS}
    inline_df = slots.filter(F.col("column_name").isin(*entries))
    # Hex encoding preserves a level's bytes even if they are not valid UTF-8.
    inline_df = inline_df.select("column_name", "_slot", F.hex("_level"))
    for name, slot, level in sorted(inline_df.collect()):
        entries[name].append(f"string(X'{level}'), {slot}")
    return {name: expr(f"map({', '.join(pairs)})") for name, pairs in entries.items()}


def _read_inputs(
    lookups: Sequence[tuple | None], columns: Sequence[pa.Array]
) -> list[np.ndarray]:
    def lookup_slots(
        column: pa.Array, values: pa.Array, slots: np.ndarray
    ) -> np.ndarray:
        indices = pc.index_in(column, values.cast(column.type))
        return slots.take(indices.fill_null(len(values)).to_numpy())

    return [
        lookup_slots(column, *lookup) if lookup else column.to_numpy()
        for column, lookup in zip(columns, lookups, strict=True)
    ]


@dataclass(frozen=True)
class InputSummary:
    """Training data statistics: row count, numeric means and categorical level counts."""

    n_rows: int
    means: Mapping[str, float]
    text: Sequence[str]
    levels: DataFrame

    @classmethod
    def of(cls, df: DataFrame, input_cols: Sequence[str]) -> "InputSummary":
        """Summarise `input_cols` of a DataFrame with a `label`; raise ValueError if it is empty."""
        numeric_cols = get_numeric_columns(df, input_cols)
        categorical_cols = [name for name in input_cols if name not in numeric_cols]
        avgs = (
            zeroifnull(avg(_number(name, F.col(quoted(name))))) for name in numeric_cols
        )
        n_rows, *avgs = df.agg(count("*"), *avgs).first()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        # Round to seven significant digits so that summation order does not affect the result.
        means = {name: float(f"{mean:.7g}") for name, mean in zip(numeric_cols, avgs)}

        # Group by column index and raw value; add column names and levels only after aggregating.
        values = array(
            *(F.col(quoted(name)).cast("string") for name in categorical_cols)
        )
        exploded_df = df.select("label", posexplode(values).alias("_no", "_value"))
        counts_df = exploded_df.groupBy("_no", "_value").agg(
            count("*").alias("n_rows"), F.sum("label").alias("label_sum")
        )
        name = get(lit(categorical_cols).cast("array<string>"), "_no").alias(
            "column_name"
        )
        levels_df = counts_df.select(
            name, _level(F.col("_value")).alias("_level"), "n_rows", "label_sum"
        )
        return cls(
            n_rows,
            means,
            categorical_cols,
            materialize(levels_df) if categorical_cols else levels_df.limit(0),
        )


class Encoder:
    """Adds the `features` vector. A level's slot is its tree bin, or dummy index if `one_hot`."""

    def __init__(
        self,
        means: Mapping[str, float],
        sizes: Mapping[str, int],
        slots: DataFrame,
        one_hot: bool,
    ):
        """`sizes` is the slot count per categorical column; the last slot is for unseen values."""
        self.means = means
        self.sizes = sizes
        self.one_hot = one_hot
        self._slots = ColumnLookup(slots) if sizes else None
        self._listed = _build_slot_maps(self._slots.facts) if sizes else {}

    @classmethod
    def for_trees(cls, summary: InputSummary, n_classes: int) -> "Encoder":
        """Build an encoder with one feature per column. Rare levels are binned, not dropped."""
        # Spark ML does not allow more bins than rows.
        bins = min(TREE_BINS, max((summary.n_rows - 1) // 2, 1))
        window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "_level")
        ranked_df = summary.levels.select(
            *_LEVEL_KEY, row_number().over(window).alias("place")
        )
        top_df = broadcast(ranked_df.filter(F.col("place") <= bins))
        label_rate = (F.col("label_sum") / (n_classes - 1) + 1) / (F.col("n_rows") + 2)
        slot = coalesce(F.col("place") - 1, bins + floor(label_rate * bins))
        slots = summary.levels.join(top_df, list(_LEVEL_KEY), "left").withColumn(
            "_slot", slot
        )
        return cls._sized(summary, slots, one_hot=False)

    @classmethod
    def with_dummies(cls, summary: InputSummary) -> "Encoder":
        """Build a one-hot encoder for linear models, with one dummy variable per level."""
        slots = add_row_numbers(
            summary.levels, ["column_name"], ["_level"], "_slot", start=0
        )
        return cls._sized(summary, slots, one_hot=True)

    @classmethod
    def _sized(
        cls, summary: InputSummary, slots: DataFrame, one_hot: bool
    ) -> "Encoder":
        slots = slots.select(*_LEVEL_KEY, "_slot")
        if not summary.text:
            return cls(summary.means, {}, slots, one_hot)
        slots = materialize(slots)
        sizes = dict(slots.groupBy("column_name").agg(F.max("_slot") + 2).collect())
        return cls(
            summary.means, {name: sizes[name] for name in summary.text}, slots, one_hot
        )

    def save(self, workspace: Workspace) -> None:
        """Write the `encoder` document and, if there are any levels, the `levels` table."""
        if self.sizes:
            workspace.table("levels").replace(self._slots.facts)
        params = {"means": self.means, "sizes": self.sizes, "one_hot": self.one_hot}
        workspace.save_document("encoder", params)

    @classmethod
    def load(cls, workspace: Workspace) -> "Encoder":
        """Load the encoder saved in `workspace`."""
        params = workspace.load_document("encoder")
        slots = workspace.table(
            "levels", schema="column_name string, _level string, _slot bigint"
        )
        return cls(slots=slots.read(), **params)

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        if not (self.one_hot and self.sizes):
            return [*self.means, *self.sizes]
        levels = sorted(self._slots.facts.select("_slot", *_LEVEL_KEY).collect())
        dummies = (
            name + level
            for name in self.sizes
            for _, col, level in levels
            if col == name
        )
        return [*self.means, *dummies]

    def in_columns(
        self, df: DataFrame, passthrough_cols: Collection[str] = ()
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Add imputed numeric and category slot columns; return the DataFrame and both name lists.

        Inputs in `passthrough_cols` keep their values, cast to binary, instead of mapping to slots.
        """
        existing_cols = set(df.columns)

        def col_or_null(name: str) -> Column:
            return (
                F.col(quoted(name))
                if name in existing_cols
                else lit(None).cast("string")
            )

        numeric_cols = [f"_number{i}" for i in range(len(self.means))]
        categorical_cols = [f"_category{i}" for i in range(len(self.sizes))]
        exprs = [
            coalesce(_number(name, col_or_null(name)), lit(mean)).alias(output_col)
            for output_col, (name, mean) in zip(numeric_cols, self.means.items())
        ]
        join_keys = {name: _level(col_or_null(name)) for name in self.sizes}
        for output_col, (name, size) in zip(categorical_cols, self.sizes.items()):
            if name in passthrough_cols:
                del join_keys[name]
                exprs.append(
                    col_or_null(name).cast("string").cast("binary").alias(output_col)
                )
                continue
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            if name in self._listed:
                matched_slot = try_element_at(self._listed[name], join_keys.pop(name))
            else:
                matched_slot = F.col(quoted(f"{name}__slot"))
            slot = coalesce(matched_slot, lit(size - 1))
            exprs.append(slot.cast("double").alias(output_col, metadata=metadata))

        joined_df = (
            self._slots.join(df, join_keys, "_level", "_slot") if join_keys else df
        )
        return joined_df.select("*", *exprs), numeric_cols, categorical_cols

    def for_tasks(self, df: DataFrame) -> tuple[DataFrame, list[str], InputReader]:
        """Return `df` with a column per input, those columns' names, and a task-side batch reader.

        Tasks look up levels per batch; only high-cardinality columns still need a join.
        """
        encoded_df, numeric_cols, categorical_cols = self.in_columns(df, self._lookups)
        lookups = [self._lookups.get(name) for name in (*self.means, *self.sizes)]
        return (
            encoded_df,
            [*numeric_cols, *categorical_cols],
            partial(_read_inputs, lookups),
        )

    @cached_property
    def _lookups(self) -> dict[str, tuple[pa.Array, np.ndarray]]:
        """Values and slots per column small enough to ship; the last slot is for unseen values."""
        if not self.sizes:
            return {}
        slots = self._slots.facts
        byte_sizes = (
            slots.groupBy("column_name").agg(F.sum(octet_length("_level"))).collect()
        )
        slot_maps = {name: {} for name, n_bytes in byte_sizes if n_bytes <= _SENT_BYTES}
        levels_df = slots.select("column_name", F.col("_level").cast("binary"), "_slot")
        for name, level, slot in levels_df.filter(
            F.col("column_name").isin(*slot_maps)
        ).collect():
            slot_maps[name][bytes(level[1:]) if level.startswith(b"=") else None] = slot
        return {
            name: (
                pa.array([*m], pa.binary()),
                np.array([*m.values(), self.sizes[name] - 1]),
            )
            for name, m in slot_maps.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` column, treating input columns absent from `df` as null."""
        encoded_df, numeric_cols, categorical_cols = self.in_columns(df)
        if self.one_hot and categorical_cols:
            dummy_cols = [f"{name}_hot" for name in categorical_cols]
            ohe = OneHotEncoder(inputCols=categorical_cols, outputCols=dummy_cols).fit(
                encoded_df
            )
            encoded_df, categorical_cols = ohe.transform(encoded_df), dummy_cols
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *categorical_cols], outputCol="features"
        )
        return assembler.transform(encoded_df)
