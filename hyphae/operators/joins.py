"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from hyphae.functions.sql_text import quoted
from hyphae.functions.values import sum_columns
from hyphae.session import (
    materialize,
    hint_sort_merge_join,
    get_int_setting,
    get_shuffle_partitions,
)

BROADCAST_SETTING = "spark.hyphae.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
SKEW_ROWS_SETTING = "spark.hyphae.hubRows"
DEFAULT_SKEW_ROWS = 250_000

# Keys above this fraction of the rows are hot. At most 1 / fraction are detected per join.
_HOT_KEY_FRACTION = 0.001

_CELL_BYTES = 16
# Maximum size of a column's lookup rows for its keys to be inlined as query literals.
_MAX_INLINE_BYTES = 16 * 2**10
# The Bloom filter is a table of indexed 64-bit words; each key sets three bits in one word. The
# false positive rate is about 1% at the target number of keys per word and 50% at the maximum.
_BITS_PER_KEY = 3
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def _estimate_cell_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return zeroifnull(octet_length(field.name)) + _CELL_BYTES
    if isinstance(field.dataType, AtomicType):
        return lit(_CELL_BYTES)
    return zeroifnull(octet_length(to_json(field.name))) + _CELL_BYTES


def _get_broadcast_threshold(df: DataFrame) -> int:
    return get_int_setting(df.sparkSession, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES)


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of `df` in bytes."""
    return zeroifnull(F.sum(sum_columns(map(_estimate_cell_bytes, df.schema))))


def _exceeds_broadcast_threshold(df: DataFrame) -> Column:
    """Return an aggregate expression that is true if `df` is too large to broadcast."""
    return _estimate_total_bytes(df) > _get_broadcast_threshold(df)


def _hash_with_probe_types(df: DataFrame, probes: Mapping[str, Column]) -> Column:
    """Hash the lookup key cast to the probe types, since equal ints and longs hash differently."""
    key_fields = zip(probes, df.select(*probes.values()).schema)
    return xxhash64(*(col(key).try_cast(field.dataType) for key, field in key_fields))


def _bloom_filter_position(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    one = lit(1).cast("long")
    offsets = (
        shiftrightunsigned(key_hash, 58 - 6 * i) % 64 for i in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return pmod(key_hash, lit(n_words)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _find_hot_key_hashes(df: DataFrame, key: Iterable[Column]) -> list[int]:
    """Find the hashes of the hot keys in a single pass with bounded memory."""
    return (
        df.select(xxhash64(*key).alias("hash"))
        .freqItems(["hash"], _HOT_KEY_FRACTION)
        .first()[0]
    )


class Lookup:
    """A lookup table for joining to a much larger DataFrame whose keys may be skewed.

    The table is materialized and its size estimated. If it fits in `spark.hyphae.broadcastBytes`,
    it is broadcast. Otherwise the join shuffles, salting each hot key across all partitions and
    replicating its lookup rows for every salt. Both strategies use null-safe key equality.
    """

    def __init__(self, lookup_df: DataFrame):
        self.facts = materialize(lookup_df)
        self._is_large, self._n_facts = self.facts.agg(
            _exceeds_broadcast_threshold(lookup_df), count("*")
        ).first()

    def is_empty(self) -> bool:
        """Return whether the lookup table is empty."""
        return self._n_facts == 0

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table on shared column names: inner, left, semi or anti."""
        probes = {f"_key_{name}": col(name) for name in on}
        lookup_df = self.facts.withColumnsRenamed({name: f"_key_{name}" for name in on})
        hot_hashes = (
            _find_hot_key_hashes(df, probes.values()) if self._is_large else None
        )
        return _broadcast_or_salted_join(df, lookup_df, probes, how, hot_hashes).drop(
            *probes
        )

    def join_bulky(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join`, for rows that are cheaper to rescan than to shuffle, such as large text.

        Only rows that pass the `sift` prefilter are shuffled.
        """
        if not self._is_large:
            return self.join(df, on, how)
        candidates, unmatched = self.sift(df, on)
        joined = self.join(candidates, on, how)
        keep_unmatched = not how.endswith(("inner", "semi"))
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if keep_unmatched
            else joined
        )

    def sift(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches without shuffling it.

        If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast
        instead. If there are too many keys even for that, every row is a possible match.
        """
        if not self._is_large:
            return self.join(df, on, "semi"), self.join(df, on, "anti")
        max_words = _get_broadcast_threshold(self.facts) // (2 * _CELL_BYTES)
        if self._n_facts > _MAX_KEYS_PER_WORD * max_words:
            return df, df.limit(0)

        n_words = min(self._n_facts // _TARGET_KEYS_PER_WORD + 1, max_words)
        probes = {name: col(name) for name in on}
        word_index, mask = _bloom_filter_position(
            _hash_with_probe_types(df, probes), n_words
        )
        bloom_filter = self.facts.groupBy(word_index.alias("_word_no")).agg(
            bit_or(mask).alias("_word")
        )
        word_index, mask = _bloom_filter_position(xxhash64(*on), n_words)
        might_match = (word_index == col("_word_no")) & (
            mask == mask.bitwiseAND(col("_word"))
        )
        return tuple(
            df.join(broadcast(bloom_filter), might_match, how)
            for how in ("semi", "anti")
        )


class ColumnLookup:
    """Per-column lookups backed by a single table keyed by `column_name`.

    Each column's lookup rows are sized separately, so one free-text column does not force a
    shuffle join for all the others.
    """

    def __init__(self, lookup_df: DataFrame):
        self.facts = materialize(lookup_df)
        self._sizes = dict(
            self.facts.groupBy("column_name")
            .agg(_estimate_total_bytes(lookup_df))
            .collect()
        )
        threshold = _get_broadcast_threshold(lookup_df)
        self._is_large = {
            column: size > threshold for column, size in self._sizes.items()
        }

    def listed(self, columns: Sequence[str], key: str) -> dict[str, Column]:
        """Build an IN predicate over the `key` values for each string column with a small lookup.

        These predicates avoid a `join`, which costs far more per row.
        """
        threshold = min(_MAX_INLINE_BYTES, _get_broadcast_threshold(self.facts))
        keys = {
            column: [] for column in columns if self._sizes.get(column, 0) <= threshold
        }
        inline_df = self.facts.filter(col("column_name").isin(*keys))
        # Hex encoding preserves a key's bytes even if they are not valid UTF-8.
        for column, value in inline_df.select("column_name", F.hex(key)).collect():
            keys[column].append(value)

        def build_in_predicate(column: str) -> Column:
            literals = sorted(
                f"string(X'{value}')" for value in keys[column] if value is not None
            )
            is_match = expr(
                f"{quoted(column)} IN ({', '.join(literals)})" if literals else "false"
            )
            return when(isnull(quoted(column)), None in keys[column]).otherwise(
                is_match
            )

        return {column: build_in_predicate(column) for column in keys}

    def join(
        self,
        df: DataFrame,
        probes: Mapping[str, Column],
        key: str,
        value: str,
        accept: Callable[[str], Column] | None = None,
    ) -> DataFrame:
        """Add `<column>_<value>` for each column in `probes`.

        It holds `value` from the column's lookup row whose `key` equals the probe and which
        satisfies `accept(column)`, or null if there is no match.
        """
        joined = df
        for column, probe in probes.items():
            lookup_df = self.facts.filter(col("column_name") == column).drop(
                "column_name"
            )
            hot_hashes = (
                _find_hot_key_hashes(df, [probe])
                if self._is_large.get(column)
                else None
            )
            condition = accept(column) if accept else None
            joined = _broadcast_or_salted_join(
                joined, lookup_df, {key: probe}, "left", hot_hashes, condition
            )
            joined = joined.withColumnRenamed(value, f"{column}_{value}").drop(
                *lookup_df.columns
            )
        return joined


def _broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    probes: Mapping[str, Column],
    how: str,
    hot_hashes: Sequence[int] | None,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Use a salted shuffle join if `hot_hashes` is given, otherwise a broadcast join."""
    key_conditions = [probe.eqNullSafe(col(key)) for key, probe in probes.items()]
    condition = reduce(
        and_,
        (
            key_conditions
            if extra_condition is None
            else [*key_conditions, extra_condition]
        ),
    )
    if hot_hashes is None:
        return df.join(broadcast(lookup_df), condition, how)

    n_salts = get_shuffle_partitions(df.sparkSession)
    hot_hashes_sql = ", ".join(f"{value}L" for value in hot_hashes) or "NULL"
    is_hot = expr(f"_hash IN ({hot_hashes_sql})")
    # Derive the salt from the row's content so that it is deterministic across task retries.
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = when(is_hot, pmod(F.hash(*atomic_columns), lit(n_salts))).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    salted = df.withColumn("_hash", xxhash64(*probes.values())).withColumn(
        "_salt", salt
    )
    hashed = lookup_df.withColumn("_hash", _hash_with_probe_types(df, probes))
    replicated = hashed.withColumn("_copy", explode(salt_values))
    condition &= col("_salt") == col("_copy")
    return salted.join(replicated.hint("merge"), condition, how).drop(
        "_hash", "_salt", "_copy"
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str, most_per_key: int
) -> DataFrame:
    """Inner join DataFrames of distinct rows on a key that may be skewed on either or both sides.

    Each key's rows are salted into buckets of about `spark.hyphae.hubRows` rows per side, and each
    pair of buckets is joined independently. `most_per_key` is a known upper bound on the rows per
    key on one side. If it fits in one bucket, a plain join is used without counting keys.
    """
    rows_per_bucket = get_int_setting(
        left.sparkSession, SKEW_ROWS_SETTING, DEFAULT_SKEW_ROWS
    )
    if most_per_key <= rows_per_bucket:
        return left.join(right, on)

    def count_buckets(side: str) -> Column:
        n_buckets = ceil(count_if(col("_side") == side) / rows_per_bucket)
        return greatest(n_buckets, lit(1)).alias(f"_n_{side}")

    keys = left.select(on, lit("left").alias("_side")).union(
        right.select(on, lit("right"))
    )
    bucket_counts = keys.groupBy(on).agg(count_buckets("left"), count_buckets("right"))
    hot_keys = Lookup(bucket_counts.filter(greatest("_n_left", "_n_right") > 1))

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_buckets, n_other_buckets = (
            coalesce(f"_n_{side}", lit(1)) for side in (this_side, other_side)
        )
        return hot_keys.join(df, [on], "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_buckets).alias(f"_{this_side}_part"),
            explode(sequence(lit(0), n_other_buckets - 1)).alias(f"_{other_side}_part"),
        )

    salt_columns = ("_left_part", "_right_part")
    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), [on, *salt_columns]
    )
    return joined.drop(*salt_columns)


def with_group_totals(
    df: DataFrame, group: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-group sums to each row without shuffling a whole group into one task."""
    df = materialize(df)
    sums = df.groupBy(*group).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    return Lookup(sums).join(df, group)


def left_join_bypassing_nulls(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join two growing tables, keeping null keys out of the shuffle to avoid skew."""
    joined = left.filter(isnotnull(on)).join(hint_sort_merge_join(right), on, "left")
    return joined.unionByName(left.filter(isnull(on)), allowMissingColumns=True)


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Anti join two growing tables, skipping the shuffle if `right` is empty, as on a first run."""
    if right.isEmpty():
        return left
    return left.join(hint_sort_merge_join(right), on, "left_anti").select(*left.columns)
