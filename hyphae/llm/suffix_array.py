"""Generalised suffix array construction on DataFrames by prefix doubling (Manber and Myers, 1993).

A bucket holds the `size` suffixes that share the prefix compared so far, and a suffix's `rank` is
the start index of its bucket in the array. Splitting a bucket does not change other buckets' ranks,
so a sequence is excluded from further iterations as soon as all its suffixes have final ranks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lead,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from hyphae.llm.documents import staged
from hyphae.operators.joins import Lookup
from hyphae.operators.ordering import ordered_scan
from hyphae.session import get_shuffle_partitions

# A suffix's ranks at depths 1, 16, 256, ... are stored in `trail` to compute common prefix lengths.
_STRIDE = 16
_SMALL_BUCKET = 256
_COLUMNS = ("sequence", "offset", "length", "rank", "size", "trail")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank the suffixes of rows that have a unique numeric `sequence` id and a `symbols` array.

    Returns one row per suffix with its `sequence`, `offset`, `length`, `rank` (the number of
    smaller suffixes) and `size` (the number of equal suffixes, including itself).
    """
    symbols = sequences.select(
        "sequence",
        size("symbols").alias("n"),
        posexplode("symbols").alias("offset", "next"),
    )
    initial_bucket = symbols.withColumns(
        {
            "length": col("n") - col("offset"),
            "rank": lit(0).cast("long"),
            "trail": array().cast("array<long>"),
        }
    )
    skew_threshold = max(
        symbols.count() // get_shuffle_partitions(sequences.sparkSession), _SMALL_BUCKET
    )
    is_large = col("size") > skew_threshold

    active = _split_buckets_distributed(initial_bucket)
    finished = []
    depth = 1
    next_snapshot_depth = 1
    while True:
        if depth == next_snapshot_depth:
            active = active.withColumn("trail", array_append("trail", col("rank")))
            next_snapshot_depth *= _STRIDE
        needs_split = (col("size") > 1) & (col("length") >= depth)
        rank_pairs = staged(
            active.select(
                *_COLUMNS,
                lead("rank", depth, -1).over(_sequence_window()).alias("next"),
                bool_or(needs_split)
                .over(Window.partitionBy("sequence"))
                .alias("is_live"),
            )
        )
        finished.append(rank_pairs.filter(~col("is_live")).select(*_COLUMNS))
        max_bucket_size = rank_pairs.filter(needs_split).agg(F.max("size")).first()[0]
        if max_bucket_size is None:
            return staged(reduce(DataFrame.union, finished))
        active = rank_pairs.filter(col("is_live") & ~needs_split).select(*_COLUMNS)
        active = active.union(
            _split_buckets_locally(rank_pairs.filter(needs_split & ~is_large))
        )
        if max_bucket_size > skew_threshold:
            active = active.union(
                _split_buckets_distributed(rank_pairs.filter(needs_split & is_large))
            )
        depth *= 2


def _split_buckets_locally(suffixes: DataFrame) -> DataFrame:
    """Split buckets by `next`, processing each bucket in a single task."""
    bucket_window = Window.partitionBy("rank").orderBy("next")
    ties_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = col("rank") + F.rank().over(bucket_window) - 1
    return suffixes.withColumns(
        {"rank": rank, "size": count("*").over(ties_window)}
    ).select(*_COLUMNS)


def _split_buckets_distributed(suffixes: DataFrame) -> DataFrame:
    """Split buckets of any size by `next`, using running counts distributed across all tasks."""
    counts = suffixes.groupBy("rank", "next").agg(count("*").alias("size"))
    sub_buckets = ordered_scan(counts, ["rank"], ["next"], running={"end": col("size")})
    joined = Lookup(sub_buckets).join(suffixes.drop("size"), ["rank", "next"])
    return joined.withColumn("rank", col("rank") + col("end") - col("size")).select(
        *_COLUMNS
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Build the longest common prefix (LCP) array of sorted suffixes, one row per distinct suffix.

    `suffix` is its first occurrence and `before` that of its predecessor in the array, both as
    (`sequence`, `offset`, `length`); `lcp` is the number of leading symbols that they share. Pairs
    are compared in decreasing strides, so long matches cost no more than short ones.
    """
    first_occurrence = F.min(struct("sequence", "offset", "length")).alias("suffix")
    distinct_suffixes = suffixes.groupBy("rank", "size").agg(first_occurrence)
    predecessors = distinct_suffixes.select(
        (col("rank") + col("size")).alias("rank"), col("suffix").alias("before")
    )
    pairs = distinct_suffixes.join(predecessors, "rank", "left").withColumn(
        "lcp", lit(0)
    )
    n_levels = suffixes.agg(zeroifnull(F.max(size("trail")))).first()[0]
    for level in reversed(range(n_levels)):
        step = _STRIDE**level
        # A sequence that finished early uses its final ranks at all greater depths.
        level_rank = coalesce(get("trail", level), "rank")
        lead_ranks = [
            lead(level_rank, i * step).over(_sequence_window())
            for i in range(1, _STRIDE)
        ]
        lookahead = suffixes.select(
            "sequence", "offset", array(level_rank, *lead_ranks).alias("names")
        )
        for side in ("suffix", "before"):
            position = col(side)
            pairs = (
                pairs.withColumns(
                    {
                        "sequence": position["sequence"],
                        "offset": position["offset"] + col("lcp"),
                    }
                )
                .join(lookahead, ["sequence", "offset"], "left")
                .withColumnRenamed("names", f"{side}_names")
            )
        match_length = col("lcp") + step * _common_prefix_length(
            col("suffix_names"), col("before_names")
        )
        lcp = least(match_length, "suffix.length", "before.length")
        pairs = pairs.select("rank", "suffix", "before", lcp.alias("lcp"))
    return staged(pairs.select("rank", "suffix", "before", "lcp"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    mismatch_indices = [
        when(left[i] == right[i], None).otherwise(i) for i in range(_STRIDE)
    ]
    return coalesce(*mismatch_indices, lit(_STRIDE))
