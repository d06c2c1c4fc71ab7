"""Tests for skew-handling operators against plain Python reference implementations."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, zeroifnull

from hyphae.operators import graphs
from hyphae.operators.joins import (
    BROADCAST_SETTING,
    SKEW_ROWS_SETTING,
    ColumnLookup,
    Lookup,
    skew_join,
)
from hyphae.operators.ordering import (
    RANGE_ID_COLUMN,
    add_row_numbers,
    ordered_scan,
    assign_range_ids,
)
from hyphae.session import scoped_settings
from hyphae.sources.tables import create_small_df
from tests.support import assert_same_rows, index_by_key, get_physical_plan


def create_skewed_df(spark, hot_key):
    """Create a DataFrame in which half of the rows share one key."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id")).cast("bigint")
    return spark.range(8000).withColumn("key", key)


def max_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def grouped_rows():
    rng = Random(4)
    groups = ["hot"] * 9 + ["a", "b", None]
    values = [None] * 9 + [1, 5]
    return [
        dict(id=i, group=rng.choice(groups), at=rng.randrange(40), x=rng.choice(values))
        for i in range(300)
    ]


@pytest.mark.usefixtures("as_on_large_data")
class TestOrderedScan:
    def test_sums_span_range_partitions_and_include_ties(self, spark, grouped_rows):
        def running_sum(row, upper_bound):
            window_rows = (
                r
                for r in grouped_rows
                if r["group"] == row["group"] and r["at"] <= upper_bound
            )
            return sum(r["x"] or 0 for r in window_rows)

        df = create_small_df(spark, grouped_rows, "id int, group string, at int, x int")
        x = zeroifnull("x")
        result_df = ordered_scan(
            df, ["group"], ["at"], running={"upto": x}, totals={"all": x}
        )
        expected = [
            dict(r, upto=running_sum(r, r["at"]), all=running_sum(r, 99))
            for r in grouped_rows
        ]
        assert_same_rows(result_df, expected)

    def test_lag_and_lead_span_range_partitions_and_skip_nulls(
        self, spark, grouped_rows
    ):
        def first_non_null(row, candidates):
            return next(
                (r["x"] for r in candidates if r["group"] == row["group"] and r["x"]),
                None,
            )

        df = create_small_df(spark, grouped_rows, "id int, group string, at int, x int")
        x = col("x")
        result_df = ordered_scan(
            df, ["group"], ["id"], previous={"a": x}, following={"b": x}
        )
        expected = [
            dict(
                r,
                a=first_non_null(r, grouped_rows[:i][::-1]),
                b=first_non_null(r, grouped_rows[i + 1 :]),
            )
            for i, r in enumerate(grouped_rows)
        ]
        assert_same_rows(result_df, expected)

    def test_global_row_numbers_are_consecutive_and_avoid_single_partition(self, spark):
        numbered_df = add_row_numbers(
            spark.range(0, 3000, 3), [], ["id"], "no", start=10
        )
        assert sorted(numbered_df.collect()) == [(3 * i, i + 10) for i in range(1000)]
        assert "SinglePartition" not in get_physical_plan(numbered_df)

    def test_hot_key_is_split_across_range_partitions(self, spark):
        assert (
            max_partition_fraction(
                assign_range_ids(create_skewed_df(spark, 0), ["key"], ["id"]),
                col(RANGE_ID_COLUMN),
            )
            < 0.35
        )


class TestLookup:
    def facts(self, spark, hot_key):
        return (
            create_skewed_df(spark, hot_key).filter("id < 6000").groupBy("key").count()
        )

    def test_small_lookup_is_broadcast(self, spark):
        joined_df = Lookup(self.facts(spark, 0)).join(
            create_skewed_df(spark, 0), ["key"]
        )
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)

    @pytest.mark.parametrize("hot_key", [0, None])
    def test_large_lookup_uses_shuffle_join_and_distributes_hot_key(
        self, spark, as_on_large_data, hot_key
    ):
        lookup = Lookup(self.facts(spark, hot_key))
        df = create_skewed_df(spark, hot_key)
        joined_df = lookup.join(df, ["key"], "left")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df, spark_partition_id()) < 0.4
        assert Counter(row["count"] for row in joined_df.collect()) == {
            3000: 4000,
            1: 3000,
            None: 1000,
        }
        assert lookup.join(df, ["key"], "left_semi").count() == 7000
        assert lookup.join(df, ["key"], "left_anti").count() == 1000

    def test_hot_key_matches_across_integer_types(self, spark, as_on_large_data):
        lookup_df = self.facts(spark, 0).withColumn("key", col("key").cast("int"))
        assert (
            Lookup(lookup_df).join(create_skewed_df(spark, 0), ["key"]).count() == 7000
        )

    @pytest.mark.parametrize("limit", ["0", "40000"])
    def test_wide_row_join_matches_regular_join(self, spark, as_on_large_data, limit):
        df = create_skewed_df(spark, None)
        counts = {
            i: 1 if i % 2 else 3000 for i in range(8000) if i % 2 == 0 or i < 6000
        }
        with scoped_settings(spark, {BROADCAST_SETTING: limit}):
            lookup = Lookup(self.facts(spark, None))
            left, semi, anti = (
                lookup.join_bulky(df, ["key"], how).collect()
                for how in ("left", "semi", "anti")
            )
        assert sorted((r.id, r["count"]) for r in left) == [
            (n, counts.get(n)) for n in range(8000)
        ]
        assert sorted(row.id for row in semi) == sorted(counts)
        assert sorted(row.id for row in anti) == list(range(6001, 8000, 2))

    def test_prefilter_excludes_most_unmatched_rows_without_shuffle(self, spark):
        df = spark.range(0, 40_000, 1, 5).selectExpr("id AS key")
        lookup_df = spark.range(0, 40_000, 10).selectExpr("int(id) AS key")
        with scoped_settings(spark, {BROADCAST_SETTING: "40000"}):
            candidate_df, unmatched_df = Lookup(lookup_df).sift(df, ["key"])
        partition_by_key = dict(
            candidate_df.select("key", spark_partition_id()).collect()
        )
        assert (
            set(range(0, 40_000, 10)) < set(partition_by_key)
            and len(partition_by_key) < 4000 + 0.02 * 36_000
        )
        assert all(
            partition_id == key // 8000
            for key, partition_id in partition_by_key.items()
        )
        assert unmatched_df.count() == 40_000 - len(partition_by_key)

    def test_only_high_cardinality_column_uses_shuffle_join(self, spark):
        df = spark.range(1000).selectExpr("id % 3 AS few", "id AS many")
        lookup_df = df.unpivot([], ["few", "many"], "column_name", "key").distinct()
        with scoped_settings(spark, {BROADCAST_SETTING: "1000"}):
            lookup = ColumnLookup(lookup_df.withColumn("twice", col("key") * 2))
        joined_df = lookup.join(
            df, {name: col(name) for name in df.columns}, "key", "twice"
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            joined_df.filter("few_twice = 2 * few AND many_twice = 2 * many").count()
            == 1000
        )


@pytest.fixture(params=["whole hubs", "split hubs"])
def any_hub_size(request, spark):
    with scoped_settings(
        spark, {SKEW_ROWS_SETTING: "80"} if request.param == "split hubs" else {}
    ):
        yield


def test_skew_join_distributes_hot_keys_on_either_side_and_keeps_all_matches(
    spark, as_on_large_data
):
    left_keys = [0] * 90 + [1] * 60 + [2, 3] + [4] * 30 + [None] * 30
    right_keys = [0] * 80 + [1] + [2] * 70 + [3, 5, None]
    left_df, right_df = (
        create_small_df(
            spark,
            [{id_col: n, "key": k} for n, k in enumerate(keys)],
            f"{id_col} int, key int",
        )
        for id_col, keys in (("a", left_keys), ("b", right_keys))
    )
    with scoped_settings(spark, {SKEW_ROWS_SETTING: "10"}):
        joined_df = skew_join(left_df, right_df, "key", most_per_key=90)
    pairs = [
        (x, a, b)
        for a, x in enumerate(left_keys)
        for b, y in enumerate(right_keys)
        if x == y
    ]
    assert sorted(joined_df.collect()) == sorted(
        pair for pair in pairs if pair[0] is not None
    )
    assert max_partition_fraction(joined_df, spark_partition_id()) < 0.4


def test_traces_origins_through_high_degree_node(spark, any_hub_size):
    edges = [("origin", f"in {i}") for i in range(90)]
    edges += [(f"in {i}", "hub") for i in range(90)] + [
        ("hub", f"out {i}") for i in range(90)
    ]
    edges += [("out 0", "end"), ("end", "hub")]
    rows = [dict(source=source, target=target) for source, target in edges]
    lineage = index_by_key(
        graphs.trace_origins(
            create_small_df(spark, rows, "source string, target string")
        ),
        "artifact",
    )
    assert {row["origin"] for row in lineage.values()} == {"origin"}
    assert Counter(row["hops"] for row in lineage.values()) == {
        1: 90,
        2: 1,
        3: 90,
        4: 1,
    }


def test_rolls_up_deeply_nested_hierarchy(spark, any_hub_size):
    chain_df = spark.range(100).selectExpr(
        "id AS node", "id - 1 AS parent", "1L AS size"
    )
    expected = [dict(node=i, top=0, depth=i, size=100 - i) for i in range(100)]
    assert_same_rows(graphs.roll_up_trees(chain_df, {"size": F.sum}), expected)
