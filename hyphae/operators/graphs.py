"""Graph traversal to any depth, in a number of iterations logarithmic in the path length.

Each iteration is checkpointed to keep query plans small and to limit recomputation after executor
loss to one iteration. Every join spreads high-degree nodes across several tasks to handle skew.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from hyphae.functions.documents import members, parse_json_document, get_json_string
from hyphae.operators.columns import with_columns_evaluated_once, record
from hyphae.operators.joins import Lookup, skew_join
from hyphae.session import materialize, run_concurrently

# Only double the shortcut length while that yields at most this many shortcuts per graph edge.
_MAX_SHORTCUTS_PER_EDGE = 16


def get_lineage_edges(lineage_df: DataFrame) -> DataFrame:
    """Return distinct edges from each successful step's input (`source`) to output (`target`)."""
    successful_df = lineage_df.filter(col("status") == "success")
    output = get_json_string(members(parse_json_document("metadata"))["output"])
    edges_df = with_columns_evaluated_once(
        successful_df, source=col("source_file"), target=output
    )
    return (
        edges_df.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def _double_shortcuts(strides: DataFrame, n_links: int) -> DataFrame | None:
    """Return shortcut edges of twice the length, or None if the self-join fan-out is too large."""
    endpoints = array(
        record(node=col("source"), leaving=1.0, arriving=0.0),
        record(node=col("target"), leaving=0.0, arriving=1.0),
    )
    degree_product = (F.sum("leaving") * F.sum("arriving")).alias("n")
    n_pairs = (
        strides.select(inline(endpoints))
        .groupBy("node")
        .agg(degree_product)
        .agg(F.sum("n"))
        .first()[0]
    )
    if (n_pairs or 0) > _MAX_SHORTCUTS_PER_EDGE * n_links:
        return None
    left_df, right_df = (
        strides.withColumnRenamed(name, "middle") for name in ("target", "source")
    )
    joined_df = skew_join(left_df, right_df, "middle", most_per_key=n_links)
    return materialize(joined_df.select("source", "target").distinct())


def _extend_shortest_paths(
    reached: DataFrame, strides: DataFrame, length: int, horizon: int, n_links: int
) -> DataFrame:
    """Return all shortest paths of up to `horizon + length` hops, given those up to `horizon`."""
    frontier_df = reached.filter(col("hops") > horizon - length).toDF(
        "source", "origin", "hops"
    )
    extended_df = skew_join(
        frontier_df, strides, "source", most_per_key=n_links
    ).select(
        col("target").alias("artifact"), "origin", (col("hops") + length).alias("hops")
    )
    shortest_df = (
        reached.union(extended_df)
        .groupBy("artifact", "origin")
        .agg(F.min("hops").alias("hops"))
    )
    return materialize(shortest_df)


def trace_origins(edges_df: DataFrame) -> DataFrame:
    """Return every upstream `origin` of each `artifact`, with the shortest distance in `hops`.

    An origin is a node with no incoming edges. Paths are extended from the origins using shortcut
    edges, which represent walks of a fixed length that doubles each iteration. If high-degree nodes
    would cause too much join fan-out, the length stops doubling and more iterations are needed.
    """
    shortcuts_df = materialize(edges_df)
    # The edge count bounds each node's number of origins and of incoming or outgoing shortcuts.
    n_links = shortcuts_df.count()
    origins_df = shortcuts_df.select("source").subtract(shortcuts_df.select("target"))
    paths_df = origins_df.select(
        *(col("source").alias(name) for name in ("artifact", "origin"))
    )
    paths_df = materialize(paths_df.withColumn("hops", lit(0)))

    shortcut_length = 1
    max_hops = 0
    can_double = True
    while paths_df.agg(F.max("hops")).first()[0] == max_hops:
        paths_df, doubled_df = run_concurrently(
            partial(
                _extend_shortest_paths,
                paths_df,
                shortcuts_df,
                shortcut_length,
                max_hops,
                n_links,
            ),
            (
                partial(_double_shortcuts, shortcuts_df, n_links)
                if can_double
                else lambda: None
            ),
        )
        max_hops += shortcut_length
        if can_double := doubled_df is not None:
            shortcuts_df = doubled_df
            shortcut_length = 2 * shortcut_length
    return paths_df.filter(col("hops") > 0)


def roll_up_trees(
    nodes_df: DataFrame, measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return each `node` with its root (`top`), `depth` and measures aggregated over its subtree.

    A node whose `parent` is null or unknown is a root. Nodes in or below a cycle have no root and
    are dropped. `measures` maps column names to aggregate functions, such as `F.sum`.

    Uses pointer jumping: in each iteration, a node points to its ancestor `jump_length` levels up
    and holds aggregates for the first `jump_length` levels of its subtree, including itself. It
    propagates these to that ancestor and replaces its own pointer with the ancestor's.
    """
    nodes_df = materialize(nodes_df)
    parent_lookup = Lookup(
        nodes_df.filter(isnotnull("node")).selectExpr("node AS parent", "1 AS depth")
    )
    state_df = materialize(
        parent_lookup.join(nodes_df, ["parent"], "left").select(
            "node",
            when(isnull("depth"), col("node")).otherwise(col("parent")).alias("top"),
            zeroifnull("depth").alias("depth"),
            *measures,
        )
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    jump_length = 1
    prev_n_active = None
    while True:
        active_df = state_df.filter(col("depth") == jump_length)
        resolved_df = state_df.filter(col("depth") < jump_length)
        n_active = active_df.count()
        # If the last iteration resolved no nodes, any still active are in or below a cycle.
        if n_active in (0, prev_n_active):
            return resolved_df
        pointers_df = state_df.select("node", "top", "depth").toDF(
            "top", "next_top", "next_depth"
        )
        advanced_df = skew_join(
            active_df, pointers_df, "top", most_per_key=n_active
        ).select("node", "next_top", col("depth") + col("next_depth"), *measures)
        propagated_df = active_df.select(col("top").alias("node"), *measures)
        state_df = materialize(
            resolved_df.union(advanced_df)
            .unionByName(propagated_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("top").alias("top"), F.max("depth").alias("depth"), *agg_exprs)
        )
        jump_length = 2 * jump_length
        prev_n_active = n_active
