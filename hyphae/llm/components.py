"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hyphae.llm.documents import staged
from hyphae.operators.joins import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` connected to another node by an edge (`a`, `b`).

    Each component is labelled with one of its node ids. Each round rehashes the nodes and relabels
    each with the lowest-hash node among itself and its neighbours. This shrinks the graph by a
    constant factor regardless of topology, so even long chains take O(log n) rounds.
    """
    leaders_by_round: list[Lookup] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = Lookup(_select_leaders(edges, seed=len(leaders_by_round)))
        edges = _deduplicate_edges(
            _relabel_with_leaders(
                _relabel_with_leaders(edges, "a", leaders), "b", leaders
            )
        )
        leaders_by_round.append(leaders)
    if not leaders_by_round:
        return edges.toDF("node", "component")
    components_df = leaders_by_round[0].facts.toDF("member", "component")
    for leaders in leaders_by_round[1:]:
        components_df = _relabel_with_leaders(components_df, "component", leaders)
    return components_df.withColumnRenamed("member", "node")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return staged(canonical_edges.filter(col("a") != col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    leader = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    endpoints_df = edges.select(
        explode(array("a", "b")).alias("node"), leader.alias("leader")
    )
    return endpoints_df.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_with_leaders(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    joined_df = leaders.join(df.withColumn("node", col(column)), ["node"], "left")
    return joined_df.withColumn(column, coalesce("leader", column)).select(*df.columns)


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one (root, node) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[parent[is_non_root]], nodes[is_non_root]
