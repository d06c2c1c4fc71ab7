"""Exact Shapley values for a saved tree ensemble, using an all-missing row as the baseline.

Values are additive over leaves (Lundberg et al., 2020). A hybrid of a row and the baseline reaches
a leaf if it takes the row's values where the baseline fails the path's splits, and the baseline's
values where the row fails them. With `a` columns of the first kind and `b` of the second, each of
the `a` gains the leaf value times (a-1)! b! / (a+b)!, and each of the `b` loses the leaf value
times a! (b-1)! / (a+b)!.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from hyphae.learning.saved_model import SavedModels

# One split on a decision path: feature index, threshold, and whether the value must be below it.
SplitDecision = tuple[int, float, bool]


def _iter_leaf_paths(
    models: SavedModels, stage: str
) -> Iterator[tuple[float, dict[str, list[SplitDecision]]]]:
    """Yield each leaf's value and the splits on its decision path, grouped by source column."""
    nodes = models.nodes_of(stage)
    features = {
        f.feature_name: (i, f.source_column)
        for i, f in enumerate(models.inputs.features)
    }
    for (tree_no, node_no), node in nodes.items():
        if node.is_leaf:
            splits = defaultdict(list)
            while node_no > 1:
                node_no, is_right = divmod(node_no, 2)
                index, column = features[nodes[tree_no, node_no].feature_name]
                splits[column].append(
                    (index, nodes[tree_no, node_no].threshold, not is_right)
                )
            yield node.leaf_value, splits


def explain(models: SavedModels, df: DataFrame, stage: str) -> DataFrame:
    """Return each `source_column`'s `contribution` to the `margin` of each raw row, keyed by `id`.

    A row's contributions sum to `margin` minus `base_margin`, the margin of the all-missing
    baseline. They are computed within each partition, without a shuffle.
    """
    features = models.inputs.features
    columns = list(dict.fromkeys(feature.source_column for feature in features))
    baseline = [0.0 if f.feature_kind == "dummy" else f.fill_value for f in features]

    def satisfies(inputs, splits: list[SplitDecision]):
        return np.all(
            [(inputs[i] < threshold) == below for i, threshold, below in splits], axis=0
        )

    leaves, base_margin = [], 0.0
    for value, path in _iter_leaf_paths(models, stage):
        required, optional = [], []
        for column, splits in path.items():
            (optional if satisfies(baseline, splits) else required).append(
                (columns.index(column), splits)
            )
        binomials = np.array(
            [comb(len(required) + b, b) for b in range(len(optional) + 1)], float
        )
        leaves.append((value / binomials, required, optional))
        base_margin += 0.0 if required else value

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [column.to_numpy() for column in batch.columns[2:]]
            shap_values = np.zeros((len(columns), len(batch)))
            for weights, required, optional in leaves:
                masks = [
                    np.ones(len(batch), bool),
                    *(satisfies(inputs, s) for _, s in required),
                ]
                reachable = np.flatnonzero(np.all(masks, axis=0))
                failure_masks = [
                    ~satisfies(inputs, splits)[reachable] for _, splits in optional
                ]
                n_failed = sum(failure_masks, np.zeros(len(reachable), int))
                for i, _ in required:
                    shap_values[i, reachable] += weights[n_failed] / len(required)
                for (i, _), mask in zip(optional, failure_masks):
                    shap_values[i, reachable[mask]] -= (
                        weights[n_failed[mask]] / n_failed[mask]
                    )
            offsets = np.arange(len(batch) + 1) * len(columns)
            per_row = pa.ListArray.from_arrays(offsets, shap_values.T.ravel())
            yield batch.select(["id", "margin"]).append_column("contributions", per_row)

    margin = models.margin(stage).alias("margin")
    encoded_df = models.inputs.encode(df).select(
        "id", margin, *models.inputs.slots.values()
    )
    schema = encoded_df.select(
        "id", "margin", array("margin").alias("contributions")
    ).schema
    shap_df = encoded_df.mapInArrow(compute_contributions, schema.toNullable())
    return shap_df.select(
        "*", posexplode("contributions").alias("no", "contribution")
    ).select(
        "id",
        lit(columns)[col("no")].alias("source_column"),
        "contribution",
        lit(base_margin).alias("base_margin"),
        "margin",
    )
