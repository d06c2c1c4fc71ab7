"""Vectorised batch computation of class probabilities for fitted Spark ML models."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hyphae.learning.binning import take_unchecked
from hyphae.learning.features import InputReader
from hyphae.learning.trees import build_leaf_finder

# Maps one array per feature to probabilities of shape (n_rows, n_classes).
Scorer = Callable[[Sequence[np.ndarray]], np.ndarray]


def probabilities_column(
    scorer: Scorer, reader: InputReader, input_cols: Sequence[str]
) -> Column:
    """Return an array column of class probabilities computed from `input_cols`."""

    def predict_proba(*columns: pa.Array) -> pa.Array:
        probabilities = scorer(reader(columns))
        offsets = np.arange(
            0, probabilities.size + 1, probabilities.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    return arrow_udf(predict_proba, "array<double>")(*input_cols)


class TreeScorer:
    """A `Scorer` for tree nodes in Spark ML's saved format. Only boosted trees have `weights`."""

    def __init__(self, nodes: pa.Table, weights: Sequence[float] | None):
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        names = (
            "treeID",
            "id",
            "featureIndex",
            "leftChild",
            "rightChild",
            "numCategories",
        )
        tree_id, node_id, feature, left, right, n_categories = (
            nodes[c].to_numpy() for c in names
        )
        splits = nodes["leftCategoriesOrThreshold"].combine_chunks()
        node_idx = pc.list_parent_indices(splits).to_numpy()
        values = splits.flatten().to_numpy()
        is_category = n_categories[node_idx] >= 0
        masks = {
            i: feature[node_idx] == i
            for i in np.unique(feature[node_idx[~is_category]])
        }

        self._thresholds = {i: np.unique(values[mask]) for i, mask in masks.items()}
        self._categories = np.unique(feature[node_idx[is_category]])
        self._n_codes = max(
            1, n_categories.max(), *(len(t) + 1 for t in self._thresholds.values())
        )
        goes_left = np.zeros((len(nodes), self._n_codes), bool)
        goes_left[node_idx[is_category], values[is_category].astype(int)] = True
        for i, mask in masks.items():
            last_left_bin = np.searchsorted(self._thresholds[i], values[mask])
            goes_left[node_idx[mask]] = (
                np.arange(self._n_codes) <= last_left_bin[:, None]
            )

        self._is_boosted = weights is not None
        if self._is_boosted:
            votes = (nodes["prediction"].to_numpy() * np.take(weights, tree_id))[
                :, None
            ]
        else:
            counts = (
                pc.list_flatten(nodes["impurityStats"])
                .to_numpy()
                .reshape(len(nodes), -1)
            )
            votes = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        children = np.where(left < 0, node_id, [left, right]).astype(
            np.min_scalar_type(node_id.max())
        )
        node_arrays = (
            np.maximum(feature, 0),
            *children,
            np.packbits(goes_left, axis=1),
            votes,
        )
        roots = np.flatnonzero(node_id == 0)
        self._trees = list(zip(*(np.split(array, roots[1:]) for array in node_arrays)))

    def __call__(self, features: Sequence[np.ndarray]) -> np.ndarray:
        # Shallow trees use whole columns as indices, which would otherwise be upcast once per tree.
        dtype = np.intp if self._is_boosted else np.min_scalar_type(self._n_codes)
        codes = np.zeros((len(features), len(features[0])), dtype)
        for i, thresholds in self._thresholds.items():
            codes[i] = np.searchsorted(thresholds, features[i])
        for i in self._categories:
            codes[i] = features[i]
        total = sum(
            votes.take(find_leaves(codes), axis=0)
            for find_leaves, votes in self._unpacked
        )
        if self._is_boosted:
            return binary_probabilities(2 * total[:, 0])
        return total / total.sum(axis=1, keepdims=True)

    @cached_property
    def _unpacked(self) -> list[tuple[Callable, np.ndarray]]:
        """The leaf finder and leaf votes for each tree.

        These are much larger than the packed trees, so each task builds them lazily.
        """
        trees = []
        for feature, left, right, packed_goes_left, votes in self._trees:
            depth, frontier = 0, np.zeros(1, np.intp)
            while len(frontier := frontier[take_unchecked(left, frontier) != frontier]):
                depth = depth + 1
                frontier = np.r_[left[frontier], right[frontier]]
            goes_left = np.unpackbits(packed_goes_left, axis=1, count=self._n_codes)
            children = np.where(goes_left, left[:, None], right[:, None])
            leaf_ids = np.flatnonzero(left == np.arange(len(left)))
            trees.append(
                (
                    build_leaf_finder(
                        (depth, feature.astype(np.intp), children), leaf_ids
                    ),
                    votes[leaf_ids],
                )
            )
        return trees


def binary_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert the log odds of class 1 to probabilities for classes 0 and 1."""
    with np.errstate(over="ignore"):
        proba_0 = 1 / (1 + np.exp(log_odds))
    return np.stack([proba_0, 1 - proba_0], axis=1)
