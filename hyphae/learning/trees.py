"""Grow decision trees level-wise from aggregated histograms and convert them to Spark ML models."""

import copy
import json
from collections.abc import Callable, Sequence
from functools import reduce
from operator import iand

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer, classification
from pyspark.sql import SparkSession

from hyphae.learning.binning import Bins, take_unchecked
from hyphae.session import new_checkpoint_path

# Gains below this are floating-point rounding error.
_MIN_GAIN = 1e-14
_WORD_BITS = 64

# What a task needs to traverse a tree: (depth, split column per node, child per node and bin code).
Routes = tuple[int, np.ndarray, np.ndarray]


def leaves(
    routes: Routes, codes: np.ndarray, row_idx: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf id for each row in a block of bin codes, or only for those in `row_idx`."""
    depth, columns, children = routes
    root_codes = (
        codes[columns[0]]
        if row_idx is None
        else take_unchecked(codes[columns[0]], row_idx)
    )
    row_idx = np.arange(codes.shape[1]) if row_idx is None else row_idx
    column_offsets = columns * codes.shape[1]
    nodes = take_unchecked(children[0].astype(np.intp), root_codes)
    for _ in range(1, depth):
        flat_idx = take_unchecked(column_offsets, nodes)
        flat_idx += row_idx
        nodes *= children.shape[1]
        nodes += take_unchecked(codes, flat_idx)
        nodes[:] = take_unchecked(children, nodes)
    return nodes


def build_leaf_finder(
    routes: Routes, leaf_ids: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps a block of bin codes to each row's index in `leaf_ids`.

    Rows that reach any other leaf get an out-of-range index.

    With few leaves, each gets one bit of a bitmask, and each bin code clears the bits of the leaves
    it makes unreachable. This takes one lookup per row and column, which is cheaper than traversal.
    """
    _, columns, children = routes
    if len(leaf_ids) > _WORD_BITS or len(columns) == 1:
        index_by_node = np.full(len(columns), len(leaf_ids))
        index_by_node[leaf_ids] = np.arange(len(leaf_ids))
        return lambda codes: take_unchecked(index_by_node, leaves(routes, codes))

    subtree_masks = np.zeros(len(columns), np.min_scalar_type(2 ** len(leaf_ids) - 1))
    subtree_masks[leaf_ids] = [
        subtree_masks.dtype.type(2**i) for i in range(len(leaf_ids))
    ]
    excluded = {}
    for node in np.flatnonzero(children[:, 0] != np.arange(len(columns)))[::-1]:
        child_masks = take_unchecked(subtree_masks, children[node])
        subtree_masks[node] = np.bitwise_or.reduce(child_masks)
        excluded[columns[node]] = excluded.get(columns[node], 0) | (
            subtree_masks[node] ^ child_masks
        )
    allowed = [(column, subtree_masks[0] & ~bits) for column, bits in excluded.items()]

    def find_leaves(codes: np.ndarray) -> np.ndarray:
        leaf_bits = reduce(
            iand, (take_unchecked(bits, codes[column]) for column, bits in allowed)
        )
        return np.bitwise_count(leaf_bits - 1)

    return find_leaves


class Tree:
    """A decision tree stored as arrays in level order.

    A node's right child is at `left + 1`, and a leaf's `left` points to itself. `sums` holds each
    node's class counts or, if `regression`, its row count and target sum. `open` lists the nodes
    that can still be split.
    """

    def __init__(self, bins: Bins, n_sums: int, regression: bool = False):
        self.bins = bins
        self.regression = regression
        self.depth = 0
        self.feature, self.left, self.open = (np.zeros(1, np.intp) for _ in range(3))
        self.goes_right = np.zeros((1, bins.most), bool)
        self.gain = np.zeros(1)
        self.sums = np.zeros((1, n_sums))

    def state(self) -> dict:
        """Return the tree's current state as plain arrays, for sending to and from tasks."""
        return {name: value for name, value in vars(self).items() if name != "bins"}

    def restore(self, state: dict) -> "Tree":
        """Restore the tree from a deep copy of `state`."""
        vars(self).update(copy.deepcopy(state))
        return self

    def down_to(self, depth: int) -> "Tree":
        """Return a copy of the tree truncated to `depth`."""
        start, end = 0, 1
        for _ in range(depth):
            n_splits = np.count_nonzero(self.left[start:end] != np.arange(start, end))
            start, end = end, end + 2 * n_splits
        truncated = copy.copy(self)
        for name in ("feature", "left", "goes_right", "gain", "sums"):
            setattr(truncated, name, getattr(self, name)[:end].copy())
        truncated.depth, truncated.open = min(depth, self.depth), np.arange(start, end)
        truncated.left[start:] = truncated.open
        truncated.feature[start:] = truncated.goes_right[start:] = truncated.gain[
            start:
        ] = 0
        return truncated

    def n_rows(self, sums: np.ndarray) -> np.ndarray:
        """Return the number of rows aggregated into `sums`."""
        return sums[..., 0] if self.regression else np.einsum("...s->...", sums)

    def predictions(self) -> np.ndarray:
        """Return each node's mean target or majority class."""
        if self.regression:
            return self.sums[:, 1] / np.maximum(self.sums[:, 0], 1)
        return self.sums.argmax(axis=1).astype(float)

    def candidates(self, seed: Sequence[int], n_candidates: int) -> np.ndarray:
        """Deterministically sample the candidate split features for each open node."""
        rng = np.random.default_rng([*seed, self.depth, 1])
        shuffled = rng.random((len(self.open), len(self.bins.names))).argsort(axis=1)
        return np.sort(shuffled[:, :n_candidates], axis=1)

    def routes(self) -> Routes:
        """Return the lookup tables that route a block's bin codes to the current leaves."""
        child_offsets = np.take_along_axis(
            self.goes_right, self.bins.by_code()[self.feature], axis=1
        )
        left_children = self.left.astype(np.min_scalar_type(len(self.left)))
        return (
            self.depth,
            self.bins.columns[self.feature],
            left_children[:, None] + child_offsets,
        )

    def split(
        self, histograms: np.ndarray, features: np.ndarray, min_leaf_rows: int
    ) -> None:
        """Apply each open node's highest-gain split, given sums by candidate feature and bin."""
        n_open, n_bins = len(self.open), self.bins.most
        total = self.sums[self.open] = histograms[:, 0].sum(axis=1)
        is_category = features >= len(self.bins.thresholds)
        order = np.tile(np.arange(n_bins), (*features.shape, 1))
        order[is_category] = self._level_order(histograms[is_category])
        left_sums = histograms.copy()
        left_sums[is_category] = np.take_along_axis(
            left_sums[is_category], order[is_category, :, None], 1
        )
        np.cumsum(left_sums, axis=2, out=left_sums)
        # Multiclass targets have no optimal category order, so try all subsets at low cardinality.
        is_low_cardinality = self.bins.sizes[features] <= np.log2(n_bins // 2 + 1) + 1
        by_subset = is_category & is_low_cardinality & (total.shape[1] > 2)
        subsets = (
            np.arange(1, n_bins + 1)[:, None] >> np.minimum(np.arange(n_bins), 16) & 1
        )
        left_sums[by_subset] = subsets.astype(float) @ histograms[by_subset]

        right_sums = total[:, None, None] - left_sums
        purity = self._purity(left_sums) + self._purity(right_sums)
        purity[
            np.minimum(self.n_rows(left_sums), self.n_rows(right_sums)) < min_leaf_rows
        ] = -np.inf
        candidate, split_bin = np.divmod(
            purity.reshape(n_open, -1).argmax(axis=1), n_bins
        )
        gain = purity[np.arange(n_open), candidate, split_bin] - self._purity(total)
        gain /= np.maximum(self.n_rows(total), 1)
        (idx,) = np.nonzero(gain > _MIN_GAIN)
        nodes = self.open[idx]
        candidate = candidate[idx]
        split_bin = split_bin[idx]

        is_right = order[idx, candidate].argsort(axis=1) > split_bin[:, None]
        self.goes_right[nodes] = np.where(
            by_subset[idx, candidate, None], subsets[split_bin] == 0, is_right
        )
        self.feature[nodes], self.gain[nodes] = features[idx, candidate], gain[idx]
        child_sums = np.stack(
            [
                left_sums[idx, candidate, split_bin],
                right_sums[idx, candidate, split_bin],
            ],
            axis=1,
        )
        self._add_children(nodes, child_sums.reshape(-1, total.shape[1]))

    def _purity(self, sums: np.ndarray) -> np.ndarray:
        """Return a score whose increase equals a split's drop in total variance or Gini impurity."""
        targets = sums[..., 1:] if self.regression else sums
        return np.einsum("...s,...s->...", targets, targets) / np.maximum(
            self.n_rows(sums), 1
        )

    def _level_order(self, sums: np.ndarray) -> np.ndarray:
        """Order categories as Spark ML does: by mean target, class 1 count or impurity."""
        n_rows = self.n_rows(sums)
        if self.regression:
            sort_key = sums[..., 1] / np.maximum(n_rows, 1)
        elif sums.shape[-1] == 2:
            sort_key = sums[..., 1]
        else:
            sort_key = -self._purity(sums) / np.maximum(n_rows, 1)
        return np.where(n_rows > 0, sort_key, np.inf).argsort(axis=-1, kind="stable")

    def _add_children(self, parents: np.ndarray, sums: np.ndarray) -> None:
        children = len(self.left) + np.arange(len(sums))
        self.left[parents] = children[::2]
        self.left = np.concatenate([self.left, children])
        self.sums = np.concatenate([self.sums, sums])
        self.feature, self.gain, self.goes_right = (
            np.concatenate(
                [array, np.zeros((len(sums), *array.shape[1:]), array.dtype)]
            )
            for array in (self.feature, self.gain, self.goes_right)
        )
        self.open = (
            children if self.regression else children[(sums > 0).sum(axis=1) > 1]
        )
        self.depth += 1

    def nodes(self, tree_no: int) -> pa.Table:
        """Return nodes in Spark ML's saved format, merging sibling leaves with equal predictions."""
        left, predictions = self.left, self.predictions()
        is_leaf = left == np.arange(len(left))
        right = left + ~is_leaf
        keep_mask = np.ones(len(left), bool)
        for _ in range(self.depth):
            same_prediction = predictions[left] == predictions[right]
            can_merge = ~is_leaf & is_leaf[left] & is_leaf[right] & same_prediction
            keep_mask[left[can_merge]] = keep_mask[right[can_merge]] = False
            is_leaf |= can_merge

        ids = np.cumsum(keep_mask) - 1
        n_rows = self.n_rows(self.sums)
        impurity = 1 - self._purity(self.sums) / np.maximum(n_rows, 1)
        sums = self.sums
        if self.regression:
            # The sum of squared targets is not tracked, as gains and predictions don't need it.
            impurity = np.full(len(left), np.nan)
            sums = np.c_[sums, impurity]
        is_category = ~is_leaf & (self.feature >= len(self.bins.thresholds))
        fields = {
            "treeID": np.full(len(left), tree_no, np.int32),
            "id": ids.astype(np.int32),
            "prediction": predictions,
            "impurity": impurity,
            "impurityStats": sums.tolist(),
            "rawCount": n_rows.astype(np.int64),
            "gain": np.where(is_leaf, -1.0, self.gain),
            "leftChild": np.where(is_leaf, -1, ids[left]).astype(np.int32),
            "rightChild": np.where(is_leaf, -1, ids[right]).astype(np.int32),
            "featureIndex": np.where(is_leaf, -1, self.feature).astype(np.int32),
            "leftCategoriesOrThreshold": self._left_sides(is_leaf, is_category),
            "numCategories": np.int32(
                np.where(is_category, self.bins.sizes[self.feature], -1)
            ),
        }
        return pa.table(fields).filter(keep_mask)

    def _left_sides(self, is_leaf: np.ndarray, is_category: np.ndarray) -> pa.Array:
        """Return each node's left-branch categories, or its inclusive numeric threshold."""
        bins = np.arange(self.bins.most)
        values = np.tile(bins.astype(float), (len(self.bins.names), 1))
        for feature_values, thresholds in zip(values, self.bins.thresholds):
            feature_values[: len(thresholds)] = thresholds
        mask = (
            ~self.goes_right
            & ~is_leaf[:, None]
            & (bins < self.bins.sizes[self.feature, None])
        )
        mask[:, :-1] &= is_category[:, None] | ~mask[:, 1:]
        node_idx, bin_idx = np.nonzero(mask)
        offsets = np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values[self.feature[node_idx], bin_idx]
        )


def as_spark_model(
    spark: SparkSession, estimator: Estimator, trees: Sequence[Tree]
) -> Transformer:
    """Convert the trees to the Spark ML model type that `estimator` fits.

    Spark ML only accepts nodes from Python as a saved model, so they are written to the shared
    checkpoint directory and loaded back.
    """
    model_dir = new_checkpoint_path(spark)
    first_tree = trees[0]
    model_class = type(estimator).__name__.replace("Classifier", "ClassificationModel")
    shape = {
        "numFeatures": len(first_tree.bins.names),
        "numClasses": first_tree.sums.shape[1],
    }

    def metadata_json(class_name: str, uid: str, params: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        settings = {
            "uid": uid,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps({**header, **settings, **shape, "numTrees": len(trees)})

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = pa.table(
        {
            "value": [
                metadata_json(f"classification.{model_class}", estimator.uid, params)
            ]
        }
    )
    spark.createDataFrame(metadata).coalesce(1).write.text(f"{model_dir}/metadata")

    nodes_df = spark.createDataFrame(
        pa.concat_tables(t.nodes(i) for i, t in enumerate(trees))
    )
    node_exprs = [
        *nodes_df.columns[1:-3],
        f"struct({', '.join(nodes_df.columns[-3:])}) AS split",
    ]
    if not isinstance(estimator, classification.DecisionTreeClassifier):
        node_exprs = ["treeID", f"struct({', '.join(node_exprs)}) AS nodeData"]
        tree_class, step_size = "classification.DecisionTreeClassificationModel", 1.0
        if first_tree.regression:
            tree_class, step_size = (
                "regression.DecisionTreeRegressionModel",
                estimator.getStepSize(),
            )
        trees_metadata = {
            "treeID": np.arange(len(trees), dtype=np.int32),
            "metadata": [
                metadata_json(tree_class, f"tree_{i}", {}) for i in range(len(trees))
            ],
            "weights": [1.0] + [step_size] * (len(trees) - 1),
        }
        trees_metadata = spark.createDataFrame(pa.table(trees_metadata))
        trees_metadata.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    nodes_df.selectExpr(*node_exprs).write.parquet(f"{model_dir}/data")
    return getattr(classification, model_class).load(model_dir)
