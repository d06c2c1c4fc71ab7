"""Distributed tree training with one Spark histogram aggregation over all blocks per tree level.

The algorithm and parameters follow Spark ML, which is slow on millions of rows because it processes
them one object at a time. Sampling is derived from each row's key and all sums are exact, so the
fitted model is independent of data layout and cluster size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from hyphae.learning.binning import (
    BLOCK_STORAGE_LEVEL,
    Bins,
    Block,
    build_cached_blocks,
    freeze_worker_gc,
    take_unchecked,
)
from hyphae.learning.features import Encoder
from hyphae.learning.trees import Routes, Tree, build_leaf_finder, leaves
from hyphae.session import ensure_checkpoint_dir

_DRAW_RANGE = 1 << 16
# Map each random draw to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(_DRAW_RANGE) + 0.5) / _DRAW_RANGE
).astype(np.uint8)
_OUT_OF_BAG_THRESHOLD = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))
# Targets are quantized to this step, so a billion of them sum exactly in any order.
_TARGET_STEP = 2.0**-21
# Each accumulator packs the row count from this bit up and the quantized target sum below it.
# Target magnitude is at most 4, so sums over fewer than `_ROWS_PER_SUM` rows cannot overflow.
_COUNT_BIT = 43
_ROWS_PER_SUM = round(2 ** (_COUNT_BIT - 1) * _TARGET_STEP / 4)
_TREES_PER_CHECKPOINT = 20


def fit_trees(
    estimator: Estimator,
    train_df: DataFrame,
    encoder: Encoder,
    key: Sequence[str],
    n_rows: int,
    n_classes: int,
) -> list[Tree]:
    """Fit the tree, forest or boosted trees configured by `estimator` on rows with a `label`."""
    ensure_checkpoint_dir(train_df.sparkSession)
    is_boosted = isinstance(estimator, GBTClassifier)
    if is_boosted and n_classes != 2:
        raise ValueError(f"boosted trees tell two classes apart, not {n_classes}")
    encoded_df, names, read_inputs = encoder.for_tasks(train_df)
    encoded_df = encoded_df.select(
        *names, "label", xxhash64(*key, lit("trees")).alias("_hash")
    )
    bins = Bins.of(
        encoded_df, n_rows, names, list(encoder.sizes.values()), packed=is_boosted
    )
    blocks = build_cached_blocks(partial(bins.block, read_inputs), encoded_df, n_rows)
    if is_boosted:
        return _boost(blocks, bins, estimator)
    return _grow_forest(blocks, bins, estimator, n_classes)


def _hash_multiplier(seed: Sequence[int]) -> np.uint32:
    return np.random.SeedSequence(seed).generate_state(1)[0] | np.uint32(1)


def _compute_row_draws(block: Block, multiplier: np.uint32) -> np.ndarray:
    """Return a deterministic draw in [0, `_DRAW_RANGE`) per row, using the tree's multiplier."""
    return block.hashes * multiplier >> 16


def _grow_forest(
    blocks: RDD, bins: Bins, estimator: Estimator, n_classes: int
) -> list[Tree]:
    """Grow all trees level by level, reducing histograms by tree and splitting on the reducers."""
    is_bagged = isinstance(estimator, RandomForestClassifier)
    n_trees = estimator.getNumTrees() if is_bagged else 1
    n_candidates = (
        math.ceil(math.sqrt(len(bins.names))) if n_trees > 1 else len(bins.names)
    )
    seed = estimator.getSeed() % 2**64
    min_leaf_rows = estimator.getMinInstancesPerNode()

    def count_classes(
        broadcast_states: Broadcast, partition: Iterator[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition = list(partition)
        for tree_idx, state in broadcast_states.value.items():
            tree = Tree(bins, n_classes).restore(state)
            multiplier = _hash_multiplier([seed, tree_idx]) if is_bagged else None
            yield tree_idx, _class_counts(
                partition,
                tree,
                tree.candidates([seed, tree_idx], n_candidates),
                multiplier,
            )

    def split_nodes(
        broadcast_states: Broadcast, tree_counts: tuple[int, np.ndarray]
    ) -> tuple[int, dict]:
        tree_idx, counts = tree_counts
        tree = Tree(bins, n_classes).restore(broadcast_states.value[tree_idx])
        histograms = np.zeros((len(tree.open), n_candidates, bins.most, n_classes))
        histograms[:, :, : bins.n_codes] = counts.transpose(1, 0, 3, 2)
        tree.split(
            histograms, tree.candidates([seed, tree_idx], n_candidates), min_leaf_rows
        )
        return tree_idx, tree.state()

    trees = [Tree(bins, n_classes) for _ in range(n_trees)]
    try:
        for _ in range(estimator.getMaxDepth()):
            active_states = {
                tree_idx: tree.state()
                for tree_idx, tree in enumerate(trees)
                if len(tree.open)
            }
            if not active_states:
                break
            broadcast_states = blocks.context.broadcast(active_states)
            counts = blocks.mapPartitions(partial(count_classes, broadcast_states))
            counts_by_tree = counts.reduceByKey(
                partial(np.add, dtype=np.int64), blocks.getNumPartitions()
            )
            for tree_idx, state in counts_by_tree.map(
                partial(split_nodes, broadcast_states)
            ).collect():
                trees[tree_idx].restore(state)
            broadcast_states.destroy()
    finally:
        blocks.unpersist()
    return trees


def _class_counts(
    blocks: Sequence[Block],
    tree: Tree,
    inputs: np.ndarray,
    multiplier: np.uint32 | None,
) -> np.ndarray:
    """Count rows by candidate feature, open node, class and bin.

    If `multiplier` is set, rows are weighted by their bootstrap sample counts.
    """
    (n_open, n_candidates), n_classes, n_codes = (
        inputs.shape,
        tree.sums.shape[1],
        tree.bins.n_codes,
    )
    # Rows in finalized leaves are counted in an extra slot that is discarded at the end.
    node_slots = np.full(len(tree.left), n_open)
    node_slots[tree.open] = np.arange(n_open)
    columns = np.ascontiguousarray(np.r_[inputs, inputs[:1]][node_slots].T)
    node_offsets = node_slots * n_classes * n_codes
    routes = tree.routes()
    counts = np.zeros((n_candidates, (n_open + 1) * n_classes * n_codes), np.int32)
    for block in blocks:
        if multiplier is None:
            rows = np.arange(len(block.labels))
            weights = np.ones(len(block.labels), np.int32)
        else:
            draws = _compute_row_draws(block, multiplier)
            rows = np.flatnonzero(draws >= _OUT_OF_BAG_THRESHOLD)
            weights = take_unchecked(
                _BOOTSTRAP_COUNTS, take_unchecked(draws, rows)
            ).astype(np.int32)
        nodes = leaves(routes, block.codes, rows)
        offsets = take_unchecked(node_offsets, nodes)
        offsets += take_unchecked(block.labels, rows) * np.int32(n_codes)
        for feature_counts, column_offsets in zip(counts, columns * len(block.labels)):
            indices = take_unchecked(column_offsets, nodes)
            indices += rows
            np.add.at(
                feature_counts,
                np.add(offsets, take_unchecked(block.codes, indices), out=indices),
                weights,
            )
    counts = counts.reshape(n_candidates, -1, n_classes, n_codes)[:, :n_open]
    return counts.astype(np.min_scalar_type(-int(counts.max()) - 1))


def _boost(blocks: RDD, bins: Bins, estimator: GBTClassifier) -> list[Tree]:
    """Fit gradient-boosted trees with log loss, storing the running margins in the blocks."""
    trees, cached_rdds = [], [blocks]
    try:
        for tree_idx in range(estimator.getMaxIter()):
            if trees:
                weight = estimator.getStepSize() if tree_idx > 1 else 1.0
                steps = (weight * trees[-1].predictions()).astype(np.float32)
                blocks = blocks.mapPartitions(
                    partial(_update_margins, trees[-1], steps)
                )
                cached_rdds.append(blocks.persist(BLOCK_STORAGE_LEVEL))
                if tree_idx % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            trees.append(_fit_gradient_tree(blocks, bins, estimator, tree_idx))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _update_margins(
    tree: Tree, steps: np.ndarray, blocks: Iterator[Block]
) -> Iterator[Block]:
    """Add the tree's weighted predictions (`steps`) to each block's margins.

    Takes the tree instead of its much larger routing tables because the arguments are serialized
    with every task until the next checkpoint.
    """
    freeze_worker_gc()
    leaf_nodes = np.flatnonzero(tree.left == np.arange(len(steps)))
    find_leaf = build_leaf_finder(tree.routes(), leaf_nodes)
    steps = steps[leaf_nodes]
    for block in blocks:
        block.margins = take_unchecked(steps, find_leaf(block.codes)) + getattr(
            block, "margins", 0
        )
        yield block


def _fit_gradient_tree(
    blocks: RDD, bins: Bins, estimator: GBTClassifier, no: int
) -> Tree:
    """Fit the regression tree for boosting iteration `no`, using histogram subtraction.

    Only the smaller sibling's histogram is aggregated; subtracting it from the parent's gives the
    larger sibling's.
    """
    seed = [estimator.getSeed() % 2**64, no]
    subset_strategy = estimator.getFeatureSubsetStrategy()
    n_candidates = math.ceil(
        len(bins.names) * (1 if subset_strategy == "all" else float(subset_strategy))
    )
    sum_targets = partial(
        _target_sums, _hash_multiplier(seed), estimator.getSubsamplingRate()
    )
    tree = Tree(bins, 2, regression=True)
    node_histograms = {}

    def compute_histograms(nodes: np.ndarray) -> np.ndarray:
        sums = blocks.mapPartitions(partial(sum_targets, tree.routes(), nodes))
        return sums.map(partial(_aggregate_by_bin, bins)).reduce(np.add) * [
            1,
            _TARGET_STEP,
        ]

    node_histograms[0] = compute_histograms(tree.open)[0]
    while True:
        parents, candidates = tree.open, tree.candidates(seed, n_candidates)
        candidate_histograms = np.stack(
            [
                node_histograms[node][features]
                for node, features in zip(parents, candidates)
            ]
        )
        tree.split(candidate_histograms, candidates, estimator.getMinInstancesPerNode())
        if tree.depth >= estimator.getMaxDepth() or not len(tree.open):
            return tree
        parents = parents[tree.left[parents] != parents]
        left_children = tree.left[parents]
        is_left_larger = tree.sums[left_children, 0] > tree.sums[left_children + 1, 0]
        smaller = left_children + is_left_larger
        larger = left_children + ~is_left_larger
        for parent, small, large, sums in zip(
            parents, smaller, larger, compute_histograms(smaller)
        ):
            node_histograms[small], node_histograms[large] = (
                sums,
                node_histograms.pop(parent) - sums,
            )


def _aggregate_by_bin(bins: Bins, sums: np.ndarray) -> np.ndarray:
    """Aggregate sums indexed by (column, node, code) into sums indexed by (node, feature, bin)."""
    n_nodes = sums.shape[1]
    spans = bins.sizes * bins.strides
    by_bin = np.zeros((n_nodes, len(bins.names), bins.most, 2), np.int64)
    for feature_idx, (size, column, stride) in enumerate(
        zip(bins.sizes, bins.columns, bins.strides)
    ):
        column_sums = sums[column, :, : spans[bins.columns == column].max()]
        for stat_idx in range(2):
            reshaped = column_sums[..., stat_idx].reshape(n_nodes, -1, size, stride)
            by_bin[:, feature_idx, :size, stat_idx] = np.einsum("nhbl->nb", reshaped)
    return by_bin


def _compute_targets(block: Block, rows: np.ndarray | slice) -> np.ndarray:
    """Compute regression targets in units of `_TARGET_STEP`.

    The first tree uses the labels as -1 and 1; later trees use the negative log-loss gradient.
    """
    targets = 2.0 * block.labels[rows] - 1
    if hasattr(block, "margins"):
        targets -= np.tanh(block.margins[rows], dtype=float)
        targets *= 2
    targets *= 1 / _TARGET_STEP
    return np.rint(targets, out=targets).astype(np.int64)


def _target_sums(
    multiplier: np.uint32,
    share: float,
    routes: Routes,
    nodes: np.ndarray,
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Yield counts and quantized target sums of sampled rows, indexed by (column, node, code)."""
    freeze_worker_gc()
    n_nodes, n_codes = routes[2].shape
    find_leaf = build_leaf_finder(routes, nodes)
    count_increment = 1 << _COUNT_BIT
    sums, n_summed, total = None, 0, 0
    for block in blocks:
        if n_summed + len(block.labels) >= _ROWS_PER_SUM:
            sums, n_summed, total = None, 0, total + _unpack_counts_and_sums(sums)
        if sums is None:
            sums = np.zeros((len(block.codes), len(nodes) * n_codes), np.int64)
        n_summed += len(block.labels)
        is_sampled = share == 1 or _compute_row_draws(block, multiplier) < round(
            share * _DRAW_RANGE
        )
        if n_nodes == 1:
            terms = (
                _compute_targets(block, slice(None)) + count_increment
            ) * is_sampled
            for column_sums, codes in zip(sums, block.codes):
                np.add.at(column_sums, codes.astype(np.intp), terms)
        else:
            node_slots = find_leaf(block.codes)
            rows = np.flatnonzero((node_slots < len(nodes)) & is_sampled)
            offsets = take_unchecked(node_slots, rows) * np.intp(n_codes)
            terms = _compute_targets(block, rows) + count_increment
            for column_sums, codes in zip(sums, block.codes):
                np.add.at(column_sums, offsets + take_unchecked(codes, rows), terms)
    if n_summed:
        yield (total + _unpack_counts_and_sums(sums)).reshape(
            -1, len(nodes), n_codes, 2
        )


def _unpack_counts_and_sums(sums: np.ndarray) -> np.ndarray:
    """Unpack accumulators into row counts and target sums, stacked along a new last axis."""
    n_rows = (sums + (1 << _COUNT_BIT - 1)) >> _COUNT_BIT
    return np.stack([n_rows, sums - (n_rows << _COUNT_BIT)], axis=-1)
