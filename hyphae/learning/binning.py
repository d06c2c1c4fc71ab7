"""Bin training data into cached blocks, a few bytes per row, for multi-pass tree training."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hyphae.learning.features import TREE_BINS, InputReader
from hyphae.session import get_parallelism

# Sample size Spark ML uses to find candidate split thresholds for a numeric feature.
_THRESHOLD_SAMPLE_ROWS = 10_000
# Sized so a block's working arrays fit in CPU cache and a task's blocks fit in worker memory.
_BLOCK_ROWS = 20_000
_ROWS_PER_TASK = 5_000_000
# Maximum bin combinations for features packed into one column, so its histogram fits in CPU cache.
_PACKED_CODES = 2048
_GC_FREEZE_THRESHOLD = 20_000

# Blocks are already bytes, so this storage level avoids an extra deserialization on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Arrays for a batch of rows: per-column `codes`, `labels`, key `hashes` and boosting `margins`.
Block = SimpleNamespace


def _thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Select midpoints between adjacent values that give approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    for i, midpoint in enumerate(midpoints):
        target = (len(thresholds) + 1) * len(values) / n_bins
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            thresholds.append(midpoint)
    return np.array(thresholds)


@dataclass(frozen=True)
class Bins:
    """Bin definitions and block layout for the features in `names`, numeric before categorical."""

    names: Sequence[str]
    thresholds: Sequence[np.ndarray]
    most: int
    sizes: np.ndarray
    columns: np.ndarray
    strides: np.ndarray

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_rows: int,
        names: Sequence[str],
        cardinalities: Sequence[int],
        packed: bool,
    ) -> "Bins":
        """Compute bins from a DataFrame with a `_hash` column.

        The trailing features are categorical, with the given `cardinalities`. If `packed` is true,
        features share a column where they fit and are aggregated together.
        """
        max_bins = max([TREE_BINS, *cardinalities])
        thresholds = []
        if numeric_cols := names[: len(names) - len(cardinalities)]:
            sample = rows.filter(
                pmod(xxhash64("_hash"), lit(n_rows)) < _THRESHOLD_SAMPLE_ROWS
            )
            sample = sample.select(*numeric_cols).toArrow()
            thresholds = [
                _thresholds(values.to_numpy(), max_bins) for values in sample.columns
            ]
        sizes = [*(len(edges) + 1 for edges in thresholds), *cardinalities]
        layout, spans = [], []
        for size in sizes:
            available_columns = (
                i
                for i, span in enumerate(spans)
                if packed and span * size <= _PACKED_CODES
            )
            column = next(available_columns, len(spans))
            if column == len(spans):
                spans.append(1)
            layout.append((size, column, spans[column]))
            spans[column] *= size
        return cls(names, thresholds, max_bins, *np.array(layout).T)

    @property
    def n_codes(self) -> int:
        """Maximum number of distinct codes in a block column."""
        return int((self.sizes * self.strides).max())

    def by_code(self) -> np.ndarray:
        """Return a per-feature lookup table from column code to bin index."""
        return np.arange(self.n_codes) // self.strides[:, None] % self.sizes[:, None]

    def block(self, read_inputs: InputReader, batch: pa.RecordBatch) -> Block:
        """Convert a record batch with `label` and `_hash` columns into a binned block."""
        shape = self.columns.max() + 1, batch.num_rows
        codes = np.zeros(shape, np.min_scalar_type(self.n_codes - 1))
        for i, values in enumerate(read_inputs(batch.select(self.names).columns)):
            if i < len(self.thresholds):
                values = np.searchsorted(self.thresholds[i], values)
            codes[self.columns[i]] += (values * self.strides[i]).astype(codes.dtype)
        labels = batch["label"].to_numpy()
        labels = labels.astype(np.min_scalar_type(int(labels.max(initial=0))))
        return Block(
            codes=codes,
            labels=labels,
            hashes=batch["_hash"].to_numpy().astype(np.uint32),
        )


def build_cached_blocks(
    as_block: Callable[[pa.RecordBatch], Block], rows: DataFrame, n_rows: int
) -> RDD:
    """Convert rows to a cached RDD of blocks, partitioned evenly across full task waves."""
    n_cores = get_parallelism(rows.sparkSession)
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_TASK))
    n_tasks = min(n_tasks, math.ceil(n_rows / _BLOCK_ROWS))
    chunks_df = rows.mapInArrow(partial(_pieces, as_block), "piece binary").repartition(
        n_tasks
    )
    return chunks_df.rdd.mapPartitions(_merge_into_blocks).persist(BLOCK_STORAGE_LEVEL)


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values by index, skipping bounds checks for speed. All indices must be valid."""
    return values.take(places, mode="wrap")


def freeze_worker_gc() -> None:
    """Exclude a worker's imported modules from the garbage collection that runs after each task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _pieces(
    as_block: Callable[[pa.RecordBatch], Block], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            chunk = vars(as_block(batch.slice(start, _BLOCK_ROWS)))
            yield pa.record_batch({"piece": [pickle.dumps(chunk)]})


def _merge_into_blocks(rows: Iterator) -> Iterator[Block]:
    def concat_chunks(chunks: list[dict]) -> Block:
        arrays_by_name = {name: [chunk[name] for chunk in chunks] for name in chunks[0]}
        return Block(
            **{
                name: np.concatenate(arrays, axis=-1)
                for name, arrays in arrays_by_name.items()
            }
        )

    chunks, n_rows = [], 0
    for row in rows:
        chunks.append(pickle.loads(row.piece))
        n_rows += len(chunks[-1]["labels"])
        if n_rows >= _BLOCK_ROWS:
            yield concat_chunks(chunks)
            chunks, n_rows = [], 0
    if n_rows:
        yield concat_chunks(chunks)
