"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting possible duplicate keys."""

from collections.abc import Sequence

import numpy as np

from hyphae.llm.words import hash_multipliers

DEPTH = 3
# With this many counters per key in each row, about 1% of unique keys are false positives.
COUNTERS_PER_KEY = 4
REPEAT_THRESHOLD = 2


def build_sparse_sketch(keys: np.ndarray) -> np.ndarray:
    """Build a partition's sparse sketch: its sorted keys, each at most `REPEAT_THRESHOLD` times.

    A partition updates few of the corpus's counters, so its keys are much smaller than a dense
    counter table.
    """
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return np.repeat(distinct_keys, np.minimum(counts, REPEAT_THRESHOLD))


class CountMinSketch:
    """Merges sparse sketches into counters that saturate at `REPEAT_THRESHOLD`."""

    def __init__(self, sketches: Sequence[np.ndarray]):
        self._width = np.uint64(max(COUNTERS_PER_KEY * sum(map(len, sketches)), 1))
        self._multipliers = hash_multipliers(DEPTH, "count-min rows")
        self._counters = np.zeros((DEPTH, self._width), np.uint8)
        keys = np.concatenate(sketches)
        for row, counters in enumerate(self._counters):
            counts = np.bincount(self._cells(keys, row), minlength=len(counters))
            np.minimum(counts, REPEAT_THRESHOLD, out=counters, casting="unsafe")

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        shift = np.uint64(32)
        return ((keys * self._multipliers[row] >> shift) * self._width >> shift).view(
            np.int64
        )

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count, capped at `REPEAT_THRESHOLD` but otherwise never too low."""
        counts = [
            counters[self._cells(keys, row)]
            for row, counters in enumerate(self._counters)
        ]
        return np.minimum.reduce(counts)
