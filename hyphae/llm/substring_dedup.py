"""Substring deduplication: a count-min sketch prefilter, then exact grouping of candidate windows.

A sketch of the whole corpus does not fit on one machine, so it is sharded by window hash, and the
corpus is partitioned into blocks of documents. Blocks and shards exchange packed arrays:

1. Each block sends every shard its part of the block's sketch. The shard merges the parts and
   responds with one bit per key: whether it may be repeated. There are no false negatives.
2. Each block sends the distinct 128-bit fingerprints of its candidate windows, each with its
   smallest document id. The shard groups them and responds with whether a smaller id exists.
3. Each block removes the words covered by windows that occur in an earlier document.

The texts are shuffled only once, into their blocks. Even a passage that occurs in a third of all
documents is sent to its shard once per block, not once per document.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from hyphae.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
)
from hyphae.llm.count_min import REPEAT_THRESHOLD, CountMinSketch, build_sparse_sketch
from hyphae.llm.documents import DOCUMENT_KEY_COLUMNS, select_keyed_texts
from hyphae.llm.words import Words, hash_words, hash_multipliers, split_at_spaces
from hyphae.session import get_parallelism

WINDOW_WORDS = 13
BLOCK_BYTES = 6 * 2**20

_MESSAGES_SCHEMA = "block int, shard int, body binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)
_KEY_BITS = np.uint64(32)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, its `text` (the kept words, joined by one space), `n_words`,
    `n_removed` and `removed_spans` (zero-based word indices, end exclusive). Windows are matched
    against the original input. Repeats within a document or among rows with the same id are kept,
    as are texts shorter than a window; long texts are not truncated. Null texts are treated as
    empty, and null ids sort last. Other columns are ignored, and empty input returns no rows.

    A task needs about 30 times `block_bytes` of memory. Larger blocks produce fewer, larger
    messages, which helps from a few hundred gigabytes of input upwards; the result is the same.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs)
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 1))).first()[0]
    n_partitions = max(n_bytes // block_bytes + 1, get_parallelism(docs.sparkSession))
    block_id = (
        pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(n_partitions))
        .cast("int")
        .alias("block")
    )
    partitioned = texts.select(block_id, "doc_id", "text").repartition("block")

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words, n_partitions).sketch()

    def find_candidates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words, n_partitions).candidates(
            _unpack_responses(responses)
        )

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        estimates, seen_earlier = (
            responses.filter(pc.field("step") == step) for step in (1, 2)
        )
        return _WindowBlock(rows, window_words, n_partitions).cut(
            _unpack_responses(estimates), _unpack_responses(seen_earlier)
        )

    blocks = partitioned.groupBy("block")
    estimates = _query_shards(
        blocks.applyInArrow(build_sketch, _MESSAGES_SCHEMA), _flag_candidate_repeats
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        find_candidates, _MESSAGES_SCHEMA
    )
    seen_earlier = _query_shards(candidates, _flag_seen_in_earlier_doc)
    responses = estimates.withColumn("step", lit(1)).union(
        seen_earlier.withColumn("step", lit(2))
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def _query_shards(
    messages: DataFrame, flag_fn: Callable[[list[bytes]], list[np.ndarray]]
) -> DataFrame:
    """Apply `flag_fn` to each shard's messages and return one bit-packed response per message."""

    def build_responses(shard: pa.Table) -> pa.Table:
        flags = flag_fn(shard["body"].to_pylist())
        bodies = pa.array([np.packbits(mask).tobytes() for mask in flags], pa.binary())
        columns = [
            shard["block"],
            shard["shard"],
            bodies,
            pa.array(map(len, flags), pa.int32()),
        ]
        return pa.table(columns, ["block", "shard", "body", "n_bits"])

    responses = messages.groupBy("shard").applyInArrow(
        build_responses, f"{_MESSAGES_SCHEMA}, n_bits int"
    )
    # An explicit shuffle lets all consumers reuse the responses instead of recomputing them.
    return responses.repartition("block")


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    """Unpack one block's responses into a boolean array, in request order."""
    sorted_responses = responses.sort_by("shard")
    n_bits = sorted_responses["n_bits"].to_numpy()
    packed = np.frombuffer(b"".join(sorted_responses["body"].to_pylist()), np.uint8)
    return np.unpackbits(packed).view(bool)[
        concat_ranges(8 * lengths_to_offsets((n_bits + 7) // 8)[:-1], n_bits)
    ]


def _flag_candidate_repeats(bodies: list[bytes]) -> list[np.ndarray]:
    sketches = [np.frombuffer(body, np.uint32) for body in bodies]
    is_candidate = (
        CountMinSketch(sketches).estimate(np.concatenate(sketches)) >= REPEAT_THRESHOLD
    )
    return np.split(
        is_candidate, np.cumsum([len(keys) for keys in sketches[:-1]], dtype=int)
    )


def _flag_seen_in_earlier_doc(bodies: list[bytes]) -> list[np.ndarray]:
    parts = [np.frombuffer(body, np.uint64).reshape(3, -1) for body in bodies]
    high, low, doc_ids = np.hstack(parts)
    group_ids, first_idx = _group(high, low, doc_ids.view(np.int64))
    seen_earlier = doc_ids != doc_ids[first_idx][group_ids]
    return np.split(
        seen_earlier, np.cumsum([part.shape[1] for part in parts[:-1]], dtype=int)
    )


def _group(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by fingerprint, numbering the groups in fingerprint order.

    Returns each row's group id and, per group, the index of the row with the smallest document id.
    """
    order = np.lexsort((doc_ids, low, high))
    is_group_start = run_starts(high[order], low[order])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


class _WindowBlock:
    """The word windows of one block. Message contents are sorted, so row order does not matter."""

    def __init__(self, rows: pa.Table, window_words: int, n_shards: int):
        self.rows = rows
        self.window_words = window_words
        self.words = Words.of(split_at_spaces(rows["text"].combine_chunks()))
        self.word_hashes = hash_words(self.words.vocabulary)
        n_windows = np.maximum(np.diff(self.words.offsets) - window_words + 1, 0)
        self.starts = concat_ranges(self.words.offsets[:-1], n_windows)
        self.high = self._fingerprints(half=0)
        # An address holds the shard id in its high bits and the sketch key in its low bits.
        self.addresses = self.high // np.uint64(-(-(2 ** int(_KEY_BITS)) // n_shards))

    def _fingerprints(self, half: int) -> np.ndarray:
        hashes = self.word_hashes[half][self.words.codes]
        sums = np.zeros(max(len(hashes) - self.window_words + 1, 0), np.uint64)
        for offset, weight in enumerate(
            hash_multipliers(self.window_words, f"window half {half}")
        ):
            sums += hashes[offset : offset + len(sums)] * weight
        return sums[self.starts]

    def _messages(self, addresses: np.ndarray, values: np.ndarray) -> pa.Table:
        """Split the columns of `values` into one message per shard. `addresses` must be sorted."""
        shards = (addresses >> _KEY_BITS).astype(np.int32)
        shard_starts = np.flatnonzero(run_starts(shards))
        bodies = [
            values[..., start:end].tobytes()
            for start, end in pairwise([*shard_starts, len(shards)])
        ]
        columns = [
            pa.repeat(self.rows["block"][0], len(shard_starts)),
            shards[shard_starts],
        ]
        return pa.table(
            [*columns, pa.array(bodies, pa.binary())], ["block", "shard", "body"]
        )

    def sketch(self) -> pa.Table:
        addresses = build_sparse_sketch(self.addresses)
        return self._messages(addresses, addresses.astype(np.uint32))

    def _suspects(
        self, estimates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, low fingerprint halves and document ids of the candidate windows."""
        order = np.argsort(self.addresses)
        sorted_addresses = self.addresses[order]
        is_candidate = estimates[run_starts(build_sparse_sketch(sorted_addresses))]
        windows = order[is_candidate[np.cumsum(run_starts(sorted_addresses)) - 1]]
        doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_idx = np.searchsorted(self.words.offsets, self.starts[windows], "right") - 1
        return windows, self._fingerprints(half=1)[windows], doc_ids[doc_idx]

    def candidates(self, estimates: np.ndarray) -> pa.Table:
        windows, low, doc_ids = self._suspects(estimates)
        _, first_idx = _group(self.high[windows], low, doc_ids)
        values = np.stack([self.high[windows], low, doc_ids.view(np.uint64)])
        return self._messages(self.addresses[windows[first_idx]], values[:, first_idx])

    def cut(self, estimates: np.ndarray, seen_earlier: np.ndarray) -> pa.Table:
        windows, low, doc_ids = self._suspects(estimates)
        group_ids, first_idx = _group(self.high[windows], low, doc_ids)
        duplicate_starts = self.starts[
            windows[
                seen_earlier[group_ids] | (doc_ids != doc_ids[first_idx][group_ids])
            ]
        ]
        coverage_deltas = np.zeros(len(self.words.codes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window_words] -= 1
        return self._without(np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0)

    def _without(self, is_removed: np.ndarray) -> pa.Table:
        offsets = self.words.offsets
        kept_words = self.words.vocabulary.take(self.words.codes[~is_removed]).cast(
            pa.string()
        )
        kept_offsets = lengths_to_offsets(~is_removed)[offsets]

        doc_idx = offsets_to_parent_indices(offsets)
        bounds = np.append(
            np.flatnonzero(run_starts(is_removed, doc_idx)), len(is_removed)
        )
        is_removed_span = is_removed[bounds[:-1]]
        start = bounds[:-1][is_removed_span]
        end = bounds[1:][is_removed_span]
        doc_start = offsets[doc_idx[start]]
        spans = pa.StructArray.from_arrays(
            [start - doc_start, end - doc_start], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(kept_offsets, kept_words), " "
                ),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "removed_spans": pa.ListArray.from_arrays(
                    np.searchsorted(start, offsets), spans
                ),
            }
        )
