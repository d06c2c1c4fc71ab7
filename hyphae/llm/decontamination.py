"""Benchmark decontamination using a shingle index and exact verification.

Every document shingle is looked up in an index of benchmark item shingles. The hits in a window
give an upper bound on its similarity, and each window that could reach the threshold is verified
against the actual words, so there are no false negatives. The corpus is scanned, never shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    floor,
    isnotnull,
    log1p,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from hyphae.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    take_lists,
)
from hyphae.llm.batches import map_texts, null_to_empty
from hyphae.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
)
from hyphae.llm.hamming_index import HammingIndex
from hyphae.llm.simhash import majority_vote_fingerprints, sliding_fingerprints
from hyphae.llm.words import Words, hash_words, hash_multipliers, normalize_words
from hyphae.operators.joins import Lookup
from hyphae.operators.ordering import ordered_scan
from hyphae.session import materialize

_WINDOWS_PER_BATCH = 2**14
_FILTER_BITS = 22
# Rounding errors in a bound or similarity must not exclude a window exactly at the threshold.
_TOLERANCE = 1e-6
_ROUNDING_DIGITS = 12
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)

Shingle = tuple[str, ...]


@dataclass(frozen=True)
class DecontaminationSettings:
    """Match criteria and search settings for contamination detection.

    A window matches an item if it contains at least `min_similarity` of the item's total shingle
    weight. Shingles shared by many items, such as template text, get lower weights.

    By default every matching window is found. Setting `radius` enables an approximate search, which
    checks only windows whose SimHash is within that Hamming distance of an item's and misses some
    edited quotes. It splits items longer than `longest_window` words into windows of that size.

    Items are broadcast in blocks of about `block_bytes`, with one corpus scan per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    longest_window: int = 64
    block_bytes: int = 2 * 2**20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `item_ids`, `similarity` and `matches`.

    `items` has `item_id` and `text`. Each match identifies an item's most similar window by its
    `first_word`, with ties going to the earliest. `similarity` is the maximum over a document's
    matches, or 0. Words are case-insensitive runs of letters and digits. An item shorter than a
    shingle is indistinguishable from ordinary text inside a longer document, so it matches only
    documents consisting of exactly its words. Items with no words, including nulls, never match.

    Each row is evaluated on its own full text, regardless of its id or any duplicates. Null and
    empty texts are clean. Other columns are ignored, and empty input returns no rows.
    """
    sorted_matches = sort_array(
        collect_set(struct("item_id", "first_word", "similarity"))
    )
    matches_by_doc = (
        _find_matches(docs, items, settings)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sorted_matches.alias("matches"))
    )
    joined = Lookup(matches_by_doc).join(
        select_keyed_texts(docs).drop("text"), DOCUMENT_KEY_COLUMNS, "left"
    )
    matches = coalesce("matches", array())
    return joined.select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        array_distinct(matches["item_id"]).alias("item_ids"),
        zeroifnull(array_max(matches["similarity"])).alias("similarity"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, _find_matches(docs, items, settings))


def _find_matches(
    docs: DataFrame, items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    if not 2 <= settings.shingle_words <= settings.longest_window:
        raise ValueError("a shingle has at least two words and fits into a window")
    sc = docs.sparkSession.sparkContext
    weighted_items = _add_shingle_weights(items, settings)

    def match_block(block: int) -> DataFrame:
        broadcast_items = sc.broadcast(
            weighted_items.filter(col("block") == block).toArrow()
        )
        return map_texts(
            select_keyed_texts(docs),
            _Matcher(broadcast_items, settings).match,
            _MATCHES_SCHEMA,
        )

    last_block = weighted_items.agg(zeroifnull(F.max("block"))).first()[0]
    return reduce(
        DataFrame.union,
        (materialize(match_block(block)) for block in range(last_block + 1)),
    )


def _iter_shingles(words: list[str], size: int) -> Iterator[Shingle]:
    """Iterate over shingles of `size` words; a shorter input forms a single shingle."""
    return zip(*(words[shift:] for shift in range(min(size, len(words)))))


def _decode_words(words: Words, start: int, end: int) -> list[str]:
    return (
        words.vocabulary.take(words.codes[start:end])
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _iter_short_texts(words: Words, size: int) -> Iterator[tuple[int, Shingle]]:
    for i in np.flatnonzero(np.diff(words.offsets) < size).tolist():
        yield i, tuple(_decode_words(words, *words.offsets[i : i + 2]))


def _add_shingle_weights(
    items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Add each item's broadcast `block` and its shingles' IDF `weights`, in shingle order."""

    def add_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = normalize_words(batch["text"])
        token_lists = (
            _decode_words(words, *words.offsets[i : i + 2]) for i in range(len(batch))
        )
        shingle_lists = [
            list(map(" ".join, _iter_shingles(tokens, settings.shingle_words)))
            for tokens in token_lists
        ]
        return batch.append_column(
            "shingles", pa.array(shingle_lists, pa.list_(pa.string()))
        )

    texts = items.select(
        col("item_id").cast("long"), null_to_empty("text").alias("text")
    ).distinct()
    shingled = map_texts(
        texts, add_shingles, "item_id long, text string, shingles array<string>"
    )
    shingled = materialize(shingled.withColumn("no", monotonically_increasing_id()))
    occurrences = shingled.select(
        "no", posexplode("shingles").alias("place", "shingle")
    )
    idf_weight = log1p(shingled.count() / count_distinct("no")).alias("weight")
    weighted_shingles = Lookup(occurrences.groupBy("shingle").agg(idf_weight)).join(
        occurrences, ["shingle"]
    )
    ordered_weights = sort_array(collect_list(struct("place", "weight")))["weight"]
    weighted_items = shingled.join(
        weighted_shingles.groupBy("no").agg(ordered_weights.alias("weights")), "no"
    )
    with_offsets = ordered_scan(
        weighted_items.drop("shingles"),
        [],
        ["no"],
        running={"end": octet_length("text")},
    )
    block = floor((col("end") - octet_length("text")) / settings.block_bytes)
    return materialize(
        with_offsets.select("item_id", "text", "weights", block.alias("block"))
    )


def _word_pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each pair of adjacent words."""
    return hashes[0, :-1] + hashes[1, 1:]


def _shingle_hashes(words: Words, size: int) -> np.ndarray:
    """Return a 64-bit hash per shingle of `size` words, including those across text boundaries."""
    hashes = hash_words(words.vocabulary)[0].take(words.codes)
    count = max(len(hashes) - size + 1, 0)
    factors = enumerate(hash_multipliers(size, "place in shingle"))
    return sum(hashes[shift : shift + count] * factor for shift, factor in factors)


class _ShingleIndex:
    """Hash index of item shingles, with weights normalized per item."""

    def __init__(
        self, words: Words, weights: pa.Array, settings: DecontaminationSettings
    ):
        self.size = settings.shingle_words
        self.least = settings.min_similarity - _TOLERANCE
        self.counts = np.maximum(np.diff(words.offsets) - self.size + 1, 0)
        self.offsets = lengths_to_offsets(self.counts)
        self.owners = offsets_to_parent_indices(self.offsets)
        hashes = _shingle_hashes(words, self.size)[
            concat_ranges(words.offsets[:-1], self.counts)
        ]
        self.hashes, self.ids = np.unique(hashes, return_inverse=True)
        shingle_weights = weights.values.to_numpy()[
            concat_ranges(weights.offsets.to_numpy()[:-1], self.counts)
        ]
        self.shares = (
            shingle_weights / np.bincount(self.owners, shingle_weights)[self.owners]
        )
        self.filter = np.zeros(2**_FILTER_BITS, bool)
        self.filter[self.hashes >> (64 - _FILTER_BITS)] = True

    def windows(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, start) for windows whose total hit weight reaches the threshold.

        A sliding window's score only increases when a hit enters it, so only those start positions
        are checked.
        """
        positions, doc_indices, shingle_ids = self._hits(words)
        n_hits = np.bincount(shingle_ids, minlength=len(self.hashes))
        hits_by_shingle = np.argsort(shingle_ids), lengths_to_offsets(n_hits)
        upper_bounds = np.bincount(self.owners, self.shares * (n_hits[self.ids] > 0))
        for item in np.flatnonzero(upper_bounds >= self.least).tolist():
            item_slice = slice(*self.offsets[item : item + 2])
            shingles, first_indices = np.unique(self.ids[item_slice], return_index=True)
            hits, offsets = take_lists(*hits_by_shingle, shingles)
            order = np.argsort(hits)
            hit_positions = positions[hits[order]]
            hit_docs = doc_indices[hits[order]]
            hit_weights = np.repeat(
                self.shares[item_slice][first_indices], np.diff(offsets)
            )[order]
            prefix_sums = np.append(0, np.cumsum(hit_weights))
            starts = np.maximum(
                hit_positions - self.counts[item] + 1, words.offsets[hit_docs]
            )
            is_candidate = (
                prefix_sums[1:] - prefix_sums[np.searchsorted(hit_positions, starts)]
                >= self.least
            )
            candidates = zip(
                hit_docs[is_candidate].tolist(),
                (starts - words.offsets[hit_docs])[is_candidate].tolist(),
            )
            yield from (
                (doc, item, first_word) for doc, first_word in dict.fromkeys(candidates)
            )

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, document index and id of each shingle found in the index."""
        hashes = _shingle_hashes(words, self.size)
        positions = np.flatnonzero(self.filter[hashes >> (64 - _FILTER_BITS)])
        shingle_ids = np.searchsorted(self.hashes[:-1], hashes[positions])
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        is_hit = (self.hashes[shingle_ids] == hashes[positions]) & (
            positions + self.size <= words.offsets[doc_indices + 1]
        )
        return positions[is_hit], doc_indices[is_hit], shingle_ids[is_hit]


class _ItemBlock:
    """One block of benchmark items with lazily built search indexes."""

    def __init__(self, table: pa.Table, settings: DecontaminationSettings):
        self.table, self.settings = table, settings
        self.words = normalize_words(table["text"].combine_chunks())
        self.lengths = np.diff(self.words.offsets)
        self._weights: dict[int, dict[Shingle, tuple[int, float]]] = {}

    @cached_property
    def by_words(self) -> dict[Shingle, list[int]]:
        """Items shorter than a shingle, keyed by their words."""
        by_words = {}
        for item, tokens in _iter_short_texts(self.words, self.settings.shingle_words):
            by_words.setdefault(tokens, []).append(item)
        return by_words

    @cached_property
    def by_shingle(self) -> _ShingleIndex:
        return _ShingleIndex(
            self.words, self.table["weights"].combine_chunks(), self.settings
        )

    @cached_property
    def by_size(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map of chunk size in word pairs to (Hamming index, chunk items, offsets within items)."""
        sizes = np.clip(self.lengths, 2, self.settings.longest_window) - 1
        n_chunks = -(-(self.lengths - 1) // sizes) * (
            self.lengths >= self.settings.shingle_words
        )
        chunk_items = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
        chunk_sizes = sizes[chunk_items]
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.minimum(
            chunk_indices * chunk_sizes, self.lengths[chunk_items] - 1 - chunk_sizes
        )
        pair_hashes = _word_pair_hashes(
            hash_words(self.words.vocabulary).take(self.words.codes, axis=1)
        )
        fingerprints = majority_vote_fingerprints(
            pair_hashes[
                concat_ranges(
                    self.words.offsets[chunk_items] + chunk_offsets, chunk_sizes
                )
            ],
            lengths_to_offsets(chunk_sizes),
        )
        by_size = {}
        for size in set(chunk_sizes.tolist()):
            mask = chunk_sizes == size
            by_size[size] = (
                HammingIndex(fingerprints[mask], self.settings.radius),
                chunk_items[mask],
                chunk_offsets[mask],
            )
        return by_size

    def candidates(self, pair_hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (item, implied item start, window midpoint) for windows within the radius."""
        max_size = max(self.by_size, default=1)
        pair_hashes = np.append(pair_hashes, hash_multipliers(max_size, "end of batch"))
        for base in range(0, len(pair_hashes) - max_size, _WINDOWS_PER_BATCH):
            batch_hashes = pair_hashes[base : base + _WINDOWS_PER_BATCH + max_size - 1]
            for size, fingerprints in sliding_fingerprints(batch_hashes, max_size):
                if size in self.by_size:
                    index, chunk_items, chunk_offsets = self.by_size[size]
                    for start, chunk in set(
                        zip(
                            *(
                                indices.tolist()
                                for indices in index.search(fingerprints)
                            )
                        )
                    ):
                        yield int(chunk_items[chunk]), base + start - chunk_offsets[
                            chunk
                        ], base + start + size // 2

    def similarity(self, item: int, window: list[str]) -> float:
        """Return the fraction of the item's shingle weight in the window, counting repeats."""
        if item not in self._weights:
            tokens = _decode_words(self.words, *self.words.offsets[item : item + 2])
            shingles = list(_iter_shingles(tokens, self.settings.shingle_words))
            counts = Counter(shingles)
            weights = self.table["weights"][item].as_py()
            self._weights[item] = {
                s: (counts[s], weight) for s, weight in zip(shingles, weights)
            }
        item_shingles = self._weights[item].items()
        window_counts = Counter(_iter_shingles(window, self.settings.shingle_words))
        matched_weight = math.fsum(
            weight * min(count, window_counts[s])
            for s, (count, weight) in item_shingles
        )
        return matched_weight / math.fsum(
            weight * count for _, (count, weight) in item_shingles
        )


class _Matcher:
    """Matches document batches against one broadcast block of items, indexed once per task."""

    def __init__(self, broadcast_items: Broadcast, settings: DecontaminationSettings):
        self.sent = broadcast_items
        self.settings = settings

    @cached_property
    def items(self) -> _ItemBlock:
        return _ItemBlock(self.sent.value, self.settings)

    def match(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        best_matches = self._best_windows(normalize_words(batch["text"]))
        doc_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        similarity, negated_starts = (
            np.array(list(best_matches.values())).reshape(-1, 2).T
        )
        return pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "item_id": self.items.table["item_id"]
                .combine_chunks()
                .take(item_indices),
                "first_word": -negated_starts.astype(np.int64),
                "similarity": similarity,
            }
        )

    def _best_windows(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """Map each matching (document, item) to its best window's (similarity, -first_word)."""
        search = (
            self.items.by_shingle.windows
            if self.settings.radius is None
            else self._near
        )
        best_matches = {}
        for doc, item, start in search(words):
            doc_start, doc_end = words.offsets[doc : doc + 2]
            first_word = max(start, 0)
            current_best = best_matches.get((doc, item), (0.0, 0))
            if current_best >= (1.0, -first_word):
                continue
            window_end = min(doc_start + start + self.items.lengths[item], doc_end)
            similarity = self.items.similarity(
                item, _decode_words(words, doc_start + first_word, window_end)
            )
            if round(similarity, _ROUNDING_DIGITS) >= round(
                self.settings.min_similarity, _ROUNDING_DIGITS
            ):
                best_matches[doc, item] = max(current_best, (similarity, -first_word))
        if self.items.by_words:
            for doc, tokens in _iter_short_texts(words, self.settings.shingle_words):
                best_matches |= {
                    (doc, item): (1.0, 0)
                    for item in self.items.by_words.get(tokens, ())
                }
        return best_matches

    def _near(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, start) for windows within the Hamming radius."""
        hashes, padded_offsets = self._padded_hashes(words)
        for item, start, midpoint in self.items.candidates(_word_pair_hashes(hashes)):
            doc = max(np.searchsorted(padded_offsets[:-1], midpoint, "right") - 1, 0)
            if (
                0
                <= midpoint - padded_offsets[doc]
                < words.offsets[doc + 1] - words.offsets[doc]
            ):
                yield doc, item, start - padded_offsets[doc]

    def _padded_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with half a window of padding around each text, and the text offsets.

        A window belongs to the text that contains its midpoint. This makes results independent of
        adjacent texts in the batch, and lets a text be slightly shorter than the item it matches.
        """
        pad_width = self.settings.longest_window // 2 + 1
        pad_codes = len(words.vocabulary) + np.arange(pad_width)
        codes = np.insert(
            words.codes,
            np.repeat(words.offsets, pad_width),
            np.tile(pad_codes, len(words.offsets)),
        )
        pad_hashes = hash_multipliers(2 * pad_width, "filler words").reshape(2, -1)
        hashes = np.hstack([hash_words(words.vocabulary), pad_hashes])
        starts = pad_width + lengths_to_offsets(np.diff(words.offsets) + pad_width)
        return hashes.take(codes, axis=1), starts
