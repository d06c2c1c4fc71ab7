"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a radius if and only if their Hamming balls of half that radius, rounded
down for one and up for the other, share a variant. Each fingerprint therefore emits the variants in
its ball, which are shuffled to find collisions. Two optimisations limit the cost:

- The shuffle key is a variant's low bits, called its cell. A fingerprint's variants in one cell
  are shuffled as a single row and expanded afterwards: 79 rows for the 2,081 variants of radius 3.
  Oversized cells are split on additional bits.
- All fingerprints that share a variant are within the radius of any fingerprint whose smaller ball
  contains it. They are linked to one such hub only, rather than pairwise.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, coalesce, col, explode, lit

from hyphae.llm.batches import apply_text_udf
from hyphae.llm.components import to_star_edges, connected_components
from hyphae.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    mark_survivors,
    select_keyed_texts,
    with_row_ids,
    filter_kept_rows,
)
from hyphae.llm.simhash import FINGERPRINT_BITS, hamming_ball_masks, text_fingerprints
from hyphae.llm.words import hash_multipliers
from hyphae.operators.joins import Lookup
from hyphae.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_VARIANTS = 2**25

_CELL_BITS = 12
_VARIANTS_PER_BATCH = 2**17


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long."""

    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts, shingle_words).view(np.int64))

    return apply_text_udf(compute_simhash, text, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` flag.

    Documents whose fingerprints differ in at most `max_distance` bits are linked. Each connected
    component is identified by its smallest id, and only that row is kept (once, if it is
    duplicated); null ids sort last. Texts are not truncated, and a fingerprint bit is 0 when the
    shingle votes tie. Null and empty texts have fingerprint zero and so form one component. Other
    columns are ignored, and empty input returns no rows.
    """
    marked = _mark_near_duplicates(docs, shingle_words, max_distance).withColumnRenamed(
        "keep_id", "component_id"
    )
    return marked.select("doc_id", "fingerprint", "component_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    marked = _mark_near_duplicates(docs, shingle_words, max_distance)
    return filter_kept_rows(docs, marked.filter(col("group_size") > 1))


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = with_row_ids(
        select_keyed_texts(docs).select(*DOCUMENT_KEY_COLUMNS, simhash)
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = Lookup(components.toDF("fingerprint", "group")).join(
        fingerprints, ["fingerprint"], "left"
    )
    return mark_survivors(
        joined.withColumn("group", coalesce("group", "fingerprint")), ["group"]
    )


def link_fingerprints(
    df: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Build edges (`a`, `b`) between `fingerprint` values within Hamming distance `radius`.

    Not every pair is emitted, but the connected components are the same as for all such pairs.
    Cells are split until they hold at most `max_cell_variants` variants, or copies of a single one.
    """
    distinct = df.select("fingerprint").distinct()
    repartitioned = materialize(
        distinct.repartition(get_shuffle_partitions(df.sparkSession), "fingerprint")
    )
    pending = repartitioned.withColumn("cell", lit(0).cast("long"))
    edges = []
    for start_bit in range(0, FINGERPRINT_BITS, _CELL_BITS):
        bits = range(start_bit, min(start_bit + _CELL_BITS, FINGERPRINT_BITS))
        cells = _expand_cells(pending, bits, reach=radius - radius // 2)
        finder = _CollisionFinder(bits.stop, radius)
        n_variants = lit(list(map(len, finder.balls[::-1])))[
            _count_low_bit_flips(bits.stop)
        ]
        cell_sizes = cells.groupBy("cell").agg(F.sum(n_variants).alias("n_variants"))
        oversized_cells = Lookup(
            cell_sizes.filter(col("n_variants") > max_cell_variants).select("cell")
        )
        if bits.stop == FINGERPRINT_BITS or oversized_cells.is_empty():
            edges.append(finder.apply(cells))
            break
        edges.append(finder.apply(oversized_cells.join(cells, ["cell"], "anti")))
        pending = materialize(oversized_cells.join(cells, ["cell"], "semi"))
    return reduce(DataFrame.union, edges)


def _mask_fingerprint(bits: range) -> Column:
    mask = np.uint64(sum(1 << bit for bit in bits)).view(np.int64)
    return col("fingerprint").bitwiseAND(lit(int(mask)))


def _count_low_bit_flips(n_bits: int) -> Column:
    """Return the Hamming distance between a row's cell and the low `n_bits` of its fingerprint."""
    return bit_count(_mask_fingerprint(range(n_bits)).bitwiseXOR(col("cell")))


def _expand_cells(df: DataFrame, bits: range, reach: int) -> DataFrame:
    """Extend each cell key with `bits`, emitting a row per key within `reach` total bit flips."""
    ball_masks = [
        lit(hamming_ball_masks(bits, reach - n_flips).view(np.int64))
        for n_flips in range(reach + 1)
    ]
    variants = df.withColumn(
        "mask", explode(array(*ball_masks)[_count_low_bit_flips(bits.start)])
    )
    cell = col("cell").bitwiseOR(_mask_fingerprint(bits).bitwiseXOR(col("mask")))
    return variants.select("fingerprint", cell.alias("cell"))


class _CollisionFinder:
    """Finds the collisions among the variants of one cell, whose low bits are already fixed."""

    def __init__(self, fixed_bits: int, radius: int):
        self.radius = radius
        self.fixed = np.uint64(2**fixed_bits - 1)
        self.reach = radius - radius // 2
        self.balls = [
            hamming_ball_masks(range(fixed_bits, FINGERPRINT_BITS), max_flips)
            for max_flips in range(self.reach + 1)
        ]
        self.scramble = hash_multipliers(1, "variant slots")[0]

    def apply(self, cells: DataFrame) -> DataFrame:
        def find_edges(cell: pa.Table) -> pa.Table:
            fingerprints, low_bits = (
                cell[c].to_numpy().view(np.uint64) for c in ("fingerprint", "cell")
            )
            a, b = self._links(
                fingerprints, centres=fingerprints & ~self.fixed | low_bits
            )
            return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

        return cells.groupBy("cell").applyInArrow(find_edges, "a long, b long")

    def _variants(
        self, fingerprints: np.ndarray, centres: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of fingerprints, with one row of in-cell variants per fingerprint."""
        flip_counts = np.bitwise_count(fingerprints ^ centres)
        for n_flips in range(reach + 1):
            masks = self.balls[reach - n_flips]
            indices = np.flatnonzero(flip_counts == n_flips)
            for batch in np.array_split(
                indices, len(indices) * len(masks) // _VARIANTS_PER_BATCH + 1
            ):
                yield fingerprints[batch], centres[batch, None] ^ masks

    def _links(
        self, fingerprints: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inner_batches = list(self._variants(fingerprints, centres, self.radius // 2))
        hub_variants, first_idx = np.unique(
            np.concatenate([v.ravel() for _, v in inner_batches]), return_index=True
        )
        hubs = np.concatenate(
            [np.repeat(sources, v.shape[1]) for sources, v in inner_batches]
        )[first_idx]

        # Prefilter with a sparse hash table of hub variants so most misses skip the binary search.
        slot_bits = len(hub_variants).bit_length() + 5
        occupied = np.zeros(2**slot_bits, bool)

        def hash_to_slots(values: np.ndarray) -> np.ndarray:
            return (
                values * self.scramble >> np.uint64(FINGERPRINT_BITS - slot_bits)
            ).view(np.int64)

        occupied[hash_to_slots(hub_variants)] = True
        a = b = fingerprints[:0]
        for sources, variants in self._variants(fingerprints, centres, self.reach):
            hits = np.flatnonzero(occupied.take(hash_to_slots(variants.ravel())))
            hit_variants = variants.ravel()[hits]
            hit_sources = sources[hits // variants.shape[1]]
            hub_idx = np.minimum(
                np.searchsorted(hub_variants, hit_variants), len(hub_variants) - 1
            )
            distance = np.bitwise_count(hubs[hub_idx] ^ hit_sources)
            is_match = (
                (hub_variants[hub_idx] == hit_variants)
                & (distance > 0)
                & (distance <= self.radius)
            )
            a = np.append(a, hubs[hub_idx[is_match]])
            b = np.append(b, hit_sources[is_match])
            if len(a) > 2 * len(fingerprints):
                a, b = to_star_edges(a, b)
        return to_star_edges(a, b)
