"""Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

import numpy as np

from hyphae.llm.arrays import lengths_to_offsets, concat_ranges
from hyphae.llm.simhash import hamming_ball_masks

_BLOCKS = 4
_BLOCK_BITS = 16
# Selects block k's flag in byte k when a fingerprint's four flag bytes are viewed as one uint32.
_OWN_FLAGS = np.uint32(sum(1 << block << 8 * block for block in range(_BLOCKS)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS)


class HammingIndex:
    """Indexes fingerprints by every value in a Hamming ball around each of four 16-bit blocks.

    The per-block radii are chosen so that exceeding all four takes `radius + 1` differing bits. A
    query within the radius therefore matches the fingerprint in at least one block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flags = np.zeros(2**_BLOCK_BITS, np.uint8)
        bucket_keys, entries = [], []
        for block, block_values in enumerate(_split_into_blocks(fingerprints).T):
            masks = hamming_ball_masks(
                range(_BLOCK_BITS), (radius - block) // _BLOCKS
            ).astype(np.uint16)
            bucket_keys.append((block_values[:, None] ^ masks).ravel())
            entries.append(
                np.repeat(np.arange(len(block_values), dtype=np.int32), len(masks))
            )
            self._flags[bucket_keys[-1]] |= 1 << block
        bucket_keys = np.concatenate(bucket_keys)
        self._entries = np.concatenate(entries)[np.argsort(bucket_keys, kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(bucket_keys, minlength=len(self._flags))
        ).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of all pairs within the radius; pairs may repeat."""
        blocks = _split_into_blocks(queries)
        # Block values are always in range; mode="wrap" is only used to skip the bounds check.
        hit_flags = (
            self._flags.take(blocks.ravel(), mode="wrap").view(np.uint32) & _OWN_FLAGS
        )
        hit_rows = np.flatnonzero(hit_flags != 0)
        hit_blocks = np.flatnonzero(hit_flags[hit_rows].view(np.uint8) != 0)
        bucket_keys = _split_into_blocks(queries[hit_rows]).ravel()[hit_blocks]
        starts = self._offsets.take(bucket_keys)
        counts = self._offsets[1:].take(bucket_keys) - starts
        query_indices = np.repeat(hit_rows[hit_blocks // _BLOCKS], counts)
        entry_indices = self._entries.take(concat_ranges(starts, counts))
        within_radius = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints.take(entry_indices)
            )
            <= self._radius
        )
        return query_indices[within_radius], entry_indices[within_radius]
