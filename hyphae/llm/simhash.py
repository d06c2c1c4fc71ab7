"""SimHash fingerprints (Charikar, 2002): a bit is set if over half of the features set it."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hyphae.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from hyphae.llm.words import flatten_words, join_words, split_at_spaces

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42


def hamming_ball_masks(bits: range, radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most `radius` of the given bits."""
    flips = (
        positions
        for n_flips in range(radius + 1)
        for positions in combinations(bits, n_flips)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    )


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint from the XXH64 hashes of its ASCII-lowercased shingles.

    A text shorter than `shingle_words` is a single shingle; one with no words has fingerprint zero.
    """
    words, offsets = flatten_words(split_at_spaces(pc.ascii_lower(texts)))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    joined = join_words(words, " ")
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    bounds = zip(memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1))
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[start:end], SHINGLE_SEED) for start, end in bounds)
    return majority_vote_fingerprints(
        np.fromiter(hashes, np.uint64, len(starts)), lengths_to_offsets(n_shingles)
    )


def majority_vote_fingerprints(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the fingerprint of each list of 64-bit features by per-bit majority vote."""
    sizes = np.diff(offsets)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    votes = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(sizes)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in features.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(votes) > sizes[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view(np.uint64).ravel()


def sliding_fingerprints(
    features: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size up to `max_size` with the fingerprints of its sliding windows.

    Windows start only where a window of `max_size` fits. The output buffer is reused, so each
    yielded array is valid only until the next iteration.

    The 64 vote counters of a window are bit-sliced: plane `k` holds bit `k` of every counter, so
    adding a feature takes two operations per plane. The counters start just below their top bit
    and are decremented on every second feature, so the top plane holds the majority vote.
    """
    n_windows = len(features) - max_size + 1
    planes = [
        np.full(n_windows, 2**FINGERPRINT_BITS - 1, np.uint64)
        for _ in range(max_size.bit_length() - 1)
    ]
    top_plane, carry, scratch = np.zeros((3, n_windows), np.uint64)
    for size in range(1, max_size + 1):
        new_features = features[size - 1 : size - 1 + n_windows]
        if size % 2:
            carry[:] = new_features
            for plane in planes:
                np.bitwise_and(plane, carry, out=scratch)
                plane ^= carry
                carry, scratch = scratch, carry
        else:
            np.invert(new_features, out=carry)
            for plane in planes:
                plane ^= carry
                carry &= plane
        top_plane ^= carry
        yield size, top_plane
