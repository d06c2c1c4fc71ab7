"""Vectorised byte-pair encoding (BPE) merges over a batch of words."""

import numpy as np

from hyphae.llm.arrays import lengths_to_offsets

# Sentinel ranks: the pair has no merge rule; the symbol ends its word; the pair's rank is stale.
_NO_MERGE = 2**30
_WORD_END = 2**30 + 1
_CHANGED = 2**30 + 2


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """A vocabulary's merge rules, stored as sorted symbol-pair keys with ranks and merged ids."""

    def __init__(self, merges: np.ndarray, max_token_length: int):
        """`merges` has a row of symbol ids (left, right, result) for each rank."""
        left, right, self._results = merges.reshape(-1, 3).astype(np.int32).T
        keys, ranks = np.unique(_pair_keys(left, right), return_index=True)
        rank_by_symbol = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(rank_by_symbol, self._results, np.arange(len(left)))
        max_input_rank = np.maximum(rank_by_symbol[left], rank_by_symbol[right])
        if len(keys) < len(left) or (max_input_rank >= np.arange(len(left))).any():
            raise ValueError(
                "merges must be distinct and come after those that make their parts"
            )
        self._sorted_keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._reach = max_token_length

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        idx = np.searchsorted(self._sorted_keys, keys)
        return np.where(self._sorted_keys[idx] == keys, self._ranks[idx], _NO_MERGE)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-empty words, given their concatenated symbols.

        Each iteration merges the lowest-ranked pair in every word, re-ranks the affected pairs,
        and removes words with no remaining merges from the active set.
        """
        symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _WORD_END
        while len(positions):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < _NO_MERGE
            if lengths.max() > 3 * self._reach:
                target_ranks = np.maximum(target_ranks, self._lowest_nearby(ranks))
            idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & (ranks < _NO_MERGE)), ranks
            )

            symbols[positions[idx]] = self._results[ranks[idx]]
            keep_mask[positions[idx + 1]] = is_active[idx + 1] = False
            ranks[idx] = np.where(ranks[idx + 1] == _WORD_END, _WORD_END, _CHANGED)
            ranks[idx - 1] = np.where(ranks[idx - 1] == _WORD_END, _WORD_END, _CHANGED)

            lengths = np.add.reduceat(is_active, starts)[min_ranks < _NO_MERGE]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks == _CHANGED)
            ranks[stale] = self._rank(
                symbols[positions[stale]], symbols[positions[stale + 1]]
            )
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank within at least the maximum token length around each pair.

        Merges outside this window cannot affect a pair before its own rank is applied. A very long
        word can therefore merge at many positions at once, so the number of iterations does not
        grow with word length.
        """
        block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach))
        padded = np.pad(block_mins, 1, mode="edge")
        window_mins = np.minimum.reduce([padded[:-2], block_mins, padded[2:]])
        return np.repeat(window_mins, self._reach)[: len(ranks)]


def _drop_overlapping_pairs(idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left.

    A run is skipped until its leftmost pair is selected for merging.
    """
    is_run_start = np.diff(idx, prepend=-2) > 1
    run_start = idx[is_run_start][np.cumsum(is_run_start) - 1]
    return idx[
        ((idx - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]
