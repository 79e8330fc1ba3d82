"""Apply byte-pair encoding (BPE) merges to batches of words with vectorized operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from citemill.llm.arrays import changes, lengths_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup table: sorted pair keys, their ranks, and merged token ids indexed by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(
        cls, pairs: Sequence[Sequence[str]], vocabulary: Mapping[str, int]
    ) -> MergeTable:
        """Build a merge table from token ``pairs`` ordered by rank."""
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, merged_ids = np.array(ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(pairs), dtype=np.int32)

        # Merging all occurrences of a pair at once is only valid if no merge enables an earlier one.
        creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")

        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(keys)
        return cls(
            keys[order], np.append(ranks, np.int32(_NO_MERGE))[order], merged_ids
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self.keys.searchsorted(pair_keys)
        return np.where(self.keys[indices] == pair_keys, self.ranks[indices], _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a flat array of non-empty words, returning token ids and per-word token counts.

        Each pass merges the lowest-ranked pair in every word and removes words with no merges left
        from the working array. Only pairs adjacent to a merge are looked up again.
        """
        word_starts = lengths_to_offsets(lengths)[:-1]
        active_words = np.arange(len(lengths))
        ids = np.empty(len(symbols), np.int32)
        n_ids = np.empty_like(lengths)
        symbols = symbols.astype(np.int64)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != _NO_MERGE
            ids[concat_ranges(word_starts[active_words[done]], lengths[done])] = (
                symbols[~keep_mask]
            )
            n_ids[active_words[done]] = lengths[done]

            # For overlapping occurrences, as in "aaa", merge every other one from the left.
            indices = np.flatnonzero(keep_mask & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                indices * changes(indices - np.arange(len(indices)))
            )
            indices = indices[(indices - run_starts) & 1 == 0]
            symbols[indices], ranks[indices], keep_mask[indices + 1] = (
                self.results[ranks[indices]],
                -1,
                False,
            )

            active_words = active_words[~done]
            lengths = np.add.reduceat(keep_mask, offsets[:-1])[~done]
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            indices = np.flatnonzero(ranks < 0)
            indices = np.concatenate([indices - 1, indices])
            ranks[indices] = self._rank(
                symbols[indices], symbols.take(indices + 1, mode="wrap")
            )
        return ids[concat_ranges(word_starts, n_ids)], n_ids
