"""Build the suffix array of one partition's text using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

from collections import deque

import numpy as np

from citemill.llm.arrays import changes, run_offsets

GRAM_BYTES = 8

# Approximate number of suffixes per bucket refinement batch.
_BATCH_SIZE = 1 << 14


def pack_byte_grams(data: np.ndarray) -> np.ndarray:
    """Pack the ``GRAM_BYTES`` bytes at each position, zero-padded, into order-preserving integers."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` symbols.

    Symbols are bytes or wider non-negative integers.

    Suffixes are first bucketed by q-gram, and ``bucket_pointers`` holds the position of each
    suffix's bucket in the sort order. A bucket whose suffixes share ``d`` symbols is sorted by the
    pointers ``d`` positions ahead. Pointers are updated in place, so every refinement builds on all
    earlier ones: new buckets gain the full current depth of the buckets they point to.
    """
    size = len(data)
    order = np.empty(size, np.int64)
    bucket_pointers = np.full(size + 1, -1)
    sorted_depths = np.full(size + 1, depth)
    pending_batches: deque[np.ndarray] = deque()

    def refine_buckets(
        slots: np.ndarray,
        suffixes: np.ndarray,
        keys: np.ndarray,
        new_depths: np.ndarray,
    ):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        new_depths = new_depths[key_order]
        is_bucket_start = changes(keys[key_order])
        buckets = np.maximum.accumulate(slots * is_bucket_start)
        order[slots], bucket_pointers[suffixes], sorted_depths[suffixes] = (
            suffixes,
            buckets,
            new_depths,
        )
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        tied_indices = np.flatnonzero(~is_singleton & (new_depths < depth))
        if len(tied_indices):
            starts = np.flatnonzero(is_bucket_start[tied_indices])
            pending_batches.extend(
                np.split(
                    slots[tied_indices],
                    starts[run_offsets(starts // _BATCH_SIZE)[1:-1]],
                )
            )

    width = data.itemsize
    prefixes = pack_byte_grams(data.astype(f">u{width}", copy=False).view(np.uint8))[
        ::width
    ]
    refine_buckets(
        np.arange(size), np.arange(size), prefixes, np.full(size, GRAM_BYTES // width)
    )
    while pending_batches:
        slots = pending_batches.popleft()
        suffixes = order[slots]
        current_depths = sorted_depths[suffixes]
        next_positions = np.minimum(suffixes + current_depths, size)
        keys = bucket_pointers[suffixes] * (size + 1) + bucket_pointers[next_positions]
        refine_buckets(
            slots, suffixes, keys, current_depths + sorted_depths[next_positions]
        )
    return order


def assign_substring_ids(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Assign a zero-based id to each distinct substring of ``length`` symbols at ``starts``.

    Equal substrings are adjacent in the suffix array, so neighbours are compared byte by byte.
    """
    index_by_position = np.full(len(data), -1)
    index_by_position[starts] = np.arange(len(starts))
    order = index_by_position[build_suffix_array(data, length)]
    order = order[order >= 0]
    positions = starts[order]

    sample_offsets = np.linspace(0, length - 1, 5, dtype=int)
    differs = changes(*[data[positions + offset] for offset in sample_offsets])
    width = data.itemsize
    substrings = np.ndarray(
        len(data) - length + 1, f"S{length * width}", data, strides=(width,)
    )
    candidate_indices = np.flatnonzero(~differs)
    for batch in np.split(
        candidate_indices, range(_BATCH_SIZE, len(candidate_indices), _BATCH_SIZE)
    ):
        differs[batch] = (
            substrings[positions[batch]] != substrings[positions[batch - 1]]
        )

    substring_ids = np.empty(len(starts), np.int64)
    substring_ids[order] = np.cumsum(differs) - 1
    return substring_ids
