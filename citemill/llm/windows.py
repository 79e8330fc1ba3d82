"""Sliding windows of bytes or whole words, used to detect duplicate substrings.

Both window types operate on a batch of texts, given as one flat byte array and its offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from citemill.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    mix_hash,
    packed,
    concat_ranges,
    run_offsets,
)
from citemill.llm.suffix_array import GRAM_BYTES, pack_byte_grams, assign_substring_ids

# Odd multipliers for two independent hash functions.
_HASH_MULTIPLIERS = (GOLDEN_RATIO, 0xBF58476D1CE4E5B9)

# Chunk sizes for hashing, small enough to fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 15
_SPLIT_CHUNK_BYTES = 1 << 17

# Periodic text keeps the same anchor indefinitely, so segments are capped at this many windows.
_SEGMENT_WORDS = 1 << 15


def _extend_hashes(
    symbols: np.ndarray, width: int, length: int, multiplier: int
) -> np.ndarray:
    """Hash spans of ``length`` positions by doubling from ``symbols`` that each cover ``width``."""
    hashes = mix_hash(mix_hash(symbols, multiplier), multiplier + 2)
    while width < length:
        step = min(width, length - width)
        hashes = mix_hash(hashes[:-step], multiplier + 2 * width) + hashes[step:]
        width += step
    return hashes.view(np.int64)


def _hash_grams(data: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    width = min(length, GRAM_BYTES)
    prefixes = pack_byte_grams(data)[: len(data) - width + 1] >> np.uint64(
        8 * (GRAM_BYTES - width)
    )
    return _extend_hashes(prefixes, width, length, multiplier)


def _select_anchors(hashes: np.ndarray, n_grams: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window's last q-gram has that hash.

    The anchor is the minimum hash (minimizer) among the window's ``n_grams`` q-grams.
    """
    min_hashes, width = hashes, 1
    while width < n_grams:
        step = min(width, n_grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes, hashes[n_grams - 1 :] == min_hashes


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of all words and ASCII whitespace runs, and the indices of the words."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(changes(is_whitespace), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds, np.flatnonzero(~is_whitespace[bounds[:-1]])


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes."""

    length: int

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each segment's start, size and anchor, and whether the anchor repeats within it.

        A segment is a run of consecutive windows with the same anchor. Windows that cross a text
        boundary form separate segments.
        """
        q = max(1, self.length // 3)
        split_points = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for base in range(0, len(data) - self.length + 1, _HASH_CHUNK_BYTES):
            chunk = data[base : base + _HASH_CHUNK_BYTES + self.length - 1]
            anchors, ends_with_anchor = _select_anchors(
                _hash_grams(chunk, q, _HASH_MULTIPLIERS[0]), self.length - q + 1
            )
            is_segment_start = changes(anchors)
            is_segment_start[
                split_points[
                    slice(*split_points.searchsorted([base, base + len(anchors)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_segment_start)
            sizes = np.diff(starts, append=len(anchors)) + self.length - 1
            anchor_repeats = np.logical_or.reduceat(
                ends_with_anchor & ~is_segment_start, starts
            )
            yield starts + base, sizes, anchors[starts], anchor_repeats

    def numbered(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start, end and id of every window. Equal windows share an id."""
        counts = np.diff(offsets) - self.length + 1
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(offsets[:-1], counts)
        return (
            text_indices,
            starts,
            starts + self.length,
            assign_substring_ids(data, starts, self.length),
        )

    def fingerprints(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return two 64-bit hashes per window, as an array of shape (2, n_windows)."""
        return np.array(
            [
                _hash_grams(data, self.length, multiplier)[starts]
                for multiplier in _HASH_MULTIPLIERS
            ]
        )


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``length`` whole words, including the whitespace between them."""

    length: int

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like ``ByteWindows.segments``, using q-grams of words hashed by length and prefix."""
        q = max(1, self.length // 3)
        for start, end in pairwise(run_offsets(offsets[:-1] // _SPLIT_CHUNK_BYTES)):
            base = offsets[start]
            chunk = data[base : offsets[end]]
            chunk_offsets = offsets[start : end + 1] - base
            bounds, word_indices = _find_word_boundaries(chunk, chunk_offsets)
            if len(word_indices) < self.length:
                continue
            sizes = np.diff(bounds)[word_indices].astype(np.uint64)
            prefixes = pack_byte_grams(chunk)[bounds[word_indices]] >> 8 * (
                GRAM_BYTES - np.minimum(sizes, GRAM_BYTES)
            )
            hashes = _extend_hashes(
                mix_hash(prefixes, _HASH_MULTIPLIERS[1]) + sizes,
                1,
                q,
                _HASH_MULTIPLIERS[0],
            )
            anchors, ends_with_anchor = _select_anchors(hashes, self.length - q + 1)

            text_indices, starts, ends = self._places(
                bounds, word_indices, chunk_offsets
            )
            is_segment_start = changes(
                anchors, text_indices, ends <= chunk_offsets[text_indices + 1]
            )
            is_segment_start[::_SEGMENT_WORDS] = True
            first_windows = np.flatnonzero(is_segment_start)
            last_windows = np.append(first_windows[1:], len(is_segment_start)) - 1
            anchor_repeats = np.logical_or.reduceat(
                ends_with_anchor & ~is_segment_start, first_windows
            )
            yield starts[first_windows] + base, ends[last_windows] - starts[
                first_windows
            ], anchors[first_windows], anchor_repeats

    def numbered(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``ByteWindows.numbered``, with one suffix array symbol per word or whitespace run."""
        bounds, word_indices = _find_word_boundaries(data, offsets)
        text_indices, starts, ends = self._places(bounds, word_indices, offsets)
        valid_indices = np.flatnonzero(ends <= offsets[text_indices + 1])
        symbols = packed(data, bounds).dictionary_encode().indices.to_numpy()
        window_ids = assign_substring_ids(
            symbols, word_indices[valid_indices], 2 * self.length - 1
        )
        return (
            text_indices[valid_indices],
            starts[valid_indices],
            ends[valid_indices],
            window_ids,
        )

    def fingerprints(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return two 64-bit hashes per window, as an array of shape (2, n_windows)."""
        text = data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        digests = [
            blake2b(text[start:end], digest_size=16).digest() for start, end in spans
        ]
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T

    def _places(
        self, bounds: np.ndarray, word_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of every window, even if it crosses a text boundary."""
        ends = bounds[word_indices[self.length - 1 :] + 1]
        starts = bounds[word_indices[: len(ends)]]
        return offsets.searchsorted(starts, "right") - 1, starts, ends


Windows = ByteWindows | WordWindows
