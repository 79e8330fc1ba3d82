"""Executor-side MinHash banding and dictionary encoding for texts stored as sets of word hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# In each band, a text's smallest word hashes form its blocking key, and the next ones its sort key.
_BLOCK_HASHES = 4
_SORT_HASHES = 12

# Blocks with at least this many members must be sorted to find adjacent pairs.
LARGE_BLOCK_THRESHOLD = 3


def _murmur(seed: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    """Compute the MurmurHash3 of values split into unsigned 32-bit ``parts``."""
    state = seed
    for part in parts:
        part = part * np.uint32(0xCC9E2D51)
        state = state ^ (part << 15 | part >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    state ^= np.uint32(4 * len(parts))
    state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
    state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
    return state ^ state >> 16


def _update_digests(digests: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit ``digests`` with ``values`` mixed in element-wise."""
    state = (digests + values).view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        state = state * np.uint64(multiplier)
        state ^= state >> np.uint64(32)
    return state.view(np.int64)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


class _Band(NamedTuple):
    """A band's non-empty row indices, their blocking keys and their slices of sorted ``hashes``."""

    rows: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def _iter_bands(
    batch: pa.RecordBatch, texts: Sequence[str], n_bands: int
) -> Iterator[_Band]:
    """Yield a band for each column in ``texts`` and each of ``n_bands`` hash functions."""
    seeds = _murmur(np.uint32(42), np.arange(n_bands, dtype=np.uint32))
    for col_number, col_name in enumerate(texts, 1):
        parent_indices = pc.list_parent_indices(batch[col_name]).to_numpy()
        rows, starts, sizes = np.unique(
            parent_indices, return_index=True, return_counts=True
        )
        words = batch[col_name].flatten().to_numpy()
        halves = words.astype(np.uint32), (words >> 32).astype(np.uint32)
        for seed in seeds:
            hashes = np.sort(
                (parent_indices << 32) + _murmur(seed, *halves).view(np.int32)
            ).astype(np.int32)
            block_keys = np.full(len(rows), col_number << 40)
            for offset in range(_BLOCK_HASHES):
                updated = _update_digests(
                    block_keys, hashes.take(starts + offset, mode="clip")
                )
                block_keys = np.where(offset < sizes, updated, block_keys)
            yield _Band(rows, block_keys, starts, sizes, hashes)


def block_members(
    texts: Sequence[str], n_bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (pmid, band, block, surplus) for every band of every non-empty text.

    ``LARGE_BLOCK_THRESHOLD`` members are enough to identify a large block. Additional members in a
    batch are flagged as ``surplus`` and their blocking keys are salted with the pmid, so that a
    large block is not shuffled to a single task.
    """
    for batch in batches:
        pmids = batch["pmid"].fill_null(0).to_numpy()
        for band_index, band in enumerate(_iter_bands(batch, texts, n_bands)):
            order = np.argsort(band.blocks)
            is_surplus = np.zeros(len(order), bool)
            is_surplus[order[LARGE_BLOCK_THRESHOLD:]] = (
                band.blocks[order[LARGE_BLOCK_THRESHOLD:]]
                == band.blocks[order[:-LARGE_BLOCK_THRESHOLD]]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "pmid": batch["pmid"].take(band.rows),
                    "band": np.full(len(order), band_index, np.int16),
                    "block": np.where(
                        is_surplus,
                        _update_digests(band.blocks, pmids[band.rows]),
                        band.blocks,
                    ),
                    "surplus": is_surplus,
                }
            )


def sortable_members(
    texts: Sequence[str], n_bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (pmid, whole, block, further) for the ``bands`` listed in each row.

    ``further`` holds the hashes used to sort the members of a block.
    """
    for batch in batches:
        band_masks = np.zeros((len(texts) * n_bands, batch.num_rows), bool)
        bands = batch["bands"]
        band_masks[
            bands.flatten().to_numpy(), pc.list_parent_indices(bands).to_numpy()
        ] = True
        offsets = np.arange(_BLOCK_HASHES, _BLOCK_HASHES + _SORT_HASHES)
        for row_mask, band in zip(band_masks, _iter_bands(batch, texts, n_bands)):
            selected = np.flatnonzero(row_mask[band.rows])
            in_bounds = offsets < band.sizes[selected, None]
            sort_hashes = band.hashes[
                (band.starts[selected, None] + offsets)[in_bounds]
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    **{
                        name: batch[name].take(band.rows[selected])
                        for name in ("pmid", "whole")
                    },
                    "block": band.blocks[selected],
                    "further": _to_list_array(sort_hashes, in_bounds.sum(axis=1)),
                }
            )


def dictionary_encode_words(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Encode each text as 16-bit ``vocabulary`` indices (``common``) and raw hashes (``rare``)."""
    words = texts.flatten()
    parent_indices = pc.list_parent_indices(texts).to_numpy()
    codes = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    parts = [
        _to_list_array(
            values[mask], np.bincount(parent_indices[mask], minlength=len(texts))
        )
        for values, mask in (
            (codes.astype(np.int16), codes >= 0),
            (words.to_numpy(), codes < 0),
        )
    ]
    return pa.StructArray.from_arrays(parts, ["common", "rare"])
