"""Compute each document's word shingles, ordered by ascending document frequency.

A shingle is a 56-bit hash. Counting takes one shuffle of all shingles, packed many to a row. A
shingle that occurs in only one document cannot produce a match, so only shared shingles are kept.
These are encoded as *tokens*: the hash with its frequency class in the high bits. Sorting tokens
numerically therefore puts rare shingles first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    iter_chunk_slices,
    get_binary_buffers,
    listed,
    mix_hash,
    lengths_to_offsets,
    packed,
    concat_ranges,
    run_offsets,
)
from citemill.llm.frames import encode_utf8
from citemill.workspace import pin, materialize_with_metric

_HASH_BITS = 56
_TEXT_CHUNK_BYTES = 4 << 20
_HASH_CHUNK_BYTES = 1 << 16
_SHINGLES_PER_TASK = 2_500_000

# A task reports a partial count for shingles in at least this many documents of a chunk. The most
# frequent, up to a cap, are hot keys: already counted, they are not shuffled to a single partition.
_MIN_REPORTED_COUNT = 4
_MAX_HOT_SHINGLES = 1 << 18

# A few partial counts can underestimate a frequency by thousands and rank a common shingle among
# the rarest. A hot shingle's count must therefore reach both this and the number of counting tasks.
_HOT_SHINGLE_THRESHOLD = 500

# Header naming the document of the next ``count`` packed values. ``variant`` distinguishes texts
# that share an id.
_OWNER_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i4"), ("size", "<i4"), ("count", "<i4")]
)
_SHUFFLE_BLOCK_SCHEMA = "task INT, owners BINARY, values BINARY"


def frequency_classes(tokens: np.ndarray) -> np.ndarray:
    """Return each token's frequency class, which increases by three when the frequency doubles."""
    return tokens >> _HASH_BITS


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash the lowercased words of each text. Every text must end in whitespace.

    Words are read in eight-byte blocks, each hashed with its distance from the end of the word.
    """
    data, offsets = get_binary_buffers(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(n_blocks)
    word_indices = np.repeat(np.arange(len(starts)), n_blocks)
    block_starts = (starts - 8 * block_offsets[:-1])[word_indices] + np.arange(
        0, 8 * len(word_indices), 8
    )
    remaining_bytes = (ends[word_indices] - block_starts).view(np.uint64)

    lowercased = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    blocks = lowercased[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = mix_hash(
        mix_hash(mix_hash(blocks, GOLDEN_RATIO) + remaining_bytes, GOLDEN_RATIO),
        GOLDEN_RATIO,
    )
    sums = np.diff(np.cumsum(hashes)[block_offsets[1:] - 1], prepend=np.uint64(0))
    return np.split(mix_hash(sums, GOLDEN_RATIO), starts.searchsorted(offsets[1:-1]))


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, concatenated shingle sets, set sizes) for each chunk of rows."""
    weights = np.random.PCG64(0).random_raw(n_words) | 1

    def build_shingle_set(hashes: np.ndarray) -> np.ndarray:
        if len(hashes):
            hashes = np.correlate(hashes, weights[: len(hashes)]) >> (64 - _HASH_BITS)
            hashes.sort()
        return hashes[changes(hashes)].view(np.int64)

    for batch in batches:
        for chunk in iter_chunk_slices(batch["bytes"], _TEXT_CHUNK_BYTES):
            texts = batch["bytes"][chunk]
            word_hashes = (
                _hash_words(texts[subchunk])
                for subchunk in iter_chunk_slices(texts, _HASH_CHUNK_BYTES)
            )
            shingle_sets = [
                build_shingle_set(hashes) for hashes in chain.from_iterable(word_hashes)
            ]
            yield batch[chunk], np.concatenate(shingle_sets), np.array(
                [len(shingles) for shingles in shingle_sets]
            )


def _compute_shingle_stats(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows of per-document set sizes and rows of partial counts for frequent shingles."""
    names = ["id", "shingle", "n"]
    for rows, shingles, sizes in _iter_shingle_batches(batches, n_words):
        yield pa.record_batch(
            [rows["id"], pa.nulls(len(sizes), pa.int64()), sizes], names=names
        )
        values, counts = np.unique(shingles, return_counts=True)
        partial_counts = pa.record_batch(
            [pa.nulls(len(values), pa.int64()), values, counts], names=names
        )
        yield partial_counts.filter(counts >= _MIN_REPORTED_COUNT)


@dataclass(frozen=True)
class _HotShingles:
    """Up to ``_MAX_HOT_SHINGLES`` sorted shingles and their reported document counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def among(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the hot shingles in ``shingles``."""
        prefilter = np.zeros(4 * _MAX_HOT_SHINGLES, bool)
        prefilter[self.shingles & (len(prefilter) - 1)] = True
        candidate_indices = np.flatnonzero(prefilter[shingles & (len(prefilter) - 1)])
        lookup_indices = self.shingles.searchsorted(shingles[candidate_indices]).clip(
            max=len(self.shingles) - 1
        )
        is_hot = self.shingles[lookup_indices] == shingles[candidate_indices]
        return candidate_indices[is_hot], self.counts[lookup_indices[is_hot]]


def _pack_shuffle_blocks(
    partition_ids: np.ndarray,
    doc_indices: np.ndarray,
    documents: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    """Pack ``values`` into one row per target partition. ``doc_indices`` index ``documents``."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    doc_indices = doc_indices[order]
    doc_offsets = run_offsets(partition_ids, doc_indices)
    block_offsets = run_offsets(partition_ids)
    headers = documents.take(doc_indices[doc_offsets[:-1]])
    headers["count"] = np.diff(doc_offsets)
    return pa.record_batch(
        {
            "task": partition_ids[block_offsets[:-1]].astype(np.int32),
            "owners": packed(headers, doc_offsets.searchsorted(block_offsets)),
            "values": packed(values[order], block_offsets),
        }
    )


def _unpack_shuffle_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document headers and values from all shuffle blocks in a partition."""
    buffers = [
        (get_binary_buffers(batch["owners"])[0], get_binary_buffers(batch["values"])[0])
        for batch in batches
    ]
    headers, values = map(np.concatenate, zip([np.empty(0, np.uint8)] * 2, *buffers))
    return headers.view(_OWNER_DTYPE), values.view(np.int64)


def _document_partition_ids(documents: np.ndarray, n_tasks: int) -> np.ndarray:
    hashes = mix_hash(
        (documents["id"] ^ documents["variant"]).view(np.uint64), GOLDEN_RATIO
    )
    return (hashes % n_tasks).astype(np.int32)


def _partition_shingles(
    n_words: int, hot: _HotShingles, n_tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash for counting, spreading hot ones by document to avoid skew."""

    def deduplicate(rows: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.column_stack([rows["id"], rows["variant"]])
        unique_indices = np.unique(keys, axis=0, return_index=True)[1]
        return rows if len(unique_indices) == len(keys) else rows.take(unique_indices)

    for rows, shingles, sizes in _iter_shingle_batches(
        map(deduplicate, batches), n_words
    ):
        documents = np.rec.fromarrays(
            [rows["id"], rows["variant"], sizes, sizes], _OWNER_DTYPE
        )
        doc_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        partition_ids = (shingles % n_tasks).astype(np.int32)
        hot_indices, _ = hot.among(shingles)
        partition_ids[hot_indices] = _document_partition_ids(documents, n_tasks)[
            doc_indices[hot_indices]
        ]
        yield _pack_shuffle_blocks(partition_ids, doc_indices, documents, shingles)


def _count_shingles(
    hot: _HotShingles, n_tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's shingles and emit the shared ones as tokens, partitioned by document."""
    documents, shingles = _unpack_shuffle_blocks(batches)
    order = np.argsort(shingles)
    run_lengths = np.diff(run_offsets(shingles[order])).astype(np.int32)
    counts = np.empty(len(shingles), np.float32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    hot_indices, hot_counts = hot.among(shingles)
    counts[hot_indices] = hot_counts

    # Frequency classes are logarithmic, with three classes per doubling.
    is_shared = counts > 1
    classes = np.frexp(counts[is_shared].astype(np.float64) ** 3)[1].astype(np.int64)
    tokens = shingles[is_shared] | classes << _HASH_BITS
    doc_indices = np.repeat(
        np.arange(len(documents), dtype=np.int32), documents["count"]
    )[is_shared]
    yield _pack_shuffle_blocks(
        _document_partition_ids(documents, n_tasks)[doc_indices],
        doc_indices,
        documents,
        tokens,
    )


def _collect_document_tokens(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with its sorted, deduplicated tokens."""
    headers, tokens = _unpack_shuffle_blocks(batches)
    order = np.lexsort([headers["variant"], headers["id"]])
    tokens = tokens[
        concat_ranges(
            lengths_to_offsets(headers["count"])[order], headers["count"][order]
        )
    ]
    headers = headers.take(order)
    doc_bounds = run_offsets(headers["id"], headers["variant"])
    offsets = lengths_to_offsets(headers["count"])[doc_bounds]
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_mask = changes(tokens)
    distinct_mask[offsets[:-1]] = True
    yield pa.record_batch(
        {
            "id": headers["id"][doc_bounds[:-1]],
            "size": headers["size"][doc_bounds[:-1]],
            "tokens": (packed if as_bytes else listed)(
                tokens[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
            ),
        }
    )


def rank_shingles(
    documents: DataFrame, n_words: int, as_bytes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return (id, size) for every row, and (id, size, tokens) for texts that share any shingle.

    ``size`` is the number of distinct shingles, and ``tokens`` holds the shared ones, sorted. Rows
    with a null id are excluded from the second DataFrame, and duplicate rows appear in it once.
    With ``as_bytes``, tokens are packed into one binary value, which is much cheaper to transfer
    than an array.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.hash("text").alias("variant"),
        F.concat(encode_utf8("text"), F.lit(b" ")).alias("bytes"),
    )
    is_size_row = F.col("shingle").isNull()
    raw_stats = texts.mapInArrow(
        partial(_compute_shingle_stats, n_words), "id BIGINT, shingle BIGINT, n BIGINT"
    )
    stats, n_shingles = materialize_with_metric(
        raw_stats, "shingle-counts", F.sum(F.when(is_size_row, F.col("n")))
    )

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil((n_shingles or 0) / _SHINGLES_PER_TASK))

    hot_counts = (
        stats.filter(~is_size_row).groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    hot_counts = hot_counts.filter(F.col("n") >= max(_HOT_SHINGLE_THRESHOLD, n_tasks))
    hot_counts = (
        hot_counts.orderBy(F.desc("n"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot = _HotShingles(hot_counts["shingle"].to_numpy(), hot_counts["n"].to_numpy())

    texts_with_id = texts.filter(F.col("id").isNotNull())
    shingle_blocks = texts_with_id.mapInArrow(
        partial(_partition_shingles, n_words, hot, n_tasks), _SHUFFLE_BLOCK_SCHEMA
    )
    count_fn = partial(_count_shingles, hot, n_tasks)
    token_blocks = pin(
        shingle_blocks.repartitionById(n_tasks, "task").mapInArrow(
            count_fn, _SHUFFLE_BLOCK_SCHEMA
        ),
        "tokens",
    )
    schema = f"id BIGINT, size INT, tokens {'BINARY' if as_bytes else 'ARRAY<BIGINT>'}"
    token_sets = token_blocks.repartitionById(n_tasks, "task").mapInArrow(
        partial(_collect_document_tokens, as_bytes), schema
    )
    return stats.filter(is_size_row).select("id", F.col("n").alias("size")), token_sets
