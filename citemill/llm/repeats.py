"""Exact substring deduplication: remove all long repeated passages using suffix arrays.

A *window* is a fixed number of consecutive bytes or words in one document. A corpus has too many
suffixes to sort on one machine, so they are first partitioned into q-gram buckets. A window's
bucket key is its *anchor* (minimizer), the minimum hash of its long q-grams. Equal windows share
an anchor. Consecutive windows usually do too, so they are shuffled together as one *segment*.

1. Split all documents into segments and shuffle only their anchors and positions.
2. Fetch the text of segments whose anchor occurs more than once. Only these can contain a repeat.
3. Sort each bucket's suffixes by bucket-pointer refinement, which makes equal windows adjacent.
   Large buckets are sorted in slices, whose distinct windows are then matched by fingerprint.
4. Remove the repeated windows from their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.arrays import (
    iter_chunk_slices,
    get_binary_buffers,
    lengths_to_offsets,
    packed,
    concat_ranges,
    run_offsets,
)
from citemill.llm.frames import nest_columns, unnest_columns, encode_utf8
from citemill.llm.spans import split_around_spans, merge_spans
from citemill.llm.windows import ByteWindows, Windows, WordWindows
from citemill.operators.skew import HotKeys, salted_join
from citemill.workspace import drops_unread_pins, pin

# Ids may be null or duplicated, so the key includes a text hash to distinguish documents.
_KEY_COLUMNS = ["id", "variant"]
_KEY_SCHEMA = "id BIGINT, variant BIGINT"
_SPANS_DDL = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SPAN_COLUMNS = [*_KEY_COLUMNS, "start", "end"]
_SPAN_ROW_SCHEMA = f"{_KEY_SCHEMA}, start BIGINT, end BIGINT"

# A window's span and the 128-bit fingerprint used to match it across the slices of a bucket.
_FINGERPRINT_DTYPE = np.dtype(
    [(name, "<i8") for name in (*_SPAN_COLUMNS, "high", "low")]
)

# Bytes of text sorted per batch, small enough to fit in the CPU cache.
_SORT_BATCH_BYTES = 1 << 16


def _split_into_segments(
    kinds: Sequence[Windows], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments. ``recurs`` flags those whose anchor repeats within them."""
    for batch in batches:
        data, offsets = get_binary_buffers(batch["bytes"])
        for kind, windows in enumerate(kinds):
            if not (segment_chunks := list(windows.segments(data, offsets))):
                continue
            starts, sizes, anchors, recurs = map(np.concatenate, zip(*segment_chunks))
            row_indices = offsets.searchsorted(starts, "right") - 1
            keys = [
                *batch.select(_KEY_COLUMNS).take(row_indices).columns,
                np.full(len(row_indices), kind, np.int8),
            ]
            segments = pa.record_batch(
                [*keys, starts - offsets[row_indices], sizes, anchors, recurs],
                names=[*_KEY_COLUMNS, "kind", "start", "size", "anchor", "recurs"],
            )
            yield segments.filter(starts + sizes <= offsets[row_indices + 1])


def _collect_by_kind(item: Column, kinds: Sequence[Windows]) -> Column:
    """Collect the distinct items into one array per window kind."""
    return F.array(
        *[F.collect_set(F.when(F.col("kind") == n, item)) for n in range(len(kinds))]
    )


@drops_unread_pins
def _find_repeat_candidates(
    texts: DataFrame, hot: HotKeys, kinds: Sequence[Windows], slice_bytes: int
) -> DataFrame:
    """Return texts with ``segments`` that may contain a repeat, each with its bucket's slice count.

    ``segments`` holds one array per window kind. All ``kinds`` share a single pass over the texts.
    """
    schema = f"{_KEY_SCHEMA}, kind TINYINT, start BIGINT, size BIGINT, anchor BIGINT, recurs BOOLEAN"
    segments = pin(
        texts.mapInArrow(partial(_split_into_segments, kinds), schema), "segments"
    )
    bucket_stats = segments.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.bool_or("recurs")).alias("shared"),
        F.ceil(F.sum("size") / slice_bytes).alias("n_slices"),
    )
    candidate_segments = salted_join(
        segments, bucket_stats.filter("shared"), ["anchor"], "inner"
    )
    segment = F.struct("start", "size", "anchor", "n_slices")
    segments_by_doc = candidate_segments.groupBy(_KEY_COLUMNS).agg(
        _collect_by_kind(segment, kinds).alias("segments")
    )
    candidates = hot.scatter(texts).join(hot.replicate(segments_by_doc), hot.key)
    return pin(candidates.select(*_KEY_COLUMNS, "bytes", "segments"), "suspects")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``segments`` into one row per segment, including its bytes."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["bytes"], 1 << 20):
            chunk = batch[row_slice]
            data, offsets = get_binary_buffers(chunk["bytes"])
            row_indices = pc.list_parent_indices(chunk["segments"]).to_numpy()
            starts, sizes, anchors, n_slices = chunk["segments"].flatten().flatten()
            buffer, buffer_starts = (
                data.tobytes(),
                offsets[row_indices] + starts.to_numpy(),
            )
            bounds = zip(
                buffer_starts.tolist(), (buffer_starts + sizes.to_numpy()).tolist()
            )
            segment_bytes = pa.array(
                [buffer[start:end] for start, end in bounds], pa.binary()
            )
            yield pa.record_batch(
                [
                    *chunk.select(_KEY_COLUMNS).take(row_indices).columns,
                    starts,
                    anchors,
                    n_slices,
                    segment_bytes,
                ],
                names=[*_KEY_COLUMNS, "start", "anchor", "n_slices", "bytes"],
            )


def _rebatch_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches without splitting a bucket slice."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        slice_offsets = run_offsets(
            combined["anchor"].to_numpy(), combined["slice"].to_numpy()
        )
        byte_offsets = lengths_to_offsets(
            pc.binary_length(combined["bytes"]).to_numpy()
        )[slice_offsets[:-1]]
        *complete, pending = (
            combined[start:end]
            for start, end in pairwise(
                slice_offsets[run_offsets(byte_offsets // _SORT_BATCH_BYTES)]
            )
        )
        yield from complete
    if pending is not None:
        yield pending


def _find_segment_repeats(
    batch: pa.RecordBatch, windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield spans repeated within ``batch``, then fingerprints (``marks``) for sliced buckets.

    Each distinct window is fingerprinted once. Fingerprints are hash-partitioned into as many
    groups (``lot``) as their bucket has slices, so a group holds about as many windows as a slice.
    """
    encoded = batch["bytes"].dictionary_encode()
    data, offsets = get_binary_buffers(encoded.dictionary)
    row_to_segment = encoded.indices.to_numpy()
    n_segments = len(encoded.dictionary)
    segment_ids, starts, ends, window_ids = windows.numbered(data, offsets)
    is_repeated = (
        np.bincount(window_ids, np.bincount(row_to_segment)[segment_ids])[window_ids]
        > 1
    )

    def build_span_columns(
        row_indices: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> list[np.ndarray]:
        shift = batch["start"].to_numpy()[row_indices] - offsets[segment_ids[first]]
        keys = [batch[name].to_numpy()[row_indices] for name in _KEY_COLUMNS]
        return [*keys, starts[first] + shift, ends[last] + shift]

    names = [*_SPAN_COLUMNS, "lot", "marks"]
    bounds = run_offsets(segment_ids, is_repeated)
    runs = np.flatnonzero(is_repeated[bounds[:-1]])
    n_runs = np.bincount(segment_ids[bounds[runs]], minlength=n_segments)
    row_indices = np.repeat(np.arange(batch.num_rows), n_runs[row_to_segment])
    runs = runs[
        concat_ranges(
            lengths_to_offsets(n_runs)[row_to_segment], n_runs[row_to_segment]
        )
    ]
    null_fingerprint_columns = [
        pa.nulls(len(runs), dtype) for dtype in (pa.int64(), pa.binary())
    ]
    yield pa.record_batch(
        [
            *build_span_columns(row_indices, bounds[runs], bounds[runs + 1] - 1),
            *null_fingerprint_columns,
        ],
        names,
    )

    sliced_rows = np.flatnonzero(batch["n_slices"].to_numpy() > 1)
    if len(sliced_rows):
        segment_to_row = np.full(n_segments, -1)
        segment_to_row[row_to_segment[sliced_rows]] = sliced_rows
        window_indices = np.flatnonzero(segment_to_row[segment_ids] >= 0)
        window_indices = window_indices[
            np.unique(window_ids[window_indices], return_index=True)[1]
        ]
        row_indices = segment_to_row[segment_ids[window_indices]]
        high, low = windows.fingerprints(
            data, starts[window_indices], ends[window_indices]
        )
        fingerprints = np.rec.fromarrays(
            [
                *build_span_columns(row_indices, window_indices, window_indices),
                high,
                low,
            ],
            _FINGERPRINT_DTYPE,
        )
        group_keys = (
            batch["anchor"].to_numpy()[row_indices]
            ^ high % batch["n_slices"].to_numpy()[row_indices]
        )
        order = np.argsort(group_keys)
        bounds = run_offsets(group_keys[order])
        null_span_columns = [pa.nulls(len(bounds) - 1, pa.int64())] * len(_SPAN_COLUMNS)
        fingerprint_columns = [
            group_keys[order[bounds[:-1]]],
            packed(fingerprints.take(order), bounds),
        ]
        yield pa.record_batch([*null_span_columns, *fingerprint_columns], names)


def _match_fingerprints(lot: pa.Table) -> pa.Table:
    """Return merged spans for the fingerprints in group ``lot`` that occur in multiple slices."""
    fingerprints = get_binary_buffers(lot["marks"].combine_chunks())[0].view(
        _FINGERPRINT_DTYPE
    )
    fingerprints = fingerprints.take(
        np.lexsort([fingerprints["low"], fingerprints["high"]])
    )
    counts = np.diff(run_offsets(fingerprints["high"], fingerprints["low"]))
    fingerprints = fingerprints[np.repeat(counts > 1, counts)]
    fingerprints = fingerprints.take(
        np.lexsort([fingerprints["start"], fingerprints["variant"], fingerprints["id"]])
    )
    n_gaps = np.cumsum(fingerprints["start"] > np.roll(fingerprints["end"], 1))
    bounds = run_offsets(fingerprints["id"], fingerprints["variant"], n_gaps)
    span_starts = {
        name: fingerprints[name][bounds[:-1]] for name in (*_KEY_COLUMNS, "start")
    }
    return pa.table({**span_starts, "end": fingerprints["end"][bounds[1:] - 1]})


def _find_bucket_repeats(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_slice(batches):
        yield from _find_segment_repeats(batch, windows)


def _find_repeated_windows(
    candidates: DataFrame, kind: int, windows: Windows
) -> DataFrame:
    """Return the spans covered by repeated ``windows`` in the segments of the given ``kind``."""
    candidates = candidates.withColumn("segments", F.col("segments")[kind])
    schema = (
        f"{_KEY_SCHEMA}, start BIGINT, anchor BIGINT, n_slices BIGINT, bytes BINARY"
    )
    salt = F.xxhash64(F.spark_partition_id(), *_KEY_COLUMNS, "start")
    buckets = (
        candidates.filter(F.size("segments") > 0)
        .mapInArrow(_extract_segments, schema)
        .withColumn("slice", F.pmod(salt, "n_slices"))
        .repartition("anchor", "slice")
        .sortWithinPartitions("anchor", "slice")
    )
    schema = f"{_SPAN_ROW_SCHEMA}, lot BIGINT, marks BINARY"
    slice_results = pin(
        buckets.mapInArrow(partial(_find_bucket_repeats, windows), schema), "windows"
    )
    fingerprint_groups = (
        slice_results.filter(F.col("lot").isNotNull())
        .select("lot", "marks")
        .groupBy("lot")
    )
    within_slice_spans = slice_results.filter(F.col("lot").isNull()).select(
        _SPAN_COLUMNS
    )
    return within_slice_spans.union(
        fingerprint_groups.applyInArrow(_match_fingerprints, _SPAN_ROW_SCHEMA)
    )


@drops_unread_pins
def _find_repeated_spans(
    texts: DataFrame, hot: HotKeys, kinds: Sequence[Windows], slice_bytes: int
) -> DataFrame:
    """Return ``spans`` for each text with repeats, one array per window kind. Spans may overlap."""
    candidates = _find_repeat_candidates(texts, hot, kinds, slice_bytes)
    span_dfs = [
        _find_repeated_windows(candidates, kind, windows).withColumn(
            "kind", F.lit(kind)
        )
        for kind, windows in enumerate(kinds)
    ]
    spans_by_kind = _collect_by_kind(F.struct("start", "end"), kinds).alias("spans")
    return pin(
        reduce(DataFrame.union, span_dfs).groupBy(_KEY_COLUMNS).agg(spans_by_kind),
        "repeats",
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans):
        if text is None:
            results.append(None)
            continue
        starts, ends = (
            field.to_numpy().tolist() for field in text_spans.values.flatten()
        )
        merged_spans = merge_spans(zip(starts, ends))
        remaining_parts = split_around_spans(text, merged_spans)
        decoded_text = "".join(part.decode(errors="ignore") for part in remaining_parts)
        results.append((merged_spans, b"".join(remaining_parts), decoded_text))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {"spans": pa.list_(span_type), "bytes": pa.binary(), "text": pa.string()}
    return pa.array(results, pa.struct(fields))


def _remove_spans(text_column: str, spans: Column) -> Column:
    """Remove ``spans`` and return a struct of (repeat_spans, kept_bytes, kept_text)."""
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, f"spans {_SPANS_DDL}, bytes BINARY, text STRING"
    )
    result = remove_spans_udf(
        F.when(F.size(spans) > 0, encode_utf8(text_column)), spans
    )
    return F.struct(
        F.coalesce(result["spans"], F.array().cast(_SPANS_DDL)).alias("repeat_spans"),
        F.coalesce(result["bytes"], encode_utf8(text_column)).alias("kept_bytes"),
        F.coalesce(result["text"], text_column).alias("kept_text"),
    )


@drops_unread_pins
def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    slice_bytes: int = 1 << 20,
    min_words: int | None = None,
    with_bytes_only: bool = False,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that occurs more than once in the corpus.

    A window is any ``min_bytes`` consecutive bytes. If ``min_words`` is set, that many whole words
    and the ASCII whitespace between them also form a window, regardless of byte length.

    All occurrences are removed, within or across documents, including overlapping ones. Windows
    are matched on the original input and never cross document boundaries. ``documents`` must have
    an integer ``doc_id``. Every row is returned with these added columns:

    - ``repeat_spans``: the maximal removed spans, as UTF-8 byte offsets with exclusive ends;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining text, excluding partially removed characters.

    ``with_bytes_only`` adds a ``bytes_only`` struct with the same three fields computed without
    ``min_words``. It shows the effect of word windows and does not require a second search.

    A null text has no bytes, and its ``kept_text`` stays null. Ids may be null or duplicated: each
    row is a separate document, so duplicate rows count as repeats of each other. ``slice_bytes``
    limits how much text is sorted at once and does not affect the result.
    """
    kinds = [
        ByteWindows(min_bytes),
        *([] if min_words is None else [WordWindows(min_words)]),
    ]
    if any(windows.length < 1 for windows in kinds):
        raise ValueError("min_bytes and min_words must be positive")
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    keyed_docs = nest_columns(documents, id=doc_id, variant=F.xxhash64("text"))
    hot = HotKeys.of(keyed_docs, _KEY_COLUMNS)

    texts = keyed_docs.select(*_KEY_COLUMNS, encode_utf8("row.text").alias("bytes"))
    spans = _find_repeated_spans(texts, hot, kinds, slice_bytes)
    docs_with_spans = hot.scatter(keyed_docs).join(
        hot.replicate(spans), hot.key, "left"
    )
    docs_with_spans = docs_with_spans.withColumn(
        "cut", _remove_spans("row.text", F.flatten("spans"))
    )
    output_columns = {
        name: F.col("cut")[name] for name in ("repeat_spans", "kept_bytes", "kept_text")
    }
    if with_bytes_only:
        output_columns["bytes_only"] = _remove_spans("row.text", F.col("spans")[0])
    return unnest_columns(docs_with_spans, **output_columns)
