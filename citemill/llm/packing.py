"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Only the length histogram is collected to the driver. The plan built from it (``patterns.py``)
reserves a slot for the n-th piece of each length, so pieces only need a rank within their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citemill.llm.arrays import lengths_to_offsets, packed, concat_ranges
from citemill.llm.bpe import Vocabulary
from citemill.llm.frames import nest_columns, unnest_columns, sanitize_text
from citemill.llm.patterns import PackingPlan, plan_sequences
from citemill.session import get_shuffle_partitions
from citemill.workspace import pin

# To limit skew, frequent lengths are ranked in buckets sized so about this many fill a partition.
_BUCKETS_PER_PARTITION = 16

_SLOT_FIELDS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
]


def _tokenize_batches(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, token_ids, offsets in vocabulary.encode_texts(batch["text"]):
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_pieces = (doc_lengths + capacity - 1) // capacity
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": packed(token_ids, lengths_to_offsets(piece_lengths)),
                }
            )


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and return (doc_id, piece, start, length, ids).

    A document is split only if it exceeds ``capacity``, in which case every piece but the last is
    full. ``start`` is the piece's token offset in the document, and ``ids`` holds its token ids as
    little-endian uint32 values. A null or empty text yields only ``end_id``. Each row is treated
    as a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts.mapInArrow(
        partial(_tokenize_batches, vocabulary, capacity, end_id), schema
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of the rank range, first sequence and offset per (pattern, length)."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, repeats in plan.items():
        offset = 0
        for length, n in Counter(pattern).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + n * repeats,
            )
            slots.append(
                (length, first_rank, next_rank[length], n, first_sequence, offset)
            )
            offset += n * length
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_FIELDS))


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length, limiting window partitions to one bucket."""
    token_counts = histogram * np.arange(len(histogram))
    fractions = np.maximum(
        histogram / max(histogram.sum(), 1), token_counts / max(token_counts.sum(), 1)
    )
    n_buckets = np.ceil(
        fractions * _BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)
    )
    n_buckets_by_length = F.from_json(
        F.lit(str(n_buckets.astype(int).tolist())), "ARRAY<BIGINT>"
    )
    bucket = F.pmod(
        F.xxhash64("serial"), n_buckets_by_length[F.col("length").cast("int")]
    )
    pieces = pieces.withColumn("lot", bucket)

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = (
        pieces.groupBy("length", "lot")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("serial")
    )
    return pieces.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Sequences are numbered from
    0 and filled contiguously from offset 0. Pieces of equal length, including duplicate rows, are
    interchangeable, and each gets its own slot.
    """
    length = F.col("length").cast("bigint")
    nested_pieces = pin(
        nest_columns(pieces, length=length, serial=F.monotonically_increasing_id()),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        nested_pieces.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    ):
        if piece_length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[piece_length] = count

    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the piece count.
    slots = F.broadcast(_build_slots(pieces.sparkSession, plan_sequences(histogram)))
    rank = F.col("rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    pieces_with_slots = _rank_within_length(nested_pieces, histogram).join(
        slots, "length"
    )
    return unnest_columns(
        pieces_with_slots.filter(
            (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
        ),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, F.col("per_sequence")),
        offset=F.col("offset") + relative_rank % F.col("per_sequence") * length,
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one (sequence_id, doc_ids, offsets, ids) row per sequence.

    ``offsets`` holds the start of each document, for masking cross-document attention.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", "parts.doc_id", "parts.offset", token_ids
    ).toDF("sequence_id", "doc_ids", "offsets", "ids")
