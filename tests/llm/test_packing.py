"""Test that sequence packing places every token exactly once with little unused capacity."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citemill.llm.bpe import WordVocabulary, vocabulary_path
from citemill.llm.packing import assemble_sequences, place_pieces, tokenize_into_pieces
from citemill.llm.patterns import fit_patterns, plan_sequences
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def count_planned_sequences(histogram):
    """Assert that the plan for ``histogram`` places every piece and return its sequence count."""
    plan = plan_sequences(histogram)
    placed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan.items():
        assert sum(pattern) < len(histogram) and repeats > 0
        np.add.at(placed_counts, list(pattern), repeats)
    assert (placed_counts == histogram).all()
    return plan.total()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30))
def test_plan_covers_any_histogram_exactly(counts):
    count_planned_sequences(np.array([0, *counts]))


def test_least_squares_finds_a_perfect_packing():
    histogram = np.bincount([50, 30, 20] * 700 + [61, 39] * 300 + [100] * 5)
    patterns, repeats = fit_patterns(histogram)
    fitted = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    assert fitted[1:] == pytest.approx(histogram[1:], abs=0.01)
    assert count_planned_sequences(histogram) == 1005


@pytest.mark.parametrize("n_pieces", [1000, 1_000_000])
def test_packing_is_near_optimal_for_typical_lengths(n_pieces):
    lengths = (
        np.random.default_rng(0).lognormal(5.3, 1, n_pieces).astype(int) % 1024 + 1
    )
    lower_bound = math.ceil(lengths.sum() / 1024)
    assert (
        count_planned_sequences(np.bincount(lengths, minlength=1025))
        <= 1.001 * lower_bound + 1
    )


def test_packed_sequences_preserve_document_tokens(spark):
    path = vocabulary_path("word_bpe_49k.json")
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n)) for n in range(40)],
        (40, generate_text(0, 20_000)),
    ]
    rows += [(41, "a " * 63), (42, "a " * 64), *[(43, "a " * 9)] * 700]
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            )

    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), WordVocabulary(path), capacity=64, end_id=1
    )
    placed_df = place_pieces(
        pieces_df.withColumns({"rank": F.lit("x"), "offset": F.lit(-1)}), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(placed_df).collect()
    }
    actual = []
    for row in placed_df.collect():
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        actual.append((row.doc_id, row.piece, row.start, tuple(ids.tolist())))
    assert to_multiset(actual) == to_multiset(expected)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    assert placed_df.select("sequence_id", "offset").distinct().count() == len(expected)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        place_pieces(
            spark.range(1).select(F.lit(length).cast("int").alias("length")), 8
        )
