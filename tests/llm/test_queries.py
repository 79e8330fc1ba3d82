"""Test the built-in queries on the sample tables against reference implementations or held-out labels."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from citemill.llm import queries
from citemill.llm.bpe import vocabulary_path
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, read_sample_rows


@pytest.fixture(scope="module")
def rows(sample_tables):
    return read_sample_rows(sample_tables)


@pytest.fixture(scope="module")
def labels(sample_tables):
    return pq.read_table(f"{sample_tables}/labels.parquet").to_pandas()


def digest(text):
    return sha256(text.encode()).hexdigest()


def encode_with_reference(vocabulary_name, rows):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary_name)))
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_repeated_passages(spark, sample_tables, rows):
    def summarize_removal(text, mask):
        retained_digest = sha256(
            np.frombuffer(text.encode(), np.uint8)[~mask]
        ).hexdigest()
        n_spans = np.diff(mask, prepend=False, append=False).sum() // 2
        return mask.sum(), n_spans, retained_digest

    texts = [text for _, text in rows]
    masks = brute_force.compute_repeat_masks(
        texts, 400
    ), brute_force.compute_word_repeat_masks(texts, 51)
    expected = [
        (
            doc_id,
            len(byte_mask),
            *summarize_removal(text, byte_mask),
            *summarize_removal(text, byte_mask | word_mask),
        )
        for (doc_id, text), byte_mask, word_mask in zip(rows, *masks)
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_tables)) == to_multiset(
        expected
    )


def test_reports_repeated_passages_over_50_short_words(spark, tmp_path):
    def make_passage(prefix, n_words):
        return " ".join(f"{prefix}{i:03}" for i in range(n_words))

    # Synthetic passages of 254, 249 and 400 bytes.
    over_50 = make_passage("a", 51)
    exactly_50 = make_passage("b", 50)
    long_text = make_passage("c", 80).replace(" ", "-") + "-"
    rows = [
        (1, f"x {over_50} x"),
        (2, f"y {over_50} <{long_text}>"),
        (3, f"[{long_text}]"),
        (4, f"x {exactly_50} x"),
        (5, f"y {exactly_50} y"),
        (6, None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    unchanged = {doc_id: (0, 0, digest(text or "")) for doc_id, text in rows}
    expected = [
        (1, 258, *unchanged[1], 254, 1, digest("x  x")),
        (2, 659, 400, 1, digest(f"y {over_50} <>"), 654, 2, digest("y  <>")),
        (3, 402, 400, 1, digest("[]"), 400, 1, digest("[]")),
        (4, 253, *unchanged[4], *unchanged[4]),
        (5, 253, *unchanged[5], *unchanged[5]),
        (6, 0, *unchanged[6], *unchanged[6]),
    ]
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(expected)
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]


def test_similar_documents(spark, sample_tables, rows):
    expected = brute_force.find_similar_groups(rows)
    assert to_multiset(queries.similar_documents(spark, sample_tables)) == to_multiset(
        expected
    )


def test_secret_spans(spark, sample_tables, rows):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
            for detector_index, (kind, pattern, min_length) in enumerate(detectors)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [serialized_spans.count(kind) for kind, *_ in detectors]
        expected.append((doc_id, *counts, digest(serialized_spans), serialized_spans))
    assert to_multiset(queries.secret_spans(spark, sample_tables)) == to_multiset(
        expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    cases = {
        '😀 API_Key\' : "0123456789abcdef"': (1, 0, 1, "assign:2:30,hex:14:30"),
        f"token=AKIA{'X' * 14}": (1, 1, 0, "assign:0:24,access:6:24"),
        "password=12345678901": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id BIGINT, text STRING"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, *case[:3], digest(case[3]), case[3])
        for n, case in enumerate(cases.values())
    ]
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_similar_embeddings(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result = (
        queries.similar_embeddings(spark, sample_tables).toArrow().sort_by("vec_id")
    )
    actual = result["n_links"].to_numpy()
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum()


def test_document_quality(spark, sample_tables, rows, labels):
    result = queries.document_quality(spark, sample_tables).toArrow()
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert to_multiset(result.drop_columns("kept")) == to_multiset(expected)
    result = result.to_pandas().merge(labels)
    assert not result.kept[result.base_failed].any()
    assert (result.kept == (result.quality == 1))[~result.base_failed].mean() > 0.98


def test_toxicity_scores(spark, sample_tables):
    # Only the larger tables have enough labeled positives in every language.
    tables_dir = Path(sample_tables).with_name("sf0.1")
    scored_pdf = queries.toxicity_scores(spark, str(tables_dir)).toArrow().to_pandas()
    expected_held_out = {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in read_sample_rows(tables_dir)
    }
    assert dict(zip(scored_pdf.doc_id, scored_pdf.held_out)) == expected_held_out
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(tables_dir / "labels.parquet").to_pandas()
    )
    assert (holdout_pdf.predicted == holdout_pdf.toxic).groupby(
        holdout_pdf.toxic
    ).mean().min() > 0.9
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() > 0.98


def test_packed_pieces(spark, sample_tables, rows):
    expected = []
    for (doc_id, _), ids in zip(rows, encode_with_reference("word_bpe_49k.json", rows)):
        ids = np.array([*ids, 1], "<u4")
        for n, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append((doc_id, n, 4096 * n, len(piece), zlib.crc32(piece)))
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    sequence_lengths = Counter()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1


def test_token_digests(spark, sample_tables, rows):
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(
            rows, encode_with_reference("byte_bpe_50k.json", rows)
        )
    ]
    assert to_multiset(queries.token_digests(spark, sample_tables)) == to_multiset(
        expected
    )
