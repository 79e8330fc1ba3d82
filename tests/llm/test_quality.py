"""Test quality rules and their evaluation order. The low-quality texts are synthetic."""

import random

from pyspark.sql import functions as F

from citemill.llm import quality
from citemill.llm.quality import QUALITY_METRICS, QualityRule, RuleProfile
from tests.helpers import to_multiset, collect_sorted_column
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 26)} {generate_text(3, 50)} {generate_text(2, 26)}",
    "symbols": generate_text(4, 80).replace(" ", "# "),
    "repeated_lines": "\nmenu\n\nmenu\n".join(
        generate_text(n, 100) for n in range(5, 10)
    ),
    "shouting": generate_text(10, 80).upper(),
    "numbers": " ".join(map(str, range(1000, 1080))),
    "word_length": " ".join(word * 4 for word in generate_text(11, 80).split()),
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "😀", "<", " ", " ", "\n", "\r\n"]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "a a a"),
        (301, "a a a a"),
        (302, generate_text(0, 15_000) * 2),
    ]
    name_collision_df = make_documents_df(spark, rows).withColumns(
        {"n_words": F.lit("x"), "report": F.lit(1)}
    )
    result_df = quality.evaluate_quality(name_collision_df)
    expected = [(doc_id, 1, *compute_quality_metrics(text)) for doc_id, text in rows]
    assert to_multiset(
        result_df.select("doc_id", "report", *QUALITY_METRICS, "base_failed")
    ) == to_multiset(expected)
    assert not uses_python_udf(result_df)


def test_rules_reject_low_quality_text_and_keep_valid_text(spark):
    half_repeated = (
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}"
    )
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (10, generate_text(0, 50)),
        (11, half_repeated),
        (12, None),
    ]
    documents_df = make_documents_df(spark, rows)
    reasons = (
        quality.evaluate_quality(documents_df)
        .orderBy("doc_id")
        .select("rejected_by", "kept")
        .collect()
    )
    assert reasons == [
        (name, name is None) for name in (*LOW_QUALITY_TEXTS, None, None, "too_short")
    ]
    assert collect_sorted_column(quality.drop_low_quality(documents_df), "doc_id") == [
        10,
        11,
    ]


def test_repetition_threshold_applies_across_distinct_ngrams(spark):
    repeated_ngrams = " ".join(f"{generate_text(n % 10, 3)} gap{n}" for n in range(20))
    rows = [
        (n_words, f"{repeated_ngrams} {generate_text('rest', n_words - 80)}")
        for n_words in (119, 120)
    ]
    assert [compute_quality_metrics(text)[4] for _, text in rows] == [60, 60]
    assert collect_sorted_column(
        quality.drop_low_quality(make_documents_df(spark, rows)), "doc_id"
    ) == [120]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False, False, False, False): 40,
    }
    assert RuleProfile([20, 10, 100, 5], outcome_counts).best_order() == [1, 2, 3, 0]


def test_equivalent_rules_are_ordered_by_cost(spark):
    slow_rule = QualityRule(
        "slow", lambda doc: F.sha2(F.repeat(doc.text, 3000), 256) != ""
    )
    fast_rule = QualityRule("fast", lambda doc: doc.n_words > 0)
    documents_df = make_documents_df(
        spark, [(n, generate_text(n, 100)) for n in range(100)]
    )
    assert quality.order_rules(documents_df, [slow_rule, fast_rule]) == [
        fast_rule,
        slow_rule,
    ]


def test_rules_short_circuit_after_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality, "order_rules", lambda _, rules: rules)
    rules = [
        quality.RULES[0],
        QualityRule("fails", lambda doc: F.assert_true(doc.n_words > 1).isNull()),
    ]
    assert (
        quality.drop_low_quality(
            make_documents_df(spark, [(1, "short")]), rules
        ).collect()
        == []
    )


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).collect() == []
