"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citemill.llm import jaccard
from citemill.llm.jaccard import similar_groups
from citemill.llm.shingles import rank_shingles
from citemill.workspace import pin
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    template = generate_text("template", 150)
    chain = generate_text("chain", 200)
    words = generate_text("edge", 104).split()
    long_text = generate_text("long", 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        # Near-duplicates above and below the threshold, with unique or shared edits.
        *[
            (n, replace_words(template, rng.sample(range(150), n % 7 + 1), n))
            for n in range(100, 250)
        ],
        *[
            (n, replace_words(template, rng.sample(range(0, 150, 12), 6), "x"))
            for n in range(250, 400)
        ],
        *[(400 + n, replace_words(chain, range(0, 20 * n, 5), "y")) for n in range(10)],
        *[(n, generate_text("copied", 60)) for n in range(500, 700)],
        (1, " ".join(words)),
        (2, " ".join(words[:79])),
        (3, " ".join(words[-78:])),
        (4, "Short\tTEXT"),
        (5, " short text\n"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, replace_words(long_text, range(0, 30_000, 40), "z")),
        (10, ""),
        (11, "a text without an id"),
        (12, "with two texts"),
    ]
    name_collision_df = make_documents_df(spark, rows).withColumns(
        {"id": F.lit("x"), "size": F.lit(0)}
    )
    groups = similar_groups(name_collision_df).collect()
    assert to_multiset(groups) == to_multiset(brute_force.find_similar_groups(rows))

    component_by_id = {row.doc_id: row.component_id for row in groups}
    assert [component_by_id[n] for n in (2, 3, 5, 7, 9, 10, 11, 409)] == [
        1,
        3,
        4,
        7,
        8,
        10,
        11,
        400,
    ]


def test_candidate_filters_keep_all_matches_among_sets_with_common_words(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(map(str, rng.sample(range(30), 4 + n % 9)))) for n in range(700)
    ]
    expected = brute_force.find_similar_groups(rows, n_words=1, percent=55)
    assert 100 < len({component for *_, component in expected}) < 650
    assert to_multiset(
        similar_groups(make_documents_df(spark, rows), n_words=1, percent=55)
    ) == to_multiset(expected)


def test_ranks_rare_shingles_first_and_drops_unique_shingles(spark):
    rows = [
        (n, f"own{n} common" + " middling" * (n < 6) + " rare" * (n < 2))
        for n in range(60)
    ]
    _, ranked_df = rank_shingles(make_documents_df(spark, rows), n_words=1)
    tokens = {row.id: row.tokens for row in ranked_df.collect()}
    assert len(tokens[0]) == 3
    assert (tokens[0][1:], tokens[0][2:]) == (tokens[5], tokens[59])


def test_common_shingle_spread_across_partitions_is_not_ranked_as_rare(spark):
    rows = [
        (n, "common" * (n < 4 or n % 10 < 3) + " rare" * (n < 8)) for n in range(80)
    ]
    documents_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 8), DOCUMENT_SCHEMA
    )
    tokens = {
        row.id: row.tokens
        for row in rank_shingles(documents_df, n_words=1)[1].collect()
    }
    assert tokens[0] == tokens[7] + tokens[70]


@pytest.fixture
def stored_rows(monkeypatch):
    """Count the rows that the join materializes under each label."""
    counts = Counter()

    def pin_and_count(df, label):
        pinned_df = pin(df, label)
        counts[label] += pinned_df.count()
        return pinned_df

    monkeypatch.setattr(jaccard, "pin", pin_and_count)
    return counts


def test_prunes_candidate_pairs_between_variants_of_same_text(spark, stored_rows):
    rng = random.Random(2)
    original = generate_text("original", 204)
    variants = [
        replace_words(original, rng.sample(range(5, 200, 5), 4 if n < 100 else 8), n)
        for n in range(200)
    ]
    rows = list(enumerate([original, *variants, *variants[:100]]))
    groups_df = similar_groups(make_documents_df(spark, rows))
    assert to_multiset(groups_df) == to_multiset(
        (n, 200, n if 100 < n <= 200 else 0) for n, _ in rows
    )
    assert stored_rows["pairs"] == 100
    # The original can match on its 29-token prefix; 20 of a near-duplicate's prefix tokens are unique to it.
    assert stored_rows["contested"] <= 29 + 100 * 9
