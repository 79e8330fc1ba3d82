"""Tests for the models: accuracy on held-out articles, label leakage and degenerate input."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from citemill.models import linkage
from citemill.models.headings import suggest_headings
from citemill.models.indexing import predict_heading_gain
from citemill.models.linkage import candidate_pairs, link_articles_without_doi
from citemill.models.topics import NO_TOPIC, assign_topics, topic_completeness
from citemill.models.years import impute_year
from citemill.queries import inputs
from citemill.session import overridden
from tests.brute_force import get_revision_histories
from tests.helpers import (
    to_multiset,
    collect_sorted_column,
    revision,
    make_revisions_df,
)


def get_latest_records(tables):
    return {pmid: rows[-1] for pmid, rows in get_revision_histories(tables).items()}


def overwrite_held_out_values(citations_df, col_name, value):
    """Return the citations with ``col_name`` set to ``value`` for held-out articles."""
    return citations_df.withColumn(
        col_name, F.when(F.col("pmid") % 5 == 0, value).otherwise(F.col(col_name))
    )


def test_suggested_headings(spark, tables):
    articles_with_text = {
        p: row
        for p, row in get_latest_records(tables).items()
        if row["title"] or row["abstract"]
    }
    true_headings = {
        pmid: set(filter(None, row["mesh"] or []))
        for pmid, row in articles_with_text.items()
    }
    train_pmids = {pmid for pmid in true_headings if true_headings[pmid] and pmid % 5}
    heading_counts = Counter(
        heading for pmid in train_pmids for heading in true_headings[pmid]
    )

    result = suggest_headings(inputs.citations(spark, tables))
    rows = result.rows.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        product(true_headings.keys() - train_pmids, range(1, 6))
    )
    assert len({(row.pmid, row.heading) for row in rows}) == len(rows)
    assert all(
        row.heading in heading_counts and row.held_out == bool(true_headings[row.pmid])
        for row in rows
    )

    hits = [row.heading in true_headings[row.pmid] for row in rows if row.held_out]
    assert result.quality["hit_rate"] == pytest.approx(mean(hits))
    if len(train_pmids) >= 500:
        baseline_headings = {heading for heading, _ in heading_counts.most_common(5)}
        assert sum(hits) >= 1.5 * sum(
            len(true_headings[pmid] & baseline_headings)
            for pmid in true_headings.keys() - train_pmids
        )


def test_held_out_headings_do_not_influence_suggestions(spark, sample_tables):
    citations_df = inputs.citations(spark, sample_tables)
    perturbed_df = overwrite_held_out_values(
        citations_df, "mesh", F.transform("mesh", lambda heading: F.reverse(heading))
    )
    assert to_multiset(suggest_headings(perturbed_df).rows) == to_multiset(
        suggest_headings(citations_df).rows
    )


def test_suggestions_match_with_and_without_broadcast(
    spark, sample_tables, monkeypatch
):
    citations_df = inputs.citations(spark, sample_tables)
    broadcast_rows = to_multiset(suggest_headings(citations_df).rows)
    monkeypatch.setattr("citemill.models.headings.MAX_BROADCAST_VOTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(suggest_headings(citations_df).rows) == broadcast_rows


def test_suggestions_are_limited_to_training_headings(spark):
    rows = [
        revision(1, mesh=["B", "A"]),
        revision(2, mesh=["B"]),
        revision(3, mesh=[None]),
    ]
    suggestions_df = suggest_headings(make_revisions_df(spark, rows)).rows
    assert to_multiset(suggestions_df) == to_multiset(
        [(3, 1, "B", False), (3, 2, "A", False)]
    )


def test_imputed_years(spark, tables):
    def parse_year(text):
        is_valid = re.fullmatch("[0-9]{4}", text or "") and 1800 <= int(text) <= 2100
        return int(text) if is_valid else None

    years = {
        pmid: parse_year(row["year"])
        for pmid, row in get_latest_records(tables).items()
    }
    train_years = {pmid: year for pmid, year in years.items() if year and pmid % 5}

    result = impute_year(inputs.citations(spark, tables))
    rows = result.rows.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        years.items() - train_years.items()
    )
    assert {row.predicted_year for row in rows} <= set(train_years.values())

    held_out_rows = [row for row in rows if row.known_year]
    mae = mean(abs(row.known_year - row.predicted_year) for row in held_out_rows)
    assert result.quality["mean_error"] == pytest.approx(mae)
    if len(train_years) >= 500:
        assert mae <= 0.3 * mean(
            abs(row.known_year - median(train_years.values())) for row in held_out_rows
        )


def test_held_out_years_do_not_influence_predictions(spark, sample_tables):
    citations_df = inputs.citations(spark, sample_tables)
    original_predictions, perturbed_predictions = (
        to_multiset(impute_year(df).rows.drop("known_year"))
        for df in (
            citations_df,
            overwrite_held_out_values(citations_df, "year", "1850"),
        )
    )
    assert original_predictions == perturbed_predictions


def test_no_year_is_imputed_without_training_articles(spark):
    assert impute_year(
        make_revisions_df(spark, [revision(5), revision(6, year="")])
    ).rows.isEmpty()


def test_heading_gain(spark, tables):
    labels = {
        pmid: bool(history[-1]["mesh"]) if len(history) > 1 else None
        for pmid, history in get_revision_histories(tables).items()
        if not history[0]["mesh"]
    }
    scored_labels = {
        pmid: label for pmid, label in labels.items() if label is None or pmid % 5 == 0
    }

    result = predict_heading_gain(inputs.citations(spark, tables))
    rows = result.rows.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(scored_labels.items())
    assert all(0 <= row.probability <= 1 for row in rows)
    if len(labels) - len(scored_labels) >= 200:
        positive_scores, negative_scores = (
            [r.probability for r in rows if r.gained is label]
            for label in (True, False)
        )
        auc = mean(
            (a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)
        )
        assert result.quality["area_under_roc"] == pytest.approx(auc)
        assert auc >= 0.7


def test_single_class_training_set_predicts_smoothed_rate(spark):
    rows = [revision(1, mesh=[]), revision(1, record_no=2), revision(2, mesh=None)]
    assert predict_heading_gain(make_revisions_df(spark, rows)).rows.collect() == [
        (2, None, 2 / 3)
    ]


def generate_synthetic_text(rng, topic_id, n_words):
    return " ".join(f"s{topic_id}w{rng.randrange(60)}" for _ in range(n_words))


def test_recovers_synthetic_topics_including_articles_without_headings(spark):
    rng = random.Random(7)
    rows = [
        revision(
            n,
            abstract=generate_synthetic_text(rng, n % 3, 20),
            mesh=[f"D{n % 3}"] * (n % 2),
        )
        for n in range(300)
    ]
    rows.append(revision(999, title=None, abstract=""))
    topic_stats = topic_completeness(make_revisions_df(spark, rows), k=3).collect()

    assert [row.n_articles for row in topic_stats if row.topic == NO_TOPIC] == [1]
    assigned_topics = [row for row in topic_stats if row.topic != NO_TOPIC]
    assert sorted(row.top_heading for row in assigned_topics) == ["D0", "D1", "D2"]
    for row in assigned_topics:
        assert (row.n_articles, row.n_without_headings) == (100, 50)
        assert {term[:2] for term in row.top_terms.split()} == {
            f"s{row.top_heading[1]}"
        }


@pytest.mark.parametrize("n_articles", [1, 2])
def test_articles_without_distinguishing_terms_have_no_topic(spark, n_articles):
    topic_stats_df = topic_completeness(
        make_revisions_df(spark, map(revision, range(n_articles)))
    )
    assert topic_stats_df.select("topic", "n_articles").collect() == [
        (NO_TOPIC, n_articles)
    ]


def test_every_article_is_counted_in_exactly_one_topic(spark, tables):
    topic_stats = topic_completeness(inputs.citations(spark, tables)).collect()
    articles = get_latest_records(tables).values()
    assert sum(row.n_articles for row in topic_stats) == len(articles)
    for col_name in ("doi", "abstract", "title", "mesh", "year"):
        assert sum(row[f"n_{col_name}"] for row in topic_stats) == sum(
            bool(a[col_name]) for a in articles
        )


def test_links_match_brute_force_pairwise_comparison(spark, sample_tables):
    articles = get_latest_records(sample_tables)
    title_tokens = {
        p: set(re.findall(r"\w+", (a["title"] or "").lower()))
        for p, a in articles.items()
    }
    near_duplicates = defaultdict(set)
    for (a, tokens_a), (b, tokens_b) in combinations(title_tokens.items(), 2):
        if len(tokens_a & tokens_b) >= max(4, 0.8 * len(tokens_a | tokens_b)):
            near_duplicates[a].add(b)
            near_duplicates[b].add(a)
    expected = {pmid for pmid in near_duplicates if not articles[pmid]["doi"]}

    result = link_articles_without_doi(inputs.citations(spark, sample_tables))
    links = {row.pmid: row.linked_pmid for row in result.rows.collect()}
    is_correct = [
        b in near_duplicates[a]
        or articles[a]["abstract"] == articles[b]["abstract"] not in ("", None)
        for a, b in links.items()
    ]
    assert len(links.keys() & expected) >= 0.9 * len(expected) > 0
    assert mean(is_correct) >= 0.95
    assert not any(articles[pmid]["doi"] for pmid in links)


def test_cluster_with_a_third_of_all_articles_is_fully_linked(spark):
    rng = random.Random(8)

    def make_work_fields(work_id):
        title = generate_synthetic_text(rng, work_id, 9)
        abstract = generate_synthetic_text(rng, work_id, 30)
        return {"title": title, "abstract": abstract, "year": str(1900 + work_id % 100)}

    rows = []
    for n in range(100):
        fields = make_work_fields(n)
        rows += [
            revision(2 * n, f"d{n}", **fields),
            revision(2 * n + 1, f"D{n}", **fields),
        ]
        rows.append(
            revision(
                1000 + n,
                f"e{n}" * (n < 70),
                **make_work_fields(100 + n) | {"title": "Erratum"},
            )
        )
    fields = make_work_fields(500)
    rows += [revision(2000 + n, "known" * (n == 40), **fields) for n in range(150)]

    links_df = link_articles_without_doi(make_revisions_df(spark, rows)).rows
    assert collect_sorted_column(links_df, "pmid") == [
        2000 + n for n in range(150) if n != 40
    ]
    assert links_df.select("work_pmid", "suggested_doi").distinct().collect() == [
        (2000, "known")
    ]


def test_articles_with_doi_do_not_split_a_cluster(spark):
    rng = random.Random(10)

    def make_duplicates(first_pmid, *dois):
        fields = {
            "title": generate_synthetic_text(rng, first_pmid, 9),
            "abstract": generate_synthetic_text(rng, first_pmid, 30),
        }
        return [(pmid, doi, fields) for pmid, doi in enumerate(dois, first_pmid)]

    articles = [
        *make_duplicates(2000, "", "x", "x", ""),
        *make_duplicates(3000, "", "z", "w", "y", "", "z", "z", ""),
        *[
            (p, d, fields | {"year": str(p - 2000)})
            for p, d, fields in make_duplicates(4000, "v", "v", "v", "")
        ],
    ]
    for n in range(100):
        duplicates, errata = make_duplicates(2 * n, f"d{n}", f"d{n}"), make_duplicates(
            1000 + n, f"e{n}"
        )
        articles += [
            (p, d, fields | {"year": str(1900 + p * (n % 2))})
            for p, d, fields in duplicates
        ]
        articles += [(p, d, fields | {"title": "Erratum"}) for p, d, fields in errata]

    rows = [revision(pmid, doi, **fields) for pmid, doi, fields in articles]
    links = link_articles_without_doi(make_revisions_df(spark, rows)).rows.collect()
    assert all(row.linked_pmid != row.pmid for row in links)
    assert sorted((row.pmid, row.work_pmid, row.suggested_doi) for row in links) == [
        *[(pmid, 2000, "x") for pmid in (2000, 2003)],
        *[(pmid, 3000, "w") for pmid in (3000, 3004, 3007)],
        (4003, 4000, "v"),
    ]


def test_returns_no_links_without_training_examples(spark):
    assert link_articles_without_doi(
        make_revisions_df(spark, map(revision, (1, 2)))
    ).rows.isEmpty()


def test_assigns_topic_to_every_article_with_large_vocabulary(spark):
    words_expr = "transform(sequence(0, 39), n -> concat(id div 2, '-', n)) AS words"
    assignments_df = assign_topics(
        spark.range(1200).selectExpr("id AS pmid", words_expr), k=2
    )
    assert assignments_df.filter(F.col("topic") != NO_TOPIC).count() == 1200


@pytest.mark.parametrize("n_others", [300, 30_000])
def test_candidate_pairs_include_near_duplicates_among_many_similar_titles(
    spark, n_others
):
    rng = random.Random(9)
    titles = [rng.sample(range(150), 11) for _ in range(300 + n_others)]
    rows = [(n, title[:10]) for n, title in enumerate(titles, 1)]
    rows += [(-n, title[1:]) for n, title in enumerate(titles[:300], 1)]
    profiles_df = spark.createDataFrame(
        rows, "pmid BIGINT, title ARRAY<BIGINT>"
    ).selectExpr(
        "*", "slice(title, 1, 0) AS abstract", "'2020' AS year", "'' AS journal_issn"
    )
    assert candidate_pairs(profiles_df).filter("pmid = -other").count() >= 0.95 * 300


def test_sorts_only_large_blocks_and_keeps_all_adjacent_pairs(spark, monkeypatch):
    rng = random.Random(11)
    titles = [rng.sample(range(-30, 30), rng.randrange(20)) for _ in range(400)] + [
        [1, 2]
    ] * 60
    profiles_df = spark.createDataFrame(
        list(enumerate(titles)), "pmid BIGINT, title ARRAY<BIGINT>"
    )
    profiles_df = profiles_df.selectExpr(
        "*", "slice(title, 1, 0) AS abstract", "'2020' AS year", "'' AS journal_issn"
    )
    bands_expr = (
        "transform(sequence(0, 11), b -> sort_array(transform(title, w -> hash(b, w))))"
    )
    blocks = defaultdict(list)
    for pmid, title_hash, bands in profiles_df.selectExpr(
        "pmid", "hash(sort_array(title))", bands_expr
    ).collect():
        for hashes in filter(None, bands):
            blocks[tuple(hashes[:4])].append((hashes[4:16], title_hash, pmid))
    sorted_blocks = [
        [pmid for *_, pmid in sorted(members)] for members in blocks.values()
    ]
    expected = {
        (min(pair), max(pair))
        for block in sorted_blocks
        for pair in zip(block, block[1:])
    }

    sorted_row_counts = []
    with_neighbours = linkage.with_neighbours

    def with_neighbours_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return with_neighbours(df, *args, **kwargs)

    monkeypatch.setattr(linkage, "with_neighbours", with_neighbours_spy)
    assert to_multiset(candidate_pairs(profiles_df)) == to_multiset(expected)
    assert sorted_row_counts == [
        sum(len(block) for block in sorted_blocks if len(block) > 2)
    ]


def test_words_outside_encoding_dictionary_keep_their_hashes(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_CODED_WORDS", 2)
    rows = [([70, 80, 90], [70]), ([], [80, -5, 70])]
    profiles_df = spark.createDataFrame(
        rows, "title ARRAY<BIGINT>, abstract ARRAY<BIGINT>"
    )
    expected = [(([0, 1], [90]), ([0], [])), (([], []), ([1, 0], [-5]))]
    assert linkage._compress_profiles(profiles_df).collect() == expected
