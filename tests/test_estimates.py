"""Test sketch estimates against exact counts and validate stratified sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from citemill.operators import coverage, sketches
from citemill.queries import estimates
from tests.brute_force import get_revision_histories, read
from tests.helpers import (
    to_multiset,
    collect_sorted_column,
    get_executed_plan,
    revision,
    make_revisions_df,
)


def test_distinct_id_estimates_are_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for row in read(tables, "citations"):
        groups[row["year"] or "", False].append(row)
        groups["all", True].append(row)

    result = estimates.approx_distinct_ids(spark, tables).collect()
    assert sorted((row.year, row.is_total) for row in result) == sorted(groups)
    for year, is_total, n_rows, n_pmids, n_dois in result:
        rows = groups[year, is_total]
        exact_counts = len({r["pmid"] for r in rows}), len(
            {r["doi"].lower() for r in rows if r["doi"]}
        )
        assert n_rows == len(rows)
        assert (n_pmids, n_dois) == pytest.approx(exact_counts, rel=0.05)


def test_empty_input_returns_zero_totals(spark):
    empty_df = make_revisions_df(spark, [])
    assert sketches.distinct_id_estimates(empty_df).collect() == [
        ("all", True, 0, 0, 0)
    ]
    assert coverage.completeness_by_publisher(empty_df).collect() == [
        ("all", "all", 0, 0, 0, 0, 0)
    ]


def test_summaries_preserve_scan_parallelism(spark):
    revisions_df = make_revisions_df(spark, [revision(1)])
    for summarize in (
        sketches.distinct_id_estimates,
        sketches.abstract_length_quantiles,
    ):
        assert "Coalesce" not in get_executed_plan(summarize(revisions_df))
    assert (
        sketches.estimate_frequent_headings(make_revisions_df(spark, [])).collect()
        == []
    )


def test_length_quantile_rank_error_is_within_one_percent(spark, tables):
    lengths_by_issn = defaultdict(list)
    for row in read(tables, "citations"):
        if row["abstract"]:
            lengths_by_issn[row["journal_issn"] or ""].append(len(row["abstract"]))

    result = estimates.approx_abstract_lengths(spark, tables).collect()
    assert sorted(row.journal_issn for row in result) == sorted(lengths_by_issn)
    for issn, n, min_length, *quantiles, max_length in result:
        sorted_lengths = sorted(lengths_by_issn[issn])
        assert (n, min_length, max_length) == (
            len(sorted_lengths),
            sorted_lengths[0],
            sorted_lengths[-1],
        )
        for q, value in zip((0.05, 0.5, 0.95), quantiles):
            assert value in sorted_lengths
            assert bisect_left(sorted_lengths, value) <= (q + 0.01) * n + 1
            assert bisect_right(sorted_lengths, value) >= (q - 0.01) * n - 1


def assert_frequent_items(result, exact_counts):
    total = exact_counts.total()
    assert {h for h, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.heading for row in result
    }
    for heading, estimate, n_items in result:
        assert n_items == total
        assert (
            exact_counts[heading]
            >= 0.001 * total
            >= abs(estimate - exact_counts[heading])
        )


def test_frequent_headings(spark, tables):
    exact_counts = Counter(
        item for row in read(tables, "citations") for item in row["mesh"] or [] if item
    )
    assert_frequent_items(
        estimates.approx_frequent_headings(spark, tables).collect(), exact_counts
    )


def test_frequent_headings_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    heading_col = (
        F.when(id_col % 500 == 0, -1).when(id_col % 1100 == 1, -2).otherwise(id_col)
    )
    headings_df = spark.range(0, 200_000, 1, 4).select(
        F.array(heading_col.cast("string")).alias("mesh")
    )
    exact_counts = Counter(
        items[0] for items in collect_sorted_column(headings_df, "mesh")
    )
    assert_frequent_items(
        sketches.estimate_frequent_headings(headings_df).collect(), exact_counts
    )


def test_doi_filter_has_no_false_negatives(spark, tables):
    known, incoming = (
        Counter(row["doi"].lower() for row in read(tables, name) if row["doi"])
        for name in ("citations", "citation_updates")
    )
    result = estimates.approx_known_dois(spark, tables).collect()
    candidates = {row.doi for row in result if row.maybe_known}
    assert sorted(row[:2] for row in result) == sorted(incoming.items())
    assert incoming.keys() & known.keys() <= candidates
    assert (
        len(candidates - known.keys()) <= 0.02 * len(incoming.keys() - known.keys()) + 3
    )


def test_persisted_filter_has_no_raw_dois_and_few_false_positives(spark, tmp_path):
    def make_dois_df(start):
        return spark.range(start, start + 50_000).selectExpr(
            "concat('10.1/', id) AS doi"
        )

    path = str(tmp_path / "filter")
    sketches.DoiFilter(path).build(make_dois_df(0))
    assert {dtype for _, dtype in spark.read.parquet(path).dtypes} == {"bigint"}
    assert (
        sketches.DoiFilter(path)
        .screen(make_dois_df(0))
        .filter("NOT maybe_known")
        .isEmpty()
    )
    assert (
        sketches.DoiFilter(path)
        .screen(make_dois_df(50_000))
        .filter("maybe_known")
        .count()
        < 500
    )


def test_sample_draws_up_to_25_rows_per_stratum(spark, tables):
    strata = defaultdict(set)
    for pmid, revisions in get_revision_histories(tables).items():
        strata[
            tuple(bool(revisions[-1][f]) for f in ("abstract", "title", "mesh", "year"))
        ].add(pmid)

    sample = estimates.review_sample(spark, tables).collect()
    assert len({row.pmid for row in sample}) == len(sample)
    assert Counter(row[1:5] for row in sample) == {
        k: min(len(v), 25) for k, v in strata.items()
    }
    for pmid, *flags, stratum_size, weight in sample:
        assert pmid in strata[tuple(flags)]
        assert (stratum_size, weight) == (
            len(strata[tuple(flags)]),
            stratum_size / min(stratum_size, 25),
        )


def test_sample_is_deterministic_and_unbiased(spark):
    revisions_df = make_revisions_df(spark, map(revision, range(2000)))
    samples = [
        collect_sorted_column(
            sketches.draw_review_sample(revisions_df, 400, seed), "pmid"
        )
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1]
    assert mean(samples[0] + samples[1]) == pytest.approx(1000, abs=70)
    assert to_multiset(
        sketches.draw_review_sample(revisions_df.repartition(3))
    ) == to_multiset(sketches.draw_review_sample(revisions_df))
