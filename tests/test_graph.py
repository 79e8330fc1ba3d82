"""Test iterative graph algorithms against brute-force implementations on chains, hubs and cycles."""

import random
from collections import Counter

import pytest

from citemill.operators import graph
from citemill.operators.graph import connected_components, greedy_matching, page_rank
from citemill.queries.extraction import citation_rank
from citemill.session import overridden
from tests import brute_force
from tests.helpers import to_multiset


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_on_long_chains_and_hubs(
    spark, monkeypatch, edges_per_batch
):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *[(n, n + 1) for n in range(100)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(5500, n) for n in range(5000, 6200)],
        *[(rng.randrange(9000, 9100), rng.randrange(9000, 9100)) for _ in range(60)],
        (-(2**63), 2**63 - 1),
    ]
    expected = [
        (n, min(component))
        for n, component in brute_force.find_connected_components(edges).items()
        if n != min(component)
    ]
    # With one edge per batch, task-local merging is a no-op, so only the star steps merge components.
    monkeypatch.setattr(graph, "_EDGES_PER_MERGE", edges_per_batch)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        result_df = connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT")
        )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("seed", [4, 5])
def test_greedy_matching_equals_sequential_reference(spark, seed):
    rng = random.Random(seed)
    edges = [((n + 1) // 2, n // 2, n) for n in range(400)]
    edges += [(n, 5000, rng.randrange(50)) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(1000, 1040), rng.randrange(40), rng.randrange(50))
        for _ in range(90)
    ]

    expected = []
    matched_left = set()
    matched_right = set()
    for left, right, rank in sorted(
        edges, key=lambda e: (e[2], e[0], e[1]), reverse=True
    ):
        if left not in matched_left and right not in matched_right:
            expected.append((left, right, rank))
            matched_left.add(left)
            matched_right.add(right)

    edges_df = spark.createDataFrame(edges, "a INT, b INT, rank INT")
    assert to_multiset(
        greedy_matching(edges_df, "a", "b", ["rank", "a", "b"])
    ) == to_multiset(expected)


def assert_ranks(rows, edges):
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert all(
        (row[1], row[2]) == (in_degree[row[0]], out_degree[row[0]]) for row in rows
    )
    scores = {row[0]: row.score for row in rows}
    assert len(scores) == len(rows)
    assert scores == pytest.approx(brute_force.page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_with_skewed_in_and_out_degrees(spark):
    edges = (
        [(0, n) for n in range(2, 900)]
        + [(n, 1) for n in range(2, 600)]
        + [(1, -1), (3, 4)]
    )
    assert_ranks(
        page_rank(spark.createDataFrame(edges, "a INT, b INT")).collect(), edges
    )


def test_citation_rank(spark, tables):
    assert_ranks(
        citation_rank(spark, tables).collect(), brute_force.citation_edges(tables)
    )


def test_page_rank_cleans_up_unused_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("citemill.workspace.shared_root", lambda _: str(tmp_path))
    edges = [(1, 2), (2, 3), (3, 4)]
    ranks_df = page_rank(spark.createDataFrame(edges, "a INT, b INT"))
    assert len(list((tmp_path / "citemill").iterdir())) == 2
    assert_ranks(ranks_df.collect(), edges)
