"""Iterative graph algorithms on edge tables: connected components, greedy matching and PageRank.

Each runs until convergence. Every step is materialised to shared storage, so plans stay short and
executor loss recomputes at most one step. Joins skewed by high-degree nodes use ``salted_join``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemill.operators.dedup import keep_max_per_key
from citemill.operators.skew import HotKeys, salted_join
from citemill.session import overridden
from citemill.workspace import drops_unread_pins, pin, materialize_with_metric

_EDGES_PER_TASK = 1_000_000

# Limits task memory usage on oversized partitions.
_EDGES_PER_MERGE = 1_000_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (node, parent) edges linking each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_child = nodes[parents] != nodes
    return nodes[is_child], nodes[parents][is_child]


def _merge_edges_within_partitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert edges to star edges in chunks of about ``_EDGES_PER_MERGE``."""
    for first_batch in batches:
        buffer, n_edges = [first_batch], first_batch.num_rows
        while n_edges < _EDGES_PER_MERGE and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_edges += batch.num_rows
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        yield pa.record_batch(
            list(compute_star_edges(*endpoints)), names=["node", "parent"]
        )


@drops_unread_pins
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for ``edges``, a DataFrame of two BIGINT columns.

    A component's ID is its minimum node, which has no output row itself. Edges point from the
    larger node to the smaller, and alternating large-star and small-star steps (Kiveris et al.,
    2014) flatten them into stars in a polylogarithmic number of iterations. Before each iteration,
    edges are merged within partitions, like a map-side combine, which resolves short chains early.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        links = pin(links, "links")
        coalesced = links.coalesce(links.count() // _EDGES_PER_TASK + 1)
        merged = coalesced.mapInArrow(
            _merge_edges_within_partitions, "node BIGINT, parent BIGINT"
        )
        links = pin(merged.distinct(), "links")
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")
        links = _small_star(pin(_large_star(links), "links"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    joined = salted_join(
        links, _get_min_parents(links).toDF("parent", "least"), ["parent"]
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its minimum parent."""
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    return salted_join(links, _get_min_parents(links), ["node"]).select(
        F.when(parent == min_parent, node).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def _match_chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each chain and accept edges whose higher-ranked adjacent edges were all rejected."""
    current_chain_id, matched_nodes, rejected_counts = None, set(), Counter()
    for batch in batches:
        accepted = []
        for chain_id, endpoints in zip(
            batch["_chain"].to_pylist(), batch["_ends"].to_pylist()
        ):
            if chain_id != current_chain_id:
                current_chain_id, matched_nodes, rejected_counts = (
                    chain_id,
                    set(),
                    Counter(),
                )
            nodes = [end["node"] for end in endpoints]
            accepted.append(
                all(
                    rejected_counts[end["node"]] == end["n_greater"]
                    for end in endpoints
                )
            )
            if accepted[-1]:
                matched_nodes.update(nodes)
            elif not matched_nodes.isdisjoint(nodes):
                rejected_counts.update(nodes)
        yield batch.filter(pa.array(accepted, pa.bool_()))


def _find_dominant_edges(
    edges: DataFrame, sides: list[str], order: Sequence[str]
) -> DataFrame:
    """Return the edges that rank highest at both endpoints."""
    left, right = (keep_max_per_key(edges, [side], order) for side in sides)
    return left.join(right.select(*sides), sides, "left_semi")


def _match_chain_edges(
    edges: DataFrame, sides: list[str], order: Sequence[str]
) -> DataFrame:
    """Return the edges that can be matched using only the top two edges of each node.

    Edges in the top two at both endpoints form simple chains, even through high-degree nodes.
    """

    def get_top_edges(index: int) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(sides[index]).orderBy(*map(F.desc, order))
        )
        node = F.xxhash64(F.lit(index), sides[index]).alias("node")
        endpoint = F.struct(node, (F.col("_place") - 1).alias("n_greater")).alias(
            f"_end{index}"
        )
        return (
            edges.withColumn("_place", rank)
            .filter("_place <= 2")
            .select(*edges.columns, endpoint)
        )

    links = pin(
        get_top_edges(0).join(get_top_edges(1).select(*sides, "_end1"), sides), "chains"
    )
    chains = connected_components(
        links.select("_end0.node", "_end1.node").toDF("from", "to")
    )
    chains = chains.toDF("_node", "_chain")
    chain_edges = links.join(
        chains, F.col("_end0.node") == F.col("_node"), "left"
    ).select(
        *edges.columns,
        F.coalesce("_chain", "_end0.node").alias("_chain"),
        F.array("_end0", "_end1").alias("_ends"),
    )
    ordered = chain_edges.repartition("_chain").sortWithinPartitions(
        "_chain", *map(F.desc, order)
    )
    return ordered.mapInArrow(_match_chain_batches, chain_edges.schema).select(
        *edges.columns
    )


@drops_unread_pins
def greedy_matching(
    edges: DataFrame, left: str, right: str, order: Sequence[str]
) -> DataFrame:
    """Compute the one-to-one matching that a greedy pass in descending ``order`` would produce.

    An edge that ranks highest at both endpoints is always in the matching, so one step accepts
    all such edges in parallel and removes their adjacent edges (Blelloch et al., 2012). This
    resolves most edges at once, but only one edge of a long ascending chain, so every second step
    scans all chains in parallel. The steps alternate until no edges remain.

    ``order`` must be a total order over the pairs, with no ties.
    """
    sides = [left, right]
    remaining, n_remaining = materialize_with_metric(
        keep_max_per_key(edges, sides, order), "open", F.count("*")
    )
    matched = remaining.limit(0)
    steps = cycle([_find_dominant_edges, _match_chain_edges])
    while n_remaining:
        accepted = pin(next(steps)(remaining, sides, order), "matched")
        matched = matched.unionByName(accepted)
        eligible = remaining
        for side in sides:
            eligible = salted_join(
                eligible, accepted.select(side), [side], "left_anti", skew_of=remaining
            )
        remaining, n_remaining = materialize_with_metric(eligible, "open", F.count("*"))
    return matched


def cache_weighted_edges(
    edges: DataFrame, degrees: DataFrame, hot_keys: HotKeys, tasks: int
) -> DataFrame:
    """Cache edges with ``share`` = 1 / out-degree, partitioned and sorted for ``propagate_rank``."""
    partitioned = hot_keys.scatter(edges).repartition(tasks, *hot_keys.key)
    weighted_edges = partitioned.join(
        hot_keys.replicate(degrees), hot_keys.key, "left"
    ).select(*hot_keys.key, "target", (1 / F.col("n_out")).alias("share"))
    # Disable AQE so that the cached plan preserves its output partitioning.
    with overridden(edges.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return weighted_edges.sortWithinPartitions(*hot_keys.key).persist()


def propagate_rank(
    weighted_edges: DataFrame, deltas: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Propagate each node's damped ``amount`` along its outgoing edges without reshuffling them."""
    by_target = weighted_edges.join(hot_keys.replicate(deltas), hot_keys.key).groupBy(
        "target"
    )
    return by_target.agg(damping * F.sum(F.col("amount") * F.col("share"))).toDF(
        "node", "amount"
    )


@drops_unread_pins
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return (node, n_in, n_out, score) for distinct (source, target) ``edges``. Scores sum to 1.

    Every node starts with a rank delta of 1, and each iteration propagates the damped deltas of
    the previous one. A node's score is the normalised sum of its deltas. Dangling nodes would
    distribute their rank uniformly, which the normalisation accounts for. Only nodes that received
    a delta stay active, and the active set shrinks quickly when edges point back in time.

    Once no delta exceeds ``tolerance``, no score can grow by more than that fraction, so the
    convergence criterion bounds the relative error of every score.
    """
    edges, n_edges = materialize_with_metric(
        edges.toDF("node", "target"), "edges", F.count("*")
    )
    endpoints = edges.select(
        F.posexplode(F.array("node", "target")).alias("is_target", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_target").alias("n_in"),
        F.count_if(F.col("is_target") == 0).alias("n_out"),
    )
    degrees = pin(degrees, "degrees")

    hot_keys = HotKeys.of(edges, ["node"])
    tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_edges // _EDGES_PER_TASK
    )
    weighted_edges = cache_weighted_edges(edges, degrees, hot_keys, tasks)
    deltas = all_deltas = degrees.select("node", F.lit(1.0).alias("amount"))
    max_delta = 1.0
    try:
        while max_delta is not None and max_delta > tolerance:
            next_deltas = propagate_rank(weighted_edges, deltas, hot_keys, damping)
            deltas, max_delta = materialize_with_metric(
                next_deltas, "arrivals", F.max("amount")
            )
            all_deltas = all_deltas.union(deltas)
    finally:
        weighted_edges.unpersist()

    ranks = all_deltas.groupBy("node").agg(F.sum("amount").alias("amount"))
    ranks, total_rank = materialize_with_metric(ranks, "received", F.sum("amount"))
    score = (F.col("amount") / F.lit(total_rank).cast("double")).alias("score")
    return degrees.join(ranks, "node").select("node", "n_in", "n_out", score)
