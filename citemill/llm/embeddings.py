"""Group near-duplicate vectors by cosine similarity using an inverted multi-index.

Each distinct vector is indexed in its nearest cell and, as a query, probes as many cells as the
target recall requires. Queries are compared exactly with a cell's indexed vectors. Oversized cells
are split into bounded tiles, and each tile returns counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.arrays import listed
from citemill.llm.frames import fingerprint
from citemill.llm.multi_index import (
    ROWS_PER_BLOCK,
    MultiIndex,
    split_row_blocks,
    normalize_vectors,
)
from citemill.operators.graph import connected_components, compute_star_edges
from citemill.operators.skew import salted_join
from citemill.sources.tables import create_empty_df
from citemill.workspace import drops_unread_pins, pin, materialize_with_metric

_INDEXED_VECTORS_PER_TILE = 1024
_TILE_VISITORS = 8192
_QUERIES_PER_SCAN = 8192

# Calibration brute-forces the true links of one in this many rows. Small tables use a higher rate.
_CALIBRATION_SAMPLE_INTERVAL = 100
_MIN_CALIBRATION_QUERIES = 2000

# A vector's link count within one tile, and a parent id in the same connected component.
_TILE_RESULT_SCHEMA = "node BIGINT, n_links BIGINT, id BIGINT, parent BIGINT"


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (id, vector), with a null vector for rows that are invalid for matching."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )


def _weigh_links_by_probe_count(
    probes: pa.Table,
    index: MultiIndex,
    width: int,
    min_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the ``weight`` of true links by the probe count (``n_visits``) needed to find them.

    ``probes`` holds the calibration queries whose links are counted.
    """
    nodes, sizes, weights = (
        probes[name].to_numpy() for name in ("node", "size", "weight")
    )
    query_vectors = normalize_vectors(probes["vector"].combine_chunks(), width)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            block = batch[start : start + ROWS_PER_BLOCK]
            unit_vectors = normalize_vectors(block["vector"], width)
            matches = unit_vectors @ query_vectors.T >= min_cosine
            matches &= block["size"].to_numpy()[:, None] == sizes
            matches &= block["node"].to_numpy()[:, None] != nodes
            left, right = np.nonzero(matches)
            if len(left):
                probe_counts = index.cells_to_meet(unit_vectors, query_vectors, matches)
                sums = np.bincount(
                    probe_counts, block["copies"].to_numpy()[left] * weights[right]
                )
                yield pa.record_batch(
                    {"n_visits": np.flatnonzero(sums), "weight": sums[sums > 0]}
                )


def _calibrate_probe_count(
    distinct_df: DataFrame,
    n_vectors: int,
    index: MultiIndex,
    width: int,
    min_cosine: float,
    recall: float,
) -> int:
    """Estimate how many cells each vector must probe to reach ``recall`` on the true links.

    A near-duplicate group has quadratically many links, and a large group spans many cells, so
    sampled queries are compared with all vectors, one bounded block of queries per scan. Vectors
    are sampled by hash in proportion to their duplicate count and weighted by the number of rows
    they represent.
    """
    every = min(
        max(n_vectors // _MIN_CALIBRATION_QUERIES, 1), _CALIBRATION_SAMPLE_INTERVAL
    )
    vectors_df = distinct_df.select(
        "node", "copies", "vector", "low", F.size("vector").alias("size")
    )
    queries = vectors_df.filter(
        F.pmod(F.xxhash64("low"), F.lit(every)) < F.col("copies")
    )
    weight = F.greatest("copies", F.lit(every)).cast("double")
    queries, n_queries = materialize_with_metric(
        queries.withColumn("weight", weight), "probes", F.count("*")
    )

    n_blocks = math.ceil(n_queries / _QUERIES_PER_SCAN)
    weights = Counter({1: 0.0})
    for block_id in range(n_blocks):
        block = queries.filter(F.pmod("low", F.lit(n_blocks)) == block_id).toArrow()
        weigh_links = partial(
            _weigh_links_by_probe_count, block, index, width, min_cosine
        )
        links = vectors_df.mapInArrow(weigh_links, "n_visits BIGINT, weight DOUBLE")
        weights.update(dict(links.groupBy("n_visits").sum("weight").collect()))
    probe_counts = sorted(weights)
    cumulative_weights = np.cumsum([weights[n_probes] for n_probes in probe_counts])
    return probe_counts[
        cumulative_weights.searchsorted(recall * cumulative_weights[-1])
    ]


def _assign_cells(
    distinct_df: DataFrame, index: MultiIndex, width: int, n_probes: int
) -> DataFrame:
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(normalize_vectors(vectors, width), n_probes)
        return listed(cells.ravel(), np.arange(len(cells) + 1) * n_probes)

    cells = F.arrow_udf(find_nearest_cells, "ARRAY<BIGINT>")("vector")
    return distinct_df.select("node", "id", "copies", "vector", cells.alias("cells"))


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Return a row per vector and tile it queries (``visits``) or is indexed in (``resides``).

    Each cell is a grid of tiles: a query is replicated across one row and an indexed vector down
    one column. Only indexed vectors carry all their ``cells``; queries need just the nearest one.
    """
    probes = assignments.select("*", F.posexplode("cells").alias("rank", "cell"))
    is_nearest = F.col("rank") == 0
    grid_shapes = probes.groupBy("cell").agg(
        F.ceil(
            F.greatest(F.count_if(is_nearest), F.lit(1)) / _INDEXED_VECTORS_PER_TILE
        ).alias("across"),
        F.ceil(F.count("*") / _TILE_VISITORS).alias("down"),
    )
    oversized_cells = pin(
        grid_shapes.filter(F.col("across") * F.col("down") > 1), "crowded"
    )
    probes = salted_join(probes, oversized_cells, ["cell"]).fillna(
        1, ["across", "down"]
    )

    def make_tile(column: Column, row: Column) -> Column:
        return F.struct(column.alias("column"), row.alias("row"))

    def list_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def hash_to_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    query_tiles = F.transform(
        list_buckets("across"), lambda column: make_tile(column, hash_to_bucket("down"))
    )
    index_tiles = F.transform(
        list_buckets("down"), lambda row: make_tile(hash_to_bucket("across"), row)
    )
    tiles = F.when(is_nearest, F.array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    is_indexed = is_nearest & (F.col("column") == hash_to_bucket("across"))
    return probes.select("*", F.inline(tiles)).select(
        *["node", "id", "copies", "vector", "cell", "column", "row"],
        F.size("vector").alias("width"),
        F.when(is_indexed, F.col("cells"))
        .otherwise(F.slice("cells", 1, 1))
        .alias("cells"),
        (F.col("row") == hash_to_bucket("down")).alias("visits"),
        is_indexed.alias("resides"),
    )


def _compare_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    nodes, ids, copies = (tile[name].to_numpy() for name in ("node", "id", "copies"))
    unit_vectors = normalize_vectors(
        tile["vector"].combine_chunks(), tile["width"][0].as_py()
    )
    cells = tile["cells"].combine_chunks()
    nearest_cells = pc.list_element(cells, 0).to_numpy()
    n_cells = pc.max(cells.value_lengths())
    indexed_rows = np.flatnonzero(tile["resides"].to_numpy())
    indexed_vectors = unit_vectors[indexed_rows].T
    indexed_probes = (
        cells.take(indexed_rows).flatten().to_numpy().reshape(-1, n_cells.as_py())
    )

    n_links = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for query_rows in split_row_blocks(np.flatnonzero(tile["visits"].to_numpy())):
        matches = unit_vectors[query_rows] @ indexed_vectors >= min_cosine
        matches &= nodes[query_rows, None] != nodes[indexed_rows]
        query_rows = query_rows[matches.any(axis=1)]
        matches = matches[matches.any(axis=1)]
        # Vectors that probe each other's cell match twice; count only the smaller node's query.
        unique_cells, inverse = np.unique(
            nearest_cells[query_rows], return_inverse=True
        )
        is_mutual = (unique_cells[:, None, None] == indexed_probes).any(axis=2)[inverse]
        matches &= ~is_mutual | (nodes[query_rows, None] < nodes[indexed_rows])
        n_links[query_rows] += matches @ copies[indexed_rows]
        n_links[indexed_rows] += copies[query_rows] @ matches

        left, right = np.nonzero(matches)
        merged, roots = compute_star_edges(
            parents[query_rows[left]], parents[indexed_rows[right]]
        )
        parents[merged] = roots
        parents = parents[parents]
    result = pa.table(
        {"node": nodes, "n_links": n_links, "id": ids, "parent": ids[parents]}
    )
    return result.filter(n_links > 0)


@drops_unread_pins
def similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.98,
    cell_size: int = 512,
    sample_size: int = 50_000,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    A candidate pair is linked if and only if its cosine similarity, in double precision, is at
    least ``min_cosine``. ``recall`` is the target both for pairs right at the threshold and for the
    table's true links, measured by brute force on at least 1% of rows. ``component_id`` is the
    smallest id in the connected component, and that row is marked ``kept``. The index has one cell
    per ``cell_size`` vectors and is trained on at most ``sample_size`` of them, but indexes all.

    Vectors that are null, zero or contain a null or non-finite element have no links. Rows with a
    null id have no links either, and are kept with a null component. Vectors of different
    dimensions are never linked. Duplicate rows link to each other, and rows that share an id share
    a component.
    """
    if not (0 < min_cosine < 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors_df = _prepare_vectors(embeddings).select("*", *fingerprint("vector"))
    distinct_df = (
        vectors_df.filter(F.col("vector").isNotNull())
        .groupBy("high", "low")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    distinct_df, (n_vectors, width) = materialize_with_metric(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "vectors",
        F.struct(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(2))),
    )

    tile_results = create_empty_df(embeddings.sparkSession, _TILE_RESULT_SCHEMA)
    if n_vectors:
        sampled_rows = distinct_df.filter(
            F.pmod("low", F.lit(n_vectors)) < sample_size + 100
        )
        sampled_rows = (
            sampled_rows.orderBy("high").limit(sample_size).select("vector").toArrow()
        )
        sample = normalize_vectors(sampled_rows["vector"].combine_chunks(), width)
        index = MultiIndex.fit(sample, math.ceil(n_vectors / cell_size))
        n_probes = max(
            index.cells_for_recall(sample, min_cosine, recall),
            _calibrate_probe_count(
                distinct_df, n_vectors, index, width, min_cosine, recall
            ),
        )
        assignments = pin(_assign_cells(distinct_df, index, width, n_probes), "placed")
        tiles = _assign_tiles(assignments).groupBy("cell", "column", "row", "width")
        compared = tiles.applyInArrow(
            lambda tile: _compare_tile(min_cosine, tile), _TILE_RESULT_SCHEMA
        )
        tile_results = pin(compared, "neighbours")

    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    link_counts = distinct_df.join(link_counts, "node", "left").select(
        "high", "low", F.col("id").alias("parent"), n_links.alias("n_links")
    )
    members = salted_join(vectors_df.drop("vector"), link_counts, ["high", "low"]).drop(
        "high", "low"
    )
    members = pin(members.fillna(0, ["n_links"]), "members")

    edges = tile_results.select("id", "parent").union(members.select("id", "parent"))
    components = connected_components(edges.filter(F.col("id") != F.col("parent")))
    component = F.coalesce("component", "id")
    return salted_join(members, components.toDF("id", "component"), ["id"]).select(
        F.col("id").alias("vec_id"),
        "n_links",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _count_matches(
    queries: pa.Array, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def filter_and_normalize(vectors: pa.Array, width: int) -> np.ndarray:
        return normalize_vectors(
            vectors.filter(pc.equal(pc.list_value_length(vectors), width)), width
        )

    widths = pc.list_value_length(queries).unique().to_pylist()
    queries_by_width = {
        width: filter_and_normalize(queries, width).T for width in widths
    }
    for batch in batches:
        for width, query_matrix in queries_by_width.items():
            blocks = split_row_blocks(filter_and_normalize(batch["vector"], width))
            yield pa.record_batch(
                {
                    "n": [
                        int((block @ query_matrix >= min_cosine).sum())
                        for block in blocks
                    ]
                }
            )


def measure_recall(
    embeddings: DataFrame, result: DataFrame, min_cosine: float = 0.95, every: int = 100
) -> float:
    """Return the fraction of true links found in ``result``, for ids divisible by ``every``.

    The sampled vectors are compared with all rows by brute force, one bounded block per scan.
    Recall is 1 if there are no true links.
    """
    vectors_df = _prepare_vectors(embeddings).filter(F.col("vector").isNotNull())
    queries = vectors_df.filter(F.col("id") % every == 0)
    n_queries = queries.count()
    n_blocks = math.ceil(n_queries / _QUERIES_PER_SCAN)
    n_true = -n_queries
    for block_id in range(n_blocks):
        block = queries.filter(
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        count_matches = partial(
            _count_matches, block["vector"].combine_chunks(), min_cosine
        )
        n_true += (
            vectors_df.mapInArrow(count_matches, "n BIGINT").agg(F.sum("n")).first()[0]
            or 0
        )
    n_found = (
        result.filter(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return n_found / n_true if n_true else 1.0
