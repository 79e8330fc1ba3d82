"""Ordering and ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemill.session import get_shuffle_partitions
from citemill.workspace import materialize_with_metric

# Caps both broadcasts in ``with_neighbours``: this many split points, and twice as many blocks.
MAX_SPLIT_POINTS = 2048
_SPLIT_POINTS_PER_PARTITION = 8


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    preceding: Column | None = None,
    following: Column | None = None,
) -> DataFrame:
    """Add ``position``, ``preceding`` and ``following``: row number, lag and lead within ``key``.

    A plain window would sort all rows of a key in one task. Instead, split points sampled uniformly
    from the input divide each key into ordered blocks, so the block count is proportional to the
    key's size and most keys are not split. The window runs per block, and a small table of block
    offsets and boundary values makes the result exact across blocks.

    ``key`` must not be null, and ``order`` must be unique within it; nulls sort first.
    """
    helper_columns = {
        "_order": F.struct(*order),
        "_back": F.lit(0) if preceding is None else preceding,
        "_ahead": F.lit(0) if following is None else following,
    }
    rows_with_block = _assign_blocks(rows.withColumns(helper_columns), key)

    block_window = Window.partitionBy(key, "_block").orderBy(*order)
    windowed = rows_with_block.select(
        *rows.columns,
        "_block",
        F.row_number().over(block_window).alias("_row"),
        F.lag(F.struct("_back")).over(block_window).alias("_lag"),
        F.lead(F.struct("_ahead")).over(block_window).alias("_lead"),
    )
    new_columns = [(F.zeroifnull("_offset") + F.col("_row")).alias("position")]
    if preceding is not None:
        lag = F.when(F.col("_lag").isNull(), F.col("_before")).otherwise(
            F.col("_lag._back")
        )
        new_columns.append(lag.alias("preceding"))
    if following is not None:
        lead = F.when(F.col("_lead").isNull(), F.col("_after")).otherwise(
            F.col("_lead._ahead")
        )
        new_columns.append(lead.alias("following"))
    joined = windowed.join(
        F.broadcast(_get_block_boundaries(rows_with_block, key)),
        [key, "_block"],
        "left",
    )
    return joined.select(*rows.columns, *new_columns)


def _assign_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``_block`` index that increases with ``_order`` within a key; -1 for unsplit keys."""
    rows, n_rows = materialize_with_metric(rows, "sequence", F.count("*"))
    n_splits = min(
        _SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        MAX_SPLIT_POINTS // 2,
    )
    row_hash = F.xxhash64(key, "_order")
    sampled = rows.select(key, "_order").filter(
        row_hash % (n_rows // n_splits + 1) == 0
    )
    split_points = sampled.orderBy(row_hash, key, "_order").limit(MAX_SPLIT_POINTS)
    split_points = split_points.groupBy(key).agg(
        F.collect_list("_order").alias("_cuts")
    )

    n_prior_splits = F.size(
        F.filter("_cuts", lambda split_point: split_point <= F.col("_order"))
    )
    block = F.when(F.col("_cuts").isNull(), -1).otherwise(n_prior_splits)
    return rows.join(F.broadcast(split_points), key, "left").select(
        *rows.columns, block.alias("_block")
    )


def _get_block_boundaries(rows_with_block: DataFrame, key: str) -> DataFrame:
    """Return the row offset and the values just before and after each block of a split key."""
    block_stats = (
        rows_with_block.filter(F.col("_block") >= 0)
        .groupBy(key, "_block")
        .agg(
            F.count("*").alias("size"),
            F.min_by("_ahead", "_order").alias("first"),
            F.max_by("_back", "_order").alias("last"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    return block_stats.select(
        key,
        "_block",
        (F.sum("size").over(key_window) - F.col("size")).alias("_offset"),
        F.lag("last").over(key_window).alias("_before"),
        F.lead("first").over(key_window).alias("_after"),
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``position``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def most_frequent_value(value_column: str, count_column: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct(
        F.negative(count_column).alias("rarity"), F.col(value_column).alias("value")
    )
    return F.min(F.when(F.col(value_column).isNotNull(), sort_key))["value"]
