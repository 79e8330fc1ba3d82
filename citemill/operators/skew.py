"""Data skew handling: balance tasks when one key holds a large share of all rows.

Aggregations need no salting, since they partially aggregate before the shuffle. Joins do: adaptive
execution cannot split a skewed partition when the other side was just aggregated on the join key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.session import get_shuffle_partitions

# A key with fewer rows never needs more than one task.
MIN_HOT_ROWS = 500
MAX_HOT_KEYS = 1000

# A hot key is split into salt buckets of about an eighth of the average partition size.
_SALTS_PER_SHARE = 8

SALT = "_salt"


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to use all cores for costly per-row work, unless there are enough partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= n_cores else rows.repartition(n_cores)


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since one task must merge a sketch from each."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def frequent_items(item: Column, k: int) -> Column:
    """Estimate the top ``k`` (item, count) pairs, with a count error below 0.4/k of all rows."""
    return F.call_function("approx_top_k", item, F.lit(k), F.lit(10 * k))


@dataclass(frozen=True)
class HotKeys:
    """Values of ``on`` that are too frequent for one task, as a map of key hash to salt count."""

    on: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> HotKeys:
        """Detect keys larger than half an average partition, in one pass over the key columns."""
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        sketch = frequent_items(F.xxhash64(*on), min(4 * n_partitions, MAX_HOT_KEYS))
        n_rows, top_keys = (
            coalesce_for_sketching(rows).agg(F.count("*"), sketch).first()
        )
        rows_per_partition = n_rows / n_partitions
        hot_keys = [
            (key, count)
            for key, count in top_keys
            if count > max(rows_per_partition / 2, MIN_HOT_ROWS)
        ]
        return cls(
            on,
            {
                key: math.ceil(_SALTS_PER_SHARE * n / rows_per_partition)
                for key, n in hot_keys
            },
        )

    @property
    def key(self) -> list[str]:
        """The columns to join or partition by after ``scatter`` and ``replicate``."""
        return [*self.on, SALT] if self.salts else list(self.on)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT``: a hash of the row and its partition ID for hot keys, and 0 otherwise.

        The partition ID spreads even exact duplicates. Unlike a random number, the salt is stable
        across task retries. The hash reads all columns, so select the ones you need first.
        """
        if not self.salts:
            return rows
        salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), self._n_salts())
        return rows.withColumn(SALT, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``SALT`` value of its key."""
        if not self.salts:
            return lookup
        max_salt = F.when(self._is_hot(), self._n_salts() - 1).otherwise(0)
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.on).isin(list(self.salts))

    def _n_salts(self) -> Column:
        hashes = F.lit(list(self.salts)).cast("array<bigint>")
        return F.map_from_arrays(hashes, F.lit(list(self.salts.values())))[
            F.xxhash64(*self.on)
        ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Only hot keys are salted, so the lookup table barely grows. They are detected in ``skew_of`` if
    given, a DataFrame with the same skew that is cheaper to scan; this affects the balance of the
    join, never its result. Spark decides whether to broadcast the lookup table based on its size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"the keys {list(on)} must have the same types, or they hash differently"
        )
    hot_keys = HotKeys.of(rows if skew_of is None else skew_of, on)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup), hot_keys.key, how)
        .drop(SALT)
    )
