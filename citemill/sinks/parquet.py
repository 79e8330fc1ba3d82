"""Parquet table sinks with overwrite, batch append and upsert semantics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.operators.dedup import keep_max_per_key
from citemill.session import use_default_settings, get_shuffle_partitions
from citemill.sources.folder import Folder
from citemill.sources.tables import create_empty_df

DEFAULT_FILES = 5

# Optional tombstone column: a ``KeyedTable`` change row with this set to true deletes its key.
DELETED = "deleted"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST = "spark.sql.files.openCostInBytes"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    if not Folder.at(spark, path).exists():
        return create_empty_df(spark, schema)
    # Cap listing parallelism; by default Spark launches one task per partition folder.
    with use_default_settings(spark, {_LISTING_TASKS: get_shuffle_partitions(spark)}):
        return spark.read.schema(schema).parquet(path)


def pack_small_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that packs more small files into each scan task.

    Spark adds a 4 MB open cost to every file, so a table with one file per small source gets a
    task, and a set of shuffle blocks, for every few files. Tasks are still capped at
    ``spark.sql.files.maxPartitionBytes``, and an open cost set on the session takes precedence.
    """
    return use_default_settings(spark, {_FILE_OPEN_COST: "64k"})


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary output folder that replaces ``path`` if the block succeeds.

    On failure, the existing data is left in place. On success, it is kept as a backup in a hidden
    ``.previous`` folder next to ``path``.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    target = hadoop_fs.makeQualified(hadoop_path(path))
    prefix = f"{target.getParent()}/.{target.getName()}-{uuid.uuid4().hex}"
    temp_path = hadoop_path(f"{prefix}.new")
    backup_path = hadoop_path(f"{prefix}.previous")
    try:
        yield str(temp_path)
        if hadoop_fs.exists(target) and not hadoop_fs.rename(target, backup_path):
            raise OSError(f"cannot move {target} aside")
        if not hadoop_fs.rename(temp_path, target):
            raise OSError(f"cannot move the new table to {target}")
    finally:
        if hadoop_fs.exists(backup_path) and not hadoop_fs.exists(target):
            hadoop_fs.rename(backup_path, target)
        hadoop_fs.delete(temp_path, True)


@dataclass(frozen=True)
class FolderSink:
    """A sink that overwrites a Parquet folder with at most ``files`` files on each write.

    With ``files=None``, each task writes its own file. Use this for very large tables.
    """

    path: str
    files: int | None = DEFAULT_FILES

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("an output folder is required")
        if self.files is not None and self.files < 1:
            raise ValueError("the number of files must be at least 1")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the folder with ``rows`` without exposing partial output; see ``replacing``."""
        # Avoid coalesce, which would also reduce the parallelism of the upstream deduplication.
        output_df = rows if self.files is None else rows.repartition(self.files)
        with replacing(rows.sparkSession, self.path) as temp_path:
            output_df.write.parquet(temp_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published table."""
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class BatchedTable:
    """An append-only table partitioned by batch ID, which makes batch retries idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to the ``batch_id`` partition, overwriting any earlier attempt."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return read_if_present(self.spark, self.path, self.schema).drop("batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key`` that supports upserts and deletes.

    Each version is a Parquet folder containing either a full snapshot or a delta of changed rows,
    and is committed by writing a marker file. An interrupted write therefore leaves the previous
    version readable, and retrying a committed version is a no-op. After ``compact_after`` merges,
    the table is compacted into a new snapshot to bound read cost. Files are never deleted; folders
    older than the latest snapshot are only used for time travel. Only one writer is supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_after: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return max([-1, *self._marked("snapshot"), *self._marked("changes")])

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot of the table."""
        self._write(rows, "snapshot", version)

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` (one row per key). Extra columns are available via ``changes``."""
        self._write(changes_df, "changes", version)
        if len(self._layers(version)[1]) >= self.compact_after:
            self.replace(self.read(version), version)

    def changes(self, *versions: int) -> DataFrame:
        """Read the change rows merged in the given versions."""
        return self.spark.read.parquet(*[f"{self.path}/changes-{v}" for v in versions])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        snapshot, delta_versions = self._layers(
            self.version() if version is None else version
        )
        if snapshot is None:
            base_df = create_empty_df(self.spark, self.schema)
        else:
            base_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/snapshot-{snapshot}"
            )
        if not delta_versions:
            return base_df

        reader = self.spark.read.schema(f"{self.schema}, {DELETED} BOOLEAN")
        delta_dfs = [
            reader.parquet(f"{self.path}/changes-{v}").withColumn("_version", F.lit(v))
            for v in delta_versions
        ]
        changes_df = reduce(lambda acc, df: acc.union(df), delta_dfs)
        if len(delta_dfs) > 1:
            changes_df = keep_max_per_key(changes_df, self.key, ["_version"])
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti").select(
            *base_df.columns
        )
        upserts_df = changes_df.filter(~F.col(DELETED).eqNullSafe(True)).select(
            *base_df.columns
        )
        return unchanged_df.union(upserts_df)

    def _markers(self) -> Folder:
        return Folder.at(self.spark, f"{self.path}/_versions")

    def _marked(self, kind: str) -> list[int]:
        name_parts = (name.partition("-") for name in self._markers().names())
        return sorted(
            int(version) for prefix, _, version in name_parts if prefix == kind
        )

    def _layers(self, version: int) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and subsequent delta versions, as of ``version``."""
        snapshot = max(
            (v for v in self._marked("snapshot") if v <= version), default=None
        )
        first_delta = 0 if snapshot is None else snapshot + 1
        return snapshot, [
            v for v in self._marked("changes") if first_delta <= v <= version
        ]

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        if version not in self._marked(kind):
            rows.write.mode("overwrite").parquet(f"{self.path}/{kind}-{version}")
            self._markers().create().write(f"{kind}-{version}", [])
