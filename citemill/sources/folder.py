"""Access a flat folder of files on any file system shared by the cluster.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and cannot write a
file with a specific name. The loader must detect empty downloads, so this module uses Arrow file
systems to list folders and open individual files.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citemill.schemas import LISTING_SCHEMA

_BYTES_PER_TASK = 256 << 20

# Files are balanced within independent groups, each spanning at most this many tasks.
_TASKS_PER_GROUP = 1024


@dataclass(frozen=True)
class Folder:
    """A serializable folder handle that can be sent to executors."""

    files: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve ``path`` the same way Spark does, honoring the default file system."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
        return cls(*fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri)))

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self.files.get_file_info(self.path).type != fs.FileType.NotFound

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two folders are the same or one contains the other."""
        outer, inner = sorted(
            (f"{folder.path.rstrip('/')}/" for folder in (self, other)), key=len
        )
        return self.files.equals(other.files) and inner.startswith(outer)

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self.files.create_dir(self.path)
        return self

    def names(self) -> list[str]:
        """Return the names of all entries, or an empty list if the folder does not exist."""
        entries = self.files.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return [entry.base_name for entry in entries]

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading without decompressing it."""
        return self.files.open_input_file(f"{self.path}/{name}")

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to a temporary file and rename it to ``name`` once complete."""
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.partial"
        stream = self.files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
        except Exception:
            self.files.delete_file(temp_path)
            raise
        self.files.move(temp_path, f"{self.path}/{name}")


def list_folder(
    spark: SparkSession, path: str, names: Iterable[str] | None = None
) -> DataFrame:
    """List the name, size and modification time of each file in the folder without opening it.

    If ``names`` is given, only those files are looked up, which avoids listing a large folder.
    """
    folder = Folder.at(spark, path)
    if names is None:
        paths_or_selector = fs.FileSelector(folder.path)
    else:
        paths_or_selector = [f"{folder.path}/{name}" for name in names]
    entries = [
        entry
        for entry in folder.files.get_file_info(paths_or_selector)
        if entry.is_file
    ]
    listing = pa.table(
        {
            "file_name": pa.array([entry.base_name for entry in entries], pa.string()),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
            ),
        }
    )
    return spark.createDataFrame(listing, LISTING_SCHEMA)


def partition_by_bytes(files_df: DataFrame, n_bytes: Column, tasks: int) -> DataFrame:
    """Repartition rows with a ``file_name`` into ``tasks`` partitions balanced by ``n_bytes``."""
    n_groups = math.ceil(tasks / _TASKS_PER_GROUP)
    group_id = F.pmod(F.hash("file_name"), F.lit(n_groups))
    weight = n_bytes + 1
    window = Window.partitionBy(group_id)
    running_window = window.orderBy(*files_df.columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    position = (F.sum(weight).over(running_window) - weight / 2) / F.sum(weight).over(
        window
    )
    partition_id = F.floor((group_id + position) * tasks / n_groups).cast("int")
    return (
        files_df.withColumn("_task", partition_id)
        .repartitionById(tasks, "_task")
        .drop("_task")
    )


def partition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing to balance file sizes, with at least one partition per core."""
    total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    cores = listing_df.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(total_bytes / _BYTES_PER_TASK), cores)
    return partition_by_bytes(listing_df, F.col("size_bytes"), tasks)
