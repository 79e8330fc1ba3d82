"""Folder snapshots: tables containing the name, modification time and content of each file."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.schemas import FOLDER_SNAPSHOT_SCHEMA
from citemill.sources.archives import CHUNK_BYTES
from citemill.sources.folder import Folder, partition_listing, list_folder


def take_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder at ``path`` as one row per file, including empty and hidden files."""
    folder = Folder.at(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, name in enumerate(batch["file_name"].to_pylist()):
                with folder.open(name) as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()])
                    )

    files_df = partition_listing(list_folder(spark, path)).select(
        "file_name", "modified_at"
    )
    return files_df.mapInArrow(read_files, FOLDER_SNAPSHOT_SCHEMA)


def digest_folder(spark: SparkSession, path: str, content_suffix: str) -> DataFrame:
    """Return (file_name, md5, content) for every file in ``path``, regardless of size.

    ``content`` holds the first chunk of files ending in ``content_suffix`` and is empty otherwise.
    """
    folder = Folder.at(spark, path)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with folder.open(name) as file:
                digest = hashlib.md5(first_chunk := file.read(CHUNK_BYTES))
                while chunk := file.read(CHUNK_BYTES):
                    digest.update(chunk)
            content = first_chunk if name.endswith(content_suffix) else b""
            yield pa.RecordBatch.from_pylist(
                [{"file_name": name, "md5": digest.hexdigest(), "content": content}]
            )

    files_df = partition_listing(list_folder(spark, path)).select("file_name")
    return files_df.mapInArrow(
        compute_checksums, "file_name STRING, md5 STRING, content BINARY"
    )


def snapshot_listing(snapshot_df: DataFrame) -> DataFrame:
    """Build a file listing from a folder snapshot."""
    size_bytes = F.octet_length("content").cast("bigint")
    return snapshot_df.select(
        "file_name", size_bytes.alias("size_bytes"), "modified_at"
    )


def restore_snapshot(snapshot_df: DataFrame, path: str) -> None:
    """Write each row of a snapshot back as a file in the folder ``path``."""
    folder = Folder.at(snapshot_df.sparkSession, path).create()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                folder.write(name.as_py(), [content.as_buffer()])
            yield batch.select(["file_name"])

    files_df = snapshot_df.select("file_name", "content").mapInArrow(
        write_files, "file_name STRING"
    )
    files_df.write.format("noop").mode("append").save()
