"""Decompress archives for tools that need plain XML. Ingestion reads archives directly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.operators.manifest import strip_suffix
from citemill.sources.archives import (
    CHUNK_BYTES,
    CORRUPT_ARCHIVE_ERRORS,
    GZIP_SUFFIX,
    read_chunks,
)
from citemill.sources.folder import Folder, partition_listing, list_folder
from citemill.workspace import pin

_RESULT_SCHEMA = "file_name STRING, size_bytes BIGINT, xml_name STRING, xml_bytes BIGINT, xml_sha256 STRING"


def _unpack(
    source: Folder, target: Folder, archive: dict
) -> tuple[int | None, str | None]:
    """Decompress if needed; return the XML size and SHA-256, or nulls for a corrupt archive."""
    if not archive["has_output"]:
        try:
            target.write(archive["xml_name"], read_chunks(source, archive["file_name"]))
        except CORRUPT_ARCHIVE_ERRORS:
            return None, None
    digest = hashlib.sha256()
    with target.open(archive["xml_name"]) as xml_file:
        while chunk := xml_file.read(CHUNK_BYTES):
            digest.update(chunk)
        return xml_file.size(), digest.hexdigest()


def _unpack_batches(
    source: Folder, target: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [_unpack(source, target, archive) for archive in batch.to_pylist()]
        yield (
            batch.select(["file_name", "size_bytes", "xml_name"])
            .append_column(
                "xml_bytes", pa.array([size for size, _ in results], pa.int64())
            )
            .append_column(
                "xml_sha256", pa.array([digest for _, digest in results], pa.string())
            )
        )


def unpack_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Decompress the archives in ``source`` into ``target`` and return a status row for each.

    Existing outputs are not rewritten. Writes are atomic, so a corrupt archive or an interrupted
    run leaves no partial output. The two folders may be the same; archives are not deleted.
    """
    folders = Folder.at(spark, source), Folder.at(spark, target).create()
    archives = list_folder(spark, source).filter(
        F.col("file_name").endswith(GZIP_SUFFIX)
    )
    existing_outputs = list_folder(spark, target).select(
        F.col("file_name").alias("xml_name"), F.lit(True).alias("has_output")
    )
    with_xml_name = archives.withColumn("xml_name", strip_suffix(GZIP_SUFFIX)).drop(
        "modified_at"
    )
    partitioned = partition_listing(
        with_xml_name.join(existing_outputs, "xml_name", "left")
    )
    results = partitioned.mapInArrow(partial(_unpack_batches, *folders), _RESULT_SCHEMA)

    is_unpacked = F.col("xml_bytes").isNotNull()
    return pin(results, "unpacked").select(
        "file_name",
        F.col("size_bytes").alias("packed_bytes"),
        F.when(is_unpacked, "unpacked").otherwise("broken").alias("status"),
        F.when(is_unpacked, F.col("xml_name")).alias("xml_name"),
        "xml_bytes",
        "xml_sha256",
    )
