"""Provide the tables to jobs as DataFrames, file listings, folders, streams and a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.operators.skew import ensure_parallelism
from citemill.sinks.database import Database, embedded_database
from citemill.sinks.parquet import FolderSink
from citemill.sinks.staging import Staging
from citemill.sources.snapshot import restore_snapshot, snapshot_listing
from citemill.sources.tables import TABLE_SCHEMAS, read_table, table_path
from citemill.streaming.runner import replay_as_stream
from citemill.workspace import new_folder

_DATABASE_SETTING = "spark.citemill.jdbc"


def citations(spark: SparkSession, tables: str) -> DataFrame:
    """Read the staged revisions."""
    return read_table(spark, tables, "citations")


def read_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Read the revisions that arrived after the initial load."""
    return read_table(spark, tables, "citation_updates")


def legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Read the legacy text-format load."""
    return read_table(spark, tables, "legacy_citations")


def read_xml_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read the individual XML records, with enough partitions to parse them on all cores."""
    return ensure_parallelism(read_table(spark, tables, "xml_records"))


def read_download_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Read the file listing of the download folder."""
    return snapshot_listing(read_table(spark, tables, "landing_files"))


def read_output_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Read the output file listing of an earlier, interrupted conversion."""
    return read_table(spark, tables, "staged_files")


def restore_download_folder(spark: SparkSession, tables: str) -> str:
    """Restore the download folder from its snapshot table and return its path."""
    folder = new_folder(spark, "downloads")
    restore_snapshot(read_table(spark, tables, "landing_files"), folder)
    return folder


def read_table_stream(
    spark: SparkSession, tables: str, name: str, schema: str | None = None
) -> DataFrame:
    """Stream table ``name`` in micro-batches, reading only the columns in ``schema`` if given."""
    return replay_as_stream(
        spark, table_path(tables, name), schema or TABLE_SCHEMAS[name]
    )


def new_staging(spark: SparkSession) -> Staging:
    """Create an empty staging area."""
    return Staging(spark, new_folder(spark, "staging"))


def new_sink(spark: SparkSession) -> FolderSink:
    """Create a folder sink for publishing, with no fixed number of output files."""
    return FolderSink(new_folder(spark, "published"), files=None)


def database(spark: SparkSession) -> Database:
    """Return the database set in ``spark.citemill.jdbc.{url,user,password}`` or an embedded one."""
    url, user, password = (
        spark.conf.get(f"{_DATABASE_SETTING}.{name}", None)
        for name in ("url", "user", "password")
    )
    return Database(url, user, password) if url else embedded_database(spark)
