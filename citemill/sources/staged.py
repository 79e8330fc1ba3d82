"""Read a folder of staged Parquet files as a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.schemas import CITATION_SCHEMA, LEGACY_CITATION_SCHEMA, REVISION_SCHEMA


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read citations from the Parquet files in ``path``."""
    return _read_files(spark, path, CITATION_SCHEMA)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read citations from ``path`` with ``record_no``, which is null for files that lack it."""
    return _read_files(spark, path, REVISION_SCHEMA)


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    """Read the legacy Parquet files in ``path``, whose columns are all strings."""
    return _read_files(spark, path, LEGACY_CITATION_SCHEMA)


def _read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read rows with a non-null ``pmid``, defaulting ``source_file`` to the Parquet file's stem."""
    stem = F.substring_index("_metadata.file_name", ".", 1)
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn("source_file", F.coalesce("source_file", stem)).dropna(
        subset="pmid"
    )
