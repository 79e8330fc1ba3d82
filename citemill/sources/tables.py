"""Read the Parquet tables of a citation dataset using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill import schemas

TABLE_SCHEMAS = {
    "landing_files": schemas.FOLDER_SNAPSHOT_SCHEMA,
    "staged_files": schemas.LISTING_SCHEMA,
    "xml_records": schemas.XML_RECORD_SCHEMA,
    "citations": schemas.REVISION_SCHEMA,
    "citation_updates": schemas.SENT_REVISION_SCHEMA,
    "legacy_citations": schemas.LEGACY_CITATION_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``; it may be a file or a folder."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
