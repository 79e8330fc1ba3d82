"""Data quality checks for the download folder and the data staged from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.operators import audit, manifest
from citemill.operators.census import count_source_records
from citemill.queries import inputs
from citemill.sources.documents import read_pieces
from citemill.sources.folder import list_folder
from citemill.sources.tables import read_table


def list_sources(spark: SparkSession, tables: str) -> DataFrame:
    """List the XML files in the download folder that a load would read, one per file stem."""
    return manifest.choose_sources(inputs.read_download_listing(spark, tables))


def pending_sources(spark: SparkSession, tables: str) -> DataFrame:
    """List the sources that still need to be converted after a restart."""
    converted_stems = manifest.get_distinct_stems(
        inputs.read_output_listing(spark, tables)
    )
    pending = manifest.find_pending_sources(
        list_sources(spark, tables), converted_stems
    )
    return pending.select("source_file", "file_name", "size_bytes")


def reconcile_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Count sources with an output, sources without one, and orphaned outputs."""
    return manifest.reconcile_sources(
        inputs.read_download_listing(spark, tables),
        inputs.read_output_listing(spark, tables),
    )


def source_record_census(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid records, invalid records, books and deletions in each source."""
    folder = inputs.restore_download_folder(spark, tables)
    return count_source_records(
        read_pieces(manifest.choose_sources(list_folder(spark, folder)), folder)
    )


def verify_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Verify each downloaded XML file against its accompanying checksum."""
    return manifest.verify_checksums(read_table(spark, tables, "landing_files"))


def source_sequence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of file sequence numbers that are neither downloaded nor staged."""
    downloaded = inputs.read_download_listing(spark, tables).filter(
        manifest.is_xml_file()
    )
    staged = inputs.citations(spark, tables).select("source_file")
    return manifest.find_sequence_gaps(
        downloaded.select(manifest.file_stem()).union(staged)
    )


def audit_staging(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each staged source for duplicate loads, missing records and missing output files."""
    outputs = inputs.read_output_listing(spark, tables)
    return audit.audit_staging(inputs.citations(spark, tables), outputs)


def validate_citations(spark: SparkSession, tables: str) -> DataFrame:
    """Find staged values that count as present but are invalid."""
    return audit.validate_citations(inputs.citations(spark, tables))
