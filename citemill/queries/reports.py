"""Reports on the collection's metadata coverage and subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.operators import coverage, history, subjects
from citemill.operators.completeness import build_completeness_table
from citemill.queries import inputs


def completeness_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Count published articles for each combination of the four presence flags."""
    return coverage.completeness_patterns(
        build_completeness_table(inputs.citations(spark, tables))
    )


def completeness_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metadata coverage of all articles by publication year."""
    return coverage.completeness_by_year(inputs.citations(spark, tables))


def completeness_by_journal(spark: SparkSession, tables: str) -> DataFrame:
    """Rank journals by articles with missing metadata."""
    return coverage.completeness_by_journal(inputs.citations(spark, tables))


def completeness_by_publisher(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metadata coverage by DOI prefix and decade, with subtotals."""
    return coverage.completeness_by_publisher(inputs.citations(spark, tables))


def completeness_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time metadata coverage as of the end of each year."""
    return history.compute_completeness_as_of(inputs.citations(spark, tables))


def journal_abstract_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Compute abstract coverage per journal and year, and flag years with a sharp drop."""
    return coverage.journal_abstract_drops(inputs.citations(spark, tables))


def top_headings_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent subject headings per publication year."""
    return subjects.get_top_headings_per_year(inputs.citations(spark, tables))


def heading_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Find co-occurring headings and measure how far their co-occurrence exceeds chance."""
    return subjects.heading_cooccurrence(inputs.citations(spark, tables))


def chemical_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each substance's articles, journals, years and most closely associated heading."""
    return subjects.build_chemical_profiles(inputs.citations(spark, tables))


def grant_output(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize articles and their metadata completeness per grant, merging spelling variants."""
    return subjects.summarize_grant_output(inputs.citations(spark, tables))
