"""Queries for deduplication, dropped rows, revision history and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.operators import completeness, dedup, history, identity
from citemill.operators.formats import lists_as_text
from citemill.queries import inputs


def latest_per_pmid(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest revision of each article, with all fields."""
    return lists_as_text(dedup.latest_per_pmid(inputs.citations(spark, tables)))


def dedup_by_doi(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate by case-insensitive DOI, keeping the latest full row."""
    return lists_as_text(dedup.dedup_by_doi(inputs.citations(spark, tables)))


def presence_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the metadata presence flags of each staged row before deduplication."""
    return completeness.claims(inputs.citations(spark, tables))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows remaining after each stage of the publishing pipeline."""
    return completeness.stage_counts(inputs.citations(spark, tables))


def row_fates(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each staged revision is published and, if not, which rule dropped it."""
    return completeness.revision_outcomes(inputs.citations(spark, tables))


def unpublished_articles(spark: SparkSession, tables: str) -> DataFrame:
    """List staged articles missing from the published table, with the reason for each."""
    return completeness.unpublished_articles(inputs.citations(spark, tables))


def dedup_order_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Find articles whose publication depends on the order of the deduplication rules."""
    return completeness.rule_order_difference(inputs.citations(spark, tables))


def shared_doi_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find DOIs that multiple articles have used, and count the articles still using each."""
    return identity.find_shared_doi_conflicts(inputs.citations(spark, tables))


def duplicate_title_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely duplicate articles with different IDs by matching on title and year."""
    return identity.find_duplicate_title_groups(inputs.citations(spark, tables))


def identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of articles linked by shared DOIs."""
    return identity.identity_clusters(inputs.citations(spark, tables))


def match_pmid_doi(spark: SparkSession, tables: str) -> DataFrame:
    """Match articles to DOIs one-to-one, giving priority to more recent pairs."""
    return identity.match_pmid_doi(inputs.citations(spark, tables))


def recover_missing_issns(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the likely ISSN for articles that have a journal name but no ISSN."""
    return identity.recover_missing_issns(inputs.citations(spark, tables))


def revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's revisions in order, with validity periods and changed fields."""
    return history.build_revision_history(inputs.citations(spark, tables))


def best_known_record(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's latest revision, filling missing fields from earlier revisions."""
    return history.coalesce_revisions(inputs.citations(spark, tables))


def compare_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each article in the legacy text-format load with the current load."""
    return history.compare_loads(
        inputs.legacy(spark, tables), inputs.citations(spark, tables)
    )
