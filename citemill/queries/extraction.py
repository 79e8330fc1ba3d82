"""Queries that extract fields from individual XML records and report on their unstaged content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.functions.fields import CITATION_FIELDS, citation_fields
from citemill.operators import markup, unstaged
from citemill.operators.completeness import build_completeness_table
from citemill.operators.formats import lists_as_text
from citemill.operators.records import extract_fields
from citemill.plans.convert import RecordStore
from citemill.queries import inputs
from citemill.schemas import LIST_FIELDS
from citemill.workspace import new_folder


def _extract_record_fields(spark: SparkSession, tables: str, *names: str) -> DataFrame:
    extracted = extract_fields(
        inputs.read_xml_records(spark, tables), citation_fields(*names)
    )
    return extracted.select("record_id", *names)


def extract_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the PMID and lowercased DOI from each valid record."""
    return _extract_record_fields(spark, tables, "pmid", "doi")


def extract_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the revision date and publication year from each valid record."""
    return _extract_record_fields(spark, tables, "date_revised", "year")


def extract_journal(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the journal ISSN and title from each valid record."""
    return _extract_record_fields(spark, tables, "journal_issn", "journal_title")


def extract_title(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the title from each valid record, even if it is fully wrapped in inline markup."""
    return _extract_record_fields(spark, tables, "title")


def extract_abstract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the abstract from each valid record, concatenating its sections."""
    return _extract_record_fields(spark, tables, "abstract")


def extract_id_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Extract grants, non-geographic headings and supplementary substances from valid records."""
    return lists_as_text(_extract_record_fields(spark, tables, *LIST_FIELDS))


def flatten_citations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all eleven fields from each valid record in one parse, without writing output."""
    return lists_as_text(_extract_record_fields(spark, tables, *CITATION_FIELDS))


def quarantine_records(spark: SparkSession, tables: str) -> DataFrame:
    """Store valid and invalid records separately; return the invalid ones with their reasons."""
    store = RecordStore(spark, new_folder(spark, "records"))
    store.add(inputs.read_xml_records(spark, tables), batch_id=0)
    return store.quarantine.read()


def xml_path_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each element path in the valid records for repetition and mixed content."""
    return markup.profile_xml_paths(inputs.read_xml_records(spark, tables))


def abstract_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each abstract's labelled sections in full and flag those that staging truncates."""
    return markup.extract_abstract_sections(inputs.read_xml_records(spark, tables))


def recover_missing_dois(spark: SparkSession, tables: str) -> DataFrame:
    """Recover the DOI from the electronic location for records with none in their ID list."""
    return unstaged.recover_missing_dois(
        inputs.read_xml_records(spark, tables), inputs.citations(spark, tables)
    )


def missing_heading_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Count records without subject headings by reason and publication year."""
    return unstaged.count_missing_heading_reasons(
        inputs.read_xml_records(spark, tables)
    )


def heading_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lookup table from subject heading ID to name."""
    return unstaged.build_heading_vocabulary(inputs.read_xml_records(spark, tables))


def resolve_cited_dois(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cited DOI with its matching published article and flags, if any."""
    published = build_completeness_table(inputs.citations(spark, tables))
    return unstaged.resolve_cited_dois(
        inputs.read_xml_records(spark, tables), published
    )


def citation_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank DOIs in the citation graph to identify the works whose metadata matters most."""
    return unstaged.compute_citation_rank(inputs.read_xml_records(spark, tables))
