"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

FLAGS = ("has_abstract", "has_title", "has_mesh", "has_year")
LIST_FIELDS = ("grants", "mesh", "chemical")

# The scalar fields of a citation, and a link table row holding one item of a list field.
ARTICLE_SCHEMA = (
    "pmid BIGINT, doi STRING, date_revised DATE, year STRING, journal_issn STRING, "
    "journal_title STRING, title STRING, abstract STRING"
)
LINK_SCHEMA = "pmid BIGINT, item STRING, position INT"

_FIELDS_SCHEMA = f"{ARTICLE_SCHEMA}, grants ARRAY<STRING>, mesh ARRAY<STRING>, chemical ARRAY<STRING>"

# A citation and its source file.
CITATION_SCHEMA = f"{_FIELDS_SCHEMA}, source_file STRING"

# A citation with its position in the source file. Streamed revisions also carry the time sent.
REVISION_SCHEMA = f"{CITATION_SCHEMA}, record_no BIGINT"
SENT_REVISION_SCHEMA = f"{REVISION_SCHEMA}, sent_at TIMESTAMP"

# The legacy staging format, which stores dates and lists as unvalidated strings.
LEGACY_CITATION_SCHEMA = (
    "pmid BIGINT, doi STRING, date_revised STRING, year STRING, journal_issn STRING, "
    "journal_title STRING, title STRING, abstract STRING, "
    "grants STRING, mesh STRING, chemical STRING, source_file STRING"
)

# A raw message from the XML record stream, and the output rows for valid and invalid records.
XML_RECORD_SCHEMA = (
    "record_id BIGINT, source_file STRING, sent_at TIMESTAMP, xml STRING"
)
ACCEPTED_RECORD_SCHEMA = f"record_id BIGINT, {CITATION_SCHEMA}"
REJECTED_RECORD_SCHEMA = (
    "record_id BIGINT, source_file STRING, reason STRING, raw STRING"
)

# File arrival events, folder listings, and folder snapshots that include file contents.
ARRIVAL_SCHEMA = "file_name STRING, modified_at TIMESTAMP"
LISTING_SCHEMA = "file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP"
FOLDER_SNAPSHOT_SCHEMA = "file_name STRING, modified_at TIMESTAMP, content BINARY"

# The published completeness table.
COMPLETENESS_SCHEMA = "pmid BIGINT, doi STRING, has_abstract INT, has_title INT, has_mesh INT, has_year INT"

# The minimal projection of a staged row needed for publishing.
DOI_CLAIM_SCHEMA = f"{COMPLETENESS_SCHEMA}, date_revised DATE, source_file STRING"
