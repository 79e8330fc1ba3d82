"""Count records and extract deletions from the XML fragments produced by ``read_pieces``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.fields import BOOK_TAG, DELETION_TAG, pmid
from citemill.functions.xml import LEAF_DDL, parse_element
from citemill.operators.records import BAD_PMID, MALFORMED_XML, parse_records
from citemill.operators.skew import salted_join
from citemill.sources.documents import BROKEN, RECORD
from citemill.workspace import pin

# Matches comments and CDATA sections, where tags are literal text.
_COMMENT_OR_CDATA_PATTERN = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"


def _extract_elements(xml: Column, tag: str, whole: bool = True) -> Column:
    """Extract ``tag`` elements (start tags only if not ``whole``) from possibly malformed XML."""
    tail_pattern = rf"[^>]*?(?:/>|>.*?</{tag}\s*>)" if whole else ""
    matches = F.regexp_extract_all(
        xml,
        F.lit(rf"(?s){_COMMENT_OR_CDATA_PATTERN}|(<{tag}(?=[\s/>]){tail_pattern})"),
        1,
    )
    return F.when(xml.contains(f"<{tag}"), F.array_remove(matches, "")).otherwise(
        F.array()
    )


def _extract_deletion_entries(xml: Column) -> Column:
    return _extract_elements(
        F.concat_ws("", _extract_elements(xml, DELETION_TAG)), "PMID"
    )


def _parse_entry_pmid() -> Column:
    return pmid(
        F.get(parse_element(F.col("entry"), "PMID", LEAF_DDL)["PMID"], 0)
    ).alias("pmid")


def parse_deletion_lists(xml_df: DataFrame) -> DataFrame:
    """Return (source_file, pmid) for each parseable deletion entry in (source_file, xml) rows."""
    entries = xml_df.select(
        "source_file", F.explode(_extract_deletion_entries(F.col("xml"))).alias("entry")
    )
    return entries.select("source_file", _parse_entry_pmid()).dropna()


def count_source_records(fragments: DataFrame) -> DataFrame:
    """Count the valid, malformed and bad-PMID records, books and deletions per source file.

    Counts are null for corrupt files, which are flagged as ``broken``.
    """
    with_counts = fragments.withColumns(
        {
            "books": F.size(_extract_elements(F.col("xml"), BOOK_TAG, whole=False)),
            "deletions": F.size(_extract_deletion_entries(F.col("xml"))),
        }
    )
    is_record = F.col("kind") == RECORD
    reason = F.col("reason")
    counts = {
        "n_valid": F.count_if(is_record & reason.isNull()),
        "n_malformed": F.count_if(is_record & (reason == MALFORMED_XML)),
        "n_bad_pmid": F.count_if(is_record & (reason == BAD_PMID)),
        "n_books": F.sum("books"),
        "n_deletions": F.sum("deletions"),
    }
    is_corrupt = F.max(F.col("kind") == BROKEN)
    return (
        parse_records(with_counts, {})
        .groupBy("source_file")
        .agg(
            is_corrupt.alias("broken"),
            *[F.when(~is_corrupt, n).alias(name) for name, n in counts.items()],
        )
    )


def withdrawn_pmids(fragments: DataFrame) -> DataFrame:
    """Return the distinct pmids in deletion lists, skipping corrupt files. No record is parsed."""
    is_corrupt = F.col("kind") == BROKEN
    entries = F.when(is_corrupt, F.array(F.lit(""))).otherwise(
        _extract_deletion_entries(F.col("xml"))
    )
    deletions = fragments.select(
        "source_file", "kind", F.explode(entries).alias("entry")
    )
    deletions = pin(
        deletions.select("source_file", "kind", _parse_entry_pmid()), "deletions"
    )
    valid_deletions = salted_join(
        deletions,
        deletions.filter(is_corrupt).select("source_file"),
        ["source_file"],
        "left_anti",
    )
    return valid_deletions.select("pmid").distinct().dropna()


def exclude_withdrawn(citations: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Filter out the rows of withdrawn articles."""
    return salted_join(citations, withdrawn, ["pmid"], "left_anti")
