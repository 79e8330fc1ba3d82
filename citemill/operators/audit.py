"""Data quality checks for staged rows: duplicate loads, missing records and invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import has_value, plausible_year
from citemill.functions.text import WHITESPACE_PATTERN, is_blank, is_full_match
from citemill.operators.dedup import REVISION_KEY
from citemill.operators.manifest import OUTPUT_SUFFIX

_DOI_PATTERN = rf"10\.[0-9]{{4,9}}/[^{WHITESPACE_PATTERN}]+"
_ISSN_PATTERN = "[0-9]{4}-[0-9]{3}[0-9X]"


def _issn_weighted_sum() -> Column:
    """Sum the eight digits of a well-formed ISSN, weighted from 8 down to 1, with X as 10."""
    digits = F.replace("journal_issn", F.lit("-"), F.lit(""))
    return sum(
        (F.instr(F.lit("0123456789X"), F.substring(digits, position, 1)) - 1)
        * (9 - position)
        for position in range(1, 9)
    )


def validate_citations(citations: DataFrame) -> DataFrame:
    """Return one row per revision and violated rule, with the invalid value."""
    is_well_formed_issn = is_full_match("journal_issn", _ISSN_PATTERN)
    rules = {
        "doi_syntax": ("doi", ~is_full_match("doi", _DOI_PATTERN)),
        "issn_format": ("journal_issn", ~is_well_formed_issn),
        "issn_check": (
            "journal_issn",
            is_well_formed_issn & (_issn_weighted_sum() % 11 != 0),
        ),
        "year_range": ("year", plausible_year().isNull()),
        "blank_title": ("title", is_blank("title")),
        "blank_abstract": ("abstract", is_blank("abstract")),
    }
    violation_cols = [
        F.when(has_value(field) & is_invalid, F.col(field)).alias(rule)
        for rule, (field, is_invalid) in rules.items()
    ]
    return (
        citations.select(*REVISION_KEY, *violation_cols)
        .unpivot(list(REVISION_KEY), list(rules), "rule", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def audit_staging(citations: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count the rows, duplicates, articles and missing record positions per source file.

    ``listed`` is true if the source has a non-empty output file in ``outputs``.
    """
    position = F.when(F.col("record_no") >= 1, F.col("record_no"))
    source_stats = citations.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("pmid", "record_no")).alias("n_copies"),
        F.count_distinct("pmid").alias("n_pmids"),
        (F.zeroifnull(F.max(position)) - F.count_distinct(position)).alias(
            "n_missing_positions"
        ),
        F.min("date_revised").alias("first_revised"),
        F.max("date_revised").alias("last_revised"),
    )
    non_empty_outputs = outputs.filter(F.col("size_bytes") > 0).select("file_name")
    join_condition = F.col("file_name") == F.concat("source_file", F.lit(OUTPUT_SUFFIX))
    return source_stats.join(non_empty_outputs, join_condition, "left").select(
        *source_stats.columns, F.col("file_name").isNotNull().alias("listed")
    )
