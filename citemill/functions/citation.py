"""Derived columns and completeness flags for staged citations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemill.functions.text import drop_empty_items, is_full_match, null_to_empty
from citemill.schemas import FLAGS, LIST_FIELDS

PLAUSIBLE_YEAR_RANGE = (1800, 2100)

# Fields measured by the completeness reports.
COMPLETENESS_FIELDS = ("doi", "abstract", "title", "mesh", "year")


def doi_key() -> Column:
    """Normalize the DOI for comparison by lowercasing it and replacing null with ''."""
    return F.lower(null_to_empty("doi"))


def has_value(field: str) -> Column:
    """Check that a field is non-null and non-empty. Whitespace counts as a value. Never null."""
    is_non_empty = F.size(field) > 0 if field in LIST_FIELDS else F.col(field) != ""
    return F.col(field).isNotNull() & is_non_empty


def field_flags(fields: Iterable[str]) -> list[Column]:
    """Return a 0/1 ``has_<field>`` column for each field."""
    return [has_value(field).cast("int").alias(f"has_{field}") for field in fields]


def published_flags() -> list[Column]:
    """Return the four flag columns of the published table."""
    return field_flags(flag.removeprefix("has_") for flag in FLAGS)


def flag_totals(fields: Iterable[str]) -> list[Column]:
    """Return aggregates that sum each ``has_<field>`` column as ``n_<field>``."""
    return [F.sum(f"has_{field}").alias(f"n_{field}") for field in fields]


def has_all(fields: Iterable[str]) -> Column:
    """Return 1 if every ``has_<field>`` column is 1, otherwise 0."""
    return F.least(*[f"has_{field}" for field in fields])


def year_number() -> Column:
    """Cast the publication year to an integer; null unless it is exactly four ASCII digits."""
    return F.when(is_full_match("year", "[0-9]{4}"), F.col("year").try_cast("int"))


def plausible_year() -> Column:
    """Return the publication year as an integer, or null if outside ``PLAUSIBLE_YEAR_RANGE``."""
    return F.when(year_number().between(*PLAUSIBLE_YEAR_RANGE), year_number())


def headings() -> Column:
    """Return the citation's distinct MeSH heading IDs."""
    return F.array_distinct(drop_empty_items("mesh"))


def doi_prefix() -> Column:
    """Extract the DOI's publisher prefix, or '' if it has no valid prefix."""
    return F.regexp_extract(null_to_empty("doi"), r"\A(10\.[0-9]+)/", 1)
