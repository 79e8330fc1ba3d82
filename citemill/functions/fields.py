"""XML paths, schemas and extraction expressions for citation fields.

Every leaf is read as a string and converted afterwards, so a malformed field falls back to its
default without affecting the other fields.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemill.functions.text import (
    calendar_date,
    drop_empty_items,
    join_items,
    null_to_empty,
    parse_unsigned_int,
)
from citemill.functions.xml import TEXT_FRAGMENTS_DDL, LEAF_DDL, own_text

# XML tags for an article, a book and a list of withdrawn articles.
RECORD_TAG = "PubmedArticle"
BOOK_TAG = "PubmedBookArticle"
DELETION_TAG = "DeleteCitation"

# Inline tags to fall back on when a title has no direct text, in priority order.
_TITLE_MARKUP = ("b", "sup", "i", "sub", "u")

# Date components. Issue date components are listed in the order they are searched for a year.
_DATE_PARTS = ("Year", "Month", "Day")
_ISSUE_DATE_PARTS = (*_DATE_PARTS, "Season", "MedlineDate")


class XmlField(NamedTuple):
    """An element's path relative to the record, its DDL type and its extraction function."""

    path: str
    shape: str
    read: Callable[[Column], Column]


def _first_or_empty(values: Column) -> Column:
    return null_to_empty(F.get(values, 0))


def _doi_texts(ids: Column) -> Column:
    doi_elements = F.filter(ids, lambda item: F.lower(item["@IdType"]) == "doi")
    return F.transform(doi_elements, lambda item: F.lower(own_text(item)))


def pmid(element: Column) -> Column:
    """Parse the PMID; null unless it consists of ASCII digits and fits in a BIGINT."""
    return parse_unsigned_int(own_text(element))


def doi(ids: Column) -> Column:
    """Return the first ID of type DOI in lowercase, or '' if there is none."""
    return _first_or_empty(_doi_texts(ids))


def date_revised(date: Column) -> Column:
    """Parse the revision date. A missing month or day defaults to 1; invalid dates become null."""
    return calendar_date(
        F.concat_ws("-", *[own_text(date[part]) for part in _DATE_PARTS])
    )


def year(issue_date: Column) -> Column:
    """Extract the first four consecutive digits from the issue date, which may be free text."""
    date_text = F.concat_ws(
        " ", *[own_text(issue_date[part]) for part in _ISSUE_DATE_PARTS]
    )
    return F.regexp_extract(date_text, "[0-9]{4}", 0)


def title(element: Column) -> Column:
    """Return the title's direct text, falling back to the highest-priority inline tag with text."""

    def join_texts(
        elements: Column, extract_text: Callable[[Column], Column]
    ) -> Column:
        return join_items(drop_empty_items(F.transform(elements, extract_text)), " ")

    def get_direct_or_italic_text(child: Column) -> Column:
        return _first_or_empty(
            drop_empty_items(F.array(own_text(child), join_texts(child["i"], own_text)))
        )

    direct_text = own_text(element)
    inline_elements = F.array(*[element[tag] for tag in _TITLE_MARKUP])
    fallbacks = F.transform(
        inline_elements,
        lambda children: join_texts(children, get_direct_or_italic_text),
    )
    return F.when(direct_text != "", direct_text).otherwise(
        _first_or_empty(drop_empty_items(fallbacks))
    )


def abstract(sections: Column, separator: str = "") -> Column:
    """Concatenate the abstract's sections in order, excluding text inside inline markup."""
    return join_items(drop_empty_items(F.transform(sections, own_text)), separator)


def grants(items: Column) -> Column:
    """Return the grant IDs, preserving order and duplicates."""
    return drop_empty_items(F.transform(items["GrantID"], own_text))


def is_geographic(descriptor: Column) -> Column:
    """Check whether a MeSH descriptor is geographic."""
    return descriptor["@Type"].eqNullSafe("Geographic")


def mesh(heading_list: Column) -> Column:
    """Return the IDs of the non-geographic MeSH descriptors."""
    descriptors = heading_list["MeshHeading"]["DescriptorName"]
    return drop_empty_items(
        F.filter(descriptors, lambda descriptor: ~is_geographic(descriptor))["@UI"]
    )


def chemicals(items: Column) -> Column:
    """Return the supplementary substance IDs, which start with C (case-insensitive)."""
    return drop_empty_items(
        F.filter(items["NameOfSubstance"]["@UI"], lambda ui: ui.rlike(r"\A[Cc]"))
    )


def location_doi(locations: Column) -> Column:
    """Return the first ``ELocationID`` DOI not marked invalid, or '' if there is none."""
    valid_dois = F.filter(
        locations,
        lambda item: (F.lower(item["@EIdType"]) == "doi")
        & ~item["@ValidYN"].eqNullSafe("N"),
    )
    return F.lower(_first_or_empty(drop_empty_items(F.transform(valid_dois, own_text))))


def cited_dois(bibliographies: Column) -> Column:
    """Return the distinct lowercase DOIs of a record's references."""
    references = F.flatten(F.array_compact(bibliographies["Reference"]))
    ids = F.flatten(F.array_compact(references["ArticleIdList"]["ArticleId"]))
    return F.array_distinct(drop_empty_items(_doi_texts(ids)))


def descriptors(heading_list: Column) -> Column:
    """Return MeSH descriptors as (heading, name, geographic) structs; null if the list is absent."""
    descriptor_structs = F.transform(
        F.array_compact(heading_list["MeshHeading"]["DescriptorName"]),
        lambda descriptor: F.struct(
            null_to_empty(descriptor["@UI"]).alias("heading"),
            own_text(descriptor).alias("name"),
            is_geographic(descriptor).alias("geographic"),
        ),
    )
    return F.when(heading_list.isNotNull(), F.coalesce(descriptor_structs, F.array()))


def _leaf_struct_ddl(names: tuple[str, ...]) -> str:
    return "STRUCT<" + ", ".join(f"{name}: {LEAF_DDL}" for name in names) + ">"


def _struct_array_ddl(fields_ddl: str) -> str:
    return f"ARRAY<STRUCT<{fields_ddl}>>"


def _heading_list_ddl(descriptor_fields_ddl: str) -> str:
    return f"STRUCT<MeshHeading: {_struct_array_ddl(f'DescriptorName: STRUCT<{descriptor_fields_ddl}>')}>"


_ARTICLE_PATH = "MedlineCitation/Article"
_HEADINGS_PATH = "MedlineCitation/MeshHeadingList"
_ARTICLE_IDS_DDL = _struct_array_ddl(f"{TEXT_FRAGMENTS_DDL}, `@IdType`: STRING")
_INLINE_MARKUP_DDL = _struct_array_ddl(
    f"{TEXT_FRAGMENTS_DDL}, i: {_struct_array_ddl(TEXT_FRAGMENTS_DDL)}"
)
_TITLE_DDL = (
    f"STRUCT<{TEXT_FRAGMENTS_DDL}, "
    + ", ".join(f"{tag}: {_INLINE_MARKUP_DDL}" for tag in _TITLE_MARKUP)
    + ">"
)

# The eleven staged fields, in the staged table's column order.
CITATION_FIELDS = {
    "pmid": XmlField("MedlineCitation/PMID", LEAF_DDL, pmid),
    "doi": XmlField("PubmedData/ArticleIdList/ArticleId", _ARTICLE_IDS_DDL, doi),
    "date_revised": XmlField(
        "MedlineCitation/DateRevised", _leaf_struct_ddl(_DATE_PARTS), date_revised
    ),
    "year": XmlField(
        f"{_ARTICLE_PATH}/Journal/JournalIssue/PubDate",
        _leaf_struct_ddl(_ISSUE_DATE_PARTS),
        year,
    ),
    "journal_issn": XmlField(f"{_ARTICLE_PATH}/Journal/ISSN", LEAF_DDL, own_text),
    "journal_title": XmlField(f"{_ARTICLE_PATH}/Journal/Title", LEAF_DDL, own_text),
    "title": XmlField(f"{_ARTICLE_PATH}/ArticleTitle", _TITLE_DDL, title),
    "abstract": XmlField(
        f"{_ARTICLE_PATH}/Abstract/AbstractText",
        _struct_array_ddl(TEXT_FRAGMENTS_DDL),
        abstract,
    ),
    "grants": XmlField(
        f"{_ARTICLE_PATH}/GrantList/Grant",
        _struct_array_ddl(f"GrantID: {LEAF_DDL}"),
        grants,
    ),
    "mesh": XmlField(
        _HEADINGS_PATH, _heading_list_ddl("`@UI`: STRING, `@Type`: STRING"), mesh
    ),
    "chemical": XmlField(
        "MedlineCitation/ChemicalList/Chemical",
        _struct_array_ddl("NameOfSubstance: STRUCT<`@UI`: STRING>"),
        chemicals,
    ),
}

# Fields that are not staged and are read from the XML on demand.
LOCATION_DOI = XmlField(
    f"{_ARTICLE_PATH}/ELocationID",
    _struct_array_ddl(f"{TEXT_FRAGMENTS_DDL}, `@EIdType`: STRING, `@ValidYN`: STRING"),
    location_doi,
)
CITED_DOIS = XmlField(
    "PubmedData/ReferenceList",
    _struct_array_ddl(
        f"Reference: {_struct_array_ddl(f'ArticleIdList: STRUCT<ArticleId: {_ARTICLE_IDS_DDL}>')}"
    ),
    cited_dois,
)
DESCRIPTORS = XmlField(
    _HEADINGS_PATH,
    _heading_list_ddl(f"{TEXT_FRAGMENTS_DDL}, `@UI`: STRING, `@Type`: STRING"),
    descriptors,
)


def citation_fields(*names: str) -> dict[str, XmlField]:
    """Select staged fields by name. Parsing a subset is up to three times faster than parsing all."""
    return {name: CITATION_FIELDS[name] for name in names}
