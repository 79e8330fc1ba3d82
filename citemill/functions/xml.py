"""Strict parsing of a single XML element with ``from_xml``, reading only the paths in the schema.

``from_xml`` alone is too permissive for ingestion: it ignores content after the first root element,
drops whitespace-only text between inline tags, and matches names case-insensitively in most
sessions. ``parse_element`` works around this by preprocessing the XML, and ``own_text`` extracts
text from the result. Attribute names are prefixed with ``@`` in the schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemill.functions.text import join_items, is_full_match, strip

# Struct field that collects the text nodes between an element's children.
TEXT_FRAGMENTS_DDL = "`#text`: ARRAY<STRING>"

# Schema for an element when only its text is needed.
LEAF_DDL = f"STRUCT<{TEXT_FRAGMENTS_DDL}>"

# Two Unicode noncharacters, which are reserved for internal use. Inserting them before each start
# tag stops the parser from dropping the preceding whitespace.
_PRESERVE_MARKER = "\ufdd0\ufdd1"

# Matches a CDATA section, comment, processing instruction or tag.
_MARKUP_PATTERN = r"""(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""

_DECLARATION_PATTERN = (
    r"""\A<\?xml\s+version\s*=\s*(["'])1\.[0-9]+\1"""
    r"""(?:\s+encoding\s*=\s*(["'])[A-Za-z][\w.-]*\2)?"""
    r"""(?:\s+standalone\s*=\s*(["'])(?:yes|no)\3)?\s*\?>"""
).replace(r"\s", r"[ \t\r\n]")

# The special column names are not valid XML names, so no element or attribute can collide with them.
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "@",
    "valueTag": "#text",
    "columnNameOfCorruptRecord": "#fault",
    "wildcardColName": "#siblings",
}


def build_struct_ddl(types_by_path: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of ``a/b/c`` paths to types."""
    fields: dict[str, str | dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition("/")
        if subpath:
            fields.setdefault(name, {})[subpath] = data_type
        else:
            fields[name] = data_type
    field_ddls = (
        f"`{name}`: {field_type if isinstance(field_type, str) else build_struct_ddl(field_type)}"
        for name, field_type in fields.items()
    )
    return f"STRUCT<{', '.join(field_ddls)}>"


def _has_legal_characters(xml: Column) -> Column:
    """Check the well-formedness rules that Spark's parser skips or enforces inconsistently."""
    has_unmatched_cdata_end = xml.contains("]]>") & F.regexp_replace(
        xml, _MARKUP_PATTERN, " "
    ).contains("]]>")
    has_illegal_chars = xml.contains("\ufffe") | xml.contains("\uffff")
    return F.is_valid_utf8(xml) & ~has_illegal_chars & ~has_unmatched_cdata_end


def _case_variant_pattern(names: Iterable[str]) -> str:
    """Build a regex matching names that differ from one of ``names`` only in case."""
    alternatives = "|".join(sorted(names)) or "(?!)"
    return rf"(?!(?:{alternatives})\b)(?i:{alternatives})"


def _rename_case_variants(xml: Column, field_names: set[str]) -> Column:
    """Rename element and attribute case variants so the parser cannot match ``field_names`` to them."""
    element_pattern = (
        rf"</?{_case_variant_pattern(n for n in field_names if n[0] != '@')}(?=[\s/>])"
    )
    attribute_pattern = (
        rf"\s{_case_variant_pattern(n[1:] for n in field_names if n[0] == '@')}(?=\s*=)"
    )
    outside_quotes = r"""(?=(?:[^"']++|"[^"]*+"|'[^']*+')*+\z)"""

    def rename_in_tag(token: Column) -> Column:
        renamed = F.regexp_replace(
            token,
            rf"\A{element_pattern}|{attribute_pattern}{outside_quotes}",
            "$0.-case",
        )
        return F.when(token.rlike(r"\A<[^!?]"), renamed).otherwise(token)

    tokens = F.regexp_extract_all(xml, F.lit(f"{_MARKUP_PATTERN}|[^<]+|.+"), 0)
    has_case_variants = xml.rlike(element_pattern) | xml.rlike(attribute_pattern)
    return F.when(
        has_case_variants, join_items(F.transform(tokens, rename_in_tag), "")
    ).otherwise(xml)


def parse_element(xml: Column, tag: str, element_ddl: str) -> Column:
    """Parse ``xml`` inside a wrapper element so content outside ``tag`` can be detected."""
    body = F.when(
        xml.startswith("<?xml"), F.regexp_replace(xml, _DECLARATION_PATTERN, "")
    ).otherwise(xml)
    body = _rename_case_variants(
        body, {tag, *re.findall(r"(?<![#\w])(@?\w+)`?:", element_ddl)}
    )
    # Escape markers already in the input by nesting another inside; only the inner one is removed
    # later. Literal replacements are faster than a single regex.
    for old, new in (
        (_PRESERVE_MARKER, _PRESERVE_MARKER.join(_PRESERVE_MARKER)),
        ("<", f"{_PRESERVE_MARKER}<"),
        (f"{_PRESERVE_MARKER}</", "</"),
    ):
        body = F.replace(body, F.lit(old), F.lit(new))
    # Derive the wrapper's tag from a hash of the input so the input cannot close it early.
    digest = F.hex(F.xxhash64(xml))
    wrapped_xml = F.concat(
        F.lit("<e"), digest, F.lit(">"), body, F.lit("</e"), digest, F.lit(">")
    )
    is_parseable = xml.contains(f"<{tag}") & _has_legal_characters(xml)
    schema = f"STRUCT<`{tag}`: ARRAY<{element_ddl}>, `#siblings`: STRING, {TEXT_FRAGMENTS_DDL}, `#fault`: STRING>"
    return F.from_xml(F.when(is_parseable, wrapped_xml), schema, _PARSER_OPTIONS)


def is_sole_element(parsed: Column, tag: str) -> Column:
    """Check whether the parsed XML was exactly one well-formed ``tag`` element. Never null."""
    return (
        F.size(parsed[tag]).eqNullSafe(1)
        & parsed["#fault"].isNull()
        & parsed["#siblings"].isNull()
        & is_full_match(_text_without_markers(parsed), r"\s*")
    )


def _text_without_markers(element: Column) -> Column:
    return F.replace(
        join_items(element["#text"], ""), F.lit(_PRESERVE_MARKER), F.lit("")
    )


def own_text(element: Column) -> Column:
    """Return an element's trimmed direct text, excluding child elements; '' if it is absent."""
    return strip(_text_without_markers(element))
