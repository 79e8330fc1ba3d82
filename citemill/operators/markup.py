"""Reports that need a record's full element tree, in document order and at any depth.

A declared schema cannot express that, so both reports traverse each valid record in Python, one
Arrow batch at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.functions.fields import CITATION_FIELDS
from citemill.functions.text import WHITESPACE_CHARS
from citemill.operators.records import extract_fields

_SECTION_PATH = CITATION_FIELDS["abstract"].path.split("/")
_SECTIONS_TYPE = "ARRAY<STRUCT<label: STRING, full_text: STRING, loses_text: BOOLEAN>>"
_ARROW_SECTIONS_TYPE = pa.list_(
    pa.struct(
        {"label": pa.string(), "full_text": pa.string(), "loses_text": pa.bool_()}
    )
)
_PATH_METRICS = ("n_records", "n_elements", "max_repeats", "n_mixed")


def _select_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``pmid``, the given columns and the XML as ``text`` for each valid record."""
    return extract_fields(
        records.select(*columns, "xml", F.col("xml").alias("text")), {}
    )


def _try_parse(parser: expat.XMLParserType, text: str) -> bool:
    """Parse ``text``, returning False on an Expat error so a bad record does not fail the job."""
    parser.buffer_text = True
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return False
    return True


def _parse_tree(text: str) -> Element | None:
    """Parse XML into a tree without resolving namespaces, preserving tag names as written."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    return builder.close() if _try_parse(parser, text) else None


def _has_content(texts: Iterable[str | None]) -> bool:
    return any(text and text.strip(WHITESPACE_CHARS) for text in texts)


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of records into one row of metrics per element path."""
    for batch in batches:
        metrics = n_records, n_elements, max_repeats, n_mixed = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for text in batch["text"].to_pylist():
            if (root := _parse_tree(text)) is None:
                continue
            paths, stack = [root.tag], [(root.tag, root)]
            max_repeats[root.tag] = 1
            while stack:
                path, parent = stack.pop()
                n_mixed[path] += _has_content(
                    [parent.text, *(child.tail for child in parent)]
                )
                sibling_counts: dict[str, int] = {}
                for child in parent:
                    child_path = f"{path}/{child.tag}"
                    paths.append(child_path)
                    sibling_counts[child_path] = sibling_counts.get(child_path, 0) + 1
                    max_repeats[child_path] = max(
                        max_repeats[child_path], sibling_counts[child_path]
                    )
                    if len(child):
                        stack.append((child_path, child))
            n_elements.update(paths)
            n_records.update(set(paths))
        if n_records:
            columns = [[metric[path] for path in n_records] for metric in metrics]
            yield pa.record_batch(
                [list(n_records), *columns], names=["path", *_PATH_METRICS]
            )


def profile_xml_paths(records: DataFrame) -> DataFrame:
    """Count records, elements, maximum sibling repeats and mixed content per element path.

    The profile shows where the declared schema must allow for an array or inline markup.
    """
    schema = ", ".join(["path STRING", *[f"{name} BIGINT" for name in _PATH_METRICS]])
    batch_metrics = (
        _select_valid_records(records)
        .select("text")
        .mapInArrow(_profile_batches, schema)
    )
    return batch_metrics.groupBy("path").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_elements").alias("n_elements"),
        F.max("max_repeats").alias("max_repeats"),
        F.sum("n_mixed").alias("n_mixed"),
    )


def _parse_sections(text: str) -> list[tuple[str | None, str, bool]]:
    """Extract a record's abstract sections from parser events, without building a tree."""
    parser = expat.ParserCreate()
    path = []
    sections = []

    def handle_text(data: str) -> None:
        _, texts, nested_texts = sections[-1]
        texts.append(data)
        if len(path) > len(_SECTION_PATH) + 1:
            nested_texts.append(data)

    def handle_start_tag(name: str, attributes: dict[str, str]) -> None:
        path.append(name)
        if name == _SECTION_PATH[-1] and path[1:] == _SECTION_PATH:
            sections.append((attributes.get("Label"), [], []))
            parser.CharacterDataHandler = handle_text

    def handle_end_tag(name: str) -> None:
        if name == _SECTION_PATH[-1] and path[1:] == _SECTION_PATH:
            parser.CharacterDataHandler = None
        path.pop()

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_tag,
        handle_end_tag,
    )
    if not _try_parse(parser, text):
        return []
    return [
        (label, "".join(texts).strip(WHITESPACE_CHARS), _has_content(nested_texts))
        for label, texts, nested_texts in sections
    ]


def _parse_sections_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(_parse_sections, texts.to_pylist()), _ARROW_SECTIONS_TYPE)


def extract_abstract_sections(records: DataFrame) -> DataFrame:
    """Return each abstract section's label and full text, and whether staging loses any text."""
    sections = F.arrow_udf(_parse_sections_batch, _SECTIONS_TYPE)("text")
    records = records.filter(F.col("xml").contains(f"<{_SECTION_PATH[-1]}"))
    exploded = _select_valid_records(records, "record_id").select(
        "record_id", "pmid", F.posexplode(sections)
    )
    return exploded.select(
        "record_id", (F.col("pos") + 1).alias("section_no"), "pmid", "col.*"
    )
