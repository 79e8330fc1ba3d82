"""Parse XML records into typed rows and flag invalid records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.fields import CITATION_FIELDS, RECORD_TAG, XmlField
from citemill.functions.text import is_blank
from citemill.functions.xml import is_sole_element, parse_element, build_struct_ddl

# Rejection reasons, in order of precedence.
EMPTY = "empty"
MALFORMED_XML = "malformed_xml"
BAD_PMID = "bad_pmid"


@lru_cache(maxsize=32)
def _build_parse_expressions(
    fields: tuple[tuple[str, XmlField], ...],
) -> tuple[Column, dict[str, Column]]:
    """Build the expressions that parse ``xml`` and extract each field from the ``parsed`` result.

    Cached because building them takes thousands of JVM calls, too many to repeat per micro-batch.
    """
    schema_ddl = build_struct_ddl({field.path: field.shape for _, field in fields})
    record = F.get(F.col("parsed")[RECORD_TAG], 0)
    field_exprs = {
        name: field.read(reduce(getitem, field.path.split("/"), record))
        for name, field in fields
    }
    return parse_element(F.col("xml"), RECORD_TAG, schema_ddl), field_exprs


def parse_records(
    records: DataFrame, fields: Mapping[str, XmlField] = CITATION_FIELDS
) -> DataFrame:
    """Replace the ``xml`` column with ``pmid``, the given fields, ``reason`` and ``raw``.

    ``reason`` and ``raw`` are null for a valid record; otherwise they hold the rejection reason and
    the raw XML. Produces one output row per input row, without a shuffle.
    """
    parse_expr, field_exprs = _build_parse_expressions(
        tuple({"pmid": CITATION_FIELDS["pmid"], **fields}.items())
    )
    passthrough_columns = [name for name in records.columns if name != "xml"]

    # The explode stops the optimizer from inlining the parse into later filters and projections.
    parsed = records.withColumn("parsed", F.explode(F.array(parse_expr)))

    is_well_formed = is_sole_element(F.col("parsed"), RECORD_TAG)
    reason = (
        F.when(is_well_formed, F.when(F.col("pmid").isNull(), BAD_PMID))
        .when(is_blank("xml"), EMPTY)
        .otherwise(MALFORMED_XML)
    )
    raw = F.when(F.col("reason").isNotNull(), F.make_valid_utf8("xml"))
    validated = parsed.withColumns(field_exprs).withColumn("reason", reason)
    return validated.select(
        *passthrough_columns, *field_exprs, "reason", raw.alias("raw")
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Select the valid rows from the output of ``parse_records``."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "raw")


def select_rejected(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Select ``id_columns``, ``reason`` and ``raw`` for the rows rejected by ``parse_records``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *id_columns, "reason", "raw"
    )


def extract_fields(
    records: DataFrame, fields: Mapping[str, XmlField] = CITATION_FIELDS
) -> DataFrame:
    """Extract ``pmid`` and the given fields from each valid record, keeping its non-XML columns."""
    return select_accepted(parse_records(records, fields))
