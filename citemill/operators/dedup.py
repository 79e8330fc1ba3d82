"""Deduplicate citations to the latest row per article or DOI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key

# Rows that match on these columns are duplicates of the same revision.
REVISION_KEY = ("pmid", "source_file", "record_no")

# Sorts an article's revisions from oldest to latest. Undated revisions sort first.
REVISION_ORDER = ("date_revised", "source_file", "record_no")


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts highest by ``order`` for each key, with nulls lowest.

    This uses an aggregation, so each task shuffles one row per key regardless of skew, and it also
    supports streaming DataFrames. The remaining columns break ties, which makes the result
    independent of row order. Select the columns you need first, as every column is shuffled.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    max_per_key = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("_greatest")
    )
    return max_per_key.select(*keys, "_greatest.*").select(*df.columns)


def latest_per_pmid(citations: DataFrame) -> DataFrame:
    """Return the latest revision of each article, with all columns."""
    return keep_max_per_key(citations, ["pmid"], REVISION_ORDER)


def articles(citations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``pmid`` and the given expressions from each article's latest revision.

    Expressions are evaluated before the shuffle, so a flag is shuffled instead of a full abstract.
    """
    revisions = citations.select(
        "pmid", F.struct(*REVISION_ORDER).alias("_recency"), *columns
    )
    return keep_max_per_key(revisions, ["pmid"], ["_recency"]).drop("_recency")


def dedup_by_doi(citations: DataFrame) -> DataFrame:
    """Return the latest full row per lower-cased DOI. Rows without a DOI form a single group."""
    order = ("date_revised", "source_file", "pmid", "record_no")
    return keep_max_per_key(citations.withColumn("doi", doi_key()), ["doi"], order)
