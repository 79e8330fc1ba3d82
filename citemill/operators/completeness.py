"""The completeness table: one row per article and DOI, saying which metadata the article has.

Every staged row is a *claim* of an article on a DOI. Two rules decide between claims, one row per
DOI and one row per article, and claims without a DOI are never published.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key, presence_flags
from citemill.functions.legacy import legacy_has
from citemill.functions.text import or_empty
from citemill.operators.dedup import REVISION_KEY, keep_greatest
from citemill.operators.skew import lookup
from citemill.schemas import FLAGS
from citemill.workspace import pin

# The greater claim is the newer. The columns after the date only make ties deterministic.
CLAIM_ORDER = ("date_revised", "source_file", "pmid", "doi", *FLAGS)

PUBLISHED_COLUMNS = ("pmid", "doi", *FLAGS)


class RuleOrder(str, Enum):
    """Which of the two deduplication rules is applied first."""

    # An older revision is published when the newest has no DOI or loses it to another article.
    DOI_FIRST = "doi-first"
    # Only an article's newest revision can be published.
    LATEST_FIRST = "latest-first"


def claims(citations: DataFrame, *extra: Column | str) -> DataFrame:
    """Reduce staged rows to their ids, recency and flags, so that no text is ever shuffled."""
    return citations.select(
        "pmid",
        doi_key().alias("doi"),
        "date_revised",
        "source_file",
        *presence_flags(),
        *extra,
    )


def legacy_claims(legacy: DataFrame) -> DataFrame:
    """The claims of rows in the all-text format. Their dates stay text and compare as text."""
    flags = [
        legacy_has(flag.removeprefix("has_")).cast("int").alias(flag) for flag in FLAGS
    ]
    return legacy.select(
        "pmid", doi_key().alias("doi"), "date_revised", "source_file", *flags
    )


def one_per_doi(rows: DataFrame) -> DataFrame:
    """The newest claim on each DOI, '' being one DOI."""
    return keep_greatest(rows, ["doi"], _order_of(rows))


def one_per_pmid(rows: DataFrame) -> DataFrame:
    """The newest claim of each article."""
    return keep_greatest(rows, ["pmid"], _order_of(rows))


def with_doi(rows: DataFrame) -> DataFrame:
    """The claims that name a DOI."""
    return rows.filter(F.col("doi") != "")


def _order_of(rows: DataFrame) -> list[str]:
    """The flags come last in the order, so reports that do not show them may drop them first."""
    return [name for name in CLAIM_ORDER if name in rows.columns]


STAGES = {
    RuleOrder.DOI_FIRST: (one_per_doi, one_per_pmid, with_doi),
    RuleOrder.LATEST_FIRST: (one_per_pmid, with_doi, one_per_doi),
}


def surviving(rows: DataFrame, order: RuleOrder = RuleOrder.DOI_FIRST) -> DataFrame:
    """The claims that pass all rules. Among them, ``pmid`` and ``doi`` are each unique."""
    for stage in STAGES[RuleOrder(order)]:
        rows = stage(rows)
    return rows


def completeness(
    citations: DataFrame, order: RuleOrder = RuleOrder.DOI_FIRST
) -> DataFrame:
    """The completeness table of staged citations."""
    return surviving(claims(citations), order).select(*PUBLISHED_COLUMNS)


def stage_counts(citations: DataFrame) -> DataFrame:
    """The exact number of rows left after each stage, all from one scan."""
    claim = F.struct("date_revised", "source_file", "pmid", doi_key().alias("doi"))
    per_doi = citations.groupBy(doi_key()).agg(
        F.max(claim).alias("claim"), F.count("*").alias("n_rows")
    )
    per_pmid = per_doi.groupBy("claim.pmid").agg(
        F.max("claim").alias("claim"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_dois"),
    )
    totals = per_pmid.agg(
        F.zeroifnull(F.sum("n_rows")).alias("staged"),
        F.zeroifnull(F.sum("n_dois")).alias("one_per_doi"),
        F.count("*").alias("one_per_pmid"),
        F.count_if(F.col("claim.doi") != "").alias("with_doi"),
    )
    return totals.unpivot([], totals.columns, "stage", "n_rows")


def row_fates(citations: DataFrame) -> DataFrame:
    """For every revision, whether it is published and otherwise which rule removed it."""
    staged = claims(citations, "record_no")
    revisions = staged.groupBy(*staged.columns).agg(F.count("*").alias("n_rows"))
    revisions = pin(revisions, "revisions")

    holders = one_per_doi(revisions)
    published = one_per_pmid(holders).select("doi", F.lit(True).alias("is_published"))
    outcomes = holders.select("doi", F.struct(*REVISION_KEY).alias("holder")).join(
        published, "doi", "left"
    )

    has_doi = F.col("doi") != ""
    taken = has_doi & (F.col("holder.pmid") != F.col("pmid"))
    fate = (
        F.when(~has_doi, "no_doi")
        .when(taken, "doi_taken")
        .when(F.col("holder") != F.struct(*REVISION_KEY), "older_same_doi")
        .when(F.col("is_published"), "published")
        .otherwise("older_other_doi")
    )
    return lookup(revisions, outcomes, ["doi"]).select(
        *REVISION_KEY,
        "doi",
        "n_rows",
        fate.alias("fate"),
        F.when(taken, F.col("holder.pmid")).alias("taken_by"),
    )


def unpublished_articles(citations: DataFrame) -> DataFrame:
    """The articles that the published table lacks altogether, each with the reason."""
    rows = claims(citations).drop(*FLAGS)
    ever = rows.groupBy("pmid").agg(F.max(F.col("doi") != "").alias("had_doi"))
    held = (
        one_per_doi(rows)
        .groupBy("pmid")
        .agg(
            F.max(F.col("doi") != "").alias("holds_doi"),
            F.max(F.struct(*_order_of(rows)))["doi"].alias("newest_doi"),
        )
    )
    reason = (
        F.when(~F.col("had_doi"), "never_had_doi")
        .when(F.col("holds_doi"), "newest_without_doi")
        .otherwise("dois_taken")
    )
    absent = ever.join(held, "pmid", "left").filter(or_empty("newest_doi") == "")
    return absent.select("pmid", reason.alias("reason"))


def rule_order_difference(citations: DataFrame) -> DataFrame:
    """The articles that the two rule orders publish differently, with the DOI each gives them."""
    rows = claims(citations).drop(*FLAGS)
    doi_first, latest_first = (
        surviving(rows, order).select("pmid", F.col("doi").alias(order.name.lower()))
        for order in (RuleOrder.DOI_FIRST, RuleOrder.LATEST_FIRST)
    )
    both = doi_first.join(latest_first, "pmid", "full")
    return both.filter(~F.col("doi_first").eqNullSafe(F.col("latest_first")))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn one completeness table into another."""
    values = F.struct("doi", *FLAGS)
    both = old.select("pmid", values.alias("old")).join(
        new.select("pmid", values.alias("new")), "pmid", "full"
    )
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "pmid", change.alias("change"), F.col("old.doi").alias("old_doi"), "new.*"
    )
