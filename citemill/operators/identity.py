"""Entity resolution: link related identifiers that key-based deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key, has_value
from citemill.functions.text import empty_to_null, words
from citemill.operators.dedup import REVISION_KEY, REVISION_ORDER, articles
from citemill.operators.graph import connected_components, greedy_matching
from citemill.operators.sequence import most_frequent_value
from citemill.operators.skew import salted_join
from citemill.workspace import drops_unread_pins, pin


def select_rows_with_doi(citations: DataFrame, *columns: str) -> DataFrame:
    """Select ``pmid``, lower-cased ``doi`` and the given columns from rows that have a DOI."""
    return citations.filter(has_value("doi")).select(
        "pmid", doi_key().alias("doi"), *columns
    )


def get_pmid_range_per_doi(citations: DataFrame) -> DataFrame:
    """Return the min and max PMID per DOI over all revisions. They differ if the DOI is shared."""
    pmid_bounds = F.min("pmid").alias("min_pmid"), F.max("pmid").alias("max_pmid")
    return select_rows_with_doi(citations).groupBy("doi").agg(*pmid_bounds)


def find_shared_doi_conflicts(citations: DataFrame) -> DataFrame:
    """Find DOIs ever used by multiple articles and count the latest revisions still using each."""
    shared_dois = (
        select_rows_with_doi(citations, "date_revised")
        .groupBy("doi")
        .agg(
            F.count_distinct("pmid").alias("n_pmids"),
            F.min("pmid").alias("min_pmid"),
            F.max("pmid").alias("max_pmid"),
            F.max("date_revised").alias("last_revised"),
        )
        .filter(F.col("n_pmids") > 1)
    )
    current_counts = articles(citations, doi_key().alias("doi")).groupBy("doi").count()
    return shared_dois.join(current_counts, "doi", "left").select(
        "doi",
        "n_pmids",
        F.zeroifnull("count").alias("n_current"),
        *shared_dois.columns[2:],
    )


def find_duplicate_title_groups(citations: DataFrame, min_words: int = 4) -> DataFrame:
    """Find articles with the same year and normalised title as another article."""
    latest = articles(citations, "title", "year", empty_to_null(doi_key()).alias("doi"))
    titles = (
        latest.withColumn("words", words("title"))
        .filter(has_value("year") & (F.size("words") >= min_words))
        .select("pmid", "doi", "year", F.concat_ws(" ", "words").alias("title"))
    )
    titles = pin(titles, "titles")
    groups = titles.groupBy("title", "year").agg(
        F.min("pmid").alias("group_pmid"),
        F.count("*").alias("group_size"),
        F.count_distinct("doi").alias("n_dois"),
    )
    duplicates = salted_join(
        titles, groups.filter(F.col("group_size") > 1), ["title", "year"], "inner"
    )
    return duplicates.select("pmid", "group_pmid", "group_size", "n_dois")


@drops_unread_pins
def identity_clusters(citations: DataFrame) -> DataFrame:
    """Cluster articles that are transitively linked by a shared DOI in any revision.

    Articles are linked to their DOI's minimum PMID rather than pairwise, and only shared DOIs enter
    the graph, so connected components runs on a small fraction of the dataset.
    """
    pmid_doi_pairs = select_rows_with_doi(citations)
    pmid_ranges = pin(get_pmid_range_per_doi(citations), "claimants")
    shared_dois = pmid_ranges.filter(F.col("min_pmid") != F.col("max_pmid"))
    edges = salted_join(pmid_doi_pairs, shared_dois, ["doi"], "inner").select(
        "pmid", "min_pmid"
    )
    components = connected_components(edges).toDF("pmid", "component")

    # Each DOI belongs to exactly one cluster, so count it once, under its minimum PMID.
    doi_counts = citations.select("pmid", F.lit(0).alias("n_dois")).union(
        pmid_ranges.select("min_pmid", F.lit(1))
    )
    members = (
        doi_counts.groupBy("pmid")
        .agg(F.sum("n_dois").alias("n_dois"))
        .join(components, "pmid", "left")
        .select("pmid", F.coalesce("component", "pmid").alias("cluster_pmid"), "n_dois")
    )
    members = pin(members, "members")
    cluster_sizes = members.groupBy("cluster_pmid").agg(
        F.count("*").alias("n_pmids"), F.sum("n_dois").alias("n_dois")
    )
    members_with_sizes = salted_join(
        members.drop("n_dois"), cluster_sizes, ["cluster_pmid"]
    )
    return members_with_sizes.select("pmid", "cluster_pmid", "n_pmids", "n_dois")


def match_pmid_doi(citations: DataFrame) -> DataFrame:
    """Match articles to DOIs one-to-one, preferring the latest candidates.

    Unlike the two-pass deduplication, if a DOI's latest article is matched to another DOI, the DOI
    falls back to its next candidate instead of being dropped.
    """
    candidates = select_rows_with_doi(citations, "date_revised", "source_file")
    return greedy_matching(
        candidates, "pmid", "doi", ("date_revised", "source_file", "pmid", "doi")
    )


def recover_missing_issns(citations: DataFrame) -> DataFrame:
    """Impute missing ISSNs with the most frequent ISSN for the article's journal name.

    Names are normalised to their words. ``share`` is the chosen ISSN's fraction of the articles
    with that name and any ISSN, so it is low when several journals have the same name.
    """
    journal_name = F.concat_ws(" ", words("journal_title")).alias("name")
    latest = articles(
        citations, journal_name, empty_to_null("journal_issn").alias("issn")
    )
    with_journal = pin(latest.filter(F.col("name") != ""), "journal-names")
    issn_counts = with_journal.dropna(subset="issn").groupBy("name", "issn").count()
    issn_lookup = issn_counts.groupBy("name").agg(
        most_frequent_value("issn", "count").alias("recovered_issn"),
        F.max("count").alias("n_supporting"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    missing_issn = with_journal.filter(F.col("issn").isNull()).select("pmid", "name")
    return salted_join(missing_issn, issn_lookup, ["name"], "inner").drop("name")


class KnownArticles:
    """Lookup tables for classifying incoming revisions, materialised once from existing data."""

    def __init__(self, citations: DataFrame) -> None:
        latest_revision = F.max(F.struct(*REVISION_ORDER)).alias("newest")
        self._newest = pin(citations.groupBy("pmid").agg(latest_revision), "newest")
        self._claimants = pin(get_pmid_range_per_doi(citations), "claimants")

    def classify(self, revisions: DataFrame) -> DataFrame:
        """Classify each revision as new, newer or stale, and flag DOIs used by another article."""
        incoming = revisions.select("pmid", *REVISION_ORDER, doi_key().alias("doi"))
        enriched = incoming
        for key, lookup in (("pmid", self._newest), ("doi", self._claimants)):
            # Semi-join the lookup table first so that a small batch's keys can be broadcast.
            filtered_lookup = lookup.join(
                incoming.select(key).distinct(), key, "left_semi"
            )
            enriched = salted_join(enriched, filtered_lookup, [key], skew_of=incoming)
        status = (
            F.when(F.col("newest").isNull(), "new")
            .when(F.struct(*REVISION_ORDER) > F.col("newest"), "newer")
            .otherwise("stale")
        )
        has_other_pmid = (F.col("min_pmid") != F.col("pmid")) | (
            F.col("max_pmid") != F.col("pmid")
        )
        has_conflict = (F.col("min_pmid").isNotNull() & has_other_pmid).alias(
            "doi_conflict"
        )
        return enriched.select(*REVISION_KEY, status.alias("verdict"), has_conflict)
