"""Reports on the subject headings, substances and grants of each article's latest revision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import (
    COMPLETENESS_FIELDS,
    field_flags,
    has_all,
    headings,
    year_number,
)
from citemill.functions.text import drop_empty_items, empty_to_null
from citemill.operators.dedup import articles
from citemill.operators.sequence import most_frequent_value, top_per_group
from citemill.operators.skew import salted_join
from citemill.session import get_shuffle_partitions
from citemill.workspace import drops_unread_pins, pin

# Maximum number of headings that a single row pairs with the rest of their list.
_PAIRING_STRIDE = 32


def _year_range_aggs() -> list[Column]:
    return [F.min("year").alias("first_year"), F.max("year").alias("last_year")]


def get_top_headings_per_year(citations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` headings per year, with their share of that year's indexed articles."""
    latest = articles(
        citations, year_number().alias("year"), headings().alias("headings")
    )
    indexed = latest.filter(F.col("year").isNotNull() & (F.size("headings") > 0))

    # Append a null sentinel to each array so the same aggregation also counts articles per year.
    heading = F.explode(F.array_append("headings", F.lit(None).cast("string"))).alias(
        "heading"
    )
    counts = indexed.select("year", heading).groupBy("year", "heading").count()
    counts = pin(counts.withColumnRenamed("count", "n_articles"), "heading-counts")

    is_total = F.col("heading").isNull()
    totals = counts.filter(is_total).select(
        "year", F.col("n_articles").alias("n_indexed")
    )
    frequency_order = [F.desc("n_articles"), F.asc("heading")]
    top_headings = top_per_group(counts.filter(~is_total), ["year"], frequency_order, k)
    share = F.col("n_articles") / F.col("n_indexed")
    return top_headings.join(totals, "year").select(
        "year", "position", "heading", "n_articles", share.alias("share")
    )


@drops_unread_pins
def heading_cooccurrence(citations: DataFrame, min_articles: int = 3) -> DataFrame:
    """Return heading pairs that co-occur in at least ``min_articles`` articles, with their lift.

    Pairs are generated within each article's list, never across articles, so the cost of a common
    heading is linear in its article count. Identical lists are processed once, and long lists are
    split into chunks that are distributed across tasks.
    """
    latest = articles(citations, F.sort_array(headings()).alias("headings"))
    list_counts = pin(
        latest.filter(F.size("headings") > 0).groupBy("headings").count(),
        "heading-lists",
    )
    n_indexed = list_counts.agg(F.sum("count").cast("double")).scalar()
    heading_counts = (
        list_counts.withColumn("heading", F.explode("headings"))
        .groupBy("heading")
        .sum("count")
    )

    n_headings = F.size("headings")
    chunks = (
        list_counts.withColumn(
            "start", F.explode(F.sequence(F.lit(1), n_headings, F.lit(_PAIRING_STRIDE)))
        )
        .select(F.slice("headings", "start", n_headings).alias("headings"), "count")
        .repartition(get_shuffle_partitions(citations.sparkSession), "headings")
    )
    heading_a = F.posexplode(F.slice("headings", 1, _PAIRING_STRIDE)).alias(
        "place", "heading_a"
    )
    heading_b = F.explode(F.slice("headings", F.col("place") + 2, n_headings)).alias(
        "heading_b"
    )
    pairs = (
        chunks.select("*", heading_a)
        .select("heading_a", heading_b, "count")
        .groupBy("heading_a", "heading_b")
        .agg(F.sum("count").alias("n_both"))
        .filter(F.col("n_both") >= min_articles)
    )
    pairs = pin(pairs, "heading-pairs")
    for side in ("a", "b"):
        pairs = salted_join(
            pairs,
            heading_counts.toDF(f"heading_{side}", f"n_{side}"),
            [f"heading_{side}"],
        )

    lift = F.col("n_both") * n_indexed / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select(
        "heading_a", "heading_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def build_chemical_profiles(citations: DataFrame) -> DataFrame:
    """Return article and journal counts, year range and top co-occurring heading per substance."""
    latest = articles(
        citations,
        F.array_distinct(
            F.transform(drop_empty_items("chemical"), lambda ui: F.upper(ui))
        ).alias("ids"),
        empty_to_null("journal_issn").alias("journal_issn"),
        year_number().alias("year"),
        headings().alias("headings"),
    )
    mentions = pin(latest.filter(F.size("ids") > 0), "substances")
    mentions = mentions.withColumn("substance", F.explode("ids"))

    profiles = mentions.groupBy("substance").agg(
        F.count("*").alias("n_articles"),
        F.count_distinct("journal_issn").alias("n_journals"),
        *_year_range_aggs(),
    )
    top_headings = (
        mentions.select("substance", F.explode("headings").alias("heading"))
        .groupBy("substance", "heading")
        .count()
        .groupBy("substance")
        .agg(
            most_frequent_value("heading", "count").alias("top_heading"),
            F.max("count").alias("n_top_heading"),
        )
    )
    return profiles.join(top_headings, "substance", "left").fillna(0, ["n_top_heading"])


def normalize_grant_id(grant_id: Column | str) -> Column:
    """Uppercase a grant ID and remove spaces and hyphens, so that its spelling variants match."""
    return F.translate(F.upper(grant_id), " -", "")


def summarize_grant_output(citations: DataFrame) -> DataFrame:
    """Return each grant's year range and counts of articles, ID variants and complete articles."""
    latest = articles(
        citations,
        "grants",
        year_number().alias("year"),
        *field_flags(COMPLETENESS_FIELDS),
    )
    mentions = (
        latest.withColumn("spellings", F.array_distinct(drop_empty_items("grants")))
        .withColumn(
            "keys",
            F.transform("spellings", lambda grant_id: normalize_grant_id(grant_id)),
        )
        .select("*", F.posexplode("keys").alias("place", "grant_key"))
        .filter(F.col("grant_key") != "")
    )
    # Count only an article's first mention of each grant, to avoid a distinct count of articles.
    is_first = F.array_position("keys", F.col("grant_key")) == F.col("place") + 1
    return mentions.groupBy("grant_key").agg(
        F.count_if(is_first).alias("n_articles"),
        F.count_distinct(F.get("spellings", "place")).alias("n_spellings"),
        F.count_if(is_first & (has_all(COMPLETENESS_FIELDS) == 1)).alias("n_complete"),
        *_year_range_aggs(),
    )
