"""Reports on XML record content outside the eleven staged fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.functions.fields import (
    CITED_DOIS,
    DESCRIPTORS,
    LOCATION_DOI,
    citation_fields,
)
from citemill.functions.text import empty_to_null
from citemill.operators.graph import page_rank
from citemill.operators.identity import select_rows_with_doi
from citemill.operators.records import extract_fields
from citemill.operators.sequence import most_frequent_value
from citemill.operators.skew import salted_join
from citemill.workspace import pin


def recover_missing_dois(records: DataFrame, citations: DataFrame) -> DataFrame:
    """Recover missing DOIs from the electronic location and count other articles claiming each."""
    fields = {**citation_fields("doi"), "recovered_doi": LOCATION_DOI}
    recoverable = (
        extract_fields(records.select("record_id", "xml"), fields)
        .filter((F.col("doi") == "") & (F.col("recovered_doi") != ""))
        .select("record_id", "pmid", F.col("recovered_doi").alias("doi"))
    )
    recoverable = pin(recoverable, "recoverable")

    matches = salted_join(
        select_rows_with_doi(citations),
        recoverable.select("doi").distinct(),
        ["doi"],
        "left_semi",
    )
    claims = pin(matches.distinct(), "claims")
    with_claim_counts = salted_join(recoverable, claims.groupBy("doi").count(), ["doi"])
    own_claims = claims.withColumn("own", F.lit(1))
    return salted_join(
        with_claim_counts, own_claims, ["pmid", "doi"], skew_of=recoverable
    ).select(
        "record_id",
        "pmid",
        F.col("doi").alias("recovered_doi"),
        (F.zeroifnull("count") - F.zeroifnull("own")).alias("n_other_claimants"),
    )


def count_missing_heading_reasons(records: DataFrame) -> DataFrame:
    """Count the records treated as having no headings, by publication year and reason."""
    rows = extract_fields(
        records.select("xml"), {**citation_fields("year"), "descriptors": DESCRIPTORS}
    )
    reason = (
        F.when(F.col("descriptors").isNull(), "no_list")
        .when(F.size("descriptors") == 0, "empty_list")
        .when(F.forall("descriptors", lambda d: d["geographic"]), "only_geographic")
        .when(
            F.forall("descriptors", lambda d: d["geographic"] | (d["heading"] == "")),
            "no_id",
        )
    )
    counts = rows.groupBy("year", reason.alias("reason")).agg(
        F.count("*").alias("n_records")
    )
    return counts.filter(F.col("reason").isNotNull())


def build_heading_vocabulary(records: DataFrame) -> DataFrame:
    """Return each heading ID's most frequent name, name and article counts, and geographic flag."""
    mentions = extract_fields(records.select("xml"), {"descriptors": DESCRIPTORS})
    mentions = mentions.select("pmid", F.inline("descriptors")).filter(
        F.col("heading") != ""
    )

    # Use two grouping sets to count both names and articles while parsing the XML only once.
    grouped_counts = (
        mentions.withColumn("name", empty_to_null("name"))
        .groupingSets(
            [["heading", "name"], ["heading", "pmid"]], "heading", "name", "pmid"
        )
        .agg(F.count("*").alias("n"), F.max("geographic").alias("geographic"))
    )
    return grouped_counts.groupBy("heading").agg(
        most_frequent_value("name", "n").alias("name"),
        F.count("name").alias("n_names"),
        F.count("pmid").alias("n_pmids"),
        F.max("geographic").alias("geographic"),
    )


def resolve_cited_dois(records: DataFrame, published: DataFrame) -> DataFrame:
    """Return each cited DOI with its number of citing articles and its published row, if any."""
    citing = extract_fields(records.select("xml"), {"cited": CITED_DOIS})
    cited = citing.select("pmid", F.explode("cited").alias("doi"))
    counts = cited.groupBy("doi").agg(F.count_distinct("pmid").alias("n_citing"))
    return counts.join(published, "doi", "left")


def compute_citation_rank(records: DataFrame) -> DataFrame:
    """Compute the PageRank of every DOI that cites or is cited by another."""
    citing = extract_fields(
        records.select("xml"), {**citation_fields("doi"), "cited": CITED_DOIS}
    )
    edges = citing.filter(F.col("doi") != "").select(
        "doi", F.explode("cited").alias("target")
    )
    ranks = page_rank(edges.filter(F.col("doi") != F.col("target")).distinct())
    return ranks.toDF("doi", "n_cited_by", "n_cites", "score")
