"""Metadata coverage reports by flag pattern, year, journal and publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemill.functions.citation import (
    COMPLETENESS_FIELDS,
    doi_prefix,
    flag_totals,
    field_flags,
    has_all,
    year_number,
)
from citemill.functions.text import empty_to_null, null_to_empty
from citemill.operators.dedup import articles
from citemill.operators.sequence import most_frequent_value
from citemill.schemas import FLAGS
from citemill.workspace import pin


def with_grand_total(counts: DataFrame, **labels: str | bool) -> DataFrame:
    """Add the zero grand total, keyed by ``labels``, that a rollup or cube omits on empty input."""
    total_row = counts.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(label).alias(name) for name, label in labels.items()]
    )
    measures = [name for name in counts.columns if name not in labels]
    grouped = counts.unionByName(total_row, allowMissingColumns=True).groupBy(*labels)
    return grouped.agg(*[F.zeroifnull(F.max(name)).alias(name) for name in measures])


def completeness_patterns(published: DataFrame) -> DataFrame:
    """Compute the count and share of published articles for each of the 16 flag combinations."""
    patterns = published.groupBy(*FLAGS).agg(F.count("*").alias("n_articles"))
    total = F.sum("n_articles").over(Window.partitionBy())
    return patterns.withColumn("share", F.col("n_articles") / total)


def completeness_by_year(citations: DataFrame) -> DataFrame:
    """Compute coverage per publication year, including articles not in the published table."""
    fields = ("doi", "abstract", "title", "mesh")
    latest = articles(
        citations, null_to_empty("year").alias("year"), *field_flags(fields)
    )
    return latest.groupBy("year").agg(
        F.count("*").alias("n_articles"),
        *flag_totals(fields),
        F.avg(has_all(fields)).alias("share_complete"),
    )


def completeness_by_journal(citations: DataFrame) -> DataFrame:
    """Compute coverage per journal, with its most frequent title, ranked by incomplete articles."""
    latest = articles(
        citations,
        null_to_empty("journal_issn").alias("journal_issn"),
        empty_to_null("journal_title").alias("journal_title"),
        *field_flags(COMPLETENESS_FIELDS),
    )
    per_title = latest.groupBy("journal_issn", "journal_title").agg(
        F.count("*").alias("n_articles"),
        *flag_totals(COMPLETENESS_FIELDS),
        F.count_if(has_all(COMPLETENESS_FIELDS) == 0).alias("n_incomplete"),
    )
    journals = per_title.groupBy("journal_issn").agg(
        null_to_empty(most_frequent_value("journal_title", "n_articles")).alias(
            "journal_title"
        ),
        *[F.sum(name).alias(name) for name in per_title.columns[2:]],
    )
    journals = pin(journals, "journals")

    # Rank the distinct counts to avoid sorting all journals in a single task. Counts that sum to
    # N have at most sqrt(2N) + 1 distinct values: under half a million for 100 billion articles.
    rank_window = Window.orderBy(F.desc("n_incomplete"))
    ranks = (
        journals.groupBy("n_incomplete")
        .count()
        .select(
            "n_incomplete",
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias("gap_rank"),
        )
    )
    return journals.join(F.broadcast(ranks), "n_incomplete").select(
        *journals.columns, "gap_rank"
    )


def completeness_by_publisher(citations: DataFrame) -> DataFrame:
    """Compute coverage per DOI prefix and decade, with subtotals labelled 'all'."""
    fields = ("abstract", "title", "mesh")
    decade = F.when(
        year_number().isNotNull(), F.concat(F.substring("year", 1, 3), F.lit("0"))
    )
    latest = articles(
        citations,
        F.coalesce(empty_to_null(doi_prefix()), F.lit("none")).alias("prefix"),
        F.coalesce(decade, F.lit("none")).alias("decade"),
        empty_to_null("journal_issn").alias("journal_issn"),
        *field_flags(fields),
    )
    # Pre-aggregate by journal, because the cube expands each input row into four.
    per_journal = latest.groupBy("prefix", "decade", "journal_issn").agg(
        F.count("*").alias("n_articles"), *flag_totals(fields)
    )
    totals = per_journal.cube("prefix", "decade").agg(
        *[F.sum(name).alias(name) for name in per_journal.columns[3:]],
        F.count_distinct("journal_issn").alias("n_journals"),
    )
    return with_grand_total(
        totals.fillna("all", ["prefix", "decade"]), prefix="all", decade="all"
    )


def journal_abstract_drops(
    citations: DataFrame, lookback_years: int = 3, min_articles: int = 3
) -> DataFrame:
    """Compute yearly abstract coverage per journal, flagging drops below half the trailing rate."""
    latest = articles(
        citations,
        "journal_issn",
        year_number().alias("year"),
        *field_flags(["abstract"]),
    )
    yearly = (
        latest.filter((F.col("journal_issn") != "") & F.col("year").isNotNull())
        .groupBy("journal_issn", "year")
        .agg(F.count("*").alias("n_articles"), *flag_totals(["abstract"]))
    )
    window = (
        Window.partitionBy("journal_issn")
        .orderBy("year")
        .rangeBetween(-lookback_years, -1)
    )
    coverage = yearly.select(
        "journal_issn",
        "year",
        "n_articles",
        (F.col("n_abstract") / F.col("n_articles")).alias("share"),
        F.zeroifnull(F.sum("n_articles").over(window)).alias("n_before"),
        (F.sum("n_abstract").over(window) / F.sum("n_articles").over(window)).alias(
            "share_before"
        ),
    )
    has_min_articles = F.least("n_articles", "n_before") >= max(min_articles, 1)
    return coverage.withColumn(
        "dropped", has_min_articles & (F.col("share") < F.col("share_before") / 2)
    )
