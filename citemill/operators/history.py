"""Track and merge changes across article revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemill.functions.citation import (
    COMPLETENESS_FIELDS,
    doi_key,
    field_flags,
    has_value,
    headings,
)
from citemill.functions.legacy import legacy_has_value
from citemill.functions.text import join_items, join_matching_names, null_to_empty
from citemill.operators.dedup import REVISION_ORDER, keep_max_per_key
from citemill.operators.sequence import with_neighbours


def build_revision_history(citations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each revision's number, validity range and changed fields.

    Long fields are compared by SHA-256 hash to avoid shuffling their text.
    """
    long_fields = {
        "title": null_to_empty("title"),
        "abstract": null_to_empty("abstract"),
        "mesh": F.to_json(F.sort_array(headings())),
    }
    content = F.struct(
        doi_key().alias("doi"),
        null_to_empty("year").alias("year"),
        *[F.unhex(F.sha2(text, 256)).alias(name) for name, text in long_fields.items()],
    )
    revisions = citations.select(
        "pmid", *REVISION_ORDER, content.alias("content")
    ).distinct()
    ordered = with_neighbours(
        revisions,
        "pmid",
        REVISION_ORDER,
        preceding=F.col("content"),
        following=F.struct("date_revised"),
    )
    changed_fields = join_matching_names(
        {
            name: F.col("content")[name] != F.col("preceding")[name]
            for name in ("doi", "year", *long_fields)
        }
    )
    return ordered.select(
        "pmid",
        F.col("position").cast("int").alias("revision_no"),
        "source_file",
        "record_no",
        F.col("date_revised").alias("valid_from"),
        F.col("following.date_revised").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
        F.when(F.col("position") > 1, changed_fields).alias("changed"),
    )


def coalesce_revisions(citations: DataFrame) -> DataFrame:
    """Return the latest non-empty value of each field per article, in a single aggregation."""
    values = {
        "doi": doi_key(),
        "year": F.col("year"),
        "title": F.col("title"),
        "abstract": F.col("abstract"),
        "mesh": join_items("mesh", "|"),
    }
    recency = F.struct(*REVISION_ORDER).alias("recency")
    latest_values = citations.groupBy("pmid").agg(
        F.max(recency).alias("newest"),
        *[
            F.max(
                F.when(has_value(name), F.struct(recency, value.alias("value")))
            ).alias(name)
            for name, value in values.items()
        ],
    )
    recovered_flags = [F.col(name)["recency"] < F.col("newest") for name in values]
    return latest_values.select(
        "pmid",
        *[null_to_empty(F.col(name)["value"]).alias(name) for name in values],
        sum(F.when(flag, 1).otherwise(0) for flag in recovered_flags).alias(
            "n_recovered"
        ),
    )


def compute_completeness_as_of(citations: DataFrame) -> DataFrame:
    """Count known articles and their populated fields as of the end of each revision year.

    Keeping each article's last revision per year limits window partitions to one row per year.
    A running sum of the deltas computes all years at once, without joining rows to years.
    """
    latest_per_year = keep_max_per_key(
        citations.select(
            "pmid",
            F.year("date_revised").alias("as_of_year"),
            *REVISION_ORDER,
            F.lit(1).alias("has_articles"),
            *field_flags(COMPLETENESS_FIELDS),
        ),
        ["pmid", "as_of_year"],
        REVISION_ORDER,
    )
    measures = ("articles", *COMPLETENESS_FIELDS)
    article_window = Window.partitionBy("pmid").orderBy("as_of_year")
    deltas = latest_per_year.select(
        "as_of_year",
        *[
            (
                F.col(f"has_{name}") - F.lag(f"has_{name}", 1, 0).over(article_window)
            ).alias(name)
            for name in measures
        ],
    )
    per_year = deltas.groupBy("as_of_year").agg(
        *[F.sum(name).alias(name) for name in measures]
    )

    # Undated revisions have a null year, which sorts first, so they count in every year.
    cumulative_window = Window.orderBy("as_of_year")
    totals = [
        F.sum(name).over(cumulative_window).alias(f"n_{name}") for name in measures
    ]
    return per_year.select("as_of_year", *totals).filter(
        F.col("as_of_year").isNotNull()
    )


def compare_loads(legacy: DataFrame, citations: DataFrame) -> DataFrame:
    """Report whether each article in a legacy load is missing, or which fields it lost or gained."""
    legacy_flags = legacy.groupBy("pmid").agg(
        F.struct(
            *[F.max(legacy_has_value(name)).alias(name) for name in COMPLETENESS_FIELDS]
        ).alias("old")
    )
    current_flags = citations.groupBy("pmid").agg(
        F.struct(
            *[F.max(has_value(name)).alias(name) for name in COMPLETENESS_FIELDS]
        ).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    lost = join_matching_names(
        {name: old[name] & ~new[name] for name in COMPLETENESS_FIELDS}
    )
    gained = join_matching_names(
        {name: new[name] & ~old[name] for name in COMPLETENESS_FIELDS}
    )
    status = F.when(new.isNull(), "gone").when(old == new, "same").otherwise("changed")
    return legacy_flags.join(current_flags, "pmid", "left").select(
        "pmid",
        status.alias("status"),
        F.when(new.isNotNull(), lost).alias("lost"),
        F.when(new.isNotNull(), gained).alias("gained"),
    )
