"""Approximate queries based on sketches, samples and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citemill.models import headings, indexing, linkage, topics, years
from citemill.operators import sketches
from citemill.queries import inputs
from citemill.workspace import new_folder


def approx_distinct_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct article and DOI counts, per year and overall, to preview deduplication."""
    return sketches.distinct_id_estimates(inputs.citations(spark, tables))


def approx_abstract_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of abstract length per journal."""
    return sketches.abstract_length_quantiles(inputs.citations(spark, tables))


def approx_frequent_headings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent headings in the staged rows, with approximate counts."""
    return sketches.estimate_frequent_headings(inputs.citations(spark, tables))


def approx_known_dois(spark: SparkSession, tables: str) -> DataFrame:
    """Check which DOIs in the updates may already be staged, using a persisted Bloom filter."""
    doi_filter = sketches.DoiFilter(new_folder(spark, "doi-filter"))
    return doi_filter.build(inputs.citations(spark, tables)).screen(
        inputs.read_updates(spark, tables)
    )


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible stratified sample of 25 articles per pattern of missing metadata."""
    return sketches.draw_review_sample(inputs.citations(spark, tables))


def suggest_headings(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest five headings for each unindexed or held-out article, using only its text."""
    return headings.suggest_headings(inputs.citations(spark, tables)).rows


def impute_year(spark: SparkSession, tables: str) -> DataFrame:
    """Impute the publication year where it is missing, invalid or held out."""
    return years.impute_year(inputs.citations(spark, tables)).rows


def predict_heading_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that an article with no initial headings is assigned some later."""
    return indexing.predict_heading_gain(inputs.citations(spark, tables)).rows


def topic_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metadata coverage per topic, with topics learned from titles and abstracts."""
    return topics.topic_completeness(inputs.citations(spark, tables))


def link_articles_without_doi(spark: SparkSession, tables: str) -> DataFrame:
    """Use record linkage to find articles without a DOI that duplicate another article."""
    return linkage.link_articles_without_doi(inputs.citations(spark, tables)).rows
