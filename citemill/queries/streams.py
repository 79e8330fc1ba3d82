"""Queries that run each streaming job to completion over a table replayed in micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.functions.citation import has_value
from citemill.operators.formats import lists_as_text
from citemill.operators.identity import KnownArticles
from citemill.operators.manifest import is_xml_file
from citemill.plans.convert import RecordStore
from citemill.plans.incremental import LiveCompleteness
from citemill.queries import inputs
from citemill.schemas import ARRIVAL_SCHEMA, SENT_REVISION_SCHEMA
from citemill.sinks.parquet import read_if_present
from citemill.streaming import arrivals, revisions
from citemill.streaming.runner import REPLAY_BATCHES, run_available_now
from citemill.workspace import new_folder


def _read_update_stream(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.read_table_stream(spark, tables, "citation_updates")


def stream_ingest_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Stage sources as they arrive in the download folder and return a summary per source."""
    folder = inputs.restore_download_folder(spark, tables)
    staging = inputs.new_staging(spark)
    n_files = inputs.read_download_listing(spark, tables).filter(is_xml_file()).count()
    file_stream = arrivals.watch_folder(
        spark, folder, max(math.ceil(n_files / REPLAY_BATCHES), 1)
    )
    run_available_now(spark, arrivals.stage_arrivals(file_stream, folder, staging))
    arrivals.sweep_folder(folder, staging)
    return (
        staging.citations()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("pmid").alias("n_pmids"),
            F.count_if(has_value("doi")).alias("n_doi"),
            F.max("date_revised").alias("last_revised"),
        )
    )


def stream_flatten_records(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the XML record stream into staged rows, quarantining invalid records."""
    store = RecordStore(spark, new_folder(spark, "records"))
    run_available_now(
        spark,
        arrivals.flatten_records(
            inputs.read_table_stream(spark, tables, "xml_records"), store
        ),
    )
    return lists_as_text(store.staged.read())


def stream_overdue_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Match incoming XML files to outputs and flag files with no output within a day as overdue."""
    table = arrivals.open_overdue_table(spark, new_folder(spark, "overdue"))
    downloads = inputs.read_table_stream(spark, tables, "landing_files", ARRIVAL_SCHEMA)
    outputs = inputs.read_table_stream(spark, tables, "staged_files")
    run_available_now(spark, arrivals.track_overdue(downloads, outputs, table))
    return table.read()


def stream_drop_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the update stream so that redelivered revisions are stored only once."""
    path = new_folder(spark, "revisions")
    run_available_now(
        spark, revisions.append_deduplicated(_read_update_stream(spark, tables), path)
    )
    return lists_as_text(read_if_present(spark, path, SENT_REVISION_SCHEMA))


def stream_latest_per_pmid(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of each article's latest revision from the update stream."""
    table = revisions.open_latest_table(spark, new_folder(spark, "latest"))
    run_available_now(
        spark, revisions.track_latest(_read_update_stream(spark, tables), table)
    )
    return table.read()


def stream_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the staged rows, then incrementally update the table as revisions arrive."""
    table = LiveCompleteness(spark, new_folder(spark, "completeness"))
    table.start(inputs.citations(spark, tables))
    run_available_now(
        spark, revisions.track_completeness(_read_update_stream(spark, tables), table)
    )
    return table.read()


def stream_daily_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Track the update stream's revision counts and metadata coverage by date sent."""
    table = revisions.open_daily_table(spark, new_folder(spark, "daily"))
    run_available_now(
        spark,
        revisions.track_daily_completeness(_read_update_stream(spark, tables), table),
    )
    return table.read()


def stream_classify_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Classify incoming revisions as new, newer or stale, and flag DOIs used by other articles."""
    table = revisions.open_classification_table(spark, new_folder(spark, "verdicts"))
    known_articles = KnownArticles(inputs.citations(spark, tables))
    run_available_now(
        spark,
        revisions.classify_updates(
            _read_update_stream(spark, tables), known_articles, table
        ),
    )
    return table.read()
