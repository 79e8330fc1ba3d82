"""Streaming jobs that process staged revisions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from citemill.functions.citation import COMPLETENESS_FIELDS, flag_totals, field_flags
from citemill.operators.completeness import claims
from citemill.operators.dedup import REVISION_KEY, latest_per_pmid
from citemill.operators.identity import KnownArticles
from citemill.plans.incremental import LiveCompleteness
from citemill.schemas import FLAGS
from citemill.sinks.parquet import BatchedTable, KeyedTable
from citemill.streaming.runner import merge_batch
from citemill.workspace import pin, temporary_pins

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(REVISION_KEY)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = keys.group_by(REVISION_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].combine_chunks())


def deduplicate_revisions(stream_df: DataFrame) -> DataFrame:
    """Deduplicate revisions, no matter how often or how late they are redelivered.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    shuffled to one task. Deduplicating within each Arrow batch first avoids that skew.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(REVISION_KEY)
    )


def append_deduplicated(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append the first occurrence of each revision to the Parquet table at ``path``."""
    return (
        deduplicate_revisions(stream_df)
        .writeStream.format("parquet")
        .option("path", path)
    )


def open_latest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``track_latest`` table: IDs, revision ordering columns and flags per article."""
    schema = "pmid BIGINT, doi STRING, date_revised DATE, source_file STRING, record_no BIGINT"
    return KeyedTable(
        spark, path, ", ".join([schema, *[f"{f} INT" for f in FLAGS]]), ["pmid"]
    )


def track_latest(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the latest revision seen so far for each article in a micro-batch."""
    latest_df = latest_per_pmid(claims(stream_df, "record_no"))
    return latest_df.writeStream.outputMode("update").foreachBatch(
        partial(merge_batch, table)
    )


def open_daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of counts per ``sent_day`` maintained by ``track_daily_completeness``."""
    count_columns = [
        f"n_{name} BIGINT" for name in ("revisions", *COMPLETENESS_FIELDS, "old")
    ]
    return KeyedTable(
        spark, path, ", ".join(["sent_day DATE", *count_columns]), ["sent_day"]
    )


def track_daily_completeness(
    stream_df: DataFrame, table: KeyedTable, old_after_days: int = 30
) -> DataStreamWriter:
    """Count distinct revisions and populated fields per UTC send date, including late rows."""
    sent_day = F.date_from_unix_date(
        F.floor(F.unix_micros("sent_at") / _MICROS_PER_DAY)
    )
    columns = (
        sent_day.alias("sent_day"),
        "date_revised",
        *field_flags(COMPLETENESS_FIELDS),
    )
    daily_df = (
        deduplicate_revisions(stream_df.select(*REVISION_KEY, *columns))
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("n_revisions"),
            *flag_totals(COMPLETENESS_FIELDS),
            F.count_if(F.datediff("sent_day", "date_revised") > old_after_days).alias(
                "n_old"
            ),
        )
    )
    return daily_df.writeStream.outputMode("update").foreachBatch(
        partial(merge_batch, table)
    )


def track_completeness(
    stream_df: DataFrame, table: LiveCompleteness
) -> DataStreamWriter:
    """Apply each micro-batch, including deletes, to an already initialized completeness table."""
    return stream_df.writeStream.foreachBatch(lambda batch_df, _: table.apply(batch_df))


def open_classification_table(spark: SparkSession, path: str) -> BatchedTable:
    """Return the table that ``classify_updates`` appends to."""
    key_schema = "pmid BIGINT, source_file STRING, record_no BIGINT"
    return BatchedTable(
        spark, path, f"{key_schema}, verdict STRING, doi_conflict BOOLEAN"
    )


def classify_updates(
    stream_df: DataFrame, known_articles: KnownArticles, table: BatchedTable
) -> DataStreamWriter:
    """Classify each distinct revision against a static set of articles and append the result."""

    @temporary_pins()
    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(known_articles.classify(pin(batch_df, "revisions")), batch_id)

    revisions_df = deduplicate_revisions(
        stream_df.select(*REVISION_KEY, "date_revised", "doi")
    )
    return revisions_df.writeStream.foreachBatch(classify_batch)
