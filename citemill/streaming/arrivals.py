"""Streaming jobs that ingest XML files and records and monitor their staged outputs."""

from __future__ import annotations

import itertools
import threading
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from citemill.operators.dedup import keep_max_per_key
from citemill.operators.manifest import (
    choose_sources,
    is_output_file,
    is_xml_file,
    file_stem,
)
from citemill.operators.skew import ensure_parallelism
from citemill.plans.convert import RecordStore
from citemill.plans.ingest import FINGERPRINT, report_on, stage_sources
from citemill.sinks.parquet import KeyedTable
from citemill.sinks.staging import BROKEN, Staging
from citemill.sources.archives import GZIP_SUFFIX
from citemill.sources.folder import list_folder
from citemill.streaming.runner import build_file_stream_reader, merge_batch, start
from citemill.workspace import pin, temporary_pins

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Number of salt buckets per stem when joining input files to their outputs.
_STEM_SALTS = 8


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``file_name`` of each new XML file in ``folder`` without opening the file."""
    reader = build_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_batch
    ).format("binaryFile")
    files_df = reader.option("pathGlobFilter", "*.{xml,xml.gz}").load(folder)
    return files_df.select(F.substring_index("path", "/", -1).alias("file_name"))


def _rescan_sources(spark: SparkSession, folder: str, seen: DataFrame) -> DataFrame:
    """List the source files in ``folder`` that are in ``seen`` or that file streams skip."""
    skipped_by_stream = (F.col("size_bytes") == 0) | F.col("file_name").rlike(r"\A[._]")
    seen_names_df = seen.distinct().withColumn("seen", F.lit(True))
    sources_df = choose_sources(list_folder(spark, folder))
    return sources_df.join(seen_names_df, "file_name", "left").filter(
        F.col("seen") | skipped_by_stream
    )


@temporary_pins()
def sweep_folder(folder: str, staging: Staging) -> None:
    """Rescan ``folder`` and stage files that changed since ingestion or that file streams skip."""
    ledger_df = staging.ledger()
    sources_df = _rescan_sources(staging.spark, folder, ledger_df.select("file_name"))
    pending_df = pin(sources_df.join(ledger_df, FINGERPRINT, "left_anti"), "sources")
    if not pending_df.isEmpty():
        report_on(stage_sources(pending_df, folder, staging, clear_broken=True))


def stage_arrivals(
    arrivals_df: DataFrame,
    folder: str,
    staging: Staging,
    rescan_interval: int = 100,
    writing: threading.Lock | None = None,
) -> DataStreamWriter:
    """Stage each new file in ``folder`` that is the preferred source for its stem.

    Precedence depends on the folder contents, not arrival order: an archive is skipped if its
    uncompressed version exists, and an uncompressed file that arrives later replaces the archive's
    rows. The ledger prevents a retried batch from converting a file twice.

    A normal batch looks up only its own stems and those marked as broken, such as incomplete
    downloads. On the first batch after startup and every ``rescan_interval`` batches, the whole
    folder is listed to find modified files and files that Spark's file stream skips. Changes after
    the last batch are handled by ``sweep_folder``. Each batch holds the ``writing`` lock.
    """
    batch_counter, writing = itertools.count(), writing or threading.Lock()

    def get_candidate_files(batch_df: DataFrame, ledger_df: DataFrame) -> set[str]:
        """Return new files, their uncompressed versions and previous sources, and broken files."""
        new_names = {row.file_name for row in batch_df.collect()}
        same_stem = F.col("source_file").isin(
            [name.partition(".")[0] for name in new_names]
        )
        latest_df = keep_max_per_key(ledger_df, ["source_file"], ["load_no"])
        recheck_df = latest_df.filter(same_stem | (F.col("outcome") == BROKEN)).select(
            "file_name"
        )
        uncompressed_names = {name.removesuffix(GZIP_SUFFIX) for name in new_names}
        return (
            new_names
            | uncompressed_names
            | {row.file_name for row in recheck_df.collect()}
        )

    @temporary_pins()
    def stage_batch(batch_df: DataFrame) -> None:
        ledger_df, stems = staging.ledger(), None
        if next(batch_counter) % rescan_interval == 0:
            sources_df = _rescan_sources(
                staging.spark, folder, batch_df.union(ledger_df.select("file_name"))
            )
        else:
            names = get_candidate_files(batch_df, ledger_df)
            stems = {name.partition(".")[0] for name in names}
            sources_df = choose_sources(list_folder(staging.spark, folder, names))
            ledger_df = ledger_df.filter(F.col("source_file").isin(stems))
        pending_df = pin(
            sources_df.join(ledger_df, FINGERPRINT, "left_anti"), "sources"
        )
        report_on(
            stage_sources(pending_df, folder, staging, clear_broken=True, stems=stems)
        )

    def stage_batch_with_lock(batch_df: DataFrame, _batch_id: int) -> None:
        with writing:
            stage_batch(batch_df)

    return arrivals_df.writeStream.foreachBatch(stage_batch_with_lock)


def follow_folder(
    folder: str,
    staging: Staging,
    checkpoint: str,
    every: str | None = None,
    rescan_period: timedelta = timedelta(minutes=10),
) -> None:
    """Run ``stage_arrivals`` until it finishes, is stopped or is interrupted, then rescan.

    Appending to an existing file does not trigger a batch, so the folder is also rescanned every
    ``rescan_period``. See ``start`` for ``checkpoint`` and ``every``.
    """
    spark = staging.spark
    write_lock = threading.Lock()
    writer = stage_arrivals(
        watch_folder(spark, folder), folder, staging, writing=write_lock
    )

    def rescan_with_lock() -> None:
        with write_lock:
            sweep_folder(folder, staging)

    query = start(spark, writer, checkpoint, every)
    try:
        while not query.awaitTermination(rescan_period.total_seconds()):
            rescan_with_lock()
    except KeyboardInterrupt:
        query.stop()
        rescan_with_lock()
        raise
    finally:
        query.stop()
    rescan_with_lock()


def flatten_records(stream_df: DataFrame, store: RecordStore) -> DataStreamWriter:
    """Append a stream's valid XML records to ``store`` as typed rows and quarantine the rest."""
    return stream_df.writeStream.foreachBatch(
        lambda df, batch_id: store.add(ensure_parallelism(df), batch_id)
    )


def open_overdue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_overdue``, with one row per XML file."""
    schema = (
        "file_name STRING, arrived_at TIMESTAMP, staged_at TIMESTAMP, overdue BOOLEAN"
    )
    return KeyedTable(spark, path, schema, ["file_name"])


def track_overdue(
    inputs_df: DataFrame,
    outputs_df: DataFrame,
    table: KeyedTable,
    sla: timedelta = timedelta(days=1),
) -> DataStreamWriter:
    """Join streams of input and output listings to flag XML files not staged within ``sla``.

    A file is recorded as overdue on arrival and updated once an on-time output is matched. Either
    side may arrive first, so the table is correct whenever the streams end.
    """
    arrivals_df = inputs_df.filter(is_xml_file()).select(
        "file_name",
        file_stem(),
        F.pmod(F.hash("file_name"), F.lit(_STEM_SALTS)).alias("salt"),
        F.col("modified_at").alias("arrived_at"),
    )
    staged_df = outputs_df.filter(is_output_file() & (F.col("size_bytes") > 0)).select(
        file_stem(),
        F.explode(F.sequence(F.lit(0), F.lit(_STEM_SALTS - 1))).alias("salt"),
        F.col("modified_at").alias("staged_at"),
    )
    delay_micros = F.unix_micros("staged_at") - F.unix_micros("arrived_at")
    within_sla = delay_micros.between(0, sla // timedelta(microseconds=1))
    matched_df = arrivals_df.join(staged_df, ["source_file", "salt"]).filter(within_sla)

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.groupBy("file_name", "arrived_at").agg(
            F.min("staged_at").alias("staged_at")
        )
        merge_batch(
            table, files_df.withColumn("overdue", F.col("staged_at").isNull()), batch_id
        )

    return matched_df.unionByName(
        arrivals_df, allowMissingColumns=True
    ).writeStream.foreachBatch(upsert_status)
