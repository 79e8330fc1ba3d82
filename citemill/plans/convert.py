"""Convert tables of individual XML records or legacy all-string rows into staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.functions.fields import CITATION_FIELDS
from citemill.operators.formats import from_legacy
from citemill.operators.records import select_accepted, parse_records, select_rejected
from citemill.operators.skew import SALT, HotKeys
from citemill.schemas import ACCEPTED_RECORD_SCHEMA, REJECTED_RECORD_SCHEMA
from citemill.sinks.parquet import BatchedTable
from citemill.sinks.staging import Staging


class RecordStore:
    """Stores valid XML records as typed rows in ``staged``, and rejected ones in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.staged = BatchedTable(spark, f"{path}/staged", ACCEPTED_RECORD_SCHEMA)
        self.quarantine = BatchedTable(
            spark, f"{path}/quarantine", REJECTED_RECORD_SCHEMA
        )

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Write each record to exactly one table. Reusing a ``batch_id`` overwrites that batch."""
        parsed = parse_records(
            records.select("record_id", "source_file", "xml")
        ).persist()
        try:
            accepted = select_accepted(parsed).select(
                "record_id", *CITATION_FIELDS, "source_file"
            )
            self.staged.append(accepted, batch_id)
            self.quarantine.append(
                select_rejected(parsed, "record_id", "source_file"), batch_id
            )
        finally:
            parsed.unpersist()


def migrate_legacy(legacy: DataFrame, staging: Staging) -> int:
    """Stage legacy all-string rows with typed dates and arrays, and return the row count.

    Row counts per source file are reconciled after the migration; any mismatch raises an error.
    """
    # Compact each small source into one file, and salt large sources so many tasks write them.
    hot_keys = HotKeys.of(legacy, ["source_file"])
    rebalanced = hot_keys.scatter(legacy).hint("rebalance", *hot_keys.key).drop(SALT)
    staging.replace_rows(from_legacy(rebalanced))

    legacy_counts, staged_counts = (
        rows.groupBy("source_file").agg(F.count("*").alias(name))
        for name, rows in (("before", legacy), ("after", staging.citations()))
    )
    is_mismatch = ~F.col("before").eqNullSafe(F.col("after"))
    n_rows, n_mismatches = (
        legacy_counts.join(staged_counts, "source_file", "left")
        .agg(F.sum("before"), F.count_if(is_mismatch))
        .first()
    )
    if n_mismatches:
        raise RuntimeError(
            f"the migration changed the number of rows of {n_mismatches} sources"
        )
    return n_rows or 0
