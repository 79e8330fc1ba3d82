"""Maintain a full-record mirror of the collection by replaying the source files.

Sources apply in file stem order: each adds its records, then deletes the articles on its deletion
lists. The replay needs no iteration, because a row is retained if and only if its source sorts
after the last source that withdraws its article. The result is therefore independent of when, or
in which run, a source arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.operators.dedup import REVISION_ORDER, keep_max_per_key
from citemill.operators.manifest import choose_sources
from citemill.operators.skew import salted_join
from citemill.plans.ingest import FINGERPRINT, IngestReport, stage_and_report
from citemill.plans.timing import StageTimes
from citemill.sinks.parquet import FolderSink
from citemill.sinks.staging import Staging
from citemill.sources.folder import list_folder
from citemill.workspace import pin, materialize_with_metric, temporary_pins


def replay_revisions(
    revisions: DataFrame, withdrawals: DataFrame, base: DataFrame | None
) -> DataFrame:
    """Return the latest non-withdrawn revision of each article, with the columns of ``revisions``.

    ``withdrawals`` contains (source_file, pmid) rows. Rows in ``base`` are treated as preceding all
    ``revisions``, regardless of ``source_file``: any withdrawal deletes them, and they lose ties.

    ``base`` is scanned once and never joined. Instead, each withdrawn article gets a tombstone row
    that ranks above its rows in ``base`` and below any revisions that reinstate it.
    """
    latest_withdrawals = withdrawals.groupBy("pmid").agg(
        F.max("source_file").alias("withdrawn_by")
    )
    latest_withdrawals = pin(latest_withdrawals.dropna(), "withdrawn")

    true_lit = F.lit(True)
    false_lit = F.lit(False)
    was_withdrawn = F.col("withdrawn_by").isNotNull()
    candidates = (
        salted_join(revisions, latest_withdrawals, ["pmid"])
        .filter(~was_withdrawn | (F.col("source_file") > F.col("withdrawn_by")))
        .withColumns({"was_withdrawn": was_withdrawn, "delivered": true_lit})
        .drop("withdrawn_by")
    )
    if base is not None:
        base_rows = base.select(*revisions.columns).withColumns(
            {"was_withdrawn": false_lit, "delivered": false_lit}
        )
        tombstones = latest_withdrawals.select("pmid", true_lit.alias("was_withdrawn"))
        candidates = candidates.unionByName(base_rows).unionByName(
            tombstones, allowMissingColumns=True
        )

    latest = keep_max_per_key(
        candidates, ["pmid"], ["was_withdrawn", *REVISION_ORDER, "delivered"]
    )
    is_tombstone = F.col("delivered").isNull()
    return latest.filter(~is_tombstone).drop("was_withdrawn", "delivered")


@dataclass(frozen=True)
class MirrorReport:
    """Result of a mirror update: the outcome per source and the duration per stage in seconds."""

    sources: IngestReport
    seconds: dict[str, float]


class Mirror:
    """Manages the ``articles`` table under ``path`` and the ``staging`` area it is built from.

    Both records and deletion lists are staged, so source files can be deleted after conversion.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.staging = Staging(spark, f"{path}/staging", keeps_withdrawals=True)
        self._table = FolderSink(f"{path}/articles", files=None)

    def update(self, folder: str, base: DataFrame | None = None) -> MirrorReport:
        """Stage the pending sources in ``folder``, then replay all staged sources over ``base``.

        Corrupt sources remain pending. If the update fails, the previous table remains readable.
        """
        timer = StageTimes()
        with timer.stage("staging"):
            ingest_report = self._stage(folder)
        with timer.stage("replaying"), temporary_pins():
            superseded, n_superseded = materialize_with_metric(
                self._displaced(), "displaced", F.count("*")
            )
            revisions, withdrawals = (
                self.staging.citations(),
                self.staging.withdrawals(),
            )
            if n_superseded:
                revisions, withdrawals = (
                    df.join(superseded, "source_file", "left_anti").select(*df.columns)
                    for df in (revisions, withdrawals)
                )
            self._table.replace(replay_revisions(revisions, withdrawals, base))
        return MirrorReport(ingest_report, timer.seconds)

    def read(self) -> DataFrame:
        """Return one row per article, with all fields, its source file and its record number."""
        return self._table.read(self.spark)

    def _converted_names(self) -> DataFrame:
        return self.staging.finished().select(
            "source_file", F.col("file_name").alias("converted")
        )

    def _stage(self, folder: str) -> IngestReport:
        """Stage pending sources. A plain file supersedes its archive, even one already staged."""
        sources = choose_sources(list_folder(self.spark, folder)).select(*FINGERPRINT)
        joined = sources.join(self._converted_names(), "source_file", "left")
        pending = joined.filter(
            F.col("converted").isNull() | (F.col("file_name") < F.col("converted"))
        )
        return stage_and_report(
            sources, pending.select(*FINGERPRINT), folder, self.staging
        )

    def _displaced(self) -> DataFrame:
        """Return the file stems whose staged archive is superseded by a corrupt source file."""
        preferred_files = (
            self.staging.ledger()
            .groupBy("source_file")
            .agg(F.min("file_name").alias("first"))
        )
        joined = preferred_files.join(self._converted_names(), "source_file")
        return joined.filter(F.col("first") < F.col("converted")).select("source_file")
