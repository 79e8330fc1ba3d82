"""Tables that are updated incrementally from new revisions by writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.operators.completeness import (
    CANDIDATE_ORDER,
    PUBLISHED_COLUMNS,
    claims,
    one_per_doi,
    one_per_pmid,
    diff_tables,
    with_doi,
)
from citemill.operators.dedup import REVISION_ORDER, latest_per_pmid
from citemill.operators.skew import HotKeys
from citemill.schemas import DOI_CLAIM_SCHEMA, COMPLETENESS_SCHEMA, REVISION_SCHEMA
from citemill.sinks.parquet import DELETED, KeyedTable
from citemill.workspace import pin, temporary_pins


def _filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: str, order: tuple[str, ...], carry: str
) -> DataFrame:
    """Return the ``incoming`` rows that have a new key or are newer than the stored row.

    Both inputs must be unique by key. ``replaces`` holds the stored row's ``carry`` column. The
    stored table is first semi-joined to the incoming keys, so Spark can broadcast a small enough
    batch and scan the table once.
    """
    incoming = pin(incoming, "contenders")
    existing = stored.join(incoming, key, "left_semi").select(
        key, F.struct(*order).alias("_stored"), F.col(carry).alias("replaces")
    )
    is_newer = F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))
    return incoming.join(existing, key, "left").filter(is_newer).drop("_stored")


class CurrentCitations:
    """Each article's latest revision, with the ``action`` applied to it since the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, f"{REVISION_SCHEMA}, action STRING", ["pmid"]
        )

    def start(self, citations: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self._table.replace(
            latest_per_pmid(citations).withColumn("action", F.lit("kept")), 0
        )

    @temporary_pins()
    def merge(self, revisions: DataFrame) -> None:
        """Upsert ``revisions``, updating an existing article only with a strictly newer one."""
        stored = self.read()
        latest = latest_per_pmid(revisions.select(*stored.drop("action").columns))
        upserts = _filter_newer_than_stored(
            latest, stored, "pmid", REVISION_ORDER, carry="action"
        )
        action = F.when(F.col("replaces") != "inserted", "updated").otherwise(
            "inserted"
        )
        changes = upserts.withColumn("action", action).drop("replaces")
        self._table.merge(changes, self._table.version() + 1)

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read()


class LiveCompleteness:
    """The completeness table, maintained incrementally to match a full rebuild from all revisions.

    A state table stores the latest claim on each DOI. A claim is only ever replaced by a newer one,
    so no other history is needed: new revisions affect only the articles that gain or lose a DOI,
    and those are recomputed from the DOIs they hold.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._holders = KeyedTable(
            spark, f"{path}/doi_holders", DOI_CLAIM_SCHEMA, ["doi"]
        )
        self._published = KeyedTable(
            spark, f"{path}/published", COMPLETENESS_SCHEMA, ["pmid"]
        )
        self._hot: HotKeys | None = None

    def start(self, citations: DataFrame) -> None:
        """Publish ``citations`` as version 0, unless it already exists."""
        self._holders.replace(one_per_doi(claims(citations)), 0)
        self._published.replace(self._decide(self._holders.read(0)), 0)

    @temporary_pins()
    def apply(self, revisions: DataFrame) -> int:
        """Apply ``revisions`` to the table and return its new version.

        Previously applied revisions have no effect, so a batch can safely be replayed.
        """
        version = self._holders.version() + 1
        incoming = one_per_doi(claims(revisions))
        upserts = _filter_newer_than_stored(
            incoming, self._holders.read(), "doi", CANDIDATE_ORDER, "pmid"
        )
        self._holders.merge(upserts, version)

        affected_pmids = self._affected(version)
        new_rows = self._decide(self._held_by(affected_pmids, version))
        old_rows = self._published.read().join(affected_pmids, "pmid", "left_semi")
        is_deleted = F.col("change") == "delete"
        self._published.merge(
            diff_tables(old_rows, new_rows).withColumn(DELETED, is_deleted), version
        )
        return version

    def changes(self, version: int) -> DataFrame:
        """Return the inserts, updates and deletes applied to the published table in ``version``."""
        return self._published.changes(version).drop(DELETED)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the published table as of ``version``, which defaults to the latest."""
        return self._published.read(version)

    def _affected(self, version: int) -> DataFrame:
        """Return PMIDs that gained or lost a DOI since the last publish, including aborted runs."""
        unpublished_versions = range(self._published.version() + 1, version + 1)
        affected_pmid = F.explode(F.array_compact(F.array("pmid", "replaces")))
        return (
            self._holders.changes(*unpublished_versions)
            .select(affected_pmid.alias("pmid"))
            .distinct()
        )

    def _held_by(self, pmids: DataFrame, version: int) -> DataFrame:
        """Return the DOI claims held by ``pmids``. Hot keys change slowly, so they are cached."""
        doi_claims = self._holders.read()
        if self._hot is None or version % self._holders.compact_after == 0:
            self._hot = HotKeys.of(doi_claims, ["pmid"])
        hot_keys = self._hot
        matched_claims = hot_keys.scatter(doi_claims).join(
            hot_keys.replicate(pmids), hot_keys.key, "left_semi"
        )
        return matched_claims.select(*doi_claims.columns)

    @staticmethod
    def _decide(doi_claims: DataFrame) -> DataFrame:
        return with_doi(one_per_pmid(doi_claims)).select(*PUBLISHED_COLUMNS)
