"""Tests that every streaming job produces the same result after a restart and batch replay."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from citemill.plans.incremental import LiveCompleteness
from citemill.queries import inputs
from citemill.queries.catalog import get_all_queries
from citemill.schemas import SENT_REVISION_SCHEMA
from citemill.streaming import arrivals, revisions, runner
from tests import brute_force
from tests.helpers import (
    to_multiset,
    write_citation_file,
    make_xml_record,
    run_duckdb_query,
)

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}


def expected_rows(query_name, tables):
    if hasattr(brute_force, query_name):
        return getattr(brute_force, query_name)(tables)
    return run_duckdb_query(query_name, tables)


@pytest.fixture
def growing_folder(tmp_path, monkeypatch):
    """Return a source directory; after the first read, add a record to its file and create a hidden file."""
    downloads = tmp_path / "downloads"
    original_report_on = arrivals.report_on

    def finish_download(outcomes):
        report = original_report_on(outcomes)
        if not (downloads / "_b.xml").exists():
            write_citation_file(
                downloads, "a.xml", make_xml_record(1), make_xml_record(2)
            )
            write_citation_file(downloads, "_b.xml", make_xml_record(3))
        return report

    monkeypatch.setattr(arrivals, "report_on", finish_download)
    return write_citation_file(downloads, "a.xml", make_xml_record(1))


def test_uses_rocksdb_state_store_and_restores_session_conf(
    spark, awkward_tables, tmp_path
):
    original_conf = spark.conf.getAll
    stream_df = inputs.read_table_stream(spark, awkward_tables, "citation_updates")
    runner.run_available_now(
        spark,
        revisions.append_deduplicated(stream_df, f"{tmp_path}/rows"),
        f"{tmp_path}/checkpoint",
    )
    assert any(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_incremental_table_matches_full_recompute_after_every_batch(
    spark, awkward_tables, tmp_path
):
    table = LiveCompleteness(spark, str(tmp_path / "table"))
    table.start(inputs.citations(spark, awkward_tables))
    ingested_rows = list(brute_force.read(awkward_tables, "citations"))
    updates = pq.read_table(f"{awkward_tables}/citation_updates.parquet")
    (tmp_path / "feed").mkdir()
    stream_df = spark.readStream.schema(SENT_REVISION_SCHEMA).parquet(
        str(tmp_path / "feed")
    )

    for offset in range(0, len(updates), 60):
        pq.write_table(
            updates.slice(offset, 60), tmp_path / "feed" / f"{offset}.parquet"
        )
        ingested_rows += updates.slice(offset, 60).to_pylist()
        runner.run_available_now(
            spark,
            revisions.track_completeness(stream_df, table),
            str(tmp_path / "checkpoint"),
        )
        assert to_multiset(table.read()) == to_multiset(
            brute_force.publish(ingested_rows)
        )
