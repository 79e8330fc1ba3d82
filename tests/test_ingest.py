"""Tests for staging, unpacking and migration: restarts, interruptions, corrupt files, idempotency."""

import gzip
import re
import shutil

import pytest

from citemill.operators.completeness import claims
from citemill.operators.history import build_revision_history
from citemill.operators.manifest import choose_sources
from citemill.plans.convert import RecordStore
from citemill.plans.unpack import unpack_archives
from citemill.schemas import LEGACY_CITATION_SCHEMA, LISTING_SCHEMA
from citemill.sources.tables import TABLE_SCHEMAS, table_path
from tests.helpers import (
    collect_sorted_column,
    write_citation_file,
    make_xml_document,
    get_file_stats,
    make_xml_record,
)

# A synthetic record with deliberately malformed XML.
MALFORMED_RECORD = make_xml_record(2, citation="<Unclosed>")


@pytest.fixture
def downloads(tmp_path):
    return tmp_path / "downloads"


def truncate_file(path):
    path.write_bytes(path.read_bytes()[:-10])


def simulate_interrupted_conversion(spark, tables_dir, file_contents, output_names):
    landing_rows = [(name, None, content) for name, content in file_contents.items()]
    staged_rows = [(name, 0, None) for name in output_names]
    for table, rows in (("landing_files", landing_rows), ("staged_files", staged_rows)):
        spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.parquet(
            table_path(tables_dir, table)
        )
    return str(tables_dir)


def test_unpack_leaves_no_partial_output_and_skips_completed_files(
    spark, tmp_path, downloads
):
    output_dir = tmp_path / "xml"
    write_citation_file(downloads, "good.xml.gz", make_xml_record(1))
    source_dir = write_citation_file(downloads, "cut.xml.gz", make_xml_record(2))
    truncate_file(downloads / "cut.xml.gz")

    assert collect_sorted_column(
        unpack_archives(spark, source_dir, str(output_dir)), "status"
    ) == ["broken", "unpacked"]
    assert [path.name for path in output_dir.iterdir()] == ["good.xml"]
    stats_before = get_file_stats(output_dir)

    content = make_xml_document(make_xml_record(2))
    multi_member_gzip = gzip.compress(content[:99]) + gzip.compress(content[99:])
    (downloads / "cut.xml.gz").write_bytes(multi_member_gzip)
    assert (
        collect_sorted_column(
            unpack_archives(spark, source_dir, str(output_dir)), "status"
        )
        == ["unpacked"] * 2
    )
    assert (output_dir / "cut.xml").read_bytes() == content
    assert stats_before.items() <= get_file_stats(output_dir).items()


def test_every_record_is_stored_in_exactly_one_table(spark, tmp_path):
    xml_records = [
        make_xml_record(1),
        MALFORMED_RECORD,
        None,
        make_xml_record("x"),
        make_xml_record(1),
    ]
    rows = [(record_id, "f", xml) for record_id, xml in enumerate(xml_records)]
    records_df = spark.createDataFrame(
        rows, "record_id BIGINT, source_file STRING, xml STRING"
    )
    store = RecordStore(spark, str(tmp_path))
    for _ in range(2):
        store.add(records_df, batch_id=0)
    assert collect_sorted_column(store.staged.read(), "record_id") == [0, 4]
    assert collect_sorted_column(store.quarantine.read(), "record_id") == [1, 2, 3]
