"""Tests for the full-record mirror: deletes, reinserts, late-arriving files and failed runs."""

import pytest

from citemill.cli import EXIT_CORRUPT_FILES, main
from citemill.plans.mirror import Mirror, replay_revisions
from citemill.schemas import REVISION_SCHEMA
from citemill.sinks.parquet import FolderSink
from tests.helpers import (
    to_multiset,
    collect_sorted_column,
    write_citation_file,
    make_xml_record,
    revision,
    make_revisions_df,
)


def make_delete_citation(*pmids):
    return f"<DeleteCitation>{''.join(f'<PMID>{pmid}</PMID>' for pmid in pmids)}</DeleteCitation>"


def make_revised_record(pmid, year):
    return make_xml_record(
        pmid, citation=f"<DateRevised><Year>{year}</Year></DateRevised>"
    )


def withdrawals(spark, rows):
    return spark.createDataFrame(rows, "source_file STRING, pmid BIGINT")


@pytest.fixture
def mirror(spark, tmp_path):
    return Mirror(spark, str(tmp_path / "mirror"))


def test_applies_files_in_stem_order_regardless_of_arrival_order(
    spark, tmp_path, mirror
):
    base_df = make_revisions_df(
        spark,
        [
            revision(1, revised=2030, source_file="z"),
            revision(4, "base", source_file="a", record_no=3),
            revision(5, "Kept", source_file="z"),
        ],
    )
    write_citation_file(
        tmp_path / "early",
        "b.xml",
        make_xml_record(3),
        make_delete_citation(1, " 2 ", 3, 3, 99, "x"),
    )
    mirror.update(
        write_citation_file(
            tmp_path / "early", "c.xml.gz", make_revised_record(1, 2001)
        ),
        base_df,
    )

    records = (
        make_revised_record(1, 2020),
        make_xml_record(2),
        make_xml_record(4, doi="delivered"),
        make_xml_record("no number"),
    )
    late_dir = write_citation_file(tmp_path / "late", "a.xml.gz", *records)
    report = mirror.update(late_dir, base_df)
    expected = [(1, "", "c"), (4, "delivered", "a"), (5, "Kept", "z")]
    assert to_multiset(
        mirror.read().select("pmid", "doi", "source_file")
    ) == to_multiset(expected)
    assert collect_sorted_column(mirror.staging.rejects(), "reason") == ["bad_pmid"]
    assert list(report.seconds) == ["staging", "replaying"]

    with pytest.raises(Exception, match="stopped"):
        mirror.update(
            late_dir,
            base_df.selectExpr("* EXCEPT (doi)", "string(raise_error('stopped')) doi"),
        )
    assert collect_sorted_column(mirror.read(), "pmid") == [1, 4, 5]


def test_ignores_deletes_from_corrupt_file_until_repaired(tmp_path, mirror):
    downloads = tmp_path / "in"
    write_citation_file(downloads, "a.xml", make_xml_record(1), make_xml_record(2))
    source_dir = write_citation_file(
        downloads, "b.xml.gz", make_delete_citation(1), make_xml_record(3)
    )
    original_bytes = (downloads / "b.xml.gz").read_bytes()
    (downloads / "b.xml.gz").write_bytes(original_bytes[:-4])
    assert (
        main(["mirror", "--source", source_dir, "--mirror", f"{tmp_path}/mirror"])
        == EXIT_CORRUPT_FILES
    )
    assert collect_sorted_column(mirror.read(), "pmid") == [1, 2]

    (downloads / "b.xml.gz").write_bytes(original_bytes)
    source_report = mirror.update(source_dir).sources
    assert (
        source_report.n_converted,
        source_report.n_skipped,
        source_report.n_remaining,
    ) == (1, 1, 0)
    assert collect_sorted_column(mirror.read(), "pmid") == [2, 3]


def test_late_uncompressed_file_supersedes_its_archive(tmp_path, mirror):
    downloads = tmp_path / "in"
    write_citation_file(
        downloads, "a.xml.gz", make_xml_record(1), make_delete_citation(2)
    )
    mirror.update(
        write_citation_file(
            downloads, "b.xml.gz", make_xml_record(3), make_delete_citation(2)
        )
    )
    (downloads / "b.xml").write_bytes(b"")
    mirror.update(write_citation_file(downloads, "a.xml", make_xml_record(2)))
    assert collect_sorted_column(mirror.read(), "pmid") == [2]


def test_replay_scans_base_table_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        n_read.add(1)
        return row

    base_df = (
        make_revisions_df(spark, map(revision, range(5)))
        .rdd.map(count_read)
        .toDF(REVISION_SCHEMA)
    )
    result_df = replay_revisions(
        make_revisions_df(spark, [revision(7)]), withdrawals(spark, [("a", 2)]), base_df
    )
    assert collect_sorted_column(result_df, "pmid") == [0, 1, 3, 4, 7]
    assert n_read.value == 5


def test_replay_with_only_deletes_returns_no_rows(spark):
    empty_df = make_revisions_df(spark, [])
    result_df = replay_revisions(empty_df, withdrawals(spark, [("a", 1)]), empty_df)
    assert result_df.dtypes == empty_df.dtypes
    assert result_df.isEmpty()


def test_skips_join_when_no_archives_are_superseded(tmp_path, mirror, monkeypatch):
    input_files = []
    monkeypatch.setattr(
        FolderSink, "replace", lambda _, df: input_files.extend(df.inputFiles())
    )
    mirror.update(
        write_citation_file(
            tmp_path / "in", "a.xml.gz", make_xml_record(1), make_delete_citation(2)
        )
    )
    assert input_files and not any("/displaced-" in path for path in input_files)


def test_mirror_equals_deduplicated_base_without_source_files(spark, tmp_path, mirror):
    (tmp_path / "in").mkdir()
    mirror.update(
        str(tmp_path / "in"),
        make_revisions_df(spark, [revision(1), revision(1), revision(2)]),
    )
    assert collect_sorted_column(mirror.read(), "pmid") == [1, 2]
