"""Test the CLI end to end, from argument parsing to output tables."""

import hashlib
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citemill.cli import PASSWORD_ENV_VAR, EXIT_CORRUPT_FILES, main
from tests.helpers import write_citation_file, make_xml_record


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def downloads(tmp_path):
    deletion = "<DeleteCitation><PMID>2</PMID></DeleteCitation>"
    records = (
        make_xml_record(1, doi="a"),
        make_xml_record(2, doi="b"),
        make_xml_record(3),
    )
    write_citation_file(tmp_path / "in", "f1.xml.gz", *records, deletion)
    return tmp_path / "in"


def read_pmids(tmp_path, name="out"):
    return sorted(pq.read_table(tmp_path / name)["pmid"].to_pylist())


def test_load_then_publish_with_deletions(run, downloads, tmp_path):
    (downloads / "f2.xml.gz").write_bytes(b"")
    assert (
        run("load --source @in --staging @staging --output @out") == EXIT_CORRUPT_FILES
    )
    assert read_pmids(tmp_path) == [1, 2]
    assert (
        run(
            "publish --staged @staging --deletions @in --output @out --order latest-first"
        )
        == 0
    )
    assert read_pmids(tmp_path) == [1]
    assert (
        run("load --source @in --staging @staging --deletions --output @out")
        == EXIT_CORRUPT_FILES
    )
    assert read_pmids(tmp_path) == [1]


def test_verify(run, downloads, capsys):
    digest = hashlib.md5((downloads / "f1.xml.gz").read_bytes()).hexdigest()
    (downloads / "f1.xml.gz.md5").write_text(f"MD5(f1.xml.gz)= {digest}")
    assert run("verify --source @in") == 0

    (downloads / "_empty.xml").write_bytes(b"")
    (downloads / "_empty.xml.md5").write_bytes(b"\xff " + digest.encode())
    assert run("verify --source @in") == EXIT_CORRUPT_FILES
    assert "_empty.xml" in capsys.readouterr().out


def test_query(run, sample_tables, tmp_path):
    assert run(f"query stage_counts --tables {sample_tables} --save-to @out") == 0
    assert pq.read_table(tmp_path / "out").num_rows == 4


# The JDBC URL and username are placeholders.
@pytest.mark.parametrize(
    "line",
    [
        "publish --staged @staging",
        "publish --staged @staging --url jdbc:none --table t --user someone",
        "publish --staged @staging --output @out --table t",
        "publish --staged @out/staging --output @out",
        "load --source @in --staging @staging --output @staging/citations",
        "export --source @in --url jdbc:none --user someone",
    ],
)
def test_rejects_unsafe_or_incomplete_commands(run, tmp_path, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert not any(tmp_path.iterdir())
