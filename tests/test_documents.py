"""Test source file snapshots and size-balanced partitioning."""

import re
from itertools import repeat

import pytest
from pyspark.sql import functions as F
from citemill.operators.manifest import choose_sources
from citemill.sources.folder import partition_by_bytes
from citemill.sources.snapshot import restore_snapshot, take_snapshot
from tests.helpers import collect_sorted_column

XML_FRAGMENTS = [
    b"<PubmedArticle>",
    b'<PubmedArticle a="1">',
    b"</PubmedArticle>",
    b"</PubmedArticle \n>",
    b"<PubmedArticleSet>",
    b"</PubmedArticleSet>",
    b"</PubmedBookArticle>",
    b"</DeleteCitation>",
    b"text",
    "é".encode(),
]


def split_into_chunks(data, chunk_size):
    return [
        data[offset : offset + chunk_size] for offset in range(0, len(data), chunk_size)
    ]


def test_snapshot_round_trip_preserves_files(spark, tmp_path):
    files = {
        "a.xml.gz": bytes(range(256)),
        "_empty": b"",
        ".hidden": b"x",
        "a b:c[1]%": b"y",
    }
    (tmp_path / "from").mkdir()
    for name, content in files.items():
        (tmp_path / "from" / name).write_bytes(content)

    restore_snapshot(
        take_snapshot(spark, f"{tmp_path}/from"), f"file:{tmp_path}/to here"
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "to here").iterdir()
    } == files


def test_partition_by_bytes_balances_skewed_file_sizes(spark):
    files_df = spark.range(400).selectExpr(
        "string(id) file_name", "if(id % 10 = 0, 1000, 10) size"
    )
    partitioned_df = partition_by_bytes(files_df, F.col("size"), tasks=8)
    partition_sizes = collect_sorted_column(
        partitioned_df.groupBy(F.spark_partition_id()).agg(F.sum("size").alias("n")),
        "n",
    )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) <= sum(partition_sizes) / 8 + 1000
    )
