"""Tests for the deduplication rules, both sinks and keyed table merges."""

import random
import uuid
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citemill.operators.completeness import (
    RuleOrder,
    claims,
    build_completeness_table,
    apply_dedup_rules,
)
from citemill.operators.skew import HotKeys
from citemill.plans.incremental import CurrentCitations, LiveCompleteness
from citemill.sinks.parquet import FolderSink, KeyedTable
from citemill.sources.folder import Folder
from tests import brute_force
from tests.helpers import (
    to_multiset,
    collect_sorted_column,
    revision,
    make_revisions_df,
)

RULE_CASES = {
    # A revision with the same DOI, and one that changes it.
    "a": (1, "d1", 2020, "f1"),
    "b": (1, "D1", 2021, "f2"),
    "c": (2, "d2", 2020, "f1"),
    "d": (2, "d3", 2021, "f2"),
    # Two articles share a DOI, and one never had a DOI.
    "e": (3, "d4", 2020, "f1"),
    "f": (4, "d4", 2021, "f1"),
    "g": (5, "", 2020, "f1"),
    # The latest revision drops the DOI; for PMID 7 it is also the newest of all rows without one.
    "h": (6, "d5", 2020, "f1"),
    "i": (6, None, 2021, "f2"),
    "j": (7, "d6", 2020, "f1"),
    "k": (7, "", 2022, "f2"),
    # Null dates rank last, and date ties are broken in favour of the later source file.
    "l": (8, "d7", None, "f2"),
    "m": (8, "d8", 2019, "f1"),
    "n": (9, "d9", 2020, "f1"),
    "o": (9, "d10", 2020, "f2"),
}


@pytest.fixture(scope="module")
def staged(spark):
    cases = RULE_CASES.items()
    return make_revisions_df(
        spark, [revision(*c[:3], source_file=c[3], title=name) for name, c in cases]
    )


@pytest.mark.parametrize(
    ("order", "expected"),
    [(RuleOrder.DOI_FIRST, "bdfhmo"), (RuleOrder.LATEST_FIRST, "bdfmo")],
)
def test_dedup_rules_keep_expected_rows_and_are_idempotent(staged, order, expected):
    deduplicated_df = apply_dedup_rules(
        claims(staged.union(staged).repartition(5), "title"), order
    )
    assert "".join(collect_sorted_column(deduplicated_df, "title")) == expected
    assert to_multiset(apply_dedup_rules(deduplicated_df, order)) == to_multiset(
        deduplicated_df
    )


REVISION_STRATEGY = st.builds(
    revision,
    st.integers(1, 4),
    st.sampled_from([None, "", "a", "A", "b", "c"]),
    st.sampled_from([None, 2020, 2021]),
    source_file=st.sampled_from(["f1", "f2"]),
    abstract=st.sampled_from([None, "", " "]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(REVISION_STRATEGY, min_size=4, max_size=12))
def test_completeness_table_has_unique_ids_and_matches_brute_force(spark, rows):
    actual = build_completeness_table(make_revisions_df(spark, rows)).collect()
    assert (
        len({row.pmid for row in actual})
        == len({row.doi for row in actual} - {""})
        == len(actual)
    )
    assert to_multiset(actual) == to_multiset(brute_force.publish(rows))


# The addresses and credentials are dummy test values.
@pytest.mark.parametrize(
    "build",
    [
        lambda: FolderSink(""),
        lambda: FolderSink("out", files=0),
    ],
)
def test_rejects_invalid_sink_config(build):
    with pytest.raises(ValueError):
        build()


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key INT, value INT", ["key"], compact_after=3
    )
    rng = random.Random(2)
    expected_state = {}
    expected_by_version = []
    assert table.read().isEmpty()
    for version in range(7):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        table.merge(
            spark.createDataFrame(changes, "key INT, value INT, deleted BOOLEAN"),
            version,
        )
        expected_state.update(
            {key: None if deleted else value for key, value, deleted in changes}
        )
        expected_by_version.append(
            to_multiset(item for item in expected_state.items() if item[1] is not None)
        )
    assert [
        to_multiset(table.read(version)) for version in range(7)
    ] == expected_by_version
    assert sorted(path.name for path in tmp_path.glob("snapshot-*")) == [
        "snapshot-2",
        "snapshot-5",
    ]


def fail_before_commit_marker(patch, path_fragment):
    """Interrupt commits to tables whose path contains ``path_fragment``, after the data is written."""
    original_write = Folder.write

    def failing_write(self, name, chunks):
        if path_fragment in self.path:
            raise KeyboardInterrupt
        original_write(self, name, chunks)

    patch.setattr(Folder, "write", failing_write)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = CurrentCitations(spark, str(tmp_path / "current"))
    table.start(
        make_revisions_df(spark, [revision(pmid, "old", 2020) for pmid in (1, 2, 3)])
    )
    years = {1: 2021, 2: 2020, 3: 2019, 4: None}
    updates_df = make_revisions_df(
        spark, [revision(pmid, "new", year) for pmid, year in years.items()]
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_before_commit_marker(patch, "current")
        table.merge(updates_df)
    assert collect_sorted_column(table.read(), "doi") == ["old"] * 3

    expected = [
        (1, "new", "updated"),
        (2, "old", "kept"),
        (3, "old", "kept"),
        (4, "new", "inserted"),
    ]
    for _ in range(2):
        table.merge(updates_df)
        assert to_multiset(table.read().select("pmid", "doi", "action")) == to_multiset(
            expected
        )


def test_next_batch_completes_interrupted_batch(spark, staged, tmp_path, monkeypatch):
    table = LiveCompleteness(spark, str(tmp_path))
    table.start(staged)
    first_batch = [revision(20, "d3", 2023)]
    second_batch = [revision(21, "d1", 2023)]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_before_commit_marker(patch, "/published")
        table.apply(make_revisions_df(spark, first_batch))
    table.apply(make_revisions_df(spark, second_batch))
    assert to_multiset(table.read()) == to_multiset(
        brute_force.publish(staged.collect() + first_batch + second_batch)
    )


def test_applying_changes_is_atomic_and_idempotent(
    spark, staged, tmp_path, monkeypatch
):
    table = LiveCompleteness(spark, str(tmp_path))
    table.start(staged)
    updates = [
        revision(20, "d3", 2023),
        revision(21, "d1", 2023),
        revision(22, "", 2023),
    ]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_before_commit_marker(patch, "/published")
        table.apply(make_revisions_df(spark, updates))
    assert to_multiset(table.read()) == to_multiset(build_completeness_table(staged))

    changes_df = table.changes(table.apply(make_revisions_df(spark, updates)))
    assert to_multiset(
        changes_df.select("pmid", "change", "old_doi", "doi")
    ) == to_multiset(
        [
            (1, "delete", "d1", None),
            (2, "update", "d3", "d2"),
            (7, "insert", None, "d6"),
            (20, "insert", None, "d3"),
            (21, "insert", None, "d1"),
        ]
    )
    assert table.changes(table.apply(make_revisions_df(spark, updates))).isEmpty()
    assert to_multiset(table.read()) == to_multiset(
        brute_force.publish(staged.collect() + updates)
    )


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "published"), files=None)
    sink.replace(spark.range(3))
    with pytest.raises(Exception, match="full disk"):
        sink.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('full disk')) id")
        )
    assert collect_sorted_column(sink.read(spark), "id") == [0, 1, 2]


def test_hot_key_detection_runs_once_across_batches(spark, tmp_path, monkeypatch):
    table = LiveCompleteness(spark, str(tmp_path))
    table.start(make_revisions_df(spark, [revision(1, "a")]))
    monkeypatch.setattr(HotKeys, "of", Mock(wraps=HotKeys.of))
    for pmid in (2, 3):
        table.apply(make_revisions_df(spark, [revision(pmid, f"d{pmid}")]))
    assert HotKeys.of.call_count == 1 and collect_sorted_column(
        table.read(), "pmid"
    ) == [1, 2, 3]
