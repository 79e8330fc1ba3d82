"""Tests for the normalized tables: contents and atomic replacement."""

import pytest
from citemill.plans import normalize
from tests.helpers import make_revisions_df


def test_empty_input_produces_no_linked_rows(spark, tmp_path):
    tables = normalize.RelatedTables(spark, str(tmp_path / "related"))
    tables.replace(make_revisions_df(spark, []))
    assert tables.linked().collect() == []
