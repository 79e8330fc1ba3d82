"""Look up queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from citemill.queries import (
    deduplication,
    estimates,
    extraction,
    files,
    loading,
    publishing,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    publishing,
    extraction,
    files,
    deduplication,
    reports,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the SQL equivalent of each query that has one, keyed by query name."""
    entries = resources.files("citemill.queries").joinpath("sql").iterdir()
    statements = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
    statements["publish_completeness_database"] = statements[
        "publish_completeness_folder"
    ]
    return dict(sorted(statements.items()))
