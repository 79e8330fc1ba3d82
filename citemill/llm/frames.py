"""Shared column expressions for corpus operators, and helpers to avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def fingerprint(*cols: Column | str) -> list[Column]:
    """Return a 128-bit hash, as ``high`` and ``low``, to use as a grouping key for large values."""
    return [F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``working_cols`` alongside it."""
    aliased_cols = [value.alias(name) for name, value in working_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_columns(nested_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing columns of the same name."""
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return nested_df.select(
        *[F.col("row")[name].alias(name) for name in names],
        *[value.alias(name) for name, value in new_cols.items()],
    )
