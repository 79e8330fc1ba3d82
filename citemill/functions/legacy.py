"""Column expressions for the legacy staging format, which serialized lists as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemill.functions.text import drop_empty_items
from citemill.schemas import LIST_FIELDS

_EMPTY_LIST = "[]"

# A single- or double-quoted string. Possessive quantifiers avoid JVM stack overflow on long items.
_QUOTED_STRING_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def legacy_has_value(field: str) -> Column:
    """Check whether a legacy field is populated. Serialized lists must be longer than ``[]``."""
    if field in LIST_FIELDS:
        return F.col(field).isNotNull() & (F.length(field) > len(_EMPTY_LIST))
    return F.col(field).isNotNull() & (F.col(field) != "")


def printed_list(text: Column | str) -> Column:
    """Extract and unescape the non-empty quoted items of e.g. ``['a', None, "it's"]``, in order."""

    def unquote(item: Column) -> Column:
        return F.regexp_replace(
            item.substr(F.lit(2), F.length(item) - 2), r"(?s)\\(.)", "$1"
        )

    return drop_empty_items(
        F.transform(
            F.regexp_extract_all(text, F.lit(_QUOTED_STRING_PATTERN), 0), unquote
        )
    )
