"""String helpers and strict parsers. Invalid values parse to null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex and as a literal string.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null so that aggregates and ``coalesce`` skip it."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string, including any trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or only Unicode whitespace."""
    return is_full_match(null_to_empty(text), f"{WHITESPACE_PATTERN}*")


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse ASCII digits as a BIGINT, returning null for signs, other characters or overflow."""
    return F.when(is_full_match(text, "[0-9]+"), null_to_empty(text).try_cast("bigint"))


def calendar_date(text: Column | str) -> Column:
    """Parse a ``Y-M-D`` date. The month and day may be unpadded and default to 1 if empty."""
    with_defaults = F.regexp_replace(text, r"-(?=-|\z)", "-1")
    is_valid_format = is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{0,2}-[0-9]{0,2}")
    return F.when(is_valid_format, with_defaults.try_cast("date"))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of Unicode letters and numbers, in order."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def drop_empty_items(items: Column | str) -> Column:
    """Remove nulls and empty strings from an array. A null array becomes an empty array."""
    return F.coalesce(F.filter(items, lambda item: item != ""), F.array())


def join_items(items: Column | str, separator: str) -> Column:
    """Concatenate an array's non-null items, returning '' for a null or empty array."""
    return F.concat_ws(separator, items)


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
