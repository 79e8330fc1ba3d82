"""Tests for strict text parsing, checked against Python's list repr, dates and Unicode categories."""

import random
import sys
import unicodedata
from datetime import date, timedelta

from pyspark.sql import functions as F

from citemill.functions.legacy import printed_list
from citemill.functions.text import (
    WHITESPACE_CHARS,
    calendar_date,
    is_blank,
    strip,
    words,
)


def apply_to_texts(spark, column_func, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place INT, text STRING")
    return [
        row[0]
        for row in df.orderBy("place").select(column_func(F.col("text"))).collect()
    ]


def test_list_repr_round_trips_non_empty_items(spark):
    rng = random.Random(9)

    def generate_item():
        text = "".join(rng.choices("a'\"\\, []|é", k=rng.randrange(6)))
        return rng.choice([text, text, None])

    lists = [[generate_item() for _ in range(rng.randrange(5))] for _ in range(500)]
    lists.append(["long\\" * 50_000])
    expected = [[text for text in items if text] for items in lists]
    assert apply_to_texts(spark, printed_list, map(str, lists)) == expected


def test_parses_padded_and_unpadded_dates_across_leap_cycle(spark):
    days = [date(1999, 1, 1) + timedelta(n) for n in range(4 * 366)]
    texts = [day.isoformat() for day in days] + [
        f"{d.year}-{d.month}-{d.day}" for d in days
    ]
    assert apply_to_texts(spark, calendar_date, texts) == days + days


def test_invalid_dates_parse_to_null(spark):
    texts = [
        "1900-02-29",
        "2021-04-31",
        "2021",
        "2021-01",
        "2021-01-01T",
        "2021-01-01\n",
        "",
        None,
    ]
    assert set(apply_to_texts(spark, calendar_date, texts)) == {None}


def test_whitespace_matches_unicode_definition(spark):
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(WHITESPACE_CHARS) == separators | set("\t\n\v\f\r\x85")

    texts = [*WHITESPACE_CHARS, "\x1c", "\N{ZERO WIDTH SPACE}", "a"]
    assert apply_to_texts(spark, is_blank, texts) == [
        text in WHITESPACE_CHARS for text in texts
    ]
    assert apply_to_texts(
        spark, strip, [f"{WHITESPACE_CHARS}a b{WHITESPACE_CHARS}"]
    ) == ["a b"]


def test_tokenizes_text_into_alphanumeric_words(spark):
    tokens = apply_to_texts(spark, words, ["Été: β-cells_2, \U0001d6fc!", None])
    assert tokens == [["été", "β", "cells", "2", "\U0001d6fc"], []]
