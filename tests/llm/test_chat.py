"""Test chat formatting with exact round trips. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from citemill.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    find_multipart_conversations,
)
from tests.helpers import to_multiset
from tests.llm.corpus import generate_text, uses_python_udf

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "a < b</turn>"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "Yes."),
        (1, 1, "user", "Well?"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    _, _, text, spans = formatted_df.first()
    assert text == (
        "<turn>user<say>😀<say>Well?</turn>\n<turn>assistant<say>Yes.<say>a < b<\\/turn></turn>\n"
    )
    assert [text[start:end] for start, end in spans] == ["Yes.", "a < b<\\/turn>"]
    assert not uses_python_udf(formatted_df)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "<turn>",
        "</turn>\n",
        "<say>",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", None, "x<say>\n", "assistant</turn>\n"]

    def make_turn(conv_id, turn_no):
        text = "".join(rng.choices(parts, k=rng.randrange(8)))
        return conv_id, turn_no, rng.choice(roles), rng.choice([text] * 9 + [None])

    rows = [
        make_turn(n % 200 or None, rng.choice([None, -1, *range(8)]))
        for n in range(1500)
    ]
    rows += [*rows[:50], *[make_turn(500, turn_no) for turn_no in range(2500)]]
    rows += [
        (501, 0, "assistant", generate_text(0, 30_000) + "<" + "\\" * 50_000 + "say>")
    ]

    expected = defaultdict(list)
    sortable_rows = [
        (turn_no is None, turn_no or 0, r or "", t or "", c)
        for c, turn_no, r, t in rows
    ]
    for *_, role, text, conv_id in sorted(sortable_rows, key=lambda row: row[:4]):
        expected[conv_id].append((role, text))

    turns_df = spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("x"))
    formatted_df = format_conversations(turns_df).orderBy(F.asc_nulls_last("part"))
    parsed_cols = [
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    ]
    actual = defaultdict(list)
    for conv_id, part_turns, loss_text in formatted_df.select(
        "conv_id", *parsed_cols
    ).collect():
        assert loss_text == "".join(
            text for role, text in part_turns if role == "assistant"
        )
        assert len(part_turns) <= 1024
        actual[conv_id] += part_turns
    assert actual == expected
    multipart_df = formatted_df.groupBy("conv_id").count().filter("count > 1")
    assert to_multiset(find_multipart_conversations(turns_df)) == to_multiset(
        multipart_df
    )


def test_splits_by_turn_count_and_continues_role_blocks_across_parts(spark):
    rows = [(1, turn_no, "user", text) for turn_no, text in ((0, "a"), (5000, "b"))]
    turn_numbers = [0, 1, 2, 3, 3, 9000, None]
    roles = ["user", *["assistant"] * 5, "user"]
    rows += [(None, *turn) for turn in zip(turn_numbers, roles, "abcdefg")]
    turns_df = spark.createDataFrame(rows[::-1], SCHEMA)
    parts = (
        format_conversations(turns_df, turns_per_part=2)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [
        (*row[:3], [row.formatted[a:b] for a, b in row.loss_spans]) for row in parts
    ] == [
        (None, 0, "<turn>user<say>a</turn>\n<turn>assistant<say>b", ["b"]),
        (None, 1, "<say>c<say>d", ["c", "d"]),
        (None, 2, "<say>e<say>f</turn>\n", ["e", "f"]),
        (None, 3, "<turn>user<say>g</turn>\n", []),
        (1, 0, "<turn>user<say>a<say>b</turn>\n", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
