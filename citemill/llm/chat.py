r"""Format conversations for training, with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, and every text follows a ``<say>``::

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes.</turn>

To prevent turn injection, a marker inside a text is escaped with a backslash after its ``<``, as in
``<\/turn>``, even if it already has backslashes. Nothing else is changed, so parsing is lossless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemill.llm.frames import let
from citemill.operators.sequence import with_neighbours
from citemill.workspace import drops_unread_pins, pin

_OPEN = "<turn>"
_SAY = "<say>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"

_BLOCKS_DDL = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_DDL = "ARRAY<STRUCT<start: INT, end: INT>>"

TURNS_PER_PART = 1024


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role entries of ordered ``turns`` into escaped (role, texts) blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        role = _escape(turn["role"])
        text = _escape(turn["text"])
        last = F.get(blocks, F.size(blocks) - 1)
        earlier = F.slice(blocks, 1, F.size(blocks) - 1)
        extended_block = last.withField("texts", F.array_append(last["texts"], text))
        new_block = F.struct(role.alias("role"), F.array(text).alias("texts"))
        merged = F.when(
            last["role"] == role, F.concat(earlier, F.array(extended_block))
        )
        return merged.otherwise(F.concat(blocks, F.array(new_block)))

    return F.aggregate(turns, F.array().cast(_BLOCKS_DDL), append_turn)


def _format_fragments(blocks: Column, trained_role: str) -> Column:
    """Render blocks as text fragments, flagging those in the loss mask as ``trained``."""

    def make_fragment(text: Column, trained: Column | bool = False) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(trained).alias("trained")))

    def format_block(block: Column) -> Column:
        def format_text(text: Column) -> Column:
            return F.concat(
                make_fragment(F.lit(_SAY)),
                make_fragment(text, block["role"] == trained_role),
            )

        header = make_fragment(F.concat(F.lit(_OPEN), block["role"]))
        body = F.flatten(F.transform(block["texts"], format_text))
        return F.concat(header, body, make_fragment(F.lit(_CLOSE)))

    return F.flatten(F.transform(blocks, format_block))


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        end = acc["at"] + F.length(fragment["text"])
        spans = acc["spans"]
        span = F.array(F.struct(acc["at"].alias("start"), end.alias("end")))
        spans = F.when(fragment["trained"], F.concat(spans, span)).otherwise(spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS_DDL).alias("spans"))
    return F.aggregate(fragments, initial, accumulate_spans)["spans"]


def find_multipart_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return (conv_id, n_parts) for conversations that are split into multiple parts.

    Does not read the text column. Parts, null ids and null turn numbers are handled as in
    ``format_conversations``.
    """
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    return turns.groupBy("conv_id").agg(n_parts).filter(F.col("n_parts") > 1)


def _assign_parts_by_rank(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and flags for blocks that cross a part boundary.

    ``resumes`` marks a block continued from the previous part, and ``suspends`` one that continues
    into the next. Ranking excludes the text, which only breaks ties on the ``place`` sort key.
    """
    role = F.col("place.role")
    join_keys = ["conversation", "place"]
    keys_df = df.select(*join_keys, F.monotonically_increasing_id().alias("copy"))
    ranked = with_neighbours(keys_df, "conversation", ["place", "copy"], role, role)
    rank_ranges = ranked.groupBy(join_keys).agg(
        (F.min("position") - 1).alias("first"),
        (F.max("position") - 1).alias("last"),
        F.min_by("preceding", "position").alias("before"),
        F.max_by("following", "position").alias("after"),
    )
    tie_offset = F.row_number().over(Window.partitionBy(*join_keys).orderBy("text")) - 1
    rank = F.col("rank")
    offset = F.col("rank") % turns_per_part
    same_role_before = (rank > F.col("first")) | role.eqNullSafe(F.col("before"))
    same_role_after = (rank < F.col("last")) | role.eqNullSafe(F.col("after"))
    return (
        df.join(pin(rank_ranges, "slots"), join_keys)
        .withColumn("rank", F.col("first") + tie_offset)
        .select(
            *df.columns,
            F.floor(rank / turns_per_part).alias("part"),
            ((offset == 0) & same_role_before).alias("resumes"),
            ((offset == turns_per_part - 1) & same_role_after).alias("suspends"),
        )
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``_assign_parts_by_rank`` columns to all turns, ranking only long conversations."""
    turn_number = F.col("turn").cast("bigint")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the join key in a struct to make the join null-safe.
    conversation = F.struct("conv_id").alias("conversation")
    sort_key = F.struct(
        turn_number.isNull().alias("is_last"), turn_number.alias("number"), role
    )
    df = turns.select(conversation, sort_key.alias("place"), text)
    defaults = {
        "part": F.lit(0).cast("bigint"),
        "resumes": F.lit(False),
        "suspends": F.lit(False),
    }

    multipart = pin(
        find_multipart_conversations(turns, turns_per_part).select(conversation),
        "split",
    )
    if multipart.isEmpty():
        return df.withColumns(defaults)
    short_df, long_df = (
        df.join(multipart, "conversation", how) for how in ("left_anti", "left_semi")
    )
    return short_df.withColumns(defaults).unionByName(
        _assign_parts_by_rank(long_df, turns_per_part)
    )


@drops_unread_pins
def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, formatted, loss_spans).

    ``loss_spans`` cover exactly the texts of ``trained_role``, as zero-based, end-exclusive code
    point offsets. To avoid processing a very long conversation in a single task, it is split every
    ``turns_per_part`` turns. Each ``part`` has its own row and spans; most conversations have only
    part 0. Blocks continue across parts, so concatenating the parts in order gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are preserved. All rows with a null ``conv_id`` form one
    conversation.
    """
    df = _assign_parts(turns, turns_per_part).withColumn(
        "conv_id", F.col("conversation.conv_id")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place.*", "text")))
    skip_header, skip_close = (
        F.bool_or(flag).cast("int") for flag in ("resumes", "suspends")
    )
    fragments = let(
        _format_fragments(_merge_adjacent_turns(sorted_turns), trained_role),
        lambda arr: F.slice(
            arr, 1 + skip_header, F.size(arr) - skip_header - skip_close
        ),
    )
    return (
        df.groupBy("conv_id", "part")
        .agg(fragments.alias("fragments"))
        .select(
            "conv_id",
            "part",
            F.array_join("fragments.text", "").alias("formatted"),
            _compute_loss_spans(F.col("fragments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse ``formatted`` text back into an array of (role, text).

    If a part starts mid-block, that block has no header and its role is null. Concatenate the
    parts before parsing to recover every role.
    """

    def parse_fields(fields: Column) -> Column:
        escaped_role = F.when(
            fields[0] != "", F.substr(fields[0], F.lit(len(_OPEN) + 1))
        )
        role = _unescape(escaped_role).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    def parse_block(block: Column) -> Column:
        return let(F.split(block, _SAY), parse_fields)

    return F.flatten(F.transform(F.split(formatted, _CLOSE), parse_block))


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return all text in the loss mask, unescaped and concatenated without separators."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")
