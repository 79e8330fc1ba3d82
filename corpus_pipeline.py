"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the folder of input tables. All
stages except the last preserve their input columns and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.llm.frames import nest_columns, unnest_columns
from citemill.llm.jaccard import drop_similar
from citemill.llm.packing import place_pieces
from citemill.llm.quality import drop_low_quality
from citemill.llm.queries import (
    MIN_PASSAGE_WORDS,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read_corpus_table,
)
from citemill.llm.repeats import remove_repeats
from citemill.llm.secrets import redact_secrets
from citemill.workspace import drops_unread_pins, pin


def _with_text(nested_df: DataFrame, text_col: str, changed: Column) -> DataFrame:
    """Unnest documents with ``text_col`` as their text, updating ``n_chars`` where ``changed``."""
    row = F.col("row").withField("text", F.col(text_col))
    row_schema = nested_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text_col).cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return unnest_columns(nested_df.select(row.alias("row")))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    return drop_similar(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that are left blank as a result.

    A passage must have over 50 words or at least 400 bytes. Null and empty texts are unchanged.
    """
    nested_df = nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    nested_df = nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned_df = remove_repeats(nested_df, min_words=MIN_PASSAGE_WORDS)
    changed = F.size("repeat_spans") > 0
    has_words = F.col("kept_text").rlike(r"\S")
    return _with_text(cleaned_df.filter(~changed | has_words), "kept_text", changed)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text stays null."""
    nested_df = nest_columns(docs, masked=redact_secrets("text"))
    return _with_text(nested_df, "masked", F.col("masked") != F.col("row.text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and sequence position."""
    return place_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


@drops_unread_pins
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, checkpointing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), name)
    return docs
