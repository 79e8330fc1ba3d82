"""Predefined queries that run the corpus operators on a directory of Parquet tables.

They return counts and digests instead of texts and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citemill.llm import (
    bpe,
    embeddings,
    jaccard,
    packing,
    quality,
    repeats,
    secrets,
    toxicity,
)
from citemill.llm.frames import encode_utf8
from citemill.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Repeated passages of over 50 words are removed regardless of their byte length.
MIN_PASSAGE_WORDS = 51


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated passages of at least 400 bytes.

    Columns ending in ``_with_words`` also include shorter passages of over 50 words.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    deduplicated = repeats.remove_repeats(
        documents, min_words=MIN_PASSAGE_WORDS, with_bytes_only=True
    )
    n_bytes = F.length(encode_utf8("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("bytes_only.kept_bytes")).alias("n_removed"),
        F.size("bytes_only.repeat_spans").cast("bigint").alias("n_spans"),
        F.sha2("bytes_only.kept_bytes", 256).alias("kept_sha256"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed_with_words"),
        F.size("repeat_spans").cast("bigint").alias("n_spans_with_words"),
        F.sha2("kept_bytes", 256).alias("kept_sha256_with_words"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.similar_groups(read_corpus_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a count per pattern-based kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = read_corpus_table(spark, tables_dir, "documents")
    kinds = secrets.PATTERN_KINDS
    matches = secrets.find_secrets("text", with_names=True)
    return documents.select("doc_id", matches.alias("found")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's similarity links and group at a cosine threshold of 0.95."""
    return embeddings.similar_vectors(
        read_corpus_table(spark, tables_dir, "embeddings")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, tables_dir, "documents")
    )
    return evaluated.select("doc_id", *quality.QUALITY_METRICS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set.

    The training labels provide the known toxic documents, and their fraction is the class prior.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    documents = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out)
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = toxicity.train_toxicity(
        documents.filter(~is_held_out), labels.filter(is_toxic), prior
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenize_with_checksums(
    documents: DataFrame, vocab_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` with word BPE into pieces that fit a sequence, each with a CRC-32."""
    vocabulary = bpe.WordVocabulary(bpe.vocabulary_path("word_bpe_49k.json", vocab_dir))
    pieces = packing.tokenize_into_pieces(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, tables_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence."""
    pieces = tokenize_with_checksums(
        read_corpus_table(spark, tables_dir, "documents"), vocab_dir
    )
    return packing.place_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_digests(
    spark: SparkSession, tables_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its tokens and decoded text."""
    vocabulary = bpe.ReversibleVocabulary(
        bpe.vocabulary_path("byte_bpe_50k.json", vocab_dir)
    )
    tokens = bpe.encode_and_decode("text", vocabulary).alias("tokens")
    decimal_ids = F.array_join(F.col("tokens.ids").cast("array<string>"), ",")
    return (
        read_corpus_table(spark, tables_dir, "documents")
        .select("doc_id", tokens)
        .select(
            "doc_id",
            F.size("tokens.ids").cast("bigint").alias("n_tokens"),
            F.sha2(decimal_ids, 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )
