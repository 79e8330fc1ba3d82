"""Fast estimates and samples, built from bounded-size summaries that merge across tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key, has_value, published_flags
from citemill.functions.text import empty_to_null, null_to_empty
from citemill.operators.coverage import with_grand_total
from citemill.operators.dedup import articles
from citemill.operators.sequence import top_per_group
from citemill.operators.skew import frequent_items
from citemill.schemas import FLAGS
from citemill.session import get_shuffle_partitions
from citemill.workspace import pin, materialize_with_metric

# 2**14 registers give HyperLogLog a standard error below 1%.
_HLL_BITS = 14

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _merge_bucket(rows: DataFrame) -> Column:
    """Return the bucket key for a two-stage merge, so no single task merges every task's sketch."""
    return (F.spark_partition_id() % get_shuffle_partitions(rows.sparkSession)).alias(
        "lot"
    )


def distinct_id_estimates(citations: DataFrame) -> DataFrame:
    """Estimate distinct PMIDs and DOIs per year, merging the yearly sketches for a grand total."""
    yearly_sketches = citations.groupBy(
        null_to_empty("year").alias("year"), _merge_bucket(citations)
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("pmid", _HLL_BITS).alias("pmids"),
        F.hll_sketch_agg(empty_to_null(doi_key()), _HLL_BITS).alias("dois"),
    )
    estimates = yearly_sketches.rollup("year").agg(
        (F.grouping("year") == 1).alias("is_total"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("pmids")).alias("approx_pmids"),
        F.hll_sketch_estimate(F.hll_union_agg("dois")).alias("approx_dois"),
    )
    return with_grand_total(
        estimates.fillna("all", ["year"]), year="all", is_total=True
    )


def abstract_length_quantiles(citations: DataFrame) -> DataFrame:
    """Compute abstract length quantiles per journal, to reveal stubs that count as present.

    Uses a histogram of lengths, so a journal's window holds only one row per distinct length.
    """
    journal = null_to_empty("journal_issn").alias("journal_issn")
    length = F.col("length")
    lengths = citations.filter(has_value("abstract")).select(
        journal, F.length("abstract").alias("length")
    )
    journal_window = Window.partitionBy("journal_issn")
    cumulative_share = F.sum("count").over(journal_window.orderBy(length)) / F.sum(
        "count"
    ).over(journal_window)
    histogram = (
        lengths.groupBy("journal_issn", length)
        .count()
        .withColumn("share", cumulative_share)
    )
    return histogram.groupBy("journal_issn").agg(
        F.sum("count").alias("n_abstracts"),
        F.min(length).alias("min_length"),
        *[
            F.min(F.when(F.col("share") >= q, length)).alias(name)
            for name, q in _QUANTILES.items()
        ],
        F.max(length).alias("max_length"),
    )


def estimate_frequent_headings(
    citations: DataFrame, support: float = 0.002
) -> DataFrame:
    """Find all headings with at least ``support`` of all occurrences, and none below half of that.

    The most frequent headings of each bucket of partitions are found and their counts summed. The
    combined sketch and truncation error stays below a quarter of the support, so a threshold of
    three quarters satisfies both bounds.
    """
    items = citations.select(F.explode("mesh").alias("item")).filter(
        F.col("item") != ""
    )
    top_items = frequent_items(F.col("item"), math.ceil(8 / support))
    buckets = items.groupBy(_merge_bucket(items)).agg(
        top_items.alias("top"), F.count("*").alias("n_items")
    )
    buckets, n_items = materialize_with_metric(
        buckets, "frequent", F.zeroifnull(F.sum("n_items"))
    )
    return (
        buckets.select(F.inline("top").alias("heading", "count"))
        .groupBy("heading")
        .agg(
            F.sum("count").alias("approx_count"),
            F.lit(n_items).cast("bigint").alias("n_items"),
        )
        .filter(F.col("approx_count") >= 0.75 * support * n_items)
    )


def draw_review_sample(
    citations: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample articles, stratified by pattern of missing metadata, and add sampling weights.

    Articles are ordered by a seeded hash of their PMID, so row order and duplicates have no effect.
    """
    latest = pin(articles(citations, *published_flags()), "patterns")
    stratum_sizes = latest.groupBy(*FLAGS).agg(F.count("*").alias("stratum_size"))
    sample_order = [F.xxhash64(F.lit(seed), "pmid"), F.col("pmid")]
    sampled = top_per_group(latest, FLAGS, sample_order, per_stratum)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, list(FLAGS)).select(
        "pmid", *FLAGS, "stratum_size", weight.alias("weight")
    )


@dataclass(frozen=True)
class DoiFilter:
    """A stored Bloom filter of DOIs, with no false negatives and about 0.5% false positives.

    Each DOI sets a few bits of one 64-bit word, and each word is a row of a Parquet table. The
    filter is built by an aggregation and probed by a join, so it need not fit on a single machine.
    """

    path: str

    DOIS_PER_WORD = 4
    BITS_PER_DOI = 6

    def build(self, citations: DataFrame) -> DoiFilter:
        """Write a filter of all DOIs in ``citations``, sized to their count, to a new directory."""
        dois = _select_dois(citations)
        approx_dois = dois.agg(F.approx_count_distinct("doi")).first()[0]
        n_words = approx_dois // self.DOIS_PER_WORD + 64
        words = dois.groupBy(self._slot(n_words)).agg(
            F.bit_or(self._mask()).alias("bits")
        )
        words_with_size = words.withColumn("n_words", F.lit(n_words).cast("bigint"))
        words_with_size.sortWithinPartitions("slot").write.parquet(self.path)
        return self

    def screen(self, incoming: DataFrame) -> DataFrame:
        """Return each distinct incoming DOI, its row count and whether it may be in the filter."""
        words = self._words(incoming.sparkSession)
        size_row = words.select("n_words").first()
        slot = self._slot(size_row.n_words if size_row else 1)
        doi_counts = (
            _select_dois(incoming).groupBy("doi").agg(F.count("*").alias("n_rows"))
        )
        might_contain = F.zeroifnull("bits").bitwiseAND(self._mask()) == self._mask()
        joined = doi_counts.select("*", slot).join(words, "slot", "left")
        return joined.select("doi", "n_rows", might_contain.alias("maybe_known"))

    def _words(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("slot BIGINT, bits BIGINT, n_words BIGINT").parquet(
            self.path
        )

    @staticmethod
    def _slot(n_words: int) -> Column:
        return F.pmod(F.xxhash64("doi"), F.lit(n_words)).alias("slot")

    def _mask(self) -> Column:
        digest = F.xxhash64("doi", F.lit("bits"))
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(digest, 6 * n).bitwiseAND(63) for n in range(self.BITS_PER_DOI)
        )
        bits = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _select_dois(citations: DataFrame) -> DataFrame:
    return citations.filter(has_value("doi")).select(doi_key().alias("doi"))
