"""Suggest subject headings from the words in titles and abstracts.

With tens of thousands of headings, one classifier per heading is impractical. The model is instead
a table of votes: a term's vote for a heading is the share of its training articles that have the
heading, weighted by how predictive the term is overall. The table is built by aggregation and
applied with a join, so it does not need to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemill.functions.citation import has_value, headings
from citemill.models.common import PredictionResult, distinct_words, is_held_out
from citemill.operators.dedup import articles
from citemill.operators.sequence import top_per_group
from citemill.operators.skew import salted_join, ensure_parallelism
from citemill.workspace import drops_unread_pins, pin, materialize_with_metric

# Thresholds for a term to be predictive of a heading: co-occurrence count, share of the term's
# articles, and lift and z-score relative to the count expected by chance.
_MIN_ARTICLES = 2
_MIN_SHARE = 0.02
_MIN_LIFT = 1.5
_MIN_Z_SCORE = 3.0

# Small enough that the most frequent headings only fill positions left open by term votes.
_FALLBACK_VOTE = 1e-9

# Each row holds a term hash, a heading id and a weight, so this limit is about 100 MB.
MAX_BROADCAST_VOTES = 2_000_000


def learn_votes(
    train_df: DataFrame, priors: DataFrame, frequent_headings: list[str]
) -> DataFrame:
    """Build the (term, heading, vote) table from the terms and headings in ``train_df``.

    The share threshold bounds the number of rows per term, and non-predictive terms are dropped.
    """
    terms = train_df.select(F.explode("terms").alias("term"), "headings")
    term_counts = terms.groupBy("term").agg(F.count("*").alias("n_term"))
    pairs = terms.select("term", F.explode("headings").alias("heading")).groupBy(
        "term", "heading"
    )
    pairs = pin(pairs.count().filter(F.col("count") >= _MIN_ARTICLES), "term-headings")

    shares = (
        salted_join(pairs, term_counts, ["term"])
        .withColumn("share", F.col("count") / F.col("n_term"))
        .filter(F.col("share") >= _MIN_SHARE)
    )
    expected = F.col("n_term") * F.col("prior")
    is_predictive = (F.col("count") >= _MIN_LIFT * expected) & (
        F.col("count") >= expected + _MIN_Z_SCORE * F.sqrt(expected)
    )
    excess = F.when(
        is_predictive, (F.col("count") - expected) / (F.col("n_term") + _MIN_ARTICLES)
    )
    term_weight = F.sum(excess).over(Window.partitionBy("term"))
    return (
        salted_join(shares, priors, ["heading"], skew_of=pairs)
        .filter(is_predictive | F.col("heading").isin(frequent_headings))
        .select("term", "heading", (term_weight * F.col("share")).alias("vote"))
        .dropna()
    )


def predict_top_headings(
    texts: DataFrame, model: DataFrame, fallback: Column, k: int
) -> DataFrame:
    """Return (pmid, position, heading) for each article's top ``k`` headings by total vote."""
    model, n_votes = materialize_with_metric(model, "votes", F.count("*"))
    terms = texts.select("pmid", F.explode("terms").alias("term"))
    if n_votes <= MAX_BROADCAST_VOTES:
        # Broadcasting keeps each article in one task, so its votes are summed before the shuffle.
        votes = terms.join(F.broadcast(model), "term").drop("term")
    else:
        votes = salted_join(terms, model, ["term"], "inner").drop("term")
    fallback_votes = texts.select(
        "pmid", F.posexplode(fallback).alias("rank", "heading")
    ).select("pmid", "heading", _FALLBACK_VOTE / (F.col("rank") + 1))
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.sum("vote"), 11).alias("score")
    totals = votes.union(fallback_votes).groupBy("pmid", "heading").agg(score)
    top_headings = top_per_group(
        totals, ["pmid"], [F.desc("score"), F.asc("heading")], k
    )
    return top_headings.select("pmid", "position", "heading")


@drops_unread_pins
def suggest_headings(citations: DataFrame, k: int = 5) -> PredictionResult:
    """Suggest the top ``k`` headings for each unindexed or held-out article that has text.

    Reports the hit rate of the suggestions on held-out articles, along with that of a baseline
    that always suggests the ``k`` most frequent headings.
    """
    latest = articles(citations, "title", "abstract", headings().alias("headings"))
    terms = F.transform(distinct_words(), lambda word: F.xxhash64(word)).alias("terms")
    texts = latest.filter(has_value("title") | has_value("abstract")).select(
        "pmid", terms, "headings"
    )
    texts = ensure_parallelism(pin(texts, "texts"))
    is_indexed = F.size("headings") > 0
    is_train = is_indexed & ~is_held_out()
    train_df = texts.filter(is_train)
    scoring_df = texts.filter(~is_train)

    by_heading = train_df.select(F.explode("headings").alias("heading")).groupBy(
        "heading"
    )
    priors = pin(
        by_heading.agg((F.count("*") / train_df.count()).alias("prior")), "priors"
    )
    frequent_headings = [
        row.heading for row in priors.orderBy(F.desc("prior"), "heading").take(k)
    ]
    fallback = F.lit(frequent_headings).cast("array<string>")

    model = learn_votes(train_df, priors, frequent_headings)
    suggestions = (
        predict_top_headings(scoring_df, model, fallback, k)
        .join(scoring_df.drop("terms"), "pmid")
        .select(
            "pmid",
            "position",
            "heading",
            is_indexed.alias("held_out"),
            F.array_contains("headings", F.col("heading")).alias("hit"),
            F.array_contains("headings", F.get(fallback, F.col("position") - 1)).alias(
                "baseline_hit"
            ),
        )
    )
    suggestions = pin(suggestions, "suggestions")
    hit_cols = ("hit", "baseline_hit")
    hit_rates = [
        F.avg(F.col(name).cast("int")).alias(f"{name}_rate") for name in hit_cols
    ]
    metrics = suggestions.filter("held_out").agg(*hit_rates).first().asDict()
    return PredictionResult(suggestions.drop(*hit_cols), metrics).reported(
        "heading suggestions"
    )
