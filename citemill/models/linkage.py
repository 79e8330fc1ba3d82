"""Record linkage for articles that are the same work but have no DOI to match on.

Articles with similar titles or abstracts become candidate pairs. Pairs where both articles have a
DOI are labeled by DOI equality and used to train a classifier on similarity features. The
classifier then scores the pairs in which a DOI is missing.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemill.functions.citation import doi_key
from citemill.functions.text import empty_to_null, words
from citemill.models.common import PredictionResult, is_held_out, with_probability
from citemill.models.word_sets import (
    LARGE_BLOCK_THRESHOLD,
    block_members,
    dictionary_encode_words,
    sortable_members,
)
from citemill.operators.dedup import articles, keep_max_per_key
from citemill.operators.graph import connected_components
from citemill.operators.sequence import with_neighbours
from citemill.operators.skew import salted_join
from citemill.workspace import drops_unread_pins, pin

# The most frequent words get a 16-bit code. The rest keep their hash, so the encoding is lossless.
_CODED_WORDS = 1 << 16

# Titles that differ in one word out of ten collide in a given band with probability of about 1/3.
_MIN_BANDS = 12

# Similarity on shorter texts, such as the title "Erratum", is down-weighted proportionally.
_MIN_INFORMATIVE_WORDS = 6

_TEXT_COLUMNS = ("title", "abstract")


def _build_profiles(citations: DataFrame) -> DataFrame:
    """Return each article's DOI, year and journal, and its text columns as sets of word hashes."""
    latest = articles(
        citations, doi_key().alias("doi"), "year", "journal_issn", *_TEXT_COLUMNS
    )
    return latest.select(
        "pmid",
        *[empty_to_null(name).alias(name) for name in ("doi", "year", "journal_issn")],
        *[
            F.array_distinct(
                F.transform(words(name), lambda word: F.xxhash64(word))
            ).alias(name)
            for name in _TEXT_COLUMNS
        ],
    )


def _find_adjacent_pairs(profiles: DataFrame) -> DataFrame:
    """Return the id pairs of articles that are adjacent in a block, one row per pair and block.

    Most blocks have one or two members, so block sizes are computed first, using ids only. The
    sort hashes are shuffled only for members of large blocks.
    """
    n_bands = max(_MIN_BANDS, profiles.count().bit_length())
    members = profiles.select(F.col("pmid").cast("bigint"), *_TEXT_COLUMNS).mapInArrow(
        partial(block_members, _TEXT_COLUMNS, n_bands),
        "pmid BIGINT, band SMALLINT, block BIGINT, surplus BOOLEAN",
    )
    block_window = Window.partitionBy("block")
    flagged = members.select(
        "pmid",
        "band",
        (
            F.col("surplus")
            | (F.count("*").over(block_window) >= LARGE_BLOCK_THRESHOLD)
        ).alias("crowded"),
        F.max("pmid").over(block_window).alias("last"),
    )
    next_pmid = F.when(~F.col("crowded"), F.col("last")).alias("following")
    collisions = flagged.filter(F.col("crowded") | (F.col("pmid") < F.col("last")))
    collisions = pin(collisions.select("pmid", "band", next_pmid), "blocks")

    large_block_members = collisions.filter(F.col("following").isNull())
    bands_to_sort = large_block_members.groupBy("pmid").agg(
        F.collect_list("band").alias("bands")
    )
    digests = [F.hash(F.sort_array(name)).alias(name) for name in _TEXT_COLUMNS]
    fingerprint = F.struct(*digests, "year", "journal_issn").alias("whole")
    unsorted = bands_to_sort.join(
        profiles.select("pmid", fingerprint, *_TEXT_COLUMNS), "pmid"
    )
    members = unsorted.mapInArrow(
        partial(sortable_members, _TEXT_COLUMNS, n_bands),
        f"pmid BIGINT, whole {dict(unsorted.dtypes)['whole']}, block BIGINT, further ARRAY<INT>",
    )
    sort_cols = ["further", "whole", "pmid"]
    adjacent_pairs = with_neighbours(
        members, "block", sort_cols, following=F.col("pmid")
    )
    return (
        adjacent_pairs.select("pmid", "following")
        .union(collisions.drop("band"))
        .dropna()
    )


def candidate_pairs(*profiles: DataFrame) -> DataFrame:
    """Return (pmid, other) for articles that are adjacent in a MinHash forest (Bawa et al., 2005).

    Sorting a block by additional hashes subdivides it as finely as its size requires: adjacent
    articles share the longest hash prefix, and exact duplicates are consecutive. A block therefore
    yields one pair per member instead of all pairs. Larger datasets require a slightly longer
    shared prefix, which is offset by one extra band per doubling. Each input DataFrame gets its
    own forest.
    """
    id_cols = "pmid", "following"
    return (
        reduce(DataFrame.union, map(_find_adjacent_pairs, profiles))
        .select(F.least(*id_cols).alias("pmid"), F.greatest(*id_cols).alias("other"))
        .repartition("pmid")
        .distinct()
    )


def _compress_profiles(profiles: DataFrame) -> DataFrame:
    """Dictionary-encode frequent words in two bytes, since profiles are shuffled once per pair."""
    counts = (
        profiles.select(F.explode(F.concat(*_TEXT_COLUMNS)).alias("word"))
        .groupBy("word")
        .count()
    )
    frequent_words = counts.orderBy(F.desc("count"), "word").limit(_CODED_WORDS)
    vocabulary = frequent_words.toArrow()["word"].combine_chunks()

    @F.arrow_udf("common ARRAY<SMALLINT>, rare ARRAY<BIGINT>")
    def encode_words(texts: pa.Array) -> pa.Array:
        return dictionary_encode_words(vocabulary, texts)

    return profiles.withColumns({name: encode_words(name) for name in _TEXT_COLUMNS})


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's ``similarities``: positive for agreement, 0 where a value is missing.

    ``label`` is 1 if the DOIs match, 0 if they differ and null if either is missing. ``copied`` is
    true if either article has an exact duplicate.
    """
    a, b = F.col("a"), F.col("b")
    parts = "common", "rare"

    def length_weight(n_words: Column) -> Column:
        return F.least(n_words / _MIN_INFORMATIVE_WORDS, F.lit(1.0))

    n_shared = {
        name: sum(
            F.size(F.array_intersect(a[name][part], b[name][part])) for part in parts
        )
        for name in _TEXT_COLUMNS
    }

    def compare_text(name: str) -> Column:
        sizes = [sum(F.size(side[name][part]) for part in parts) for side in (a, b)]
        jaccard = F.try_divide(n_shared[name], sum(sizes) - n_shared[name])
        return F.zeroifnull(2 * jaccard - 1) * length_weight(F.least(*sizes))

    def compare_metadata(field: str) -> Column:
        # Many works share a year and a journal, so weight these matches by the text overlap.
        weight = length_weight(sum(n_shared.values()))
        return (
            F.when(a[field] == b[field], weight)
            .when(a[field] != b[field], -1.0)
            .otherwise(0.0)
        )

    lookup = profiles.select("pmid", F.struct(*profiles.drop("pmid").columns))
    similarities = F.array(
        *map(compare_text, _TEXT_COLUMNS),
        *map(compare_metadata, ("year", "journal_issn")),
    )
    # An article appears in at most four pairs per band, so neither join is skewed.
    joined = pairs.join(lookup.toDF("pmid", "a"), "pmid").join(
        lookup.toDF("other", "b"), "other"
    )
    return joined.select(
        "pmid",
        "other",
        (a["doi"] == b["doi"]).cast("double").alias("label"),
        (a["copied"] | b["copied"]).alias("copied"),
        similarities.alias("similarities"),
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Add the ``probability`` that both articles in a pair are the same work.

    Some duplicates have different DOIs, so the classifier scores even identical articles below 1.
    Dividing by the mean score of pairs that share a DOI corrects for this (Elkan and Noto, 2008).
    """
    examples = pairs.withColumn("features", array_to_vector(F.col("similarities")))
    is_train = F.col("label").isNotNull() & ~is_held_out()
    n_pos, n_train = examples.filter(is_train).agg(F.sum("label"), F.count("*")).first()
    if not n_pos or n_pos == n_train:
        return pairs.withColumn("probability", F.lit(0.0))

    scored = with_probability(examples, examples.filter(is_train), n_train).drop(
        "features"
    )
    mean_pos_score = (
        scored.filter(is_train & (F.col("label") == 1))
        .agg(F.avg("probability"))
        .first()[0]
    )
    return scored.withColumn(
        "probability", F.least(F.col("probability") / mean_pos_score, F.lit(1.0))
    )


def _assign_representatives(profiles: DataFrame) -> DataFrame:
    """Return each article's DOI and the representative (``head``) of its exact-duplicate group.

    An article without a DOI is preferred as representative, since it can be linked to any article.
    ``copied`` is true if another article has the same profile.
    """
    sorted_texts = [F.sort_array(name).alias(name) for name in _TEXT_COLUMNS]
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*sorted_texts, "year", "journal_issn")), 256)
    )
    members = profiles.select("pmid", "doi", digest.alias("profile"))
    sort_key = F.struct(F.col("doi").alias("head_doi"), F.col("pmid").alias("head"))
    representatives = members.groupBy("profile").agg(
        F.min(sort_key).alias("least"), (F.count("*") > 1).alias("copied")
    )
    representatives = representatives.select("profile", "least.*", "copied")
    return salted_join(members, representatives, ["profile"]).drop("profile")


def _link_representatives(pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Map pairs to representatives as (head, other, other_doi, probability), in both directions."""
    lookup = assignments.select("pmid", F.struct("head", "head_doi"))
    joined = pairs.join(lookup.toDF("pmid", "a"), "pmid").join(
        lookup.toDF("other", "b"), "other"
    )
    forward = joined.select("a.head", "b.*", "probability")
    reverse = joined.select("b.head", "a.*", "probability")
    output_cols = "head", "other", "other_doi", "probability"
    return forward.toDF(*output_cols).union(reverse.toDF(*output_cols)).distinct()


def _link_by_shared_doi(expanded_pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return (pmid, holder) edges between articles with the same DOI whose profiles were paired."""
    min_pmids = (
        assignments.dropna(subset="doi").groupBy("head", "doi").agg(F.min("pmid"))
    )
    doi_matches = salted_join(
        expanded_pairs.select("pmid", "other", "doi").dropna(subset="doi"),
        min_pmids.toDF("other", "doi", "holder"),
        ["other", "doi"],
        "inner",
    )
    return doi_matches.filter(F.col("pmid") != F.col("holder")).select("pmid", "holder")


@drops_unread_pins
def link_articles_without_doi(
    citations: DataFrame, threshold: float = 0.5
) -> PredictionResult:
    """Return one row for each article without a DOI that is the same work as another article.

    ``linked_pmid`` is its most probable match, ``work_pmid`` the minimum id in its connected
    component, and ``suggested_doi`` the minimum DOI in that component, if any. Precision and recall
    are measured on held-out pairs with two DOIs, scored as if they had none. Precision is a lower
    bound, since one work under two DOIs counts as a false positive.

    A pair's result is propagated to all exact duplicates of its two articles. Paired articles that
    share a DOI are also connected, so that a work is not split into separate components.
    """
    profiles = pin(_build_profiles(citations), "profiles")
    assignments = pin(_assign_representatives(profiles), "copies")
    # Also pair articles without a DOI separately, since articles with one may sort between them.
    candidates = candidate_pairs(profiles, profiles.filter(F.col("doi").isNull()))
    encoded = _compress_profiles(profiles).join(
        assignments.select("pmid", "copied"), "pmid"
    )
    pairs = _score_pairs(pin(_compare_pairs(candidates, encoded), "pairs"))

    is_link = F.col("probability") >= threshold
    same_doi = F.col("label") == 1
    metrics = pairs.filter(F.col("label").isNotNull() & is_held_out()).agg(
        F.try_divide(F.count_if(is_link & same_doi), F.count_if(is_link)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(is_link & same_doi), F.count_if(same_doi)).alias(
            "recall"
        ),
    )

    # A pair that is below the threshold and shares no DOI can only be connected via duplicates.
    linkable_pairs = pairs.filter(is_link | same_doi | F.col("copied"))
    expanded_pairs = salted_join(
        assignments,
        pin(_link_representatives(linkable_pairs, assignments), "heads"),
        ["head"],
        "inner",
    )
    lacks_doi = F.col("doi").isNull() | F.col("other_doi").isNull()
    links = expanded_pairs.filter(
        lacks_doi & is_link & (F.col("pmid") != F.col("other"))
    )
    links = pin(links, "same-work")
    symmetric_links = links.select(
        "pmid", "doi", F.col("other").alias("linked_pmid"), "probability"
    ).union(links.select("other", "other_doi", "pmid", "probability"))
    edges = links.select("pmid", "other").union(
        _link_by_shared_doi(expanded_pairs, assignments)
    )
    components = connected_components(edges).toDF("pmid", "work_pmid")
    best_matches = (
        keep_max_per_key(symmetric_links, ["pmid"], ["probability"])
        .join(components, "pmid", "left")
        .withColumn("work_pmid", F.coalesce("work_pmid", "pmid"))
    )
    dois = best_matches.groupBy("work_pmid").agg(F.min("doi").alias("suggested_doi"))
    predictions = salted_join(
        best_matches.filter(F.col("doi").isNull()), dois, ["work_pmid"]
    ).select("pmid", "linked_pmid", "probability", "work_pmid", "suggested_doi")
    return PredictionResult(predictions, metrics.first().asDict()).reported(
        "article links"
    )
