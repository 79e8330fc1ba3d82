"""Cluster articles into topics by text, so coverage can be compared where headings are missing."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemill.functions.citation import (
    COMPLETENESS_FIELDS,
    flag_totals,
    field_flags,
    has_all,
    headings,
)
from citemill.models.common import distinct_words
from citemill.operators.dedup import articles
from citemill.operators.sequence import most_frequent_value
from citemill.operators.skew import ensure_parallelism
from citemill.session import get_shuffle_partitions
from citemill.workspace import drops_unread_pins, pin, materialize_with_metric

# Topic id for articles with no informative words.
NO_TOPIC = -1

# A word is uninformative if it occurs in only one article, or in more than this share of them.
_MAX_DOC_FREQUENCY = 0.2

_CLUSTERS_PER_TOPIC = 3

# Merge clusters whose centroids reach this cosine similarity, even if fewer than k topics remain.
_TOPIC_MERGE_THRESHOLD = 0.7

_LABEL_TERMS = 8

# K-means has converged when no centroid moves by more than this cosine distance in an iteration.
_TOLERANCE = 0.005
_UNLIMITED = 2**31 - 1


def _add_tfidf_features(texts: DataFrame, dimensions: int) -> DataFrame:
    """Add ``features``, the hashed TF-IDF vector of ``words``."""
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=dimensions)
    term_counts = hashing_tf.transform(ensure_parallelism(texts))
    idf_model = IDF(inputCol="counts", outputCol="features", minDocFreq=2).fit(
        term_counts
    )
    return idf_model.transform(term_counts).drop("counts")


def _get_top_terms(
    clustered: DataFrame, doc_freqs: DataFrame, n_articles: int
) -> DataFrame:
    """Return each topic's ``top_terms``: the words with the highest total TF-IDF weight."""
    counts = (
        clustered.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weight = F.col("count") * F.log((n_articles + 1) / (F.col("n") + 1))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(weight.desc(), "word")
    )
    ranked = counts.join(doc_freqs, "word").withColumn("place", rank)
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_by_topic = ranked.filter(F.col("place") <= _LABEL_TERMS).groupBy("topic")
    return top_by_topic.agg(F.array_join(sorted_terms, " ").alias("top_terms"))


def _merge_clusters(centroids: np.ndarray, sizes: list[int], k: int) -> list[int]:
    """Merge the most similar clusters into at most ``k`` topics and return each cluster's topic."""
    topics = np.arange(len(centroids))
    sums = centroids * np.maximum(sizes, 1)[:, None]
    while len(sums) > 1:
        unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarity = unit_vectors @ unit_vectors.T - 2 * np.tri(len(sums))
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        if len(sums) <= k and similarity[target, source] < _TOPIC_MERGE_THRESHOLD:
            break
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
        topics = np.where(topics == source, target, topics - (topics > source))
    return topics.tolist()


def _cluster_vectors(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster the rows and add ``topic``. Every ``features`` vector must be nonzero."""
    k_means = KMeans(k=_CLUSTERS_PER_TOPIC * k, distanceMeasure="cosine", seed=seed)
    k_means.setTol(_TOLERANCE).setMaxIter(_UNLIMITED)
    # Initial centroids are sampled by row position, so fix the order for reproducible topics.
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    partitioned = vectors.select("pmid", "features").repartition(n_partitions, "pmid")
    model = k_means.fit(partitioned.sortWithinPartitions("pmid"))

    centroids = np.array(model.clusterCenters())
    topics = _merge_clusters(centroids, model.summary.clusterSizes[: len(centroids)], k)
    clustered = model.transform(vectors).withColumn(
        "topic", F.lit(topics)[F.col("prediction")]
    )
    return clustered.drop("prediction")


@drops_unread_pins
def assign_topics(
    texts: DataFrame, k: int = 24, dimensions: int = 8192, seed: int = 0
) -> DataFrame:
    """Replace each article's distinct ``words`` with one of at most ``k`` topics and its label.

    Runs spherical k-means on hashed TF-IDF vectors, so the vocabulary size is unbounded. With only
    ``k`` clusters, k-means tends to split some subjects and combine others, so more clusters are
    fitted and similar ones merged. The model consists of centroids of length ``dimensions``.
    """
    texts, n_articles = materialize_with_metric(texts, "words", F.count("*"))
    no_topic_cols = {"topic": F.lit(NO_TOPIC), "top_terms": F.lit("")}
    if not n_articles:
        return texts.withColumns(no_topic_cols).drop("words")
    doc_freqs = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    doc_freqs = pin(doc_freqs.toDF("word", "n").filter(F.col("n") > 1), "frequencies")

    # Safe to collect: the row count is at most five times the average number of words per article.
    stop_words = doc_freqs.filter(
        F.col("n") > max(_MAX_DOC_FREQUENCY * n_articles, 2)
    ).collect()
    filtered_words = F.filter(
        "words", lambda word: ~word.isin([row.word for row in stop_words])
    )
    vectors = _add_tfidf_features(texts.withColumn("words", filtered_words), dimensions)
    is_nonzero = F.exists(F.unwrap_udt("features")["values"], lambda weight: weight > 0)
    vectors, n_nonzero = materialize_with_metric(
        vectors, "vectors", F.count_if(is_nonzero)
    )

    result = vectors.filter(~is_nonzero).withColumns(no_topic_cols).drop("features")
    if n_nonzero:
        clustered = pin(
            _cluster_vectors(vectors.filter(is_nonzero), k, seed).drop("features"),
            "placed",
        )
        labels = F.broadcast(_get_top_terms(clustered, doc_freqs, n_articles))
        result = result.unionByName(
            clustered.join(labels, "topic", "left").fillna("", ["top_terms"])
        )
    return result.drop("words")


@drops_unread_pins
def topic_completeness(citations: DataFrame, k: int = 24, seed: int = 0) -> DataFrame:
    """Return the top terms, most frequent heading and field coverage of each topic.

    Every article is counted in exactly one topic. Headings are not used for clustering.
    """
    coverage_cols = (headings().alias("headings"), *field_flags(COMPLETENESS_FIELDS))
    latest = articles(citations, "title", "abstract", *coverage_cols)
    texts = latest.withColumn("words", distinct_words()).drop("title", "abstract")
    clustered = pin(assign_topics(texts, k, seed=seed), "topics")

    coverage = clustered.groupBy("topic", "top_terms").agg(
        F.count("*").alias("n_articles"),
        *flag_totals(COMPLETENESS_FIELDS),
        F.count_if(F.col("has_mesh") == 0).alias("n_without_headings"),
        F.avg(has_all(COMPLETENESS_FIELDS)).alias("share_complete"),
    )
    top_headings = (
        clustered.select("topic", F.explode("headings").alias("heading"))
        .groupBy("topic", "heading")
        .count()
        .groupBy("topic")
        .agg(most_frequent_value("heading", "count").alias("top_heading"))
    )
    return coverage.join(top_headings, "topic", "left")
