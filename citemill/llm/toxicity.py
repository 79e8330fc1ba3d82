"""Score toxicity with a classifier trained by positive-unlabelled (PU) learning.

Reviews yield confirmed toxic texts; everything else is unlabelled. Given the fraction of toxic
text in the corpus, the risk on non-toxic text can be estimated as the risk on unlabelled text minus
the contribution of toxic text. Keeping that estimate non-negative prevents overfitting
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Spark draws bounded samples, selects informative terms and counts them. A linear model is then
fitted to those sparse counts with numpy, and scores each full text without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.arrays import changes, iter_chunk_slices, listed, lengths_to_offsets
from citemill.llm.frames import sanitize_text
from citemill.operators.skew import salted_join
from citemill.workspace import pin, materialize_with_metric, temporary_pins

# A word's terms are the word itself and its prefix stems of these lengths, to match inflections.
_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_TEXT_CHUNK_BYTES = 4 << 20

# Minimum log-likelihood ratio (toxic vs. neutral) for a term to be selected as a feature.
_MIN_EVIDENCE = 7.0

_EPOCHS = 300
_STEP = 0.1
_MOMENTUM = 0.9
_DECAY = 0.99
_L2_PENALTY = 1e-6

# Fraction of term counts dropped each epoch, so an informative term is also predictive on its own.
_DROPOUT = 0.5

# The prior is an estimate, so the risk may fall below zero by this fraction of it.
_NEGATIVE_RISK_TOLERANCE = 0.05


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's text index and word id, plus an id-to-term array for each term type."""
    tokenized = pc.ascii_split_whitespace(texts)
    encoded = tokenized.flatten().dictionary_encode()
    words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_replace_slice(words, n, 1 << 31, " "), None
        )
        for n in _STEM_LENGTHS
    ]
    return (
        pc.list_parent_indices(tokenized).to_numpy(),
        encoded.indices.to_numpy(),
        [words, *stems],
    )


def _build_feature_matrix(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix of log-scaled term counts in sorted COO form: (rows, columns, values)."""
    n_features = max(len(vocabulary), 1)
    flat_indices = [np.empty(0, np.int64)]
    for chunk in iter_chunk_slices(texts, _TEXT_CHUNK_BYTES):
        text_indices, word_ids, term_arrays = _extract_terms(texts[chunk])
        for terms in term_arrays:
            columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[word_ids]
            matched_indices = np.flatnonzero(columns >= 0)
            flat_indices.append(
                (text_indices[matched_indices] + chunk.start) * n_features
                + columns[matched_indices]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return flat_indices // n_features, flat_indices % n_features, 1 + np.log(counts)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize_risk(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_features: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize the non-negative risk under the sigmoid loss.

    ``is_toxic`` and ``is_unlabelled`` mark the rows of the sparse ``matrix`` in each sample.
    """
    rows, columns, counts = matrix
    rng = np.random.default_rng(0)
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights

    params = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def predict(values: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.bincount(rows, values * params[columns], len(is_toxic)) + params[-1]
        )

    for _ in range(_EPOCHS):
        values = counts * (rng.random(len(counts)) >= _DROPOUT)
        scores = predict(values)
        # A negative risk on non-toxic text indicates overfitting, so use gradient ascent on it.
        is_overfitting = (
            negative_weights @ predict(counts) < -_NEGATIVE_RISK_TOLERANCE * prior
        )
        row_gradients = (
            -negative_weights if is_overfitting else negative_weights - positive_weights
        )
        row_gradients = row_gradients * scores * (1 - scores)
        gradient = (
            np.bincount(columns, values * row_gradients[rows], n_features)
            + _L2_PENALTY * params[:-1]
        )
        gradient = np.append(gradient, row_gradients.sum())
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _DECAY * second_moment + (1 - _DECAY) * gradient**2
        params -= _STEP * first_moment / (np.sqrt(second_moment) + 1e-12)
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with per-term weights and a bias. A trailing space marks a term as a stem."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score ``text`` from 0 to 1, where >= 0.5 is toxic. Null or empty text uses the bias only."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_feature_matrix(
                texts, pa.array(self.terms, pa.string())
            )
            margins = np.bincount(rows, values * self.weights[columns], len(texts))
            return pa.array(_sigmoid(margins + self.bias))

        return F.arrow_udf(score_batch, "DOUBLE")(sanitize_text(text))


def _draw_samples(
    documents: DataFrame, confirmed: DataFrame, sample_size: int
) -> DataFrame:
    """Return (text, toxic, unlabelled), filling each sample with its lowest-hash distinct texts."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("lot"), "text"
    )
    confirmed = confirmed.select(F.col("doc_id").cast("bigint")).distinct()
    hashes = pin(texts.drop("text"), "lots")

    def sample_hashes(df: DataFrame, is_toxic: bool) -> DataFrame:
        selected = df.select("lot").distinct().orderBy("lot").limit(sample_size)
        return selected.withColumn("toxic", F.lit(is_toxic))

    selected = sample_hashes(
        salted_join(hashes, confirmed, ["doc_id"], "left_semi"), True
    ).union(sample_hashes(hashes, False))
    sampled = texts.join(F.broadcast(selected), "lot").groupBy("lot")
    return sampled.agg(
        sanitize_text(F.first("text")).alias("text"),
        F.bool_or("toxic").alias("toxic"),
        F.bool_or(~F.col("toxic")).alias("unlabelled"),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's partial document frequencies in the toxic and unlabelled samples."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
            rows = batch[chunk]
            text_indices, word_ids, term_arrays = _extract_terms(rows["text"])
            for terms in term_arrays:
                terms = terms.dictionary_encode(null_encoding="encode")
                pairs = np.sort(text_indices << 32 | terms.indices.to_numpy()[word_ids])
                row_indices, term_ids = np.divmod(pairs[changes(pairs)], 1 << 32)
                counts = {"term": terms.dictionary}
                for sample in ("toxic", "unlabelled"):
                    in_sample = rows[sample].to_numpy(zero_copy_only=False)[row_indices]
                    counts[sample] = np.bincount(
                        term_ids[in_sample], minlength=len(terms.dictionary)
                    )
                yield pa.record_batch(counts)


def _select_informative_terms(
    sample: DataFrame, ratio: float, prior: float, max_terms: int
) -> list[str]:
    """Select the top terms by log-likelihood ratio of occurring only in toxic text vs. in any text.

    ``ratio`` is the number of unlabelled texts per toxic text in ``sample``.
    """
    p_if_toxic = 1 / (1 + prior * ratio)
    p_if_neutral = 1 / (1 + ratio)
    llr = F.sum("toxic") * math.log(p_if_toxic / p_if_neutral)
    llr += F.sum("unlabelled") * math.log((1 - p_if_toxic) / (1 - p_if_neutral))
    counts = sample.mapInArrow(
        _count_terms, "term STRING, toxic BIGINT, unlabelled BIGINT"
    )
    terms = (
        counts.filter(F.col("term") != "").groupBy("term").agg(llr.alias("evidence"))
    )
    ranked_terms = terms.filter(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "term"
    )
    return [row.term for row in ranked_terms.limit(max_terms).collect()]


@temporary_pins()
def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_size: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text), using the ids in ``confirmed`` as toxic examples.

    ``prior`` is the fraction of all documents that are toxic. Training uses at most ``sample_size``
    confirmed and as many unlabelled texts, deduplicated and untruncated, and keeps at most
    ``max_terms`` terms. Null ids in ``confirmed`` are ignored. If no text is confirmed, or the prior
    is 0 or 1, the model returns the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    if prior in (0, 1):
        return ToxicityModel([], np.zeros(0), math.inf if prior else -math.inf)
    sample, (n_toxic, n_unlabelled) = materialize_with_metric(
        _draw_samples(documents, confirmed, sample_size),
        "training",
        F.struct(F.count_if("toxic"), F.count_if("unlabelled")),
    )
    if not n_toxic:
        return ToxicityModel([], np.zeros(0), math.log(prior / (1 - prior)))
    terms = _select_informative_terms(sample, n_unlabelled / n_toxic, prior, max_terms)

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_feature_matrix(
            texts, pa.array(terms, pa.string())
        )
        entries = pa.StructArray.from_arrays([columns, values], ["column", "value"])
        return listed(
            entries, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        )

    features = F.arrow_udf(
        vectorize_batch, "ARRAY<STRUCT<column: BIGINT, value: DOUBLE>>"
    )("text")
    table = sample.select(
        "lot", "toxic", "unlabelled", features.alias("cells")
    ).toArrow()
    table = table.sort_by("lot")
    entries = table["cells"].combine_chunks()
    matrix = tuple(
        map(np.asarray, (entries.value_parent_indices(), *entries.flatten().flatten()))
    )
    is_toxic = table["toxic"].to_numpy()
    is_unlabelled = table["unlabelled"].to_numpy()
    return ToxicityModel(
        terms, *minimize_risk(matrix, len(terms), is_toxic, is_unlabelled, prior)
    )
