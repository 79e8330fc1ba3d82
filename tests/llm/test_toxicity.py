"""Test positive-unlabeled (PU) toxicity classification. The toxic terms are synthetic nonsense words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from citemill.llm.toxicity import minimize_risk, train_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id INT")


def test_detects_unlabeled_and_unseen_toxic_text(spark):
    toxic_terms = ["Zorkwit!", "zorkface,", "quuxhead"]
    rows = [
        (n, f"the {generate_text(n, 30)} {toxic_terms[n % 3] * (n % 10 == 0)}")
        for n in range(2000)
    ]
    documents_df = make_documents_df(spark, rows + EDGE_CASE_ROWS).withColumns(
        {"toxic": F.lit(1), "lot": F.lit(2)}
    )
    model = train_toxicity(
        documents_df, ids(spark, [*range(0, 600, 10), 0, None, -99]), 0.1, 1500
    )

    long_text = generate_text("long", 30_000)
    unseen_rows = [
        (3000, "you ZORKLING"),
        (3010, f"{long_text} quuxhead"),
        (3001, long_text),
    ]
    scored_df = make_documents_df(spark, rows + EDGE_CASE_ROWS + unseen_rows).select(
        "doc_id", model.score("text")
    )
    for doc_id, score in scored_df.collect():
        assert 0 <= score <= 1
        assert (score >= 0.5) == (doc_id is not None and doc_id % 10 == 0)


def test_non_toxic_class_risk_stays_non_negative():
    # Each row has a unique feature, so an unconstrained model would overfit to a risk of -prior.
    indices, prior = np.arange(400), 0.3
    is_toxic = indices < 100
    weights, bias = minimize_risk(
        (indices, indices, np.ones(400)), 400, is_toxic, ~is_toxic, prior
    )
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_toxic].mean() - prior * scores[is_toxic].mean() > -0.03


@pytest.mark.parametrize(
    ("rows", "prior"), [([], 0.2), (EDGE_CASE_ROWS, 0.2), ([], 0), ([], 1)]
)
def test_scores_fall_back_to_prior_without_labeled_positives(spark, rows, prior):
    model = train_toxicity(make_documents_df(spark, rows), ids(spark, []), prior)
    scores = (
        make_documents_df(spark, EDGE_CASE_ROWS).select(model.score("text")).collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        [prior] * len(EDGE_CASE_ROWS)
    )
