"""Shared model utilities: holdout split, tokenization, logistic regression and the result type."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.functions.text import words
from citemill.workspace import new_folder

log = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether an article is in the 20% holdout set, which is never used for training."""
    return F.col("pmid") % _HOLDOUT_MODULUS == 0


def distinct_words() -> Column:
    """Return the distinct words of the title and abstract."""
    return F.array_distinct(words(F.concat_ws(" ", "title", "abstract")))


def with_probability(df: DataFrame, train_df: DataFrame, n_train: int) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its predicted ``probability`` to ``df``.

    Both DataFrames need ``features``, and ``train_df`` must contain both ``label`` 0 and 1.
    """
    # The L2 penalty is a standard normal prior on each weight, which shrinks rare features most.
    estimator = LogisticRegression(
        regParam=1 / n_train, standardization=False, tol=1e-4
    )

    # A freshly fitted model references its session, which cannot be serialized to executors once
    # it has observed any metrics. Saving and reloading the model drops that reference.
    path = new_folder(df.sparkSession, "model")
    estimator.fit(train_df).save(path)
    scored = LogisticRegressionModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(scored.probability)[1].alias("probability")
    )


@dataclass(frozen=True)
class PredictionResult:
    """A model's output ``rows`` and holdout ``quality`` metrics (None without holdout data)."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_name: str) -> PredictionResult:
        """Log the holdout metrics and return ``self``."""
        log.info("%s, on held-out articles: %s", model_name, self.quality)
        return self
