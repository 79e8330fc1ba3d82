"""Predict which articles that arrive without subject headings will be indexed later."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import (
    doi_prefix,
    field_flags,
    has_value,
    plausible_year,
)
from citemill.functions.text import null_to_empty
from citemill.models.common import PredictionResult, is_held_out, with_probability
from citemill.operators.dedup import REVISION_ORDER
from citemill.workspace import pin

# Feature hashing fixes the model size regardless of journal and publisher cardinality.
_NUM_FEATURES = 1 << 16

_RESULT_COLUMNS = ("pmid", "gained")


def build_first_revision_features(citations: DataFrame) -> DataFrame:
    """Return first-revision features and the ``gained`` label for initially unindexed articles.

    ``gained`` is whether the latest revision has headings, or null if there is only one revision.
    """
    features = F.struct(
        null_to_empty("journal_issn").alias("journal"),
        doi_prefix().alias("publisher"),
        null_to_empty(F.floor(plausible_year() / 10).cast("string")).alias("decade"),
        *field_flags(("abstract", "title", "grants", "chemical")),
    )
    revision = F.struct(
        F.struct(*REVISION_ORDER).alias("recency"),
        has_value("mesh").alias("indexed"),
        features.alias("features"),
    )
    gained = F.when(
        F.col("first.recency") != F.col("last.recency"), F.col("last.indexed")
    )
    return (
        citations.groupBy("pmid")
        .agg(F.min(revision).alias("first"), F.max(revision).alias("last"))
        .filter(~F.col("first.indexed"))
        .select("pmid", gained.alias("gained"), "first.features.*")
    )


def _count_outcomes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count_if("gained"), F.count_if(~F.col("gained"))).first())


def predict_heading_gain(citations: DataFrame) -> PredictionResult:
    """Predict the ``probability`` of gaining headings for unlabeled or held-out articles.

    Uses a logistic regression on first-revision features only. Reports the area under the ROC
    curve on held-out articles.
    """
    examples = pin(build_first_revision_features(citations), "first-revisions")
    feature_cols = [name for name in examples.columns if name not in _RESULT_COLUMNS]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_FEATURES
    )
    examples = hasher.transform(examples).withColumn(
        "label", F.col("gained").cast("double")
    )
    is_train = F.col("gained").isNotNull() & ~is_held_out()
    train_df = examples.filter(is_train)
    scoring_df = examples.filter(~is_train)

    n_pos, n_neg = _count_outcomes(train_df)
    if n_pos and n_neg:
        scoring_df = with_probability(scoring_df, train_df, n_pos + n_neg)
    else:
        scoring_df = scoring_df.withColumn(
            "probability", F.lit((n_pos + 1) / (n_pos + n_neg + 2))
        )
    predictions = scoring_df.select(*_RESULT_COLUMNS, "probability", "label")

    holdout_df = predictions.filter(F.col("gained").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(holdout_df) if all(_count_outcomes(holdout_df)) else None
    return PredictionResult(
        predictions.drop("label"), {"area_under_roc": auc}
    ).reported("heading gain")
