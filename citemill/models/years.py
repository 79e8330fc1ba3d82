"""Impute publication years from article ids, which are assigned in order of arrival."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemill.functions.citation import plausible_year
from citemill.functions.text import null_to_empty
from citemill.models.common import PredictionResult, is_held_out
from citemill.operators.dedup import articles
from citemill.operators.skew import salted_join
from citemill.workspace import drops_unread_pins, pin

# Minimum number of articles a journal needs in a pmid bucket to get its own median.
_MIN_JOURNAL_ARTICLES = 10


def _fit_pmid_bucketizer(train_df: DataFrame, n_buckets: int) -> Bucketizer:
    """Build a bucketizer that splits ``pmid`` at approximate quantiles of the training data."""
    probabilities = [index / n_buckets for index in range(n_buckets)]
    bounds = train_df.approxQuantile("pmid", probabilities, 0.1 / n_buckets) or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    return Bucketizer(splits=splits, inputCol="pmid", outputCol="id_range")


@drops_unread_pins
def impute_year(citations: DataFrame) -> PredictionResult:
    """Return a ``predicted_year`` for each article whose year is missing, implausible or held out.

    The prediction is the median year of the training articles in the same pmid bucket, restricted
    to the same journal if there are enough, since a journal's back issues are loaded together.
    Medians minimize the absolute error and are always observed years. Reports the mean absolute
    error, along with that of a baseline that always predicts the global median.
    """
    journal = null_to_empty("journal_issn").alias("journal")
    latest = pin(
        articles(citations, plausible_year().alias("known_year"), journal), "years"
    )
    is_train = F.col("known_year").isNotNull() & ~is_held_out()
    median = F.percentile_approx("known_year", 0.5, 1000)
    n_train, global_median = latest.filter(is_train).agg(F.count("*"), median).first()

    n_buckets = math.isqrt(n_train) + 1
    bucketed = _fit_pmid_bucketizer(latest.filter(is_train), n_buckets).transform(
        latest
    )
    train_df = bucketed.filter(is_train)
    scoring_df = bucketed.filter(~is_train & F.lit(n_train > 0))
    bucket_medians = train_df.groupBy("id_range").agg(median.alias("range_year"))
    journal_medians = train_df.groupBy("id_range", "journal").agg(
        F.when(F.count("*") >= _MIN_JOURNAL_ARTICLES, median).alias("journal_year")
    )

    global_median = F.lit(global_median).cast("int")
    predicted_year = F.coalesce("journal_year", "range_year", global_median).alias(
        "predicted_year"
    )
    joined = salted_join(scoring_df, journal_medians.dropna(), ["id_range", "journal"])
    joined = salted_join(joined, bucket_medians, ["id_range"], skew_of=scoring_df)
    predictions = pin(
        joined.select("pmid", "known_year", predicted_year), "imputed-years"
    )
    metrics = predictions.agg(
        F.avg(F.abs(F.col("known_year") - F.col("predicted_year"))).alias("mean_error"),
        F.avg(F.abs(F.col("known_year") - global_median)).alias("baseline_mean_error"),
    )
    return PredictionResult(predictions, metrics.first().asDict()).reported(
        "imputed years"
    )
