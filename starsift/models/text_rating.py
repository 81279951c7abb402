"""Predict a review's star rating from its text."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import STARS, is_rated, review_text, to_rating
from starsift.functions.text import tokenize_words
from starsift.models.holdout import HOLDOUT_FROM, written_before
from starsift.models.scoring import sum_per_list
from starsift.operators.sizing import repartition_if_small
from starsift.sources.tables import read_table

# Number of feature hashing buckets, which bounds the model size regardless of the vocabulary.
FEATURES = 2**18

# Additive smoothing: pseudo-counts per feature, split according to the overall rating distribution.
SMOOTHING = 20

# Index of an extra feature that occurs once in every text and holds the class prior.
_PRIOR_INDEX = FEATURES


def predict_from_text(
    reviews: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train on rated reviews before ``holdout_from`` and return a ``predicted_rating`` for all others.

    The model is naive Bayes, so training is a single aggregation. It uses bigrams as well as unigrams to
    capture negation. The prediction is the posterior median, which minimises expected absolute error.
    """
    labelled = reviews.select(
        "review_id",
        F.when(is_rated(), to_rating()).alias("rating"),
        review_text().alias("text"),
        (is_rated() & written_before(holdout_from)).alias("is_training"),
    )
    log_weights = _learn(_with_features(labelled.filter("is_training")))

    @F.arrow_udf("int")
    def median_rating(features: pa.Array) -> pa.Array:
        log_posterior = sum_per_list(features, features.flatten(), log_weights)
        cumulative_mass = np.exp(
            log_posterior - log_posterior.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        return pa.array(
            np.take(STARS, (cumulative_mass < cumulative_mass[:, -1:] / 2).sum(axis=1)),
            pa.int32(),
        )

    inference_df = _with_features(labelled.filter("NOT is_training"))
    return inference_df.select(
        "review_id", "rating", median_rating("features").alias("predicted_rating")
    )


def _learn(training_df: DataFrame) -> np.ndarray:
    """Fit smoothed naive Bayes log weights, with one row per feature and one column per rating."""
    # Use explode_outer: with explode, Spark would compute the features a second time to filter out empty arrays.
    counts_df = (
        training_df.withColumn("feature", F.explode_outer("features"))
        .groupBy("feature", "rating")
        .count()
    )
    feature, rating, count = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    feature_counts = np.zeros((FEATURES + 1, len(STARS)))
    feature_counts[feature, rating - STARS[0]] = count
    base_rates = (feature_counts.sum(axis=0) + 1) / (feature_counts.sum() + len(STARS))
    log_weights = np.log1p(feature_counts / (SMOOTHING * base_rates))
    log_weights[_PRIOR_INDEX] = np.log1p(feature_counts[_PRIOR_INDEX])
    return log_weights.astype(np.float32)


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the distinct hashed unigrams and bigrams of the full text, plus the prior feature."""

    def hash_ngram(*tokens: Column) -> Column:
        return F.pmod(F.hash(*tokens), FEATURES)

    def featurize(tokens: Column) -> Column:
        unigrams = F.transform(tokens, lambda token: hash_ngram(token))
        bigrams = F.zip_with(
            tokens,
            F.slice(tokens, 2, F.size(tokens)),
            lambda left, right: hash_ngram(left, right),
        )
        return F.array_append(F.array_union(unigrams, bigrams), _PRIOR_INDEX)

    # Pass the tokens as a lambda argument so the text is tokenized only once. Upstream of a Python UDF, Spark
    # would inline a token column and recompute it for every reference.
    return repartition_if_small(df).withColumn(
        "features", F.transform(F.array(tokenize_words("text")), featurize)[0]
    )


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for reviews that are in the holdout period, are undated or lack a valid rating."""
    return predict_from_text(read_table(spark, data_dir, "reviews"))
