"""Fake review scoring, and a product summary that down-weights suspicious reviews.

The score is an interpretable rule that combines six signals in [0, 1], treated as independent (noisy-OR).
It is meant for ranking reviews and is not a calibrated probability.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import (
    MIDDLE_RATING,
    STARS,
    has_consistent_votes,
    helpfulness,
    is_verified,
)
from starsift.functions.scalars import zero_if_null, ratio
from starsift.functions.text import tokenize_words
from starsift.functions.times import day_of
from starsift.operators.ranking import greatest_per_group
from starsift.operators.reviews import drop_nulls, rated_reviews
from starsift.operators.sizing import repartition_if_small
from starsift.operators.skew import skew_join
from starsift.operators.votes import endorsements
from starsift.reports.trends import find_bursts
from starsift.reports.voting import find_reciprocal_voters
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize

# The suspicion score that each signal produces on its own at its maximum value.
SIGNAL_WEIGHTS = {
    "burst_signal": 0.7,  # rating agrees with a polarised burst of reviews for the product
    "spree_signal": 0.4,  # author wrote many reviews that day
    "copy_signal": 0.6,  # body duplicates that of other reviews
    "outlier_signal": 0.3,  # rating is extreme and far from the product mean
    "unverified_signal": 0.1,  # no verified purchase
    "rigging_signal": 0.7,  # helpful votes come from the author or reciprocal voters
}

# Minimum word count for duplicate detection; shorter bodies often match by chance.
MIN_COPY_WORDS = 12

# Legitimate customers often write a few reviews in one session.
ORDINARY_DAILY_REVIEWS = 3

_AUTHOR_DAY_KEYS = ("customer_id", "review_date")
_STAR_RANGE = STARS[-1] - STARS[0]


def score_reviews(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the latest rated version of each review with its signals and a ``suspicion`` score in [0, 1].

    Rated rows with a null ``review_id`` are treated as separate reviews.
    """
    latest = materialize(_latest_review_features(reviews))
    lookups = [
        (_find_polarised_bursts(latest), ["product_id", "review_date"]),
        (
            _frequency_signal(
                latest, _AUTHOR_DAY_KEYS, ORDINARY_DAILY_REVIEWS, "spree_signal"
            ),
            _AUTHOR_DAY_KEYS,
        ),
        (_frequency_signal(latest, ["body_hash"], 1, "copy_signal"), ["body_hash"]),
        (
            latest.groupBy("product_id").agg(
                F.avg("star_rating").alias("product_rating")
            ),
            ["product_id"],
        ),
        (
            _collusive_vote_shares(materialize(endorsements(reviews, votes))),
            ["review_id"],
        ),
    ]
    joined = latest
    for lookup, join_keys in lookups:
        joined = skew_join(joined, lookup, join_keys, "left", keys_like=latest)

    rating = F.col("star_rating")
    signals = {
        "burst_signal": F.when(
            F.abs(rating - F.col("burst_rating")) < 1, F.col("one_sidedness")
        ),
        "spree_signal": F.col("spree_signal"),
        "copy_signal": F.col("copy_signal"),
        "outlier_signal": _extremity(rating)
        * F.abs(rating - F.col("product_rating"))
        / _STAR_RANGE,
        "unverified_signal": (~F.col("is_verified")).cast("double"),
        "rigging_signal": F.col("rigging_signal"),
    }
    trust_score = reduce(
        mul, (1 - weight * F.col(name) for name, weight in SIGNAL_WEIGHTS.items())
    )
    signal_cols = (zero_if_null(signal).alias(name) for name, signal in signals.items())
    scored = joined.select(
        "review_id",
        "customer_id",
        "product_id",
        "star_rating",
        "helpfulness",
        *signal_cols
    )
    return scored.withColumn("suspicion", 1 - trust_score)


def summarise_weighted_reviews(scored: DataFrame) -> DataFrame:
    """Aggregate scored reviews per product, weighting each review by ``1 - suspicion``."""
    weight = 1 - F.col("suspicion")

    def weighted_mean(name: str) -> Column:
        return ratio(
            F.sum(weight * F.col(name)), F.sum(F.when(F.isnotnull(name), weight))
        )

    return scored.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.sum(weight).alias("trusted_count"),
        F.avg("star_rating").alias("mean_rating"),
        weighted_mean("star_rating").alias("discounted_rating"),
        weighted_mean("helpfulness").alias("discounted_helpfulness"),
    )


def _latest_review_features(reviews: DataFrame) -> DataFrame:
    """Extract features and deduplicate by ``review_id``, so re-exported rows are not flagged as copied text."""
    body_words = F.col("body_words")
    tokenized = repartition_if_small(rated_reviews(reviews)).withColumn(
        "body_words", tokenize_words("review_body")
    )
    derived_cols = {
        "review_date": day_of("reviewed_at"),
        "helpfulness": F.when(has_consistent_votes(), helpfulness()),
        "is_verified": is_verified(),
        "body_hash": F.when(
            F.size(body_words) >= MIN_COPY_WORDS, F.xxhash64(body_words)
        ),
    }
    feature_cols = [
        "received_at",
        "reviewed_at",
        "customer_id",
        "product_id",
        "star_rating",
        *derived_cols,
    ]
    versions = materialize(
        tokenized.withColumns(derived_cols).select("review_id", *feature_cols)
    )
    deduplicated = greatest_per_group(
        drop_nulls(versions, "review_id"), ["review_id"], feature_cols
    )
    return deduplicated.union(versions.filter("review_id IS NULL"))


def _extremity(rating: Column) -> Column:
    """Return the squared distance from the middle rating, scaled to [0, 1]."""
    return ((rating - MIDDLE_RATING) / (_STAR_RANGE / 2)) ** 2


def _find_polarised_bursts(reviews: DataFrame) -> DataFrame:
    mean = F.col("mean_rating")
    return find_bursts(reviews).select(
        "product_id",
        "review_date",
        mean.alias("burst_rating"),
        _extremity(mean).alias("one_sidedness"),
    )


def _frequency_signal(
    reviews: DataFrame, keys: Sequence[str], threshold: int, signal_name: str
) -> DataFrame:
    """Return the signal ``1 - threshold / count`` for keys with more than ``threshold`` reviews."""
    frequent_keys = (
        drop_nulls(reviews, *keys)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > threshold)
    )
    return frequent_keys.select(
        *keys, (1 - threshold / F.col("count")).alias(signal_name)
    )


def _collusive_vote_shares(helpful_votes: DataFrame) -> DataFrame:
    """Return the fraction of each review's helpful votes cast by its author or by reciprocal voters."""
    pair_cols = ("voter_id", "author_id")
    vote_pairs = helpful_votes.withColumns(
        {"a": F.least(*pair_cols), "b": F.greatest(*pair_cols)}
    )
    reciprocal_pairs = find_reciprocal_voters(helpful_votes).withColumn(
        "are_partners", F.lit(True)
    )
    is_collusive = F.isnotnull("are_partners") | (F.col("a") == F.col("b"))
    return (
        skew_join(vote_pairs, reciprocal_pairs, ["a", "b"], "left")
        .groupBy("review_id")
        .agg(F.avg(is_collusive.cast("int")).alias("rigging_signal"))
        .filter("rigging_signal > 0")
    )


def suspicious_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews and votes tables and return each review's suspicion score and signals."""
    return score_reviews(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_votes"),
    )


def discounted_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating and helpfulness with suspicious reviews down-weighted."""
    return summarise_weighted_reviews(suspicious_review_scores(spark, data_dir))
