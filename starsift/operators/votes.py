"""Prepare helpfulness vote events for per-review counts and derive voter-to-author edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import greatest_per_group
from starsift.operators.reviews import drop_nulls
from starsift.operators.skew import skew_join

VOTE_KEY = ("review_id", "voter_id")
VOTE_ORDER = ("voted_at", "vote_id")


def latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote per review and voter, excluding anonymous votes."""
    return greatest_per_group(
        drop_nulls(votes, "voter_id"), VOTE_KEY, [*VOTE_ORDER, "is_helpful"]
    )


def review_authors(reviews: DataFrame) -> DataFrame:
    """Map each ``review_id`` to an ``author_id``, using the lowest customer ID when exports conflict."""
    non_null_reviews = drop_nulls(reviews, "review_id", "customer_id")
    return non_null_reviews.groupBy("review_id").agg(
        F.min("customer_id").alias("author_id")
    )


def endorsements(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Return distinct ``review_id``, ``voter_id`` and ``author_id`` rows for helpful votes, even superseded ones."""
    helpful_votes = drop_nulls(votes, "voter_id").filter("is_helpful").select(*VOTE_KEY)
    return skew_join(helpful_votes, review_authors(reviews), ["review_id"]).distinct()


LATEST_VOTES_SQL = """
    SELECT * FROM review_votes WHERE voter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, voter_id ORDER BY voted_at DESC, vote_id DESC) = 1
"""

ENDORSEMENTS_SQL = """
    SELECT DISTINCT review_id, voter_id, author_id
    FROM review_votes
    JOIN (SELECT review_id, min(customer_id) AS author_id FROM reviews GROUP BY review_id) USING (review_id)
    WHERE is_helpful AND voter_id IS NOT NULL AND author_id IS NOT NULL
"""
