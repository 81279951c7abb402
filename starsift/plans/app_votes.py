"""Product summary combining app vote events with the web shop's vote counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import REVIEW_FIELDS, is_rated
from starsift.functions.scalars import zero_if_null
from starsift.operators.skew import skew_join
from starsift.operators.votes import LATEST_VOTES_SQL, latest_votes
from starsift.plans.summary import summarise_products
from starsift.sources.parquet import write_parquet
from starsift.sources.tables import read_table
from starsift.sources.workspace import generate_unique_path
from starsift.sql_terms import METRICS_SQL, IS_VALID_REVIEW


def add_app_votes(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Add each voter's latest app vote to the review's counts, as 64-bit integers. Null counts stay null."""
    vote_counts = (
        latest_votes(votes)
        .groupBy("review_id")
        .agg(
            F.count("*").alias("app_votes"),
            F.count_if("is_helpful").alias("app_helpful_votes"),
        )
    )
    updated_counts = {
        "total_votes": F.col("total_votes") + zero_if_null("app_votes"),
        "helpful_votes": F.col("helpful_votes") + zero_if_null("app_helpful_votes"),
    }
    return (
        skew_join(reviews, vote_counts, ["review_id"], "left")
        .withColumns(updated_counts)
        .select(reviews.columns)
    )


def product_summary_with_app_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary of web and app votes. App votes can make a review with zero web votes valid."""
    rated_reviews = (
        read_table(spark, data_dir, "reviews").filter(is_rated()).select(*REVIEW_FIELDS)
    )
    reviews = add_app_votes(rated_reviews, read_table(spark, data_dir, "review_votes"))
    return write_parquet(
        summarise_products(reviews), generate_unique_path(spark, "summary")
    )


SUMMARY_WITH_APP_VOTES_SQL = f"""
    WITH tallies AS (
        SELECT review_id, count(*) AS votes, count(*) FILTER (is_helpful) AS helpful
        FROM ({LATEST_VOTES_SQL}) GROUP BY review_id
    ), raised AS (
        SELECT product_id, star_rating, total_votes + coalesce(votes, 0) AS total_votes,
               helpful_votes + coalesce(helpful, 0) AS helpful_votes
        FROM reviews LEFT JOIN tallies USING (review_id)
    )
    SELECT product_id, {METRICS_SQL} FROM raised WHERE {IS_VALID_REVIEW} GROUP BY product_id
"""
