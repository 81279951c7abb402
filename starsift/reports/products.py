"""Per-product rating distributions and most helpful reviews, supplementing the summary."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import STARS
from starsift.functions.statistics import ranking_score, wilson_lower_bound
from starsift.operators.ranking import greatest_per_group, top_per_group
from starsift.operators.reviews import rated_reviews
from starsift.sources.tables import read_table
from starsift.sql_terms import HAS_VALID_RATING, RATING


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the rating histogram, median and standard deviation for each product."""
    histogram = (
        rated_reviews(reviews)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.count_if(F.col("star_rating") == star).alias(f"stars_{star}")
                for star in STARS
            ),
            F.stddev_samp("star_rating").alias("stddev_rating"),
        )
    )
    median_position = (F.col("review_count") + 1) / 2
    median = (
        _rating_at(F.floor(median_position)) + _rating_at(F.ceil(median_position))
    ) / 2
    return histogram.select(
        *histogram.columns[:-1], median.alias("median_rating"), "stddev_rating"
    )


def _rating_at(position: Column) -> Column:
    """Return the rating at a 1-based position in sorted order, using the histogram to avoid a sort."""
    cumulative_counts = accumulate(F.col(f"stars_{star}") for star in STARS)
    return F.coalesce(
        *(
            F.when(position <= count, star)
            for star, count in zip(STARS, cumulative_counts)
        )
    )


def most_helpful_reviews(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's most helpful reviews, ranked by Wilson lower bound to account for vote count."""
    candidates = rated_reviews(reviews, "product_id", "review_id").filter(
        "helpful_votes BETWEEN 1 AND total_votes"
    )
    deduplicated = greatest_per_group(
        candidates, ["product_id", "review_id"], ["total_votes", "helpful_votes"]
    )
    scored = deduplicated.withColumn(
        "score", wilson_lower_bound("helpful_votes", "total_votes")
    )
    top_reviews = top_per_group(
        scored,
        ["product_id"],
        [ranking_score("score").desc(), F.asc("review_id")],
        top_n,
    )
    return top_reviews.select(
        "product_id", "place", "review_id", "helpful_votes", "total_votes", "score"
    )


def product_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating histogram, median and standard deviation for each product in the export."""
    return rating_distribution(read_table(spark, data_dir, "reviews"))


def top_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most helpful reviews for each product in the export."""
    return most_helpful_reviews(read_table(spark, data_dir, "reviews"))


RATING_DISTRIBUTION_SQL = f"""
    SELECT product_id, count(*) AS review_count,
           {", ".join(f"count(*) FILTER (star_rating = '{star}') AS stars_{star}" for star in STARS)},
           median({RATING})::DOUBLE AS median_rating, stddev_samp({RATING}) AS stddev_rating
    FROM reviews WHERE {HAS_VALID_RATING} GROUP BY product_id
"""

MOST_HELPFUL_REVIEWS_SQL = f"""
    WITH candidates AS (
        SELECT product_id, review_id, helpful_votes, total_votes,
               total_votes::DOUBLE AS n, helpful_votes / n AS p, 1.96::DOUBLE AS z,
               (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS score
        FROM reviews
        WHERE {HAS_VALID_RATING} AND product_id IS NOT NULL AND review_id IS NOT NULL
          AND helpful_votes BETWEEN 1 AND total_votes
        QUALIFY 1 = row_number() OVER (
            PARTITION BY product_id, review_id ORDER BY total_votes DESC, helpful_votes DESC)
    )
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, review_id)::INTEGER AS place,
           review_id, helpful_votes, total_votes, score
    FROM candidates QUALIFY place <= 3
"""
