"""Rating and helpfulness statistics by word and review length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import text_length, tokenize_words
from starsift.operators.quantiles import exact_quantiles
from starsift.operators.reviews import valid_reviews
from starsift.operators.sizing import repartition_if_small
from starsift.sources.tables import read_table
from starsift.sql_terms import HELPFULNESS, RATING, IS_VALID_REVIEW

# Inclusive lower bounds of the medium and long review length buckets, in code points.
MEDIUM_FROM, LONG_FROM = 100, 400

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def word_ratings(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute the count, mean rating and mean helpfulness of the valid reviews containing each word."""
    valid = repartition_if_small(
        valid_reviews(reviews).select("review_body", "star_rating", "helpfulness")
    )
    return (
        valid.withColumn(
            "word", F.explode(F.array_distinct(tokenize_words("review_body")))
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("star_rating").alias("mean_rating"),
            F.avg("helpfulness").alias("mean_helpfulness"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )


def helpfulness_quartiles(reviews: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of helpfulness for each rating and review length bucket."""
    length = text_length("review_body")
    length_bucket = (
        F.when(length < MEDIUM_FROM, "short")
        .when(length < LONG_FROM, "medium")
        .otherwise("long")
    )
    bucketed = valid_reviews(reviews).withColumns(
        {"rating": F.col("star_rating"), "length_band": length_bucket}
    )
    quartiles = exact_quantiles(
        bucketed, ["rating", "length_band"], "helpfulness", QUARTILES
    )
    return quartiles.withColumnsRenamed(
        {"value_count": "review_count", "mean": "mean_helpfulness"}
    )


def rating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean rating and helpfulness by word for the reviews in the export."""
    return word_ratings(read_table(spark, data_dir, "reviews"))


def helpfulness_by_rating_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's helpfulness distribution by rating and review length."""
    return helpfulness_quartiles(read_table(spark, data_dir, "reviews"))


WORD_RATINGS_SQL = rf"""
    SELECT word, count(*) AS review_count, avg({RATING}) AS mean_rating, avg({HELPFULNESS}) AS mean_helpfulness
    FROM (SELECT star_rating, helpful_votes, total_votes,
                 unnest(list_distinct([lower(run) FOR run IN regexp_extract_all(review_body, '\pL+')])) AS word
          FROM reviews WHERE {IS_VALID_REVIEW})
    GROUP BY word HAVING review_count >= 5
"""

HELPFULNESS_QUARTILES_SQL = f"""
    SELECT {RATING} AS rating,
           CASE WHEN length(review_body) >= 400 THEN 'long' WHEN length(review_body) >= 100 THEN 'medium'
                ELSE 'short' END AS length_band,
           count(*) AS review_count, avg({HELPFULNESS}) AS mean_helpfulness,
           quantile_cont({HELPFULNESS}, 0.25) AS p25, quantile_cont({HELPFULNESS}, 0.5) AS p50,
           quantile_cont({HELPFULNESS}, 0.75) AS p75
    FROM reviews WHERE {IS_VALID_REVIEW} AND helpful_votes IS NOT NULL GROUP BY rating, length_band
"""
