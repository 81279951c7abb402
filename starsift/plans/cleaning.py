"""Validate, quarantine and deduplicate the raw export for downstream jobs, accounting for every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import REVIEW_FIELDS, is_rated, is_valid
from starsift.operators.fields import select_fields
from starsift.operators.ranking import greatest_per_group
from starsift.operators.reviews import clean_reviews, drop_nulls
from starsift.sources.parquet import write_parquet
from starsift.sources.tables import read_table
from starsift.sources.workspace import generate_unique_path
from starsift.sql_terms import (
    HELPFULNESS,
    HAS_VALID_RATING,
    RATING,
    REVIEW_COLUMNS,
    IS_VALID_REVIEW,
)

# Sort keys for picking a review's latest version. All fields act as tiebreakers, so input order never matters.
VERSION_ORDER = (
    "received_at",
    "total_votes",
    "helpful_votes",
    "star_rating",
    "product_id",
    "customer_id",
)


def export_clean_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the valid reviews, with typed columns and a helpfulness ratio."""
    return write_parquet(clean_reviews(reviews), output_dir)


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the invalid reviews with their original values and rejection reasons for the rating and votes."""
    votes = F.col("total_votes")
    rating_problem = F.when(F.isnull("star_rating"), "missing").when(
        ~is_rated(), "corrupt"
    )
    votes_problem = (
        F.when(votes.isNull(), "missing")
        .when(votes == 0, "zero")
        .when(votes < 0, "negative")
    )
    rejected = select_fields(reviews, *REVIEW_FIELDS).filter(~is_valid())
    return rejected.withColumns(
        {"rating_problem": rating_problem, "votes_problem": votes_problem}
    )


def quarantine_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write each review to ``accepted`` or ``quarantine`` under ``output_dir`` and return the quarantined rows."""
    write_parquet(
        select_fields(reviews, *REVIEW_FIELDS).filter(is_valid()),
        f"{output_dir}/accepted",
    )
    return write_parquet(rejected_reviews(reviews), f"{output_dir}/quarantine")


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Return the most recently received version of each review, with its version count in ``versions``."""
    version_count = F.count("*").alias("versions")
    latest = greatest_per_group(
        drop_nulls(reviews, "review_id"), ["review_id"], VERSION_ORDER, version_count
    )
    return latest.select("review_id", *reversed(VERSION_ORDER), "versions")


def deduplicate_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``latest`` version of each review. Rows with a null ID go to ``unidentified``."""
    null_id_reviews = select_fields(reviews, *REVIEW_FIELDS, "received_at").filter(
        F.isnull("review_id")
    )
    write_parquet(null_id_reviews, f"{output_dir}/unidentified")
    return write_parquet(latest_versions(reviews), f"{output_dir}/latest")


def clean_reviews_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid, typed reviews."""
    return export_clean_reviews(
        read_table(spark, data_dir, "reviews"), generate_unique_path(spark, "clean")
    )


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the reviews excluded from the summary."""
    return quarantine_reviews(
        read_table(spark, data_dir, "reviews"), generate_unique_path(spark, "validated")
    )


def reviews_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest version of each review."""
    return deduplicate_reviews(
        read_table(spark, data_dir, "reviews"),
        generate_unique_path(spark, "deduplicated"),
    )


CLEAN_REVIEWS_SQL = f"""
    SELECT customer_id::VARCHAR AS customer_id, product_id, review_id, {RATING} AS star_rating,
           helpful_votes, total_votes, {HELPFULNESS} AS helpfulness
    FROM reviews WHERE {IS_VALID_REVIEW}
"""

REJECTED_REVIEWS_SQL = f"""
    SELECT {REVIEW_COLUMNS},
           CASE WHEN star_rating IS NULL THEN 'missing' WHEN NOT {HAS_VALID_RATING} THEN 'corrupt' END AS rating_problem,
           CASE WHEN total_votes IS NULL THEN 'missing' WHEN total_votes = 0 THEN 'zero'
                WHEN total_votes < 0 THEN 'negative' END AS votes_problem
    FROM reviews
    WHERE rating_problem IS NOT NULL OR votes_problem IS NOT NULL
"""

LATEST_VERSIONS_SQL = """
    SELECT review_id, customer_id, product_id, star_rating, helpful_votes, total_votes, received_at,
           count(*) OVER (PARTITION BY review_id) AS versions
    FROM reviews WHERE review_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id
        ORDER BY received_at DESC NULLS LAST, total_votes DESC NULLS LAST, helpful_votes DESC NULLS LAST,
                 star_rating DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST)
"""
