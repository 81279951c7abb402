"""Data quality reports on the raw export and the records that the summary's filters exclude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import (
    ALLOWED_DELAY_HOURS,
    REVIEW_FIELDS,
    helpfulness,
    is_rated,
    is_valid,
)
from starsift.functions.scalars import is_positive, zero_if_null, ratio
from starsift.functions.times import day_of, hours_interval
from starsift.operators.profile import profile_fields
from starsift.operators.reviews import drop_nulls, rated_reviews
from starsift.sources.tables import read_table
from starsift.sql_terms import HELPFULNESS, HAS_VALID_RATING, RATING, IS_VALID_REVIEW

MAX_BAD_RATING_PERCENT = 5


def daily_quality(
    reviews: DataFrame, max_bad_percent: float = MAX_BAD_RATING_PERCENT
) -> DataFrame:
    """Count quality issues per received date. A date passes if invalid ratings do not exceed ``max_bad_percent``."""
    is_late = F.col("received_at") > F.col("reviewed_at") + hours_interval(
        ALLOWED_DELAY_HOURS
    )
    daily_counts = reviews.groupBy(day_of("received_at").alias("received_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_rated()).alias("bad_rating_rows"),
        F.count_if(~is_positive("total_votes")).alias("unvoted_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.count_if(F.col("helpful_votes") > F.col("total_votes")).alias(
            "excess_helpful_rows"
        ),
        F.count_if(is_late).alias("late_rows"),
    )
    return daily_counts.withColumn(
        "passed", F.col("bad_rating_rows") * 100 <= F.col("row_count") * max_bad_percent
    )


def summary_bias(reviews: DataFrame) -> DataFrame:
    """Compare each product's summary means with the mean of all its ratings and its pooled helpfulness ratio."""
    has_votes = is_positive("total_votes")
    has_ratio = has_votes & F.isnotnull("helpful_votes")
    pooled = ratio(
        F.sum(F.when(has_ratio, F.col("helpful_votes"))),
        F.sum(F.when(has_ratio, F.col("total_votes"))),
    )
    return (
        rated_reviews(reviews)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("rated_count"),
            F.count_if(has_votes).alias("valid_count"),
            F.avg("star_rating").alias("mean_rating_all"),
            F.avg(F.when(has_votes, F.col("star_rating"))).alias("mean_rating"),
            F.avg(F.when(has_votes, helpfulness())).alias("mean_helpfulness"),
            pooled.alias("pooled_helpfulness"),
        )
    )


def reconcile_catalog(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return review counts and summary coverage status for each product ID in either table."""
    review_counts = (
        drop_nulls(reviews, "product_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("reviews"), F.count_if(is_valid()).alias("valid"))
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("reviews"), "unreviewed")
        .when(F.col("valid") == 0, "no_valid_review")
        .otherwise("summarised")
    )
    return review_counts.join(
        products.select("product_id", F.lit(True).alias("listed")), "product_id", "full"
    ).select(
        "product_id",
        zero_if_null("reviews").alias("review_count"),
        zero_if_null("valid").alias("valid_count"),
        status.alias("status"),
    )


def review_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts and min/max values for the six fields the summary job requires."""
    return profile_fields(read_table(spark, data_dir, "reviews"), REVIEW_FIELDS)


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each daily delivery in the export."""
    return daily_quality(read_table(spark, data_dir, "reviews"))


def vote_filter_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bias in each product's summary caused by dropping reviews without votes and averaging ratios."""
    return summary_bias(read_table(spark, data_dir, "reviews"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products are missing from the summary and which reviewed IDs are missing from the catalog."""
    return reconcile_catalog(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field_name}' AS field_name, count(*) AS row_count, count(*) - count({field_name}) AS null_count,
           count(DISTINCT {field_name}) AS distinct_count,
           min({field_name})::VARCHAR AS min_value, max({field_name})::VARCHAR AS max_value
    FROM reviews
    """ for field_name in REVIEW_FIELDS)

DAILY_QUALITY_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS row_count,
           count(*) - count(*) FILTER ({HAS_VALID_RATING}) AS bad_rating_rows,
           count(*) - count(*) FILTER (total_votes > 0) AS unvoted_rows,
           count(*) FILTER ({IS_VALID_REVIEW}) AS valid_rows,
           count(*) FILTER (helpful_votes > total_votes) AS excess_helpful_rows,
           count(*) FILTER (received_at > reviewed_at + INTERVAL 168 HOURS) AS late_rows,
           bad_rating_rows * 20 <= row_count AS passed
    FROM reviews GROUP BY received_date
"""

SUMMARY_BIAS_SQL = f"""
    SELECT product_id, count(*) AS rated_count, count(*) FILTER (total_votes > 0) AS valid_count,
           avg({RATING}) AS mean_rating_all,
           avg({RATING}) FILTER (total_votes > 0) AS mean_rating,
           avg({HELPFULNESS}) FILTER (total_votes > 0) AS mean_helpfulness,
           sum(helpful_votes) FILTER (total_votes > 0)
               / sum(total_votes) FILTER (total_votes > 0 AND helpful_votes IS NOT NULL) AS pooled_helpfulness
    FROM reviews WHERE {HAS_VALID_RATING} GROUP BY product_id
"""

CATALOG_COVERAGE_SQL = f"""
    SELECT product_id, count(r.product_id) AS review_count, count(*) FILTER ({IS_VALID_REVIEW}) AS valid_count,
           CASE WHEN count(p.product_id) = 0 THEN 'unlisted' WHEN review_count = 0 THEN 'unreviewed'
                WHEN valid_count = 0 THEN 'no_valid_review' ELSE 'summarised' END AS status
    FROM reviews r FULL JOIN products p USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id
"""
