"""Customer reports on review activity, repeat reviews and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.times import month_number, start_of_month
from starsift.operators.reviews import (
    drop_nulls,
    rated_reviews,
    summary_aggregates,
    valid_reviews,
)
from starsift.sources.tables import read_table
from starsift.sql_terms import (
    METRICS_SQL,
    HAS_VALID_RATING,
    RATING,
    REVIEW_MONTH,
    IS_VALID_REVIEW,
)


def summarise_customers(reviews: DataFrame) -> DataFrame:
    """Summarise valid reviews per customer, with review and product counts and first and last review times."""
    return (
        valid_reviews(drop_nulls(reviews, "customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
            *summary_aggregates(),
            *_time_span(),
        )
    )


def find_repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Find customers with multiple reviews of one product. Duplicates and re-exports of a review count once."""
    return (
        rated_reviews(reviews, "customer_id", "product_id", "review_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.min("star_rating").alias("min_rating"),
            F.max("star_rating").alias("max_rating"),
            *_time_span(),
        )
        .filter("review_count > 1")
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by the month of each customer's first review."""
    # Each collected set is bounded by the number of calendar months, regardless of the customer's review count.
    customer_months = (
        drop_nulls(reviews, "customer_id", "reviewed_at")
        .groupBy("customer_id")
        .agg(F.collect_set(start_of_month("reviewed_at")).alias("months"))
    )
    months_since = month_number("month") - month_number("cohort_month")
    return (
        customer_months.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_reviewers"))
        .withColumn(
            "cohort_size",
            F.max("active_reviewers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_reviewers") / F.col("cohort_size"))
    )


def _time_span() -> list[Column]:
    return [
        F.min("reviewed_at").alias("first_reviewed_at"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    ]


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the review export per customer."""
    return summarise_customers(read_table(spark, data_dir, "reviews"))


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the export who reviewed the same product more than once."""
    return find_repeat_reviews(read_table(spark, data_dir, "reviews"))


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time reviewers in the export."""
    return cohort_retention(read_table(spark, data_dir, "reviews"))


CUSTOMER_SUMMARY_SQL = f"""
    SELECT customer_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count, {METRICS_SQL},
           min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
    FROM reviews WHERE {IS_VALID_REVIEW} AND customer_id IS NOT NULL GROUP BY customer_id
"""

REPEAT_REVIEWS_SQL = f"""
    SELECT customer_id, product_id, count(DISTINCT review_id) AS review_count,
           min({RATING}) AS min_rating, max({RATING}) AS max_rating,
           min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
    FROM reviews WHERE {HAS_VALID_RATING} AND customer_id IS NOT NULL AND product_id IS NOT NULL AND review_id IS NOT NULL
    GROUP BY customer_id, product_id HAVING review_count >= 2
"""

COHORT_RETENTION_SQL = f"""
    WITH written AS (
        SELECT customer_id, {REVIEW_MONTH} AS review_month,
               min({REVIEW_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM reviews WHERE customer_id IS NOT NULL AND reviewed_at IS NOT NULL
    ), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM written GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, review_month)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_reviewers, cohort_size,
           active_reviewers / cohort_size AS retention
    FROM written JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
