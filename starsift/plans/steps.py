"""The summary job's steps, each run in isolation on the raw tables.

These views show the effect of a single step on unfiltered data, which helps debug unexpected summary
results. They also serve as usage examples for the generic operators.
"""

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import scalars
from starsift.functions.reviews import (
    RATING_PATTERN,
    REVIEW_FIELDS,
    helpfulness,
    is_rated,
)
from starsift.operators import fields
from starsift.operators.key_value import (
    flatten_key_value,
    group_by_fields,
    has_key_and_value,
)
from starsift.operators.reviews import rated_reviews
from starsift.operators.sql_steps import apply_sql
from starsift.sources.tables import read_table, read_table_as_stored
from starsift.sql_terms import (
    HELPFULNESS,
    HAS_VALID_RATING,
    RATING,
    REVIEW_COLUMNS,
    IS_VALID_REVIEW,
)

VOTE_FEED_SCHEMA = (
    "product_id string, total_votes bigint, helpful_votes bigint, "
    "customer_id string, review_id string, received_at date"
)

ADD_HELPFULNESS = (
    "SELECT *, try_divide(helpful_votes, total_votes) AS helpfulness FROM input_rows"
)
SUMMARISE_MARKETPLACES = """
    SELECT marketplace, count(*) AS review_count, count(helpfulness) AS ratio_count,
           avg(helpfulness) AS mean_helpfulness, max(helpfulness) AS max_helpfulness
    FROM input_rows
    GROUP BY marketplace
"""

_REPAIRABLE_RATING = re.compile(r"([1-5])(\.0)?")


def review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six review fields that the job needs."""
    return fields.select_fields(read_table(spark, data_dir, "reviews"), *REVIEW_FIELDS)


def voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with at least one vote, regardless of rating."""
    return review_fields(spark, data_dir).filter(scalars.is_positive("total_votes"))


def accepted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a valid rating and at least one vote, preserving their raw types."""
    predicates = {"star_rating": is_rated, "total_votes": scalars.is_positive}
    return fields.filter_fields(review_fields(spark, data_dir), predicates)


def rating_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct rating string and flag whether it fully matches the rating pattern."""
    counts = (
        read_table(spark, data_dir, "reviews")
        .groupBy("star_rating")
        .agg(F.count("*").alias("row_count"))
    )
    is_match = scalars.full_match("star_rating", RATING_PATTERN).alias("is_match")
    return counts.select("star_rating", is_match, "row_count")


def customers_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's numeric customer ID alongside its published string form."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "review_id",
        "customer_id",
        scalars.to_text("customer_id").alias("customer_text"),
    )


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings as integers, even outside 1 to 5. Nulls become 0 and malformed ratings are dropped."""
    reviews = read_table(spark, data_dir, "reviews")
    parsable = reviews.filter(
        F.isnull("star_rating") | scalars.is_int_text("star_rating")
    )
    return parsable.select(
        "review_id", "star_rating", scalars.parse_int("star_rating").alias("rating")
    )


def raw_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's helpfulness ratio, or null if it has no votes."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "review_id", "helpful_votes", "total_votes", helpfulness().alias("helpfulness")
    )


def converted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-field conversions to the reviews. The last two match no field and are ignored."""
    conversions = {
        "customer_id": scalars.to_text,
        "helpful_votes": "double",
        "reviewed_at": "date",
        "Total_Votes": scalars.to_text,
        "no_such_field": scalars.to_text,
    }
    columns = (
        "review_id",
        "customer_id",
        "star_rating",
        "helpful_votes",
        "total_votes",
        "reviewed_at",
    )
    return fields.convert_fields(
        read_table(spark, data_dir, "reviews").select(*columns), conversions
    )


def conformed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform reviews to a target schema whose column order and types differ from the export's."""
    return fields.conform_to_schema(
        read_table_as_stored(spark, data_dir, "reviews"), VOTE_FEED_SCHEMA
    )


def marketplace_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute helpfulness per marketplace using two chained SQL steps."""
    return apply_sql(
        read_table(spark, data_dir, "reviews"), ADD_HELPFULNESS, SUMMARISE_MARKETPLACES
    )


def vote_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total and helpful votes per product, including invalid reviews."""
    sums = {
        "total_votes_sum": F.sum("total_votes"),
        "helpful_votes_sum": F.sum("helpful_votes"),
    }
    return flatten_key_value(
        group_by_fields(read_table(spark, data_dir, "reviews"), ["product_id"], sums)
    )


def product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rating and mean helpfulness per product, including reviews with no votes."""
    rated = rated_reviews(read_table(spark, data_dir, "reviews"))
    means = {
        "mean_rating": F.avg("star_rating"),
        "mean_helpfulness": F.avg(helpfulness()),
    }
    return flatten_key_value(group_by_fields(rated, ["product_id"], means))


def nested_votes_by_marketplace(reviews: DataFrame) -> DataFrame:
    """Return sums and means of total and helpful votes per product and marketplace, as key/value rows."""
    aggregates = {
        "total_votes_sum": F.sum("total_votes"),
        "helpful_votes_sum": F.sum("helpful_votes"),
        "total_votes_mean": F.avg("total_votes"),
        "helpful_votes_mean": F.avg("helpful_votes"),
    }
    return group_by_fields(reviews, ["product_id", "marketplace"], aggregates)


def votes_by_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sums and means of total and helpful votes per product and marketplace, as flat rows."""
    return flatten_key_value(
        nested_votes_by_marketplace(read_table(spark, data_dir, "reviews"))
    )


def flat_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every record of the key/value log, with nulls for a missing key or value."""
    flattened = flatten_key_value(
        read_table_as_stored(spark, data_dir, "keyed_reviews"), allow_null=True
    )
    origin_columns = {
        f"origin_{name}": F.col("origin")[name]
        for name in ("marketplace", "verified_purchase")
    }
    return flattened.withColumns(origin_columns).drop("origin")


def retyped_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten log records that have a key and a value, with type overrides. The last override matches no field."""
    records = read_table(spark, data_dir, "keyed_reviews").filter(has_key_and_value())
    overrides = {
        "customer_id": "string",
        "helpful_votes": "double",
        "total_votes": "long",
        "no_such_field": "int",
    }
    return flatten_key_value(records, overrides).drop("origin")


def may_be_verified(flag: str | None) -> bool:
    """Return whether the purchase is verified or its flag is null."""
    return flag in ("Y", "y", None)


def repair_rating(text: str | None) -> int | None:
    """Parse a rating that may be padded, full-width or end in ``.0``. Return 0 if null, ``None`` if invalid."""
    if text is None:
        return 0
    match = _REPAIRABLE_RATING.fullmatch(
        unicodedata.normalize("NFKC", text).strip(" \t\r\n")
    )
    return int(match[1]) if match else None


def repaired_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to possibly verified purchases and repair their ratings using Python UDFs."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "verified_purchase", "star_rating"
    )
    predicates = {
        "verified_purchase": fields.make_python_udf(may_be_verified, "boolean")
    }
    conversions = {"star_rating": fields.make_python_udf(repair_rating, "int")}
    return reviews.transform(fields.filter_fields, predicates).transform(
        fields.convert_fields, conversions
    )


REVIEW_FIELDS_SQL = f"SELECT {REVIEW_COLUMNS} FROM reviews"

VOTED_REVIEWS_SQL = f"SELECT {REVIEW_COLUMNS} FROM reviews WHERE total_votes > 0"

ACCEPTED_REVIEWS_SQL = f"SELECT {REVIEW_COLUMNS} FROM reviews WHERE {IS_VALID_REVIEW}"

RATING_TEXTS_SQL = f"""
    SELECT star_rating, coalesce({HAS_VALID_RATING}, false) AS is_match, count(*) AS row_count
    FROM reviews GROUP BY star_rating
"""

CUSTOMERS_AS_TEXT_SQL = (
    "SELECT review_id, customer_id, customer_id::VARCHAR AS customer_text FROM reviews"
)

PARSED_RATINGS_SQL = f"""
    SELECT review_id, star_rating, coalesce({RATING}, 0) AS rating
    FROM reviews
    WHERE star_rating IS NULL OR (regexp_full_match(star_rating, '[+-]?[0-9]+') AND {RATING} IS NOT NULL)
"""

RAW_HELPFULNESS_SQL = f"""
    SELECT review_id, helpful_votes, total_votes, {HELPFULNESS} AS helpfulness FROM reviews
"""

CONVERTED_REVIEWS_SQL = """
    SELECT review_id, customer_id::VARCHAR AS customer_id, star_rating,
           helpful_votes::DOUBLE AS helpful_votes, total_votes, reviewed_at::DATE AS reviewed_at
    FROM reviews
"""

CONFORMED_REVIEWS_SQL = """
    SELECT product_id, total_votes::BIGINT AS total_votes, helpful_votes::BIGINT AS helpful_votes,
           customer_id::VARCHAR AS customer_id, review_id, received_at::DATE AS received_at
    FROM reviews
"""

MARKETPLACE_HELPFULNESS_SQL = f"""
    SELECT marketplace, count(*) AS review_count, count({HELPFULNESS}) AS ratio_count,
           avg({HELPFULNESS}) AS mean_helpfulness, max({HELPFULNESS}) AS max_helpfulness
    FROM reviews GROUP BY marketplace
"""

VOTE_SUMS_SQL = """
    SELECT product_id, sum(total_votes)::BIGINT AS total_votes_sum,
           sum(helpful_votes)::BIGINT AS helpful_votes_sum
    FROM reviews GROUP BY product_id
"""

PRODUCT_MEANS_SQL = f"""
    SELECT product_id, avg({RATING}) AS mean_rating, avg({HELPFULNESS}) AS mean_helpfulness
    FROM reviews WHERE {HAS_VALID_RATING} GROUP BY product_id
"""

VOTES_BY_MARKETPLACE_SQL = """
    SELECT product_id, marketplace,
           sum(total_votes)::BIGINT AS total_votes_sum, sum(helpful_votes)::BIGINT AS helpful_votes_sum,
           avg(total_votes) AS total_votes_mean, avg(helpful_votes) AS helpful_votes_mean
    FROM reviews GROUP BY product_id, marketplace
"""

FLAT_LOG_RECORDS_SQL = """
    SELECT key.product_id, key.review_id,
           value.customer_id, value.star_rating, value.helpful_votes, value.total_votes,
           value.origin.marketplace AS origin_marketplace,
           value.origin.verified_purchase AS origin_verified_purchase
    FROM keyed_reviews
"""

RETYPED_LOG_RECORDS_SQL = """
    SELECT key.product_id, key.review_id, value.customer_id::VARCHAR AS customer_id, value.star_rating,
           value.helpful_votes::DOUBLE AS helpful_votes, value.total_votes::BIGINT AS total_votes
    FROM keyed_reviews WHERE key IS NOT NULL AND value IS NOT NULL
"""
