"""Validate and cast raw reviews, and define the four summary measures.

Every review filter here returns ``star_rating`` as an integer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.reviews import (
    REVIEW_FIELDS,
    has_consistent_votes,
    helpfulness,
    is_rated,
    to_rating,
)
from starsift.functions.scalars import is_positive, to_text
from starsift.operators.fields import convert_fields, filter_fields, select_fields

MEASURE_COLUMNS = "grand_total_votes bigint, total_helpful_votes bigint, mean_rating double, mean_helpfulness double"


def drop_nulls(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named fields."""
    return filter_fields(df, dict.fromkeys(names, F.isnotnull))


def rated_reviews(reviews: DataFrame, *required_fields: str) -> DataFrame:
    """Return reviews with a valid rating and non-null ``required_fields``, regardless of their votes."""
    return (
        drop_nulls(reviews, *required_fields)
        .filter(is_rated())
        .withColumn("star_rating", to_rating())
    )


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return rated reviews with at least one vote, adding their ``helpfulness`` ratio."""
    return (
        reviews.transform(
            filter_fields, {"star_rating": is_rated, "total_votes": is_positive}
        )
        .withColumn("star_rating", to_rating())
        .withColumn("helpfulness", helpfulness())
    )


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Return valid reviews whose ``helpfulness`` is between 0 and 1."""
    return valid_reviews(reviews).filter(has_consistent_votes())


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Return valid reviews in the published schema: the six typed review fields plus ``helpfulness``."""
    return (
        reviews.transform(select_fields, *REVIEW_FIELDS)
        .transform(valid_reviews)
        .transform(convert_fields, {"customer_id": to_text})
    )


def summary_measures() -> dict[str, Column]:
    """Return the four aggregates over valid reviews that every summary reports, keyed by name.

    Sums are 64-bit. ``mean_helpfulness`` weights all reviews equally: it is the mean of their
    ratios, not the ratio of the two sums.
    """
    return {
        "grand_total_votes": F.sum("total_votes"),
        "total_helpful_votes": F.sum("helpful_votes"),
        "mean_rating": F.avg("star_rating"),
        "mean_helpfulness": F.avg("helpfulness"),
    }


def summary_aggregates() -> list[Column]:
    """Return the summary measures as aliased columns to pass to ``agg``."""
    return [measure.alias(name) for name, measure in summary_measures().items()]
