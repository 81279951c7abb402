"""Validation rules and derived columns for raw reviews.

A review is *rated* if its rating is exactly ``1`` to ``5``, *valid* if it also has votes, and
*usable* if its helpful votes are also between zero and its total votes. No predicate here returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.scalars import field, is_positive, ratio
from starsift.functions.times import hours_interval

# Fields required from every review source, with types wide enough for all sources.
COMMON_SCHEMA = (
    StructType()
    .add("customer_id", "string")
    .add("product_id", "string")
    .add("review_id", "string")
    .add("star_rating", "string")
    .add("helpful_votes", "long")
    .add("total_votes", "long")
)
REVIEW_FIELDS = tuple(COMMON_SCHEMA.names)

# Allowed star ratings, and the equivalent regex for raw string values.
STARS = (1, 2, 3, 4, 5)
RATING_PATTERN = "^[12345]$"
MIDDLE_RATING = 3

ALLOWED_DELAY_HOURS = 168


def is_rated(star_rating: Column | str = "star_rating") -> Column:
    """True if the raw rating is exactly ``1`` to ``5``. Unlike a regex, ``isin`` allows predicate pushdown."""
    star_rating = field(star_rating)
    return star_rating.isNotNull() & star_rating.isin([str(star) for star in STARS])


def is_valid() -> Column:
    """True for a rated review with at least one vote."""
    return is_rated() & is_positive("total_votes")


def has_consistent_votes() -> Column:
    """True if ``total_votes`` is positive and ``helpful_votes`` is between 0 and ``total_votes``, inclusive."""
    helpful_votes = F.col("helpful_votes")
    return (
        is_positive("total_votes")
        & helpful_votes.isNotNull()
        & helpful_votes.between(0, F.col("total_votes"))
    )


def to_rating(star_rating: Column | str = "star_rating") -> Column:
    """Cast the rating of a rated review to an integer.

    Spark may evaluate this before the filter that guards it, so it must not fail on malformed input.
    """
    return field(star_rating).try_cast("int")


def helpfulness() -> Column:
    """Return the ratio of helpful votes to total votes, or null if there are no votes."""
    return ratio("helpful_votes", "total_votes")


def review_text() -> Column:
    """Concatenate the headline and body, skipping nulls."""
    return F.concat_ws("\n", "review_headline", "review_body")


def is_verified() -> Column:
    """True if the review is flagged as a verified purchase."""
    return F.coalesce(F.col("verified_purchase").isin("Y", "y"), F.lit(False))


def is_on_time(event_time: Column | str) -> Column:
    """True if the row was received at or after its event time and within the allowed delay."""
    event_time = field(event_time)
    on_time = F.col("received_at").between(
        event_time, event_time + hours_interval(ALLOWED_DELAY_HOURS)
    )
    return F.coalesce(on_time, F.lit(False))
