"""Additive summary aggregates. Counts and sums replace means so that they can be merged and retracted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null, ratio

TOTAL_COLUMNS = (
    "review_count",
    "rating_sum",
    "total_votes_sum",
    "helpful_votes_sum",
    "helpfulness_count",
    "helpfulness_sum",
)

# Decimal sums allow exact retraction. With doubles, adding and later retracting one huge ratio
# would lose the low-order digits of all the others. Below 38 digits, Spark adds without rounding.
EXACT_RATIO_TYPE = "decimal(36,18)"


def review_totals(
    reviews: DataFrame, *keys: str, sign: Column | int = 1, ratio_type: str = "double"
) -> DataFrame:
    """Aggregate already validated reviews into ``TOTAL_COLUMNS`` per key. A ``sign`` of -1 retracts a review."""
    deltas = {
        "review_count": F.lit(sign),
        "rating_sum": F.col("star_rating") * sign,
        "total_votes_sum": F.col("total_votes") * sign,
        "helpful_votes_sum": zero_if_null("helpful_votes").cast("long") * sign,
        "helpfulness_count": F.isnotnull("helpfulness").cast("int") * sign,
        "helpfulness_sum": (zero_if_null("helpfulness") * sign).cast(ratio_type),
    }
    return reviews.groupBy(*keys).agg(
        *(F.sum(deltas[name]).alias(name) for name in TOTAL_COLUMNS)
    )


def totals_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def measures_from_totals() -> list[Column]:
    """Derive the four summary metrics from the totals. All are null when the review count is zero."""
    return [
        F.when(F.col("review_count") > 0, F.col("total_votes_sum")).alias(
            "grand_total_votes"
        ),
        F.when(F.col("helpfulness_count") > 0, F.col("helpful_votes_sum")).alias(
            "total_helpful_votes"
        ),
        ratio("rating_sum", "review_count").alias("mean_rating"),
        ratio("helpfulness_sum", "helpfulness_count").alias("mean_helpfulness"),
    ]
