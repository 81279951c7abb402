"""Regression models that explain review helpfulness and predict it for reviews with no votes yet."""

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import has_consistent_votes, helpfulness, is_verified
from starsift.functions.scalars import clamp
from starsift.functions.text import text_length
from starsift.models.holdout import HOLDOUT_FROM, written_before
from starsift.models.least_squares import fit_least_squares
from starsift.operators.reviews import rated_reviews, usable_reviews
from starsift.sources.tables import read_table

# Spline knots for review body length, since additional text stops improving helpfulness beyond some point.
LENGTH_KNOTS = (50, 150, 400)

_EFFECTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "review_count": pa.int64(),
        "r_squared": pa.float64(),
    }
)


def explain_helpfulness(reviews: DataFrame) -> DataFrame:
    """Regress helpfulness on rating, length and verified purchase. Coefficients are null if not identifiable."""
    fit = fit_least_squares(
        usable_reviews(reviews), _regression_terms(), F.col("helpfulness")
    )
    effects = [
        {"term": term, "review_count": fit.row_count}
        | (
            {"coefficient": coefficient, "r_squared": fit.r_squared}
            if fit.is_unique
            else {}
        )
        for term, coefficient in fit.coefficients.items()
    ]
    return reviews.sparkSession.createDataFrame(
        pa.Table.from_pylist(effects, _EFFECTS_SCHEMA)
    )


def predict_helpfulness(
    reviews: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict helpfulness for each rated review written on or after ``holdout_from``, without using its votes."""
    rated = rated_reviews(reviews, "reviewed_at")
    terms = _regression_terms()
    terms |= {
        f"length_to_{knot}": F.least(terms["log_length"], F.log1p(F.lit(knot)))
        for knot in LENGTH_KNOTS
    }
    fit = fit_least_squares(
        rated.filter(written_before(holdout_from) & has_consistent_votes()),
        terms,
        helpfulness(),
    )
    return rated.filter(~written_before(holdout_from)).select(
        "review_id",
        "product_id",
        F.when(has_consistent_votes(), helpfulness()).alias("helpfulness"),
        clamp(fit.predict(terms), 0.0, 1.0).alias("predicted_helpfulness"),
    )


def _regression_terms() -> dict[str, Column]:
    return {
        "rating": F.col("star_rating"),
        "log_length": F.log1p(text_length("review_body")),
        "verified": is_verified().cast("int"),
    }


def helpfulness_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of rating, length and verified purchase on helpfulness in the reviews table."""
    return explain_helpfulness(read_table(spark, data_dir, "reviews"))


def helpfulness_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict helpfulness for recent reviews in the reviews table, including those without votes."""
    return predict_helpfulness(read_table(spark, data_dir, "reviews"))
