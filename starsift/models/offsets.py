"""Baseline rating model: global mean plus a customer offset (bias) plus a product offset."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import MIDDLE_RATING, STARS
from starsift.functions.scalars import clamp, zero_if_null, ratio
from starsift.models.holdout import HOLDOUT_FROM, written_before
from starsift.operators.conjugate_gradients import conjugate_gradients
from starsift.operators.reviews import rated_reviews
from starsift.operators.skew import skew_join, repeated_join
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, materialize_with_metrics

# L2 regularisation strength, equivalent to this many extra zero-offset reviews per customer or product.
PENALTY = 5.0

# Prediction error is about one star, so a loose solver tolerance is sufficient.
PREDICTION_TOLERANCE = 0.02


@dataclass(frozen=True)
class RatingOffsets:
    """Fitted model holding the global ``mean`` and the ``customer_offset`` and ``product_offset`` tables."""

    mean: float
    customers: DataFrame
    products: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to each row, using a zero offset for unseen customers and products."""
        with_customer = skew_join(df, self.customers, ["customer_id"], "left")
        with_offsets = skew_join(
            with_customer, self.products, ["product_id"], "left", keys_like=df
        )
        predicted = (
            self.mean + zero_if_null("customer_offset") + zero_if_null("product_offset")
        )
        return with_offsets.select(
            *df.columns, clamp(predicted, STARS[0], STARS[-1]).alias("predicted_rating")
        )


def fit_offsets(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-6
) -> RatingOffsets:
    """Fit customer and product offsets by least squares with L2 regularisation of strength ``penalty``.

    Given the product offsets, each optimal customer offset is the damped mean of that customer's residuals.
    Substituting it leaves one linear equation per product, and this system is solved to within ``tolerance``.
    Alternating least squares would converge very slowly when one customer rates one product many times.
    """
    pair_totals = ratings.groupBy("customer_id", F.col("product_id").alias("id")).agg(
        F.count("*").alias("reviews"), F.sum("star_rating").alias("rating_sum")
    )
    pairs, metrics = materialize_with_metrics(
        pair_totals, mean=ratio(F.sum("rating_sum"), F.sum("reviews"))
    )
    mean = metrics["mean"] or float(MIDDLE_RATING)
    pairs = pairs.withColumn(
        "excess", F.col("rating_sum") - mean * F.col("reviews")
    ).drop("rating_sum")
    offset_sum = F.col("value") * F.col("reviews")

    with repeated_join(pairs, ["id"]) as join_on_product, repeated_join(
        pairs, ["customer_id"]
    ) as join_on_customer:

        def matvec(products: DataFrame) -> DataFrame:
            """Multiply the product offsets by the system matrix left after eliminating the customer offsets."""
            customers = _customer_means(
                join_on_product(products.select("id", "value")), offset_sum, penalty
            )
            product_terms = products.selectExpr("id", "product_weight * value AS value")
            return (
                product_terms.union(
                    join_on_customer(customers).select("id", -offset_sum)
                )
                .groupBy("id")
                .sum("value")
            )

        equations = _product_equations(
            join_on_customer(_customer_means(pairs, F.col("excess"), penalty)), penalty
        )
        products = conjugate_gradients(materialize(equations), matvec, tolerance)

    customers = _customer_means(
        skew_join(pairs, products, ["id"]), F.col("excess") - offset_sum, penalty
    )
    customers = customers.selectExpr("customer_id", "value AS customer_offset")
    return RatingOffsets(mean, customers, products.toDF("product_id", "product_offset"))


def _customer_means(pairs: DataFrame, amount: Column, penalty: float) -> DataFrame:
    """Return each customer's damped mean ``amount`` per review as ``value``, along with its denominator."""
    weight = F.sum("reviews") + penalty
    return pairs.groupBy("customer_id").agg(
        (F.sum(amount) / weight).alias("value"), weight.alias("customer_weight")
    )


def _product_equations(pairs: DataFrame, penalty: float) -> DataFrame:
    """Build one linear equation per product from customer-product pairs joined to the customer's mean residual."""
    review_count = F.col("reviews")
    customer_share = review_count / F.col("customer_weight")
    return pairs.groupBy("id").agg(
        F.sum(F.col("excess") - F.col("value") * review_count).alias("target"),
        (penalty + F.sum(review_count * (1 - customer_share))).alias("diagonal"),
        (penalty * (1 + F.sum(customer_share))).alias("row_sum"),
        (penalty + F.sum(review_count)).alias("product_weight"),
    )


def adjust_ratings(reviews: DataFrame) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for customer bias."""
    ratings = rated_reviews(reviews, "customer_id", "product_id")
    model = fit_offsets(ratings)
    product_stats = ratings.groupBy("product_id").agg(
        F.count("*").alias("review_count"), F.avg("star_rating").alias("mean_rating")
    )
    adjusted = model.products.select(
        "product_id", (model.mean + F.col("product_offset")).alias("adjusted_rating")
    )
    return product_stats.join(adjusted, "product_id")


def predict_ratings(reviews: DataFrame, holdout_from: date = HOLDOUT_FROM) -> DataFrame:
    """Train on ratings before ``holdout_from`` and predict the ratings from that date onwards."""
    ratings = rated_reviews(reviews, "customer_id", "product_id", "reviewed_at")
    model = fit_offsets(
        ratings.filter(written_before(holdout_from)), tolerance=PREDICTION_TOLERANCE
    )
    holdout = ratings.filter(~written_before(holdout_from))
    return model.predict(
        holdout.selectExpr(
            "review_id", "customer_id", "product_id", "star_rating AS rating"
        )
    )


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table and return each product's rating adjusted for customer bias."""
    return adjust_ratings(read_table(spark, data_dir, "reviews"))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table and return actual and predicted ratings for the holdout period."""
    return predict_ratings(read_table(spark, data_dir, "reviews"))
