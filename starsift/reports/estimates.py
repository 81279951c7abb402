"""Fast approximate reports based on sketches and samples, each with a known error margin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.reviews import drop_nulls, valid_reviews
from starsift.operators.sketches import distinct_estimate, frequent_values
from starsift.operators.skew import skew_join
from starsift.reports.categories import product_categories
from starsift.sources.tables import read_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = (10, 50, 90, 99)

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Cap the number of partial percentile sketches, because a single task merges all of a group's sketches.
MAX_PERCENTILE_SKETCHES = 16_384


def estimate_customers(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct customers per category and year. A null year marks a category total.

    Each review updates one sketch; category totals are computed by merging the yearly sketches.
    """
    with_year = drop_nulls(reviews, "customer_id", "reviewed_at").select(
        "product_id", "customer_id", F.year("reviewed_at").alias("review_year")
    )
    group_keys = ["product_category", "review_year"]
    yearly_sketches = (
        skew_join(with_year, product_categories(products), ["product_id"], "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return yearly_sketches.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        F.sum("rows").alias("review_count"),
        distinct_estimate(F.hll_union_agg("sketch")).alias("approx_reviewers"),
    )


def estimate_vote_percentiles(reviews: DataFrame) -> DataFrame:
    """Estimate vote count and helpfulness percentiles of valid reviews, per rating."""
    unpivoted = (
        valid_reviews(reviews)
        .coalesce(MAX_PERCENTILE_SKETCHES)
        .select(
            F.col("star_rating").alias("rating"),
            F.col("total_votes").cast("double"),
            "helpfulness",
        )
        .unpivot("rating", ["total_votes", "helpfulness"], "measure", "value")
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    grouped = unpivoted.groupBy("rating", "measure").agg(
        F.count("value").alias("value_count"),
        F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("at"),
    )
    exploded = grouped.select("*", F.explode("at").alias("pct", "estimate"))
    return exploded.select("rating", "measure", "pct", "value_count", "estimate")


def most_reviewed_products(
    reviews: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every product with at least ``min_share`` of reviews, and none more than ``tolerance`` below that."""
    with_product_id = drop_nulls(reviews, "product_id")
    frequent = frequent_values(
        with_product_id,
        F.col("product_id"),
        min_share - tolerance / 2,
        error=tolerance / 2,
    )
    return frequent.withColumnRenamed("value", "product_id")


def preview_marketplaces(
    reviews: DataFrame, downsample_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate the count and mean rating of valid reviews per marketplace from a random sample."""
    return (
        valid_reviews(reviews)
        .select("marketplace", "star_rating")
        .sample(fraction=1 / downsample_factor, seed=seed)
        .groupBy("marketplace")
        .agg(
            F.count("*").alias("sample_count"),
            (F.count("*") * downsample_factor).alias("estimated_count"),
            F.avg("star_rating").alias("mean_rating"),
        )
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each category, per year and across all years."""
    return estimate_customers(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count and helpfulness percentiles per rating over the whole export."""
    return estimate_vote_percentiles(read_table(spark, data_dir, "reviews"))


def approx_most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of the export's reviews, with approximate counts."""
    return most_reviewed_products(read_table(spark, data_dir, "reviews"))


def sampled_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each marketplace's summary using a 10% random sample of valid reviews."""
    return preview_marketplaces(read_table(spark, data_dir, "reviews"))
