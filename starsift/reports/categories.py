"""Review reports by catalog category.

Reviews are pre-aggregated by product before joining the catalog, so a popular product cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import is_verified
from starsift.functions.scalars import ratio
from starsift.functions.statistics import damped_mean, ranking_score
from starsift.operators.ranking import top_per_group
from starsift.operators.reviews import rated_reviews, valid_reviews
from starsift.operators.totals import (
    totals_merge_aggregates,
    measures_from_totals,
    review_totals,
)
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize_if_large
from starsift.sql_terms import METRICS_SQL, HAS_VALID_RATING, RATING, IS_VALID_REVIEW

# Prior weight for the Bayesian average: products are ranked with this many extra reviews at the global mean.
PRIOR_REVIEWS = 10

# Cube aggregation levels, indexed by Spark's grouping ID.
_LEVELS = ["both", "category", "marketplace", "total"]


def product_categories(products: DataFrame) -> DataFrame:
    """Return the product-to-category lookup table."""
    return products.select("product_id", "product_category")


def summary_cube(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise by category and marketplace. ``group_level`` identifies subtotal and grand total rows."""
    group_keys = ("product_category", "marketplace")
    return (
        review_totals(valid_reviews(reviews), "product_id", "marketplace")
        .join(product_categories(products), "product_id", "left")
        .cube(*group_keys)
        .agg(
            F.lit(_LEVELS)[F.grouping_id()].alias("group_level"),
            *totals_merge_aggregates(),
        )
        .select("group_level", *group_keys, "review_count", *measures_from_totals())
    )


def best_products(
    reviews: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each category's top products by Bayesian average rating, which adjusts for low review counts."""
    per_product = review_totals(valid_reviews(reviews), "product_id")
    totals = materialize_if_large(
        per_product.select("product_id", "review_count", "rating_sum")
    )
    global_mean = totals.agg(ratio(F.sum("rating_sum"), F.sum("review_count"))).scalar()
    score = damped_mean(
        F.col("rating_sum"), F.col("review_count"), global_mean, PRIOR_REVIEWS
    )
    scored = totals.join(product_categories(products), "product_id").withColumn(
        "score", score
    )
    sort_order = [
        ranking_score("score").desc(),
        F.desc("review_count"),
        F.asc("product_id"),
    ]
    top_products = top_per_group(scored, ["product_category"], sort_order, count)
    return top_products.select(
        "product_category", "place", "product_id", "review_count", "score"
    )


def compare_verified(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compare mean ratings of verified and unverified purchases per category using Welch's t-statistic."""
    groups = {"verified": is_verified(), "unverified": ~is_verified()}
    rating = F.col("star_rating")
    moments = {
        f"{group}_{name}": F.sum(F.when(condition, value).otherwise(0))
        for group, condition in groups.items()
        for name, value in {
            "count": 1,
            "sum": rating,
            "squares": rating * rating,
        }.items()
    }
    per_category = (
        rated_reviews(reviews)
        .filter(F.col("verified_purchase").isin("Y", "y", "N", "n"))
        .groupBy("product_id")
        .agg(*(moment.alias(name) for name, moment in moments.items()))
        .join(product_categories(products), "product_id", "left")
        .groupBy("product_category")
        .agg(*(F.sum(name).alias(name) for name in moments))
        .withColumns(
            {
                f"{group}_mean": ratio(f"{group}_sum", f"{group}_count")
                for group in groups
            }
        )
    )
    mean_diff = F.col("verified_mean") - F.col("unverified_mean")
    standard_error = F.sqrt(
        _variance_of_mean("verified") + _variance_of_mean("unverified")
    )
    return per_category.select(
        "product_category",
        "verified_count",
        "unverified_count",
        "verified_mean",
        "unverified_mean",
        ratio(mean_diff, standard_error).alias("t_statistic"),
    )


def _variance_of_mean(group: str) -> Column:
    """Return sample variance / count, or null if count < 2. Integer arithmetic gives exactly 0 for equal ratings."""
    count, total, sum_sq = (
        F.col(f"{group}_{name}").cast("decimal(18,0)")
        for name in ("count", "sum", "squares")
    )
    return ratio(
        count * sum_sq - total * total, (count * count).cast("double") * (count - 1)
    )


def category_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the review export by category and marketplace, with all subtotals."""
    return summary_cube(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category."""
    return best_products(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's verified and unverified purchase ratings per category."""
    return compare_verified(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


SUMMARY_CUBE_SQL = f"""
    SELECT CASE grouping(product_category, marketplace)
               WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'marketplace' ELSE 'total'
           END AS group_level,
           product_category, marketplace, count(*) AS review_count, {METRICS_SQL}
    FROM reviews LEFT JOIN products USING (product_id)
    WHERE {IS_VALID_REVIEW} GROUP BY CUBE (product_category, marketplace) HAVING review_count > 0
"""

BEST_PRODUCTS_SQL = f"""
    WITH scored AS (
        SELECT product_category, product_id, count(*) AS review_count,
               (sum({RATING}) + 10 * (SELECT avg({RATING}) FROM reviews WHERE {IS_VALID_REVIEW})) / (count(*) + 10) AS score
        FROM reviews JOIN products USING (product_id) WHERE {IS_VALID_REVIEW} GROUP BY product_category, product_id
    )
    SELECT *, row_number() OVER (
        PARTITION BY product_category ORDER BY round(score, 9) DESC, review_count DESC, product_id
    )::INTEGER AS place
    FROM scored QUALIFY place <= 10
"""

VERIFIED_GAP_SQL = f"""
    WITH sides AS (
        SELECT product_category,
               CASE WHEN upper(verified_purchase) = 'Y' THEN {RATING} END AS yes,
               CASE WHEN upper(verified_purchase) = 'N' THEN {RATING} END AS nay
        FROM reviews LEFT JOIN products USING (product_id)
        WHERE {HAS_VALID_RATING} AND upper(verified_purchase) IN ('Y', 'N')
    )
    SELECT product_category, count(yes) AS verified_count, count(nay) AS unverified_count,
           avg(yes) AS verified_mean, avg(nay) AS unverified_mean,
           (avg(yes) - avg(nay))
               / nullif(sqrt(var_samp(yes) / count(yes) + var_samp(nay) / count(nay)), 0) AS t_statistic
    FROM sides GROUP BY product_category
"""
