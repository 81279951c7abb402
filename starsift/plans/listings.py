"""The product summary per canonical listing, after resolving merged catalog entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.chains import resolve_chains
from starsift.operators.reviews import drop_nulls, valid_reviews
from starsift.operators.skew import skew_join
from starsift.operators.totals import (
    totals_merge_aggregates,
    measures_from_totals,
    review_totals,
)
from starsift.sources.tables import read_table
from starsift.sql_terms import METRICS_SQL, IS_VALID_REVIEW


def resolve_canonical_listings(products: DataFrame) -> DataFrame:
    """Map each merged ``product_id`` to its canonical ``listing_id``. Merges into unknown IDs are ignored."""
    merges = (
        drop_nulls(products, "merged_into")
        .select("product_id", "merged_into")
        .toDF("node", "target")
    )
    valid_merges = skew_join(
        merges, products.select(F.col("product_id").alias("target")), ["target"], "semi"
    )
    return resolve_chains(valid_merges).toDF("product_id", "listing_id")


def summarise_listings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise valid reviews per listing, pre-aggregating by product so that the join is one-to-one."""
    return (
        review_totals(valid_reviews(reviews), "product_id")
        .join(resolve_canonical_listings(products), "product_id", "left")
        .groupBy(F.coalesce("listing_id", "product_id").alias("listing_id"))
        .agg(F.count("product_id").alias("product_count"), *totals_merge_aggregates())
        .select("listing_id", "product_count", *measures_from_totals())
    )


def merged_listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the review export per canonical catalog listing."""
    return summarise_listings(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


LISTING_SUMMARY_SQL = f"""
    WITH RECURSIVE merges AS (
        SELECT product_id, merged_into FROM products WHERE merged_into IN (SELECT product_id FROM products)
    ), reached(product_id, later) AS (
        FROM merges
        UNION
        SELECT reached.product_id, merged_into FROM reached JOIN merges ON later = merges.product_id
    ), listings AS (
        SELECT product_id, min(later) AS survivor FROM reached
        WHERE later NOT IN (SELECT product_id FROM merges)
           OR later IN (SELECT later FROM reached WHERE later = product_id)
        GROUP BY product_id
    )
    SELECT coalesce(survivor, product_id) AS listing_id, count(DISTINCT product_id) AS product_count, {METRICS_SQL}
    FROM reviews LEFT JOIN listings USING (product_id)
    WHERE {IS_VALID_REVIEW} GROUP BY listing_id
"""
