"""Related products, based on shared reviewers."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.neighbours import nearest_items
from starsift.operators.reviews import rated_reviews
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize
from starsift.sql_terms import HAS_VALID_RATING


def customer_product_links(reviews: DataFrame) -> DataFrame:
    """Materialize the distinct customer (``user``) and product (``item``) pairs from rated reviews."""
    rated = rated_reviews(reviews, "customer_id", "product_id")
    return materialize(
        rated.selectExpr("customer_id AS user", "product_id AS item").distinct()
    )


def find_related_products(
    reviews: DataFrame, top_n: int = 5, min_shared_reviewers: int = 2
) -> DataFrame:
    """Return each product's nearest neighbours by Jaccard similarity of their reviewer sets."""
    neighbours = nearest_items(
        customer_product_links(reviews), top_n, min_shared_reviewers
    )
    return neighbours.toDF(
        "product_id", "place", "other_product_id", "shared_reviewers", "similarity"
    )


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most similar products by reviewer overlap for each product in the export."""
    return find_related_products(read_table(spark, data_dir, "reviews"))


RELATED_PRODUCTS_SQL = f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS customers
        FROM (SELECT DISTINCT customer_id, product_id FROM reviews
              WHERE {HAS_VALID_RATING} AND customer_id IS NOT NULL AND product_id IS NOT NULL)
    ), pairs AS (
        SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_reviewers,
               count(*) / (a.customers + b.customers - count(*)) AS similarity
        FROM links a JOIN links b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id, a.customers, b.customers HAVING count(*) >= 2
    )
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, shared_reviewers DESC, other_product_id
    )::INTEGER AS place
    FROM pairs QUALIFY place <= 5
"""
