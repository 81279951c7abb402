"""Product recommendations using item-based collaborative filtering.

Candidates are limited to the neighbours of a customer's reviewed products and the most popular products,
so the cost scales with the number of reviews rather than with customers times products.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null
from starsift.models.holdout import HOLDOUT_FROM, written_before
from starsift.operators.neighbours import nearest_items
from starsift.operators.ranking import top_per_group
from starsift.operators.running import running_sum, with_preceding
from starsift.operators.sizing import spread_by
from starsift.operators.skew import skew_join
from starsift.reports.related import customer_product_links
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, materialize_if_large

NEIGHBOURS = 10

# Approximate basket size for co-occurrence counts. Longer customer histories are hashed into several baskets.
BASKET_ITEMS = 100

# Added to the denominator when normalising co-occurrence counts, to down-weight neighbours with low support.
EVIDENCE_DAMPING = 10

# Popularity ranks are generated in chunks of this size to limit skew from very active customers.
_RANKS_PER_CHUNK = 10_000

_TIE_BREAKS = 2**24


def recommend_products(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """For each customer with a rated review, return the ``top_n`` products they have not reviewed.

    A product's score is its share of all reviews plus its mean neighbour weight over the customer's products.
    """
    interactions = customer_product_links(reviews)
    activity = materialize_if_large(
        interactions.groupBy("user").agg(F.count("*").alias("activity"))
    )
    # Exclude already reviewed products by scoring them -inf, which avoids the shuffle of an anti join.
    reviewed = interactions.withColumn("score", F.lit(float("-inf")))
    scores = (
        _neighbour_votes(interactions, activity)
        .unionByName(_popular_items(interactions, activity, top_n))
        .unionByName(reviewed)
        .groupBy("user", "item")
        .agg(F.sum("score").alias("score"))
        .filter("score > 0")
    )
    top_items = top_per_group(scores, ["user"], [F.desc("score"), F.asc("item")], top_n)
    return top_items.selectExpr(
        "user AS customer_id", "place", "item AS product_id", "score"
    )


def _neighbour_votes(interactions: DataFrame, activity: DataFrame) -> DataFrame:
    damped_total = F.sum("shared").over(Window.partitionBy("item")) + EVIDENCE_DAMPING
    history = materialize(skew_join(interactions, activity, ["user"]))
    basket = F.pmod(
        F.xxhash64("user", "item"), F.ceil(F.col("activity") / BASKET_ITEMS)
    )
    nearest = nearest_items(
        history.select(F.xxhash64("user", basket).alias("user"), "item"),
        NEIGHBOURS,
        min_shared=2,
    )
    weights = materialize(
        nearest.select("item", "other", (F.col("shared") / damped_total).alias("vote"))
    )
    candidates = skew_join(history, weights, ["item"])
    return candidates.selectExpr("user", "other AS item", "vote / activity AS score")


def _popular_items(
    interactions: DataFrame, activity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular items per user to include ``top_n`` they have not reviewed."""
    limit = F.col("activity") + top_n
    start = F.col("start")
    candidate_ranks = (
        activity.withColumn(
            "start", F.explode(F.sequence(F.lit(0), limit - 1, F.lit(_RANKS_PER_CHUNK)))
        )
        .transform(spread_by, "user", "start")
        .select(
            "user",
            F.explode(
                F.sequence(start, F.least(limit, start + _RANKS_PER_CHUNK) - 1)
            ).alias("rank"),
        )
    )
    return skew_join(candidate_ranks, _popularity(interactions), ["rank"]).drop("rank")


def _popularity(interactions: DataFrame) -> DataFrame:
    """Return each item's share of all interactions as ``score`` and its zero-based popularity ``rank``."""
    item_counts = materialize_if_large(interactions.groupBy("item").count()).withColumn(
        "list", F.lit(0)
    )
    sort_key = F.pmod(F.xxhash64("item"), _TIE_BREAKS) - F.col("count") * _TIE_BREAKS
    ranked = with_preceding(
        item_counts, ["list"], sort_key, {"ahead": running_sum(F.lit(1))}
    )
    share = F.col("count") / interactions.agg(F.count("*")).scalar()
    return materialize(
        ranked.select("item", zero_if_null("ahead").alias("rank"), share.alias("score"))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, using only reviews written before the holdout period."""
    return recommend_products(
        read_table(spark, data_dir, "reviews").filter(written_before(HOLDOUT_FROM))
    )
