"""Graph analysis of helpful votes: customer reputation and vote ring detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null
from starsift.operators.components import symmetrize_edges, connected_components
from starsift.operators.pagerank import pagerank
from starsift.operators.skew import skew_join
from starsift.operators.votes import ENDORSEMENTS_SQL, endorsements
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize

# Two customers are reciprocal voters if each has voted at least this many of the other's reviews helpful.
MIN_RECIPROCAL_ENDORSEMENTS = 2


def customer_reputation(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute customer reputation as PageRank over the helpful-vote graph, excluding self-votes."""
    helpful_votes = endorsements(reviews, votes).filter("voter_id <> author_id")
    edges = materialize(
        helpful_votes.selectExpr("voter_id AS source", "author_id AS target").distinct()
    )
    endorser_counts = edges.groupBy(F.col("target").alias("id")).count()
    return (
        pagerank(edges)
        .join(endorser_counts, "id", "left")
        .select("id", zero_if_null("count"), "rank")
        .toDF("customer_id", "endorser_count", "reputation")
    )


def find_reciprocal_voters(helpful_votes: DataFrame) -> DataFrame:
    """Return the pairs of customers (``a`` < ``b``) who repeatedly endorse each other's reviews."""
    endpoint_columns = ("voter_id", "author_id")
    is_a_to_b = F.col("voter_id") < F.col("author_id")
    return (
        helpful_votes.groupBy(
            F.least(*endpoint_columns).alias("a"),
            F.greatest(*endpoint_columns).alias("b"),
        )
        .agg(F.least(F.count_if(is_a_to_b), F.count_if(~is_a_to_b)).alias("traded"))
        .filter(F.col("traded") >= MIN_RECIPROCAL_ENDORSEMENTS)
        .select("a", "b")
    )


def find_vote_rings(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Assign each reciprocal voter to a ring: a connected component identified by its minimum customer ID."""
    reciprocal_pairs = materialize(find_reciprocal_voters(endorsements(reviews, votes)))
    partner_counts = (
        symmetrize_edges(reciprocal_pairs)
        .groupBy("node")
        .agg(F.count("*").alias("partner_count"))
    )
    members = materialize(
        connected_components(reciprocal_pairs).join(partner_counts, "node")
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return skew_join(members, rings, ["component"]).select(
        F.col("node").alias("customer_id"), "ring_id", "ring_size", "partner_count"
    )


def reviewer_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PageRank of each customer who cast or received a helpful vote in the app."""
    return customer_reputation(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_votes"),
    )


def vote_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of customers who inflate each other's helpfulness in the app."""
    return find_vote_rings(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_votes"),
    )


VOTE_RINGS_SQL = f"""
    WITH RECURSIVE fans AS (
        SELECT voter_id, author_id FROM ({ENDORSEMENTS_SQL})
        WHERE voter_id <> author_id GROUP BY ALL HAVING count(*) >= 2
    ), partners(customer_id, partner) AS (
        (FROM fans INTERSECT SELECT author_id, voter_id FROM fans)
    ), reached(customer_id, member) AS (
        SELECT customer_id, customer_id FROM partners
        UNION
        SELECT reached.customer_id, partner FROM reached JOIN partners ON member = partners.customer_id
    )
    SELECT customer_id, min(member) AS ring_id, count(*) AS ring_size,
           (SELECT count(*) FROM partners WHERE partners.customer_id = reached.customer_id) AS partner_count
    FROM reached GROUP BY customer_id
"""
