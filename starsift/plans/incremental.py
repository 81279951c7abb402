"""A persisted product summary that is updated incrementally, without rescanning old reviews."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.operators.reviews import valid_reviews
from starsift.operators.skew import join_on
from starsift.operators.totals import (
    EXACT_RATIO_TYPE,
    measures_from_totals,
    review_totals,
)
from starsift.sources.filesystem import literal_pattern, matching_paths
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.parquet import read_folders
from starsift.sources.tables import read_table
from starsift.sources.workspace import generate_unique_path

_SCHEMA = (
    "product_id string, review_count bigint, rating_sum bigint, total_votes_sum bigint, "
    f"helpful_votes_sum bigint, helpfulness_count bigint, helpfulness_sum {EXACT_RATIO_TYPE}"
)


class StoredSummary:
    """The product summary, stored as counts and sums so that reviews can be added and retracted.

    Updates are idempotent and atomic: replaying an update with the same label is a no-op, and an
    interrupted update leaves the summary unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["product_id"], _SCHEMA)

    def read(self) -> DataFrame:
        """Return the summary of all reviews merged so far."""
        return self.table.read().select("product_id", *measures_from_totals())

    def merge(self, reviews: DataFrame, label: str) -> None:
        """Merge a batch of raw reviews into the summary."""
        self.table.accumulate(_product_totals(reviews), label)

    def exchange(
        self, old_reviews: DataFrame, new_reviews: DataFrame, label: str
    ) -> None:
        """Retract previously merged reviews and add new ones. Products left with no reviews are deleted."""
        retractions = old_reviews.selectExpr(*REVIEW_FIELDS, "-1 AS sign")
        additions = new_reviews.selectExpr(*REVIEW_FIELDS, "1 AS sign")
        deltas = _product_totals(retractions.union(additions), F.col("sign"))
        self.table.accumulate(deltas, label, delete_where=F.col("review_count") == 0)

    def affected_products(self, label: str) -> DataFrame:
        """Return the products that an update ``added``, ``updated`` or ``removed``, with their new metrics."""
        upserted = self.table.upserted(label)
        previous = self.table.rows_for(upserted, before=label).select(
            "product_id", F.lit(True).alias("existed")
        )
        action = (
            F.when(F.isnull("existed"), "added")
            .when(F.col("review_count") == 0, "removed")
            .otherwise("updated")
        )
        joined = join_on(upserted, previous, ["product_id"], "left", match_null=True)
        return joined.select(
            "product_id", action.alias("action"), *measures_from_totals()
        )


def _product_totals(reviews: DataFrame, sign: Column | int = 1) -> DataFrame:
    return review_totals(
        valid_reviews(reviews), "product_id", sign=sign, ratio_type=EXACT_RATIO_TYPE
    )


def stage_yearly_batches(reviews: DataFrame) -> dict[str, DataFrame]:
    """Write reviews partitioned by year received and return the partitions, keyed by directory name."""
    staging_dir = generate_unique_path(reviews.sparkSession, "deliveries")
    reviews.withColumn("year", F.year("received_at")).write.parquet(
        staging_dir, partitionBy="year"
    )
    partitions = matching_paths(
        reviews.sparkSession, f"{literal_pattern(staging_dir)}/year=*"
    )
    return {
        posixpath.basename(path): read_folders(
            reviews.sparkSession, reviews.schema, path
        )
        for path in partitions
    }


def product_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary after merging the export as one delivery per year of receipt."""
    summary = StoredSummary(spark, generate_unique_path(spark, "summary"))
    columns = (
        "product_id",
        "star_rating",
        "helpful_votes",
        "total_votes",
        "received_at",
    )
    for label, batch in stage_yearly_batches(
        read_table(spark, data_dir, "reviews").select(*columns)
    ).items():
        summary.merge(batch, label)
    return summary.read()
