"""Build an SCD Type 2 review history from the change feed for point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.running import running_min, with_preceding
from starsift.sources.parquet import write_parquet
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize_if_large, generate_unique_path

_VERSION_FIELDS = (
    "change_id",
    "review_id",
    "product_id",
    "star_rating",
    "helpful_votes",
    "total_votes",
)


def review_versions(changes: DataFrame) -> DataFrame:
    """Return one version per insert or update, valid until the review's next change. Deletes only close a version."""
    deduped_changes = materialize_if_large(
        changes.select(*_VERSION_FIELDS, "change_type", "changed_at").distinct()
    )
    newest_first = F.bitwise_not("change_id")
    next_change_agg = {"next": running_min(F.struct("change_id", "changed_at"))}
    with_next_change = with_preceding(
        deduped_changes, ["review_id"], newest_first, next_change_agg, ties=False
    )
    return with_next_change.filter(F.col("change_type") != "delete").select(
        *_VERSION_FIELDS,
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )


def versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions that were valid at the ``as_of`` timestamp."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("is_current") | (F.col("valid_to") > as_of))
    )


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full version history from the change feed."""
    versions = review_versions(read_table(spark, data_dir, "review_changes"))
    return write_parquet(versions, generate_unique_path(spark, "history"))


REVIEW_VERSIONS_SQL = """
    SELECT change_id, review_id, product_id, star_rating, helpful_votes, total_votes,
           changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY review_id ORDER BY change_id) AS valid_to,
           valid_to IS NULL AS is_current
    FROM (SELECT DISTINCT * FROM review_changes)
    QUALIFY change_type <> 'delete'
"""
