"""Apply a change data capture (CDC) feed of inserts, updates and deletes to the stored reviews and their summary.

For each review, the highest ``change_id`` takes precedence, regardless of arrival order. A delete removes
all rows for the review; any other change leaves exactly one row, with the change's values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.operators.ranking import greatest_per_group
from starsift.operators.skew import skew_join
from starsift.plans.incremental import StoredSummary
from starsift.sources.arrivals import arrival_range_filters
from starsift.sources.keyed_table import BUCKET_BYTES, KeyedTable
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize, generate_unique_path
from starsift.sql_terms import METRICS_SQL, REVIEW_COLUMNS, IS_VALID_REVIEW

INITIAL_LOAD = "initial-load"

_VALUES = [name for name in REVIEW_FIELDS if name != "review_id"]
_IS_NEWER = "stored IS NULL OR change_id > stored.change_id"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each review, with its values, ``change_id`` and ``is_deleted``."""
    flagged = changes.withColumn("is_deleted", F.col("change_type") == "delete")
    latest = greatest_per_group(
        flagged, ["review_id"], ["change_id", "is_deleted", *_VALUES]
    )
    return latest.select("review_id", *_VALUES, "change_id", "is_deleted")


class StoredReviews:
    """A reviews table maintained from a change feed.

    Deleted reviews are retained as tombstones with their ``change_id``, so that an older change
    arriving out of order cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self.table = KeyedTable(spark, path, ["review_id"], bucket_bytes=bucket_bytes)

    def load(self, reviews: DataFrame) -> None:
        """Run the initial load from an export, unless it has already been committed."""
        cdc_defaults = {
            "change_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        self.table.replace(
            reviews.select("review_id", *_VALUES).withColumns(cdc_defaults),
            INITIAL_LOAD,
        )

    def merge(
        self, changes: DataFrame, label: str, summary: StoredSummary | None = None
    ) -> None:
        """Upsert the changes that are newer than the stored state, and update ``summary`` if provided.

        The batch's keys are looked up once. The summary is written first, so a retry after a failure between the
        two writes skips the summary and computes the same upsert against the unchanged table.
        """
        if self.table.has(label):
            return
        if summary is None:
            candidates = self.table.attach(
                latest_changes(changes), where=F.isnotnull("change_id")
            )
            self.table.upsert(candidates.filter(_IS_NEWER), label)
            return
        latest = materialize(latest_changes(changes))
        stored = materialize(self.table.rows_for(latest))
        prior_changes = stored.filter("change_id IS NOT NULL").selectExpr(
            "review_id", "struct(change_id) AS stored"
        )
        newer_changes = latest.join(prior_changes, "review_id", "left").filter(
            _IS_NEWER
        )
        refresh_summary(summary, _drop_tombstones(stored), newer_changes, label)
        self.table.upsert(newer_changes, label)

    def read(self) -> DataFrame:
        """Return the current reviews, each with its last applied ``change_id``, if any."""
        return _drop_tombstones(self.table.read())


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").drop("is_deleted")


def refresh_summary(
    summary: StoredSummary, reviews: DataFrame, deduped_changes: DataFrame, label: str
) -> None:
    """Incrementally apply ``deduped_changes`` to the summary of ``reviews``, updating only the affected products.

    The changed reviews' previous contributions are retracted and their new values are added. Other
    reviews of the same products are never re-aggregated.
    """
    replaced = skew_join(
        reviews.select(*REVIEW_FIELDS),
        deduped_changes.select("review_id"),
        ["review_id"],
        "semi",
    )
    summary.exchange(replaced, _drop_tombstones(deduped_changes), label)


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed in batches, in arrival order, and return the resulting reviews."""
    store = StoredReviews(spark, generate_unique_path(spark, "reviews"))
    store.load(read_table(spark, data_dir, "reviews"))
    changes = read_table(spark, data_dir, "review_changes")
    for batch_id, batch_filter in enumerate(arrival_range_filters(changes)):
        store.merge(changes.filter(batch_filter), f"changes-{batch_id}")
    return store.read()


def product_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's summary, apply the change feed to it, and report the affected products."""
    reviews = read_table(spark, data_dir, "reviews")
    summary = StoredSummary(spark, generate_unique_path(spark, "summary"))
    summary.merge(reviews, INITIAL_LOAD)
    deduped_changes = materialize(
        latest_changes(read_table(spark, data_dir, "review_changes"))
    )
    refresh_summary(summary, reviews, deduped_changes, "changes")
    return summary.affected_products("changes")


CHANGED_REVIEWS_SQL = """
    SELECT review_id, customer_id, product_id, star_rating, helpful_votes, total_votes, change_id
    FROM (SELECT * FROM review_changes
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_id DESC) = 1)
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT review_id, customer_id, product_id, star_rating, helpful_votes, total_votes, NULL
    FROM reviews ANTI JOIN review_changes USING (review_id)
"""

CHANGED_SUMMARY_SQL = f"""
    SELECT product_id, {METRICS_SQL} FROM ({CHANGED_REVIEWS_SQL}) WHERE {IS_VALID_REVIEW} GROUP BY product_id
"""

AFFECTED_PRODUCTS_SQL = f"""
    WITH earlier AS (SELECT {REVIEW_COLUMNS} FROM reviews WHERE {IS_VALID_REVIEW}),
    affected AS (
        SELECT product_id FROM earlier SEMI JOIN review_changes USING (review_id)
        UNION
        SELECT product_id FROM ({CHANGED_REVIEWS_SQL}) WHERE {IS_VALID_REVIEW} AND change_id IS NOT NULL
    )
    SELECT a.product_id,
           CASE WHEN NOT EXISTS (FROM earlier e WHERE e.product_id IS NOT DISTINCT FROM a.product_id)
                THEN 'added' WHEN mean_rating IS NULL THEN 'removed' ELSE 'updated' END AS action,
           s.* EXCLUDE (product_id)
    FROM affected a LEFT JOIN ({CHANGED_SUMMARY_SQL}) s ON a.product_id IS NOT DISTINCT FROM s.product_id
"""
