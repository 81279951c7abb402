"""Clean and deduplicate a stream of reviews, enrich it with product categories and append it to a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import REVIEW_FIELDS, helpfulness
from starsift.operators.reviews import clean_reviews
from starsift.operators.sizing import is_broadcastable
from starsift.operators.skew import skew_join
from starsift.plans.cleaning import CLEAN_REVIEWS_SQL, rejected_reviews
from starsift.sources.commits import CommitLog
from starsift.sources.filesystem import literal_pattern, strict_reader
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize
from starsift.streaming.replay import replay
from starsift.streaming.runtime import (
    advance_state,
    start_appending,
    start_foreach_batch,
)


def start_cleaning(
    reviews_df: DataFrame,
    products_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append deduplicated valid reviews to ``clean`` and all invalid reviews to ``quarantine``.

    Duplicates are dropped no matter how late they arrive, so the on-disk state holds one key per distinct review.
    """
    commit_log = CommitLog(reviews_df.sparkSession, f"{output_dir}/clean")

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if commit_log.find(label):
            advance_state(batch_df)
        else:
            commit_log.append(
                with_category(
                    batch_df.withColumn("helpfulness", helpfulness()), products_df
                ),
                "rows",
                label,
            )

    return [
        start_foreach_batch(
            _deduplicate_stream(clean_reviews(reviews_df).select(*REVIEW_FIELDS)),
            append_batch,
            output_dir,
            interval,
        ),
        start_appending(
            rejected_reviews(reviews_df), output_dir, "quarantine", interval
        ),
    ]


def read_clean_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the clean dataset as of the last committed micro-batch."""
    return strict_reader(spark).parquet(
        *map(literal_pattern, CommitLog(spark, f"{output_dir}/clean").folders())
    )


def with_category(batch_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``product_category``. A large catalog is first filtered to the batch's products to avoid shuffling it."""
    catalog_df = products_df.select("product_id", "product_category")
    if not is_broadcastable(catalog_df):
        batch_df = materialize(batch_df)
        catalog_df = materialize(
            catalog_df.join(
                batch_df.select("product_id").distinct(), "product_id", "semi"
            )
        )
    return skew_join(batch_df, catalog_df, ["product_id"], "left").select(
        *batch_df.columns, "product_category"
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a streaming query,
    ``current_timestamp`` is the micro-batch timestamp and stays the same when the batch is retried.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review export through the cleaning job and return the clean dataset."""
    reviews_df = read_table(spark, data_dir, "reviews").select(
        *REVIEW_FIELDS, "received_at"
    )
    products_df = read_table(spark, data_dir, "products")
    output_dir = replay(
        lambda stream_df, path: start_cleaning(stream_df, products_df, path), reviews_df
    )
    return read_clean_reviews(spark, output_dir)


DISTINCT_CLEAN_REVIEWS_SQL = f"""
    SELECT DISTINCT clean.*, product_category
    FROM ({CLEAN_REVIEWS_SQL}) clean LEFT JOIN products USING (product_id)
"""
