"""Keep the reviews table and its summary up to date from a change data capture (CDC) stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.changes import INITIAL_LOAD, StoredReviews
from starsift.plans.incremental import StoredSummary
from starsift.sources.tables import read_table
from starsift.streaming.replay import replay
from starsift.streaming.runtime import start_foreach_batch


def start_cdc_merge(
    changes_df: DataFrame,
    initial_reviews_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Merge each micro-batch into ``reviews`` and update ``summary``. The first run does the initial load of both."""
    reviews_table = StoredReviews(changes_df.sparkSession, f"{output_dir}/reviews")
    summary_table = _get_stored_summary(changes_df.sparkSession, output_dir)
    reviews_table.load(initial_reviews_df)
    summary_table.merge(initial_reviews_df, INITIAL_LOAD)
    return [
        start_foreach_batch(
            changes_df,
            partial(reviews_table.merge, summary=summary_table),
            output_dir,
            interval,
        )
    ]


def read_changed_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary as of the last committed micro-batch."""
    return _get_stored_summary(spark, output_dir).read()


def _get_stored_summary(spark: SparkSession, output_dir: str) -> StoredSummary:
    return StoredSummary(spark, f"{output_dir}/summary")


def stream_summary_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed on top of the review export and return the resulting summary."""
    reviews_df, changes_df = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_changes")
    )
    output_dir = replay(
        lambda stream_df, path: start_cdc_merge(stream_df, reviews_df, path), changes_df
    )
    return read_changed_summary(spark, output_dir)
