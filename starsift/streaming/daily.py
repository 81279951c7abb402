"""Streaming product summary by review date, accepting reviews that arrive up to one week late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import REVIEW_FIELDS, is_on_time
from starsift.functions.times import day_of
from starsift.operators.reviews import (
    MEASURE_COLUMNS,
    summary_aggregates,
    valid_reviews,
)
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table
from starsift.sql_terms import METRICS_SQL, REVIEW_ON_TIME, IS_VALID_REVIEW
from starsift.streaming.replay import replay
from starsift.streaming.runtime import (
    filter_on_time_reviews,
    start_appending,
    start_upserting,
)

_SCHEMA = f"review_date date, product_id string, review_count bigint, {MEASURE_COLUMNS}"


def start_daily_summary(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert daily aggregates as they change, and append reviews that are not on time to ``set_aside``.

    A day's state is evicted once the watermark passes it, so about eight days of state are retained at a time.
    """
    daily_df = (
        filter_on_time_reviews(valid_reviews(reviews))
        .groupBy(
            F.window("event_time", "1 day"),
            day_of("reviewed_at").alias("review_date"),
            "product_id",
        )
        .agg(F.count("*").alias("review_count"), *summary_aggregates())
        .drop("window")
    )
    return [
        start_upserting(
            daily_df,
            _get_daily_table(reviews.sparkSession, output_dir),
            output_dir,
            interval,
        ),
        start_appending(
            reviews.filter(~is_on_time("reviewed_at")),
            output_dir,
            "set_aside",
            interval,
        ),
    ]


def read_daily_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily summary as of the last committed micro-batch, including days that may still change."""
    return _get_daily_table(spark, output_dir).read()


def _get_daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/days", ["review_date", "product_id"], _SCHEMA
    )


def stream_daily_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review export through the job in arrival order and return the daily summary."""
    reviews_df = read_table(spark, data_dir, "reviews").select(
        *REVIEW_FIELDS, "reviewed_at", "received_at"
    )
    return read_daily_summary(spark, replay(start_daily_summary, reviews_df))


DAILY_SUMMARY_SQL = f"""
    SELECT reviewed_at::DATE AS review_date, product_id, count(*) AS review_count, {METRICS_SQL}
    FROM reviews WHERE {IS_VALID_REVIEW} AND {REVIEW_ON_TIME} GROUP BY review_date, product_id
"""
