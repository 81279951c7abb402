"""Incrementally update the product summary as review files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.operators.reviews import MEASURE_COLUMNS
from starsift.plans.summary import summarise_products
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table
from starsift.streaming.replay import replay
from starsift.streaming.runtime import start_upserting


def start_summary(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Run the batch job's transformation on a stream. The state holds one row of sums per product."""
    table = _get_summary_table(reviews.sparkSession, output_dir)
    return [start_upserting(summarise_products(reviews), table, output_dir, interval)]


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the product summary as of the last completed batch."""
    return _get_summary_table(spark, output_dir).read()


def _get_summary_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/summary",
        ["product_id"],
        f"product_id string, {MEASURE_COLUMNS}",
    )


def stream_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary after the export has been streamed through the job."""
    reviews = read_table(spark, data_dir, "reviews").select(
        *REVIEW_FIELDS, "received_at"
    )
    return read_summary(spark, replay(start_summary, reviews))
