"""Streaming validation of incoming Parquet shards, with running statistics per delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.scalars import zero_if_null
from starsift.operators.sizing import spread_by
from starsift.sources.archive import unpack_files
from starsift.sources.footers import READABLE, inspect_footers
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table
from starsift.streaming.replay import replay
from starsift.streaming.runtime import start_upserting

_SCHEMA = "delivery string, file_count long, damaged_count long, row_count long, last_modified_at timestamp_ntz"


def start_intake(
    file_events: DataFrame, root: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Validate the footer of each new shard under ``root``; count files, corrupt files and rows per directory.

    ``file_events`` has one row per file, with its ``path`` and ``modified_at``. Spark's built-in file source
    would skip empty files, which must be reported as corrupt.
    """
    shards = file_events.filter(F.col("path").endswith(".parquet")).select(
        "path", "modified_at"
    )
    delivery = F.regexp_replace("path", r"/?[^/]*\z", "").alias("delivery")
    stats_df = (
        inspect_footers(spread_by(shards, "path"), root)
        .groupBy(delivery)
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("status") != READABLE).alias("damaged_count"),
            F.sum(zero_if_null("num_rows")).alias("row_count"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    return [
        start_upserting(
            stats_df,
            _get_stats_table(file_events.sparkSession, output_dir),
            output_dir,
            interval,
        )
    ]


def read_intake_account(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-delivery statistics as of the last completed batch."""
    return _get_stats_table(spark, output_dir).read()


def _get_stats_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/deliveries", ["delivery"], _SCHEMA)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing directory's files in arrival order and return the per-delivery statistics."""
    archive = read_table(spark, data_dir, "review_files")
    root = unpack_files(archive)
    file_events = archive.select("path", "modified_at")
    output_dir = replay(
        lambda stream, job_dir: start_intake(stream, root, job_dir),
        file_events,
        by="modified_at",
    )
    return read_intake_account(spark, output_dir)
