"""Sources, sinks and settings shared by all streaming jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.functions.reviews import ALLOWED_DELAY_HOURS, is_on_time
from starsift.functions.times import to_instant
from starsift.session import default_settings, is_local
from starsift.sources.filesystem import qualify_path
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.parquet import read_parquet

# Takes a micro-batch and a label that stays the same if the batch is retried after a restart.
BatchHandler = Callable[[DataFrame, str], None]

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"


class LateDataError(RuntimeError):
    """Raised when on-time rows reach the job so far out of order that the watermark drops them."""


def read_parquet_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, using the first file's schema by default."""
    reader = spark.readStream.schema(schema or read_parquet(spark, pattern).schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def filter_on_time_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews received within the allowed delay, with a watermarked ``event_time`` column.

    If reviews are processed in arrival order, the watermark drops none of them. The extra second covers
    reviews that arrive exactly at the delay limit.
    """
    on_time_df = reviews.filter(is_on_time("reviewed_at")).withColumn(
        "event_time", to_instant("reviewed_at")
    )
    return on_time_df.withWatermark(
        "event_time", f"{ALLOWED_DELAY_HOURS} hours 1 second"
    )


def start_appending(
    df: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet directory ``name`` under ``output_dir``."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
    return _start(
        df.sparkSession, writer, get_checkpoint_dir(output_dir, name), interval
    )


def start_upserting(
    aggregates: DataFrame, table: KeyedTable, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the groups that each batch updates."""

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            advance_state(batch_df)
        else:
            table.upsert(batch_df, batch_label)

    return start_foreach_batch(aggregates, upsert_batch, output_dir, interval)


def advance_state(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink, since Spark only commits state when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def start_foreach_batch(
    df: DataFrame, handler: BatchHandler, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must be idempotent because a restart may retry the last batch."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
    return _start(
        df.sparkSession, writer, get_checkpoint_dir(output_dir, "batches"), interval
    )


def get_checkpoint_dir(output_dir: str, name: str) -> str:
    """Return the checkpoint location of the query that writes ``name``."""
    return f"{output_dir}/checkpoints/{name}"


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or its watermark drops rows, stop them all and raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    terminated = query.awaitTermination(timeout=1)
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LateDataError(
                f"batch {progress.batchId} had rows from before {progress.eventTime['watermark']}, which are not counted; "
                "run the job into a new folder, with files landing in order of receipt"
            )
    return terminated


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with default_settings(spark, _get_stream_settings(spark, checkpoint_dir, interval)):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def _get_stream_settings(
    spark: SparkSession, checkpoint_dir: str, interval: str | None
) -> dict[str, str]:
    """Return default query settings, which the user can override. Uses RocksDB because state may exceed memory."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    }
    if interval is not None:
        # Changelog checkpointing speeds up commits, but only long-running jobs compact changelogs into snapshots.
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    if is_local(spark):
        # Each state partition costs one commit per batch, and Spark cannot coalesce state partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if qualify_path(spark, checkpoint_dir).startswith("file:"):
        # On a local filesystem, the default checkpoint file manager spawns a process for each file rename.
        manager_class = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return settings
