"""Replay stored tables through a streaming job in arrival order, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.session import default_settings
from starsift.sources.arrivals import NUM_BATCHES, arrival_range_filters
from starsift.sources.filesystem import literal_pattern, move_if_present
from starsift.sources.workspace import generate_unique_path
from starsift.streaming.runtime import await_all, read_parquet_stream

# The next batch follows immediately, so no-data micro-batches are not needed to advance the watermark.
_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def replay(
    start_job: Callable[..., list[StreamingQuery]],
    *tables: DataFrame,
    by: str = "received_at",
    batches: int = NUM_BATCHES,
) -> str:
    """Run ``start_job(*streams, output_dir)`` over the tables and return the new output directory.

    The files for each arrival-time range are moved into the source directory, and the job then resumes from
    its checkpoint to process them, like a scheduled job. It never sees a partial range, so order is preserved.
    """
    spark = tables[0].sparkSession
    output_dir = generate_unique_path(spark, "replayed")
    range_filters = arrival_range_filters(*tables, by=by, batches=batches)
    range_index = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(range_filters))
    )
    sources = {generate_unique_path(spark, "feed"): table for table in tables}
    for path, table in sources.items():
        table.withColumn("span", range_index).write.parquet(
            f"{path}/waiting", partitionBy="span"
        )
    streams = [
        read_parquet_stream(spark, f"{literal_pattern(path)}/landed-*", table.schema)
        for path, table in sources.items()
    ]
    for index in range(len(range_filters)):
        for path, table in sources.items():
            if not move_if_present(
                spark, f"{path}/waiting/span={index}", f"{path}/landed-{index}"
            ):
                table.limit(0).write.parquet(f"{path}/landed-{index}")
        with default_settings(spark, _SETTINGS):
            await_all(start_job(*streams, output_dir))
    return output_dir
