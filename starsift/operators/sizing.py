"""Tune query plans and parallelism based on data size. None of these choices affects results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.session import default_settings, parallel_tasks

# Opening a file costs about as much CPU as scanning this many bytes. Spark's 4 MB default packs few files per task.
_FILE_OPEN_COST = {"spark.sql.files.openCostInBytes": "128k"}

# Setting up Parquet filter pushdown for a file costs more CPU than scanning this many bytes.
_TINY_FILE_BYTES = 32 * 1024


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return estimated_bytes(rows) <= _sql_settings(rows).autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to give every core a scan task. Use before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        estimated_bytes(rows)
        >= cores * _sql_settings(rows).filesMaxPartitionBytes() / 2
    )
    return rows if uses_all_cores else rows.repartition(cores)


def spread_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows by ``keys``. Based on size alone, Spark would use too few tasks."""
    return rows.repartition(parallel_tasks(rows.sparkSession), *keys)


def packing_small_files(scan_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily pack more small files into each scan task, unless the user has configured the file open cost.

    Each task still reads at most ``spark.sql.files.maxPartitionBytes``, and the scan still uses all cores.
    """
    spark = scan_df.sparkSession
    # The open cost is also the minimum split size, so with few files, lowering it would only create smaller splits.
    has_many_files = (
        len(scan_df._jdf.inputFiles()) > spark.sparkContext.defaultParallelism
    )
    return default_settings(spark, _FILE_OPEN_COST if has_many_files else {})


def skip_tiny_file_pruning(scan_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily disable Parquet filter pushdown for tiny files, unless the user has configured it.

    The check uses the mean file size, so it applies only when row group pruning would cost more than a full scan.
    """
    files_are_tiny = (
        estimated_bytes(scan_df) < len(scan_df._jdf.inputFiles()) * _TINY_FILE_BYTES
    )
    return default_settings(
        scan_df.sparkSession,
        {"spark.sql.parquet.filterPushdown": "false"} if files_are_tiny else {},
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for materialized tables but far too high for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_task_bytes(spark: SparkSession) -> int:
    """Return the advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def _sql_settings(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
