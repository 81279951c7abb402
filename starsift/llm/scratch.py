"""Materialize intermediate results of corpus jobs to shared storage, so they survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import default_settings
from starsift.sources import workspace

# Rows are large, so use small batches for scans and Python workers. Memory pools stay as large as the largest batch.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Shuffle files are no longer needed once a step is materialized.
_STEP_SETTINGS = _SMALL_BATCH_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For rows that hold megabytes of compressed arrays: use small row groups and skip recompression.
_PACKED_ROW_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set small Arrow and Parquet batch sizes on the session, preserving user overrides.

    Use this for lazily evaluated results, because a query plan cannot carry its own configuration.
    """
    for name, value in _SMALL_BATCH_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the materialization settings within a ``with`` block, preserving user overrides."""
    return default_settings(spark, _STEP_SETTINGS)


def store(rows: DataFrame, *, packed: bool = False) -> DataFrame:
    """Materialize ``rows`` and return a DataFrame that stays valid as long as the application's directory exists."""
    return write_step(
        rows, workspace.generate_unique_path(rows.sparkSession, "result"), packed=packed
    )


def write_step(rows: DataFrame, folder: str, *, packed: bool = False) -> DataFrame:
    """Write ``rows`` to ``folder``, which must not exist yet, and return a DataFrame that reads them back."""
    with step_settings(rows.sparkSession):
        return workspace.write_table(
            rows, folder, **(_PACKED_ROW_OPTIONS if packed else {})
        )


class ScratchStorage(workspace.TempTableStore):
    """Temporary tables scoped to a ``with`` block. The ``store`` method also accepts ``packed``."""

    def __init__(self) -> None:
        super().__init__(write_step)
