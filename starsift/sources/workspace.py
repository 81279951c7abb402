"""Materialize intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift.operators.sizing import is_broadcastable
from starsift.session import is_local
from starsift.sources.filesystem import hadoop_location, literal_pattern, strict_reader

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for easy cleanup."""
    return f"{get_shared_dir(spark)}/starsift/{spark.conf.get('spark.app.id')}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet to a directory that does not exist yet, and read it back."""
    rows.write.options(**options).parquet(folder)
    return (
        strict_reader(rows.sparkSession)
        .schema(rows.schema)
        .parquet(literal_pattern(folder))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared directory and read it back.

    The result has a truncated lineage, survives executor loss and gives the optimiser accurate size statistics.
    """
    return write_table(rows, generate_unique_path(rows.sparkSession, "step"))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing it is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def materialize_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return store(observed_df), observation.get


class TempTableStore:
    """Context manager for temporary materialized tables. It deletes only the directories it created."""

    def __init__(self, write_fn: Callable[..., DataFrame] = write_table) -> None:
        self._write = write_fn
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, **options: Any) -> DataFrame:
        """Materialize a DataFrame as a temporary table and return it.

        Spark knows the size of a materialized lookup table, so it broadcasts a small one. With a large one, both
        sides of the join read directly from a shuffle, which lets Spark split skewed partitions.
        """
        path = generate_unique_path(rows.sparkSession, "scratch")
        table = self._write(rows, path, **options)
        self._folders[table] = path
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table created by ``store`` from cleanup."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by ``store``. They must not be read afterwards."""
        for table in tables:
            filesystem, path = hadoop_location(
                table.sparkSession, self._folders.pop(table)
            )
            filesystem.delete(path, True)

    def release_all_but(self, table: DataFrame) -> None:
        """Delete all tracked tables except ``table``, for example to retain only the latest iteration's state."""
        self.release(*(other for other in self._folders if other is not table))
