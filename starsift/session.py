"""Spark session creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable interactive features because jobs run unattended. The last two add planning and compilation overhead
# to every query by capturing each expression's Python call site and using a per-session class loader.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``settings`` override ``JOB_SETTINGS``, which override ``spark-submit``."""
    builder = SparkSession.builder.appName("starsift").config(
        map={**JOB_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_tasks(spark: SparkSession) -> int:
    """Return a task count that uses all cores, allowing for a cluster that has not scaled up yet."""
    default_parallelism = spark.sparkContext.defaultParallelism
    return (
        default_parallelism
        if is_local(spark)
        else max(default_parallelism, shuffle_partitions(spark))
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
