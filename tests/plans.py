"""Test helpers for inspecting Spark query plans and execution metrics."""

import contextlib
import io
import uuid
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, with AQE partition coalescing disabled."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df.sparkSession.conf.set(conf_key, "false")
    try:
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    finally:
        df.sparkSession.conf.unset(conf_key)
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextlib.contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the number of rows the block's jobs ``read``, ``shuffled`` and ``stored``.

    It also holds ``scan_tasks``, the number of tasks in stages that read input rows.
    """
    sc = spark.sparkContext
    metrics = Counter()
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            stored=stage.outputRecords(),
        )
        metrics.update(scan_tasks=stage.numTasks() if stage.inputRecords() else 0)
