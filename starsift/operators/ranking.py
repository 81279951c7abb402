"""Select the top rows per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return each group's top ``count`` rows, with their 1-based row number in ``place``.

    Spark optimizes a ``row_number`` filter into a per-task top-k before the shuffle, so each group
    shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the lexicographic maximum of ``fields`` for each group, with nulls sorting lowest.

    Uses an aggregation rather than a window, so each task reduces a group to one row before the shuffle.
    Any additional ``aggregates`` are computed over the whole group and appended.
    """
    grouped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*fields)).alias("_greatest"), *aggregates
    )
    return grouped_df.select(*keys, "_greatest.*", *grouped_df.columns[len(keys) + 1 :])
