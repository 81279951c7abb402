"""Filters for splitting stored tables into batches by arrival time."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BATCHES = 3


def arrival_range_filters(
    *tables: DataFrame, by: str = "received_at", batches: int = NUM_BATCHES
) -> list[Column]:
    """Return time range predicates that split the tables' combined rows into roughly equal batches.

    Rows with a null timestamp go in the first batch.
    """
    time_col = F.col(by)
    timestamps = reduce(DataFrame.union, (table.select(by) for table in tables))
    quantiles = F.percentile_approx(by, [i / batches for i in range(batches)], 100)
    # Collect boundaries as strings to avoid Python converting timestamps to the driver's local time zone.
    (start_times,) = timestamps.agg(quantiles.cast("array<string>")).first()
    boundaries = [
        F.lit(start).cast(timestamps.schema[by].dataType)
        for start in (start_times or [])[1:]
    ]
    at_or_after = [
        F.lit(True),
        *(time_col.isNotNull() & (time_col >= bound) for bound in boundaries),
        F.lit(False),
    ]
    return [start & ~end for start, end in zip(at_or_after, at_or_after[1:])]
