"""Fixed-size sketches for approximate frequent items and distinct counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking m values has a maximum count error of this factor times rows / m.
_ERROR_FACTOR = 3.5

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256


def frequent_values(
    df: DataFrame, value: Column, share: float, error: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``share``, in one pass that shuffles only sketches.

    Returns ``value``, ``approx_count`` and the exact ``total_rows``. Counts are accurate to within
    ``error * total_rows``, so values whose frequency is within ``error`` of ``share`` may or may not be returned.
    """
    if not 0 < 2 * error <= share <= 1:
        raise ValueError(
            "share must be at most 1, and error above 0 and at most half of share"
        )
    max_items_tracked = F.lit(math.ceil(_ERROR_FACTOR / error))
    top_k = F.lit(math.ceil(1 / (share - error)))
    sketches = (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_df = sketches.groupBy(F.lit(True).alias("whole")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged_df.select(
        F.inline(estimates).alias("value", "approx_count"), "total_rows"
    ).filter(F.col("approx_count") >= F.col("total_rows") * share)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order.

    An unmerged sketch's estimate depends on its update history. Merging the sketch with itself forces
    an estimate based only on its registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
