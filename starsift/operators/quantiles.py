"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null
from starsift.operators.running import running_sum, with_preceding
from starsift.operators.skew import skew_join
from starsift.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and the named quantiles of each group's non-null values.

    Quantiles use linear interpolation. Spark's built-in ``percentile`` holds a group's values in one
    task's memory, so this builds a histogram instead and locates each value by its cumulative count.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    histogram = materialize(
        non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_count").alias("value_count"))
    folds = {"_before": running_sum(F.col("_count"))}
    cumulative_df = with_preceding(histogram, keys, F.col(value_col), folds, ties=False)

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(zero_if_null("_before") <= position, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        skew_join(
            cumulative_df, group_sizes, keys, match_null=True, keys_like=histogram
        )
        .groupBy(*keys, "value_count")
        .agg(
            (F.sum(F.col(value_col) * F.col("_count")) / F.col("value_count")).alias(
                "mean"
            ),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
