"""Running aggregates per key that stay parallel under key skew.

A standard window sorts each key in a single task. Here, hot keys are range-partitioned at their own quantiles.
Each range is windowed independently and then merged with the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.skew import HotKeys, find_hot_keys, join_on, compute_salt
from starsift.sources.workspace import materialize

SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Fold:
    """An aggregate over ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Fold:
    """Return a fold that sums the preceding values."""
    return Fold(value, F.sum, lambda left, right: F.coalesce(left + right, left, right))


def running_min(value: Column) -> Fold:
    """Return a fold that takes the minimum of the preceding values."""
    return Fold(value, F.min, F.least)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    folds: Mapping[str, Fold],
    *,
    ties: bool = True,
) -> DataFrame:
    """Add a column per fold, aggregating the rows with the same key and a strictly smaller ``order_by``.

    The result is null when no rows precede. ``order_by`` must be a non-null integer. With ``ties=False``
    it can be any non-null number, but the caller must guarantee that it is unique within each key.
    """
    with_order_df = df.withColumn("_order", order_by)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return _fold_within_group(with_order_df, keys, folds, ties).drop("_order")

    ranged_df = _assign_ranges(with_order_df, keys, hot_keys)
    prefix_df = materialize(
        _fold_preceding_ranges(ranged_df.filter(F.col("_hot")), keys, folds)
    )
    joined_df = join_on(
        ranged_df, F.broadcast(prefix_df), [*keys, "_range"], "left", match_null=True
    )
    partial_df = _fold_within_group(joined_df, [*keys, "_range", "_salt"], folds, ties)
    merged_cols = [
        fold.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, fold in folds.items()
    ]
    return partial_df.select(*df.columns, *merged_cols)


def _fold_within_group(
    df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold], ties: bool
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_order")
    preceding = (window.rangeBetween if ties else window.rowsBetween)(
        Window.unboundedPreceding, -1
    )
    return df.withColumns(
        {
            name: fold.aggregate(fold.value).over(preceding)
            for name, fold in folds.items()
        }
    )


def _sample_range_bounds(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return sorted ``_order`` bounds that divide each hot key into roughly its target number of splits.

    As in Spark's range partitioning, the bounds are estimated from a fixed number of samples per split.
    """
    samples_per_range = min(SAMPLES_PER_RANGE, hot_keys.piece_rows)
    sample_df = df.select("_key", "_order").sample(
        samples_per_range / hot_keys.piece_rows, seed=1
    )
    sorted_samples = F.sort_array(F.collect_list("_order"))
    bounds = F.array_distinct(
        F.filter(sorted_samples, lambda _, index: (index + 1) % samples_per_range == 0)
    )
    return (
        sample_df.filter(F.col("_key").isin(list(hot_keys.pieces)))
        .groupBy("_key")
        .agg(bounds.alias("_cuts"))
    )


def _assign_ranges(df: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Assign each row a range id: even between two bounds, odd on a bound, and 0 for keys that are not hot.

    A very frequent order value will be sampled as a bound. Tied rows do not precede one another, so they are
    salted across tasks. In total there are only a few bounds per shuffle partition, regardless of the data.
    """
    keyed_df = df.withColumn("_key", F.xxhash64(*keys))
    # Sampling depends on row order, so materialize the bounds to keep them consistent across downstream steps.
    bounds = materialize(_sample_range_bounds(keyed_df, hot_keys))
    search_df = keyed_df.join(F.broadcast(bounds), "_key", "left").withColumn(
        "_below", F.lit(0)
    )
    num_below = F.col("_below")
    order_col = F.col("_order")
    max_splits = max(hot_keys.pieces.values())
    # Binary search, one bit at a time, for the number of bounds below the row's order value.
    for bit in range(max_splits.bit_length(), -1, -1):
        candidate = num_below + 2**bit
        exceeds_bound = F.get("_cuts", candidate - 1) < order_col
        search_df = search_df.withColumn(
            "_below", F.when(exceeds_bound, candidate).otherwise(num_below)
        )
    equals_bound = F.get("_cuts", num_below).eqNullSafe(order_col)
    return search_df.select(
        *df.columns,
        F.col("_cuts").isNotNull().alias("_hot"),
        (2 * num_below + equals_bound.cast("int")).alias("_range"),
        F.when(equals_bound, compute_salt(df, F.lit(max_splits)))
        .otherwise(0)
        .alias("_salt"),
    )


def _fold_preceding_ranges(
    ranged_df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    per_range_df = ranged_df.groupBy(*keys, "_range").agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {
        f"_carried_{name}": fold.aggregate(F.col(name)).over(preceding)
        for name, fold in folds.items()
    }
    return per_range_df.withColumns(prefix_cols).drop(*folds)
