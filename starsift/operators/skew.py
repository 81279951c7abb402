"""Skew-resistant joins using key salting.

Spark's adaptive skew join handling only applies when both sides come directly from a shuffle, which excludes
the common case of joining to an aggregate. These helpers detect hot keys and salt only those keys.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from starsift.operators.sizing import is_broadcastable
from starsift.operators.sketches import frequent_values
from starsift.session import shuffle_partitions

# A key is hot if it exceeds the average rows per task. This is the smallest share Spark's largest sketch can detect.
MIN_HOT_SHARE = 1 / 65_536

# Keep salt buckets smaller than the average partition, because several buckets may hash to the same task.
SPLITS_PER_TASK = 4

_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys. ``pieces`` maps each key hash to its number of salt buckets, each of ``piece_rows`` rows."""

    pieces: Mapping[int, int]
    piece_rows: int = 1

    def __bool__(self) -> bool:
        return bool(self.pieces)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. Broadcastable tables have no hot keys.

    The number of hot keys is bounded by ``MIN_HOT_SHARE``, regardless of data size. Estimation errors and
    hash collisions only affect partition balance, never correctness.
    """
    if is_broadcastable(rows):
        return HotKeys({})
    num_partitions = shuffle_partitions(rows.sparkSession)
    min_share = max(1 / num_partitions, MIN_HOT_SHARE)
    frequent_keys = frequent_values(
        rows, F.xxhash64(*keys), min_share, error=min_share / 4
    ).collect()
    if not frequent_keys:
        return HotKeys({})
    rows_per_bucket = math.ceil(
        frequent_keys[0].total_rows / (SPLITS_PER_TASK * num_partitions)
    )
    return HotKeys(
        {
            key.value: math.ceil(key.approx_count / rows_per_bucket)
            for key in frequent_keys
        },
        rows_per_bucket,
    )


def compute_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in ``[0, num_buckets)``. Hashing the partition ID spreads exact duplicates across buckets.

    The salt must be deterministic across task retries, or rows would be lost. It therefore avoids random
    numbers, row order and floating-point columns, whose last digits may vary.
    """
    hash_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), num_buckets)


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_null: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the key columns of ``rows``. Set ``match_null`` for a null-safe join."""
    if not match_null:
        return rows.join(other, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_null: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup with few rows per key. Supports ``inner``, ``left``, ``semi`` and ``anti`` joins.

    Spark broadcasts a small lookup. Otherwise, hot keys are salted across several tasks and the matching
    lookup rows are replicated for each salt; all other keys are joined as usual. Detecting hot keys
    requires a scan of ``rows``, or of ``keys_like``, a cheaper table with the same key distribution.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    hot = (
        HotKeys({})
        if is_broadcastable(lookup)
        else find_hot_keys(rows if keys_like is None else keys_like, keys)
    )
    salted, join_keys = _salt_hot_rows(rows, keys, hot)
    return join_on(
        salted,
        _replicate_lookup(lookup, rows, keys, hot),
        join_keys,
        how,
        match_null=match_null,
    ).drop("_salt")


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins materialized ``rows`` to a lookup, handling skew, for iterative jobs.

    A large input is salted, repartitioned and sorted once and then cached, so each join shuffles only its lookup.
    Lost cache partitions are recomputed from the materialized input.
    """
    hot = find_hot_keys(rows, keys)
    salted, join_keys = _salt_hot_rows(rows, keys, hot)
    with ExitStack() as cleanup:
        if not is_broadcastable(rows):
            num_partitions = shuffle_partitions(rows.sparkSession)
            salted = (
                salted.repartition(num_partitions, *join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )
            cleanup.callback(salted.unpersist)
        yield lambda lookup: salted.join(
            _replicate_lookup(lookup, rows, keys, hot), join_keys
        ).drop("_salt")


def _salt_hot_rows(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, list[str]]:
    """Return the rows and their join keys, adding a salt column if there are hot keys."""
    if not hot:
        return rows, list(keys)
    return _with_salt(rows, F.xxhash64(*keys), hot, lambda n: compute_salt(rows, n)), [
        *keys,
        "_salt",
    ]


def _replicate_lookup(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Replicate each hot key's lookup rows once per possible salt value in ``rows``."""
    if not hot:
        return lookup
    # Cast to matching key types, because equal numbers of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    return _with_salt(
        lookup,
        key_hash,
        hot,
        lambda num_buckets: F.explode(F.sequence(F.lit(0), num_buckets - 1)),
    )


def _with_salt(
    df: DataFrame, key_hash: Column, hot: HotKeys, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    hot_keys_table = pa.table(
        {"_hot_key": list(hot.pieces), "_pieces": list(hot.pieces.values())}
    )
    hot_keys_df = df.sparkSession.createDataFrame(hot_keys_table)
    joined = df.join(F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left")
    return joined.withColumn("_salt", salt_fn(F.coalesce("_pieces", F.lit(1)))).drop(
        "_hot_key", "_pieces"
    )
