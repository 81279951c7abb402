"""A Parquet-backed table that supports upserts and deletes by key."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from starsift.operators.ranking import top_per_group
from starsift.operators.sizing import estimated_bytes, is_broadcastable
from starsift.operators.skew import skew_join, join_on
from starsift.sources.commits import Commit, CommitLog
from starsift.sources.filesystem import literal_pattern
from starsift.sources.parquet import read_folders
from starsift.sources.workspace import materialize

BUCKET_BYTES = 64 << 20
MAX_BUCKETS = 1 << 16

# A commit's kind is <role>-<level>-<buckets>. Upserts are level 0, and compacting a level writes to the next one.
_BASE, _CHANGES = "base", "changes"

_METADATA_SCHEMA = StructType(
    [StructField("_commit", LongType()), StructField("_deleted", BooleanType())]
)
_BUCKET = StructField("_bucket", IntegerType())


class KeyedTable:
    """A merge-on-read table made up of a base snapshot and subsequent delta commits.

    An upsert writes only the changed rows. Data larger than ``bucket_bytes`` is hash-partitioned by key, so a
    lookup scans only the matching buckets. When a level has more than ``fold_after`` commits, they are compacted
    into one commit at the next level, which keeps write amplification logarithmic. In an ``additive`` table,
    upserted values are added to the existing ones instead of replacing them, so counter updates need no lookup.

    Writes are idempotent and safe to retry: each has a label and is skipped if that label is already committed.
    Key comparisons are null-safe. ``schema`` is only required before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        fold_after: int = 16,
        bucket_bytes: int = BUCKET_BYTES,
        additive: bool = False,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._fold_after = fold_after
        self._bucket_bytes = bucket_bytes
        self._additive = additive
        self._log = CommitLog(spark, path)

    @property
    def schema(self) -> StructType:
        """The table schema, inferred from the latest commit if none was provided."""
        if self._schema is None:
            base, deltas = self._needed_commits()
            if not base + deltas:
                raise FileNotFoundError(f"nothing has been written to {self._log.path}")
            latest_df = self._spark.read.parquet(
                literal_pattern((base + deltas)[-1].folder)
            )
            self._schema = latest_df.drop(*_METADATA_SCHEMA.names, _BUCKET.name).schema
        return self._schema

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.find(label) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the commit labelled ``before``."""
        base, deltas = self._needed_commits(before)
        if not deltas:
            return self._read(base)
        changes_df = self._read_changes(deltas)
        if not base:
            return self._surviving(changes_df, deltas)
        unchanged_df = skew_join(
            self._read(base),
            changes_df.select(self._keys),
            self._keys,
            "anti",
            match_null=True,
        )
        return unchanged_df.union(self._surviving(changes_df, deltas))

    def rows_for(self, batch_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows of ``read`` whose keys appear in a materialized batch with unique keys.

        Only the matching buckets are scanned, and they are not shuffled if the batch is small.
        """
        base, deltas = self._needed_commits(before)
        keys_df = batch_df.select(self._keys)
        bucket_ids = None
        if any(_bucket_count(commit) > 1 for commit in base + deltas):
            bucket_ids = (
                keys_df.select(self._bucket(MAX_BUCKETS))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )
        changes_df = join_on(
            self._read_changes(deltas, bucket_ids),
            keys_df,
            self._keys,
            "semi",
            match_null=True,
        )
        if not base:
            return self._surviving(changes_df, deltas)
        unchanged_keys_df = join_on(
            keys_df, changes_df.select(self._keys), self._keys, "anti", match_null=True
        )
        unchanged_df = skew_join(
            self._read(base, bucket_ids),
            unchanged_keys_df,
            self._keys,
            "semi",
            match_null=True,
        )
        return unchanged_df.union(self._surviving(changes_df, deltas))

    def upserted(self, label: str) -> DataFrame:
        """Return the input rows of the upsert with this label, including deletes."""
        return self._read([self._commit(label)])

    def attach(self, batch_df: DataFrame, where: Column | None = None) -> DataFrame:
        """Left join a batch to the table, adding a ``stored`` struct that holds the matching row, or null.

        Keys must be unique in the batch and among the stored rows that satisfy ``where``.
        """
        where = F.lit(True) if where is None else where
        base, deltas = self._needed_commits()
        if all(
            _bucket_count(commit) == 1 for commit in base + deltas
        ) and is_broadcastable(self._read(base + deltas)):
            stored_df = self.read()
        else:
            batch_df = materialize(batch_df)
            stored_df = self.rows_for(batch_df)
        lookup_df = stored_df.filter(where).select(
            *self._keys, F.struct(*self.schema.names).alias("stored")
        )
        return join_on(batch_df, lookup_df, self._keys, "left", match_null=True)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed."""
        if not self.has(label):
            df = self._conformed(df)
            # The bucket count depends on the size estimate, which is only accurate for materialized data.
            output_df = (
                df if estimated_bytes(df) <= self._bucket_bytes else materialize(df)
            )
            self._append(output_df, f"{_BASE}-0", label, estimated_bytes(output_df))

    def upsert(
        self, df: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Upsert one row per key, replacing all existing rows for that key or deleting them if ``delete_where``."""
        if self.has(label):
            return
        is_deleted = (
            F.lit(False)
            if delete_where is None
            else F.coalesce(delete_where, F.lit(False))
        )
        metadata_columns = {
            "_commit": F.lit(self._log.next_number).cast("long"),
            "_deleted": is_deleted,
        }
        self._append(
            self._conformed(df).withColumns(metadata_columns),
            f"{_CHANGES}-0",
            label,
            size=0,
        )
        self._fold_if_due(level=0)

    def accumulate(
        self, increments_df: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Look up the stored values and add one row of increments per key. ``delete_where`` applies to the sums."""
        if self._additive:
            raise ValueError("an additive table takes amounts through upsert")
        if self.has(label):
            return
        sums = {name: _add(F.col(name), F.col("stored")[name]) for name in self._values}
        self.upsert(
            self.attach(self._conformed(increments_df)).withColumns(sums),
            label,
            delete_where,
        )

    def compact(self) -> None:
        """Rewrite the table as a new base snapshot, so that reads have no deltas to merge."""
        self.replace(self.read(), f"compaction-{self._log.next_number}")

    def superseded_folders(self) -> list[str]:
        """Return the directories whose data files can be expired once no reader or retry needs them.

        Keep their ``_SUCCESS`` markers for as long as writes with the same labels may be retried.
        """
        base, deltas = self._needed_commits()
        return [
            commit.folder for commit in self._log.commits if commit not in base + deltas
        ]

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self._keys]

    def _fold_if_due(self, level: int) -> None:
        deltas = [
            commit
            for commit in self._needed_commits()[1]
            if commit.kind.startswith(f"{_CHANGES}-{level}-")
        ]
        changes_df = self._read_changes(deltas)
        size = estimated_bytes(changes_df)
        if len(deltas) > self._fold_after or (level == 0 and size > self._bucket_bytes):
            self._append(
                self._merged(changes_df),
                f"{_CHANGES}-{level + 1}",
                f"fold-{self._log.next_number}",
                size,
            )
            self._fold_if_due(level + 1)

    def _append(self, df: DataFrame, kind: str, label: str, size: int) -> None:
        """Commit about ``size`` bytes of data. Bucket counts are powers of two, so each divides ``MAX_BUCKETS``."""
        num_buckets = min(
            2 ** math.ceil(math.log2(max(size / self._bucket_bytes, 1))), MAX_BUCKETS
        )
        if num_buckets == 1:
            self._log.append(df, f"{kind}-1", label)
        else:
            bucketed_df = df.withColumn(_BUCKET.name, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET.name
            )
            self._log.append(
                bucketed_df, f"{kind}-{num_buckets}", label, partition_by=[_BUCKET.name]
            )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(
                *(F.col(key).cast(self.schema[key].dataType) for key in self._keys)
            ),
            F.lit(num_buckets),
        )

    def _commit(self, label: str) -> Commit:
        commit = self._log.find(label)
        if commit is None:
            raise KeyError(f"{self._log.path} has no write labelled {label!r}")
        return commit

    def _needed_commits(
        self, before: str | None = None
    ) -> tuple[list[Commit], list[Commit]]:
        """Return the latest base, if any, and its deltas. A compacted delta supersedes earlier lower-level ones."""
        end_number = (
            self._log.next_number if before is None else self._commit(before).number
        )
        deltas, level = [], 0
        for commit in reversed(self._log.begun):
            is_base = commit.kind.startswith(_BASE)
            if (
                commit.number < end_number
                and (is_base or _commit_level(commit) >= level)
                and self._log.is_finished(commit)
            ):
                if is_base:
                    return (
                        ([], [commit, *deltas])
                        if self._additive
                        else ([commit], deltas)
                    )
                deltas.insert(0, commit)
                level = _commit_level(commit)
        return [], deltas

    def _read(
        self, commits: Sequence[Commit], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        return self._scan(self.schema, commits, bucket_ids)

    def _read_changes(
        self, deltas: Sequence[Commit], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        return self._scan(
            StructType([*self.schema, *_METADATA_SCHEMA]), deltas, bucket_ids
        )

    def _scan(
        self,
        schema: StructType,
        commits: Sequence[Commit],
        bucket_ids: Sequence[int] | None,
    ) -> DataFrame:
        """Read the commits, pruning bucketed ones by ``bucket_ids`` (key hashes modulo ``MAX_BUCKETS``)."""
        dfs = [
            read_folders(
                self._spark,
                schema,
                *(commit.folder for commit in commits if _bucket_count(commit) == 1),
            )
        ]
        for commit in (commit for commit in commits if _bucket_count(commit) > 1):
            df = read_folders(
                self._spark, StructType([*schema, _BUCKET]), commit.folder
            )
            if bucket_ids is not None:
                buckets_to_read = {
                    -1,
                    *(bucket_id % _bucket_count(commit) for bucket_id in bucket_ids),
                }
                df = df.filter(
                    f"{_BUCKET.name} IN ({', '.join(map(str, buckets_to_read))})"
                )
            dfs.append(df.drop(_BUCKET.name))
        return reduce(DataFrame.union, dfs)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, or the sum of its changes if the table is additive."""
        if not self._additive:
            return top_per_group(changes_df, self._keys, [F.desc("_commit")], 1).drop(
                "place"
            )
        sums = (F.sum(name).alias(name) for name in self._values)
        return (
            changes_df.groupBy(self._keys)
            .agg(*sums, F.max("_commit").alias("_commit"))
            .to(changes_df.schema)
        )

    def _surviving(self, changes_df: DataFrame, deltas: Sequence[Commit]) -> DataFrame:
        merged_df = self._merged(changes_df) if len(deltas) > 1 else changes_df
        return merged_df.filter("_deleted IS NOT TRUE").drop(*_METADATA_SCHEMA.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self._schema is None and not any(self._needed_commits()):
            self._schema = df.schema
        return df.to(self.schema.toNullable())


def _commit_level(commit: Commit) -> int:
    return int(commit.kind.split("-")[1])


def _bucket_count(commit: Commit) -> int:
    return int(commit.kind.split("-")[2])


def _add(increment: Column, stored_value: Column) -> Column:
    return F.coalesce(increment + stored_value, increment)
