"""Ingest Parquet files from external providers into one reviews dataset, handling schema drift."""

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from starsift.functions.reviews import COMMON_SCHEMA, REVIEW_FIELDS
from starsift.operators.sizing import spread_by
from starsift.plans.scans import INBOX_PATTERN
from starsift.sources.archive import unpack_review_files
from starsift.sources.commits import CommitLog
from starsift.sources.filesystem import open_filesystem, qualify_path
from starsift.sources.footers import READABLE, inspect_footers
from starsift.sources.listing import list_files
from starsift.sources.parquet import read_folders
from starsift.sources.type_names import describe_columns
from starsift.sources.workspace import generate_unique_path

BAD_DATA = "bad_data"

LOADED_SCHEMA = StructType([StructField("path", StringType()), *COMMON_SCHEMA])
_DECISION_SCHEMA = "path string, row_groups int, reason string"


class ReviewIngest:
    """Incrementally loads new files from a landing directory into a reviews dataset.

    Under ``output_dir``, each run records validation results in ``decisions``, lists rejected files in
    ``quarantine`` and appends the rows of accepted files to ``reviews``. Each accepted file is loaded
    exactly once, even if runs are repeated or interrupted. Rejected files are retried on every run,
    because the provider may have finished writing them since.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str, output_dir: str):
        self._spark = spark
        self._root = qualify_path(spark, root)
        self._pattern = pattern
        self._decisions = CommitLog(spark, f"{output_dir}/decisions")
        self._quarantine = CommitLog(spark, f"{output_dir}/quarantine")
        self._reviews = CommitLog(spark, f"{output_dir}/reviews")

    def run(self) -> DataFrame:
        """Ingest new files, resume any interrupted runs, and return all loaded reviews."""
        self._decisions.append(
            self.decide(), "files", f"run-{self._decisions.next_number}"
        )
        for commit in self._decisions.commits:
            if self._reviews.find(commit.label):
                continue
            decisions = read_folders(self._spark, _DECISION_SCHEMA, commit.folder)
            rejected = decisions.where("reason IS NOT NULL").select("path", "reason")
            self._quarantine.append(rejected, "files", commit.label)
            self._reviews.append(
                self._load(decisions.where("reason IS NULL")), "rows", commit.label
            )
        return self.reviews()

    def reviews(self) -> DataFrame:
        """Return all loaded reviews in a common schema, each with its source file ``path``."""
        return read_folders(self._spark, LOADED_SCHEMA, *self._reviews.folders())

    def quarantine(self) -> DataFrame:
        """Return the files rejected by the latest run, each with its ``reason``."""
        return read_folders(
            self._spark, "path string, reason string", *self._quarantine.folders()[-1:]
        )

    def decide(self) -> DataFrame:
        """Validate pending files and return the ``path``, ``row_groups`` and any rejection ``reason`` of each.

        Nothing is written. The review columns are decoded in a dry run, so a file with a corrupt page is
        rejected before any of its rows are loaded.
        """
        files = list_files(self._spark, self._root, self._pattern)
        if self._decisions.commits:
            decisions = read_folders(
                self._spark, _DECISION_SCHEMA, *self._decisions.folders()
            )
            files = spread_by(
                files.join(decisions.where("reason IS NULL"), "path", "anti"), "path"
            )
        row_groups = _explode_row_groups(
            inspect_footers(files, self._root).select("path", "row_groups", "status")
        )
        results = row_groups.mapInArrow(
            partial(_validate_row_groups, self._root), _DECISION_SCHEMA
        )
        return results.groupBy("path", "row_groups").agg(
            F.min("reason").alias("reason")
        )

    def _load(self, files: DataFrame) -> DataFrame:
        """Read each row group with Arrow, because a Spark scan requires the same column types in all files."""
        row_groups = _explode_row_groups(files.where("row_groups > 0"))
        return row_groups.mapInArrow(
            partial(_read_row_groups, self._root), LOADED_SCHEMA
        )


class StorageError(Exception):
    """A read failed in the storage layer. This does not imply that the file is corrupt."""


class _StorageErrorWrapper(io.RawIOBase):
    """Re-raises read failures as ``StorageError``, since Arrow also raises ``OSError`` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


def _explode_row_groups(files: DataFrame) -> DataFrame:
    """Explode to one row per row group and repartition. A file with no row groups gets a null ``group``."""
    indices = F.when(
        F.col("row_groups") > 0, F.sequence(F.lit(0), F.col("row_groups") - 1)
    )
    return spread_by(
        files.withColumn("group", F.explode_outer(indices)), "path", "group"
    )


def _validate_row_groups(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for batch in batches:
        reasons = []
        for row in batch.to_pylist():
            with filesystem.open_input_file(f"{base_path}/{row['path']}") as file:
                reasons.append(
                    get_rejection_reason(file, row["group"])
                    if row["status"] == READABLE
                    else row["status"]
                )
        yield batch.select(["path", "row_groups"]).append_column(
            "reason", pa.array(reasons, pa.string())
        )


def get_rejection_reason(file: pa.NativeFile, group_index: int | None) -> str | None:
    """Return why a row group cannot be loaded, or ``None`` if it can. The file must have a valid footer."""
    parquet_file = pq.ParquetFile(_StorageErrorWrapper(file))
    mismatches = "; ".join(_find_schema_mismatches(parquet_file))
    if mismatches or group_index is None:
        return mismatches or None
    try:
        decoded_row_count = sum(map(len, _review_batches(parquet_file, group_index)))
    except MemoryError:
        raise
    except (pa.ArrowException, OSError):
        return BAD_DATA
    return (
        None
        if decoded_row_count == parquet_file.metadata.row_group(group_index).num_rows
        else BAD_DATA
    )


def _find_schema_mismatches(parquet_file: pq.ParquetFile) -> Iterator[str]:
    type_names = {
        column["name"]: column["type"] for column in describe_columns(parquet_file)
    }
    for column in COMMON_SCHEMA:
        arrow_types = [
            field.type
            for field in parquet_file.schema_arrow
            if field.name == column.name
        ]
        if len(arrow_types) != 1:
            yield f"{column.name} is {'repeated' if arrow_types else 'missing'}"
        elif (
            not pa.types.is_integer(arrow_types[0])
            and type_names[column.name] != column.dataType.simpleString()
        ):
            yield f"{column.name} is {type_names[column.name]}"


def _review_batches(
    parquet_file: pq.ParquetFile, group_index: int
) -> Iterator[pa.RecordBatch]:
    for batch in parquet_file.iter_batches(
        row_groups=[group_index], columns=REVIEW_FIELDS, use_threads=False
    ):
        yield batch.select(REVIEW_FIELDS).cast(to_arrow_schema(COMMON_SCHEMA))


def _read_row_groups(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for batch in batches:
        for path, group_index in zip(
            batch["path"].to_pylist(), batch["group"].to_pylist()
        ):
            with pq.ParquetFile(f"{base_path}/{path}", filesystem=filesystem) as file:
                for review_batch in _review_batches(file, group_index):
                    yield review_batch.add_column(
                        0, "path", pa.repeat(path, len(review_batch))
                    )


def _inbox_ingest(spark: SparkSession, data_dir: str) -> ReviewIngest:
    return ReviewIngest(
        spark,
        unpack_review_files(spark, data_dir),
        INBOX_PATTERN,
        generate_unique_path(spark, "ingested"),
    )


def review_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the external providers' files from the landing directory and return the loaded reviews."""
    return _inbox_ingest(spark, data_dir).run()


def review_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external files that fail validation, with the reasons to report to their providers."""
    return (
        _inbox_ingest(spark, data_dir)
        .decide()
        .where("reason IS NOT NULL")
        .select("path", "reason")
    )
