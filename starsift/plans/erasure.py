"""Erase customers' reviews from stored shards for right-to-be-forgotten requests."""

import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.reviews import drop_nulls
from starsift.operators.sizing import spread_by
from starsift.operators.skew import skew_join
from starsift.plans.scans import EXPORT_PATTERN
from starsift.sources.archive import unpack_review_files
from starsift.sources.filesystem import open_filesystem, qualify_path
from starsift.sources.listing import list_files
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize

# A Hadoop checksum file contains these magic bytes, the block size and each block's CRC-32, all big-endian.
_CHECKSUM_MAGIC = b"crc\0"
_CHECKSUM_BLOCK = 512

# Takes a filesystem, a file's full path and its metadata row, and yields result batches for that file.
_FileProcessor = Callable[
    [fs.FileSystem, str, pa.StructScalar], Iterator[dict[str, pa.Array]]
]


def erase_customers(customers: DataFrame, root: str, pattern: str) -> DataFrame:
    """Delete all rows for each given ``customer_id`` from the matching shards under ``root``, and report per file.

    Returns ``path`` and ``rows_erased``, plus ``rows_kept`` and ``total_votes_kept`` read back after the rewrite.
    Only files with matching rows are rewritten; each keeps its path and schema, even if it ends up empty.

    A corrupt file fails the job, usually before any file is modified. Each file is replaced atomically,
    so an interrupted job leaves every shard intact and can be rerun to finish the erasure.
    """
    root = qualify_path(customers.sparkSession, root)
    files = list_files(customers.sparkSession, root, pattern)
    customer_counts = materialize(
        _map_files(files, root, _count_customers, "customer_id long, rows long")
    )
    erasure_ids = materialize(
        drop_nulls(customers, "customer_id")
        .select(F.col("customer_id").cast("long"))
        .distinct()
    )
    affected_files = materialize(
        skew_join(customer_counts, erasure_ids, ["customer_id"], "semi")
        .groupBy("path")
        .agg(
            F.collect_set("customer_id").alias("customers"),
            F.sum("rows").alias("rows_erased"),
        )
    )
    rewritten = _map_files(
        spread_by(affected_files, "path"), root, _rewrite_file, "rows_kept long"
    )
    rewritten.write.format("noop").mode("append").save()

    file_stats = materialize(
        _map_files(
            files, root, _count_remaining_rows, "rows_kept long, total_votes_kept long"
        )
    )
    rows_erased = F.zeroifnull("rows_erased").alias("rows_erased")
    return file_stats.join(affected_files, "path", "left").select(
        "path", rows_erased, "rows_kept", "total_votes_kept"
    )


def _map_files(
    files: DataFrame, root: str, work: _FileProcessor, result_schema: str
) -> DataFrame:
    """Process each file with Arrow, which, unlike a Spark read and write, preserves its schema and name."""
    return files.mapInArrow(
        partial(_process_files, root, work), f"path string, {result_schema}"
    )


def _process_files(
    root: str, work: _FileProcessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for file in (row for batch in batches for row in batch.to_struct_array()):
        try:
            for result in map(
                pa.record_batch, work(filesystem, f"{base_path}/{file['path']}", file)
            ):
                yield result.add_column(0, "path", pa.repeat(file["path"], len(result)))
        except (pa.ArrowException, OSError) as error:
            raise OSError(f"cannot erase from {file['path']}: {error}") from error


def _iter_integer_column(parquet: pq.ParquetFile, name: str) -> Iterator[pa.Array]:
    """Yield a column in batches, cast to int64. Yields nothing if the column is missing."""
    if name in parquet.schema_arrow.names:
        yield from (
            batch[name].cast(pa.int64())
            for batch in parquet.iter_batches(columns=[name], use_threads=False)
        )


def _count_customers(
    filesystem: fs.FileSystem, path: str, _: pa.StructScalar
) -> Iterator[dict[str, pa.Array]]:
    with pq.ParquetFile(path, filesystem=filesystem) as parquet:
        for ids in _iter_integer_column(parquet, "customer_id"):
            yield dict(
                zip(["customer_id", "rows"], ids.drop_null().value_counts().flatten())
            )


def _count_remaining_rows(
    filesystem: fs.FileSystem, path: str, _: pa.StructScalar
) -> Iterator[dict[str, pa.Array]]:
    with pq.ParquetFile(path, filesystem=filesystem) as parquet:
        batch_sums = pa.array(
            [votes.sum() for votes in _iter_integer_column(parquet, "total_votes")],
            pa.int64(),
        )
        yield {
            "rows_kept": pa.array([parquet.metadata.num_rows]),
            "total_votes_kept": pa.repeat(batch_sums.sum(), 1),
        }


def _rewrite_file(
    filesystem: fs.FileSystem, path: str, file: pa.StructScalar
) -> Iterator[dict[str, pa.Array]]:
    temp_path = f"{posixpath.dirname(path)}/.erasing-{uuid.uuid4().hex}"
    try:
        with pq.ParquetFile(path, filesystem=filesystem) as src, _open_matching_writer(
            src, filesystem, temp_path
        ) as dst:
            for batch in src.iter_batches(use_threads=False):
                retained = batch.filter(
                    pc.invert(
                        pc.is_in(
                            batch["customer_id"].cast(pa.int64()),
                            file["customers"].values,
                        )
                    )
                )
                dst.write_batch(retained)
                yield {"rows_kept": pa.array([len(retained)])}
        _update_checksums(filesystem, path, temp_path)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _open_matching_writer(
    src: pq.ParquetFile, filesystem: fs.FileSystem, path: str
) -> pq.ParquetWriter:
    codec = src.metadata.row_group(0).column(0).compression
    return pq.ParquetWriter(
        path,
        src.schema_arrow,
        filesystem,
        compression=codec if codec in ("GZIP", "ZSTD") else "SNAPPY",
        use_deprecated_int96_timestamps=any(
            column.physical_type == "INT96" for column in src.schema
        ),
    )


def _update_checksums(
    filesystem: fs.FileSystem, path: str, replacement_path: str
) -> None:
    """Regenerate the ``.crc`` sidecar, if any. On local filesystems, Hadoop rejects files with a checksum mismatch."""
    crc_path = f"{posixpath.dirname(path)}/.{posixpath.basename(path)}.crc"
    if filesystem.get_file_info(crc_path).is_file:
        with filesystem.open_input_file(
            replacement_path
        ) as file, filesystem.open_output_stream(crc_path) as out:
            out.write(_CHECKSUM_MAGIC + _CHECKSUM_BLOCK.to_bytes(4))
            while block := file.read(_CHECKSUM_BLOCK):
                out.write(zlib.crc32(block).to_bytes(4))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a copy of the exported shards and erase every customer who has deleted a review."""
    deleted_ids = (
        read_table(spark, data_dir, "review_changes")
        .filter("change_type = 'delete'")
        .select("review_id")
    )
    authors = read_table(spark, data_dir, "reviews").select("review_id", "customer_id")
    customers = skew_join(authors, deleted_ids.distinct(), ["review_id"], "semi")
    return erase_customers(
        customers, unpack_review_files(spark, data_dir), EXPORT_PATTERN
    )
