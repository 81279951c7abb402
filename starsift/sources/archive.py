"""Extraction of a directory tree from an archive table with one file per row."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sizing import repartition_if_small
from starsift.sources.filesystem import open_filesystem, qualify_path
from starsift.sources.tables import read_table
from starsift.sources.workspace import generate_unique_path


def unpack_files(archive: DataFrame) -> str:
    """Write each row's ``content`` to its relative ``path`` in a new shared directory and return the directory.

    Executors write each file to a temporary path and move it into place once complete, so failed
    or duplicate task attempts leave no partial files in the output.
    """
    spark = archive.sparkSession
    workspace = qualify_path(spark, generate_unique_path(spark, "unpacked"))
    filesystem, base_path = open_filesystem(workspace)
    filesystem.create_dir(f"{base_path}/files")
    filesystem.create_dir(f"{base_path}/pending")
    files = repartition_if_small(archive.select("path", "content"))
    files.mapInArrow(partial(_write_files, workspace), "path string").write.format(
        "noop"
    ).mode("append").save()
    return f"{workspace}/files"


def unpack_review_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the landing directory from the ``review_files`` table and return its root path."""
    return unpack_files(read_table(spark, data_dir, "review_files"))


def _write_files(
    workspace: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(workspace)
    temp_path = f"{base_path}/pending/{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative path: {path!r}")
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            target_path = f"{base_path}/files/{path}"
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(temp_path, target_path)
        yield batch.select(["path"])
