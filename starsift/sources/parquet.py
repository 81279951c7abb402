"""Read Parquet files by glob pattern and write DataFrames as Parquet datasets."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.sizing import spread_by
from starsift.session import default_settings, parallel_tasks
from starsift.sources.filesystem import (
    escaped_uri,
    file_size,
    literal_pattern,
    matching_paths,
    open_filesystem,
    strip_scheme_and_authority,
    qualify_path,
    strict_reader,
)
from starsift.sources.globs import split_pattern
from starsift.sources.listing import is_hidden, matched_files
from starsift.sources.workspace import generate_unique_path

# Matches the scheme and host of a URI, which Spark and Hadoop format differently.
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"

# Spark cannot scan files whose paths match this. Each is copied to <shared dir>/<original dir>/copy-of-<name>.
_HIDDEN_FILE = r"(\A|/)(\.[^/]*|_[^/=]*)\z"
_COPIES, _COPY_PREFIX = "renamed", "copy-of-"
_COPY_PATH = rf"(?s)\A.*/{_COPIES}-[0-9a-f]{{32}}(.*/){_COPY_PREFIX}(?=[^/]*\z)"


class CorruptFileError(OSError):
    """Raised when a matched file is not valid Parquet."""


def read_parquet(
    spark: SparkSession,
    pattern: str,
    *,
    schema: StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read the files matched by a glob, directory or file path into one DataFrame; see ``matched_files``.

    If ``schema`` is omitted, it is inferred from the first file in path order, or from all files with
    ``merge_schema``. Columns are resolved by name and are null for rows from files that lack them.
    The read fails if no file matches or a file is corrupt.
    """
    first_path, patterns = _resolve_scan_paths(spark, pattern)
    if schema is None and not merge_schema:
        schema = strict_reader(spark).parquet(literal_pattern(first_path)).schema
    reader = strict_reader(spark).option("mergeSchema", merge_schema)
    with _limit_listing_parallelism(spark):
        return (reader if schema is None else reader.schema(schema)).parquet(*patterns)


def source_path(
    spark: SparkSession, root: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Return each row's source file path relative to ``root``, for a DataFrame read directly from files under it."""
    root = qualify_path(spark, root)
    file_uri = F.col(uri_column)
    path = F.regexp_replace(_decode_uri(file_uri), _SCHEME_AND_HOST, "")
    original_path = F.when(
        path.contains(_COPY_PREFIX), F.regexp_replace(path, _COPY_PATH, "$1")
    ).otherwise(path)
    parsed_path = F.substr(
        original_path, F.lit(len(strip_scheme_and_authority(root)) + 2)
    )

    # Parsing costs more than reading the row, so just strip the root prefix for files that are scanned in place.
    prefix = F.lit(escaped_uri(spark, root).rstrip("/") + "/")
    relative_uri = F.replace(file_uri, prefix)
    is_in_place = (F.concat(prefix, relative_uri) == file_uri) & ~relative_uri.contains(
        _COPY_PREFIX
    )
    return F.when(is_in_place, _decode_uri(relative_uri)).otherwise(parsed_path)


def write_parquet(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a Parquet directory, then read the directory back and return it.

    Fails if the directory exists, unless ``mode`` is ``overwrite`` or ``append``. An unpartitioned
    write of an empty DataFrame still stores its schema.
    """
    df.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return read_folders(df.sparkSession, df.schema, path)


def read_folders(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema, avoiding a schema inference job."""
    return strict_reader(spark).schema(schema).parquet(*map(literal_pattern, paths))


def stored_columns(df: DataFrame) -> list[str]:
    """Return the column names in the footer of one input file of ``df``, without triggering a Spark job."""
    files = df._jdf.inputFiles()
    jvm = df.sparkSession._jvm
    if not files:
        return df.columns
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            hadoop_conf, path
        )
    ) as reader:
        file_schema = reader.getFileMetaData().getSchema()
        return [
            file_schema.getFieldName(index)
            for index in range(file_schema.getFieldCount())
        ]


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI or URI component, preserving plus signs instead of converting them to spaces."""
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)


def _resolve_scan_paths(spark: SparkSession, pattern: str) -> tuple[str, list[str]]:
    """Return the first matched file and globs covering all matches. Raise if no file matches or any is empty.

    Spark silently skips zero-byte files, whereas any other corruption fails the scan.
    """
    root, glob = split_pattern(pattern)
    if not glob and (size := file_size(spark, root)) is not None:
        if size and not is_hidden(root):
            return root, [pattern]
        root, glob = posixpath.dirname(root) or ".", literal_pattern(
            posixpath.basename(root)
        )
    if not matching_paths(spark, literal_pattern(root)):
        raise FileNotFoundError(f"no file matches {pattern}")

    root, files_df, hidden = (
        qualify_path(spark, root),
        matched_files(spark, root, glob),
        F.col("path").rlike(_HIDDEN_FILE),
    )
    first_path, empty_path, hidden_depths = files_df.agg(
        F.min("path"),
        F.min(F.when(F.col("size_bytes") == 0, F.col("path"))),
        F.collect_set(F.when(hidden, F.size(F.split("path", "/")))),
    ).first()
    if first_path is None:
        raise FileNotFoundError(f"no file matches {pattern}")
    if empty_path is not None:
        raise CorruptFileError(f"{root}/{empty_path} is empty")
    if not hidden_depths:
        return f"{root}/{first_path}", [pattern]

    copies = qualify_path(
        spark, generate_unique_path(spark, _COPIES)
    ) + strip_scheme_and_authority(root)
    hidden_df = spread_by(files_df.filter(hidden).select("path"), "path")
    hidden_df.mapInArrow(
        partial(_copy_files, root, copies), hidden_df.schema
    ).write.format("noop").mode("append").save()
    copy_globs = [
        f"{literal_pattern(copies)}{'/*' * (depth - 1)}/{_COPY_PREFIX}*"
        for depth in hidden_depths
    ]
    return (
        _copy_destination(copies, first_path)
        if is_hidden(first_path)
        else f"{root}/{first_path}"
    ), [pattern, *copy_globs]


def _copy_destination(copies: str, path: str) -> str:
    return posixpath.join(
        copies, posixpath.dirname(path), _COPY_PREFIX + posixpath.basename(path)
    )


def _copy_files(
    root: str, copies: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (src_fs, src_root), (dst_fs, dst_root) = open_filesystem(root), open_filesystem(
        copies
    )
    temp_path = f"{dst_root}/{uuid.uuid4().hex}"
    for batch in batches:
        for path in batch["path"].to_pylist():
            dst_path = _copy_destination(dst_root, path)
            dst_fs.create_dir(posixpath.dirname(dst_path))
            with src_fs.open_input_file(
                f"{src_root}/{path}"
            ) as src, dst_fs.open_output_stream(temp_path) as dst:
                dst.upload(src)
            dst_fs.move(temp_path, dst_path)
        yield batch


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism so each task handles many paths; by default Spark starts one task per path."""
    num_tasks = str(parallel_tasks(spark))
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )
