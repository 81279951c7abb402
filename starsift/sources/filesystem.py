"""Path utilities for any file system supported by Spark."""

import re

from pyarrow import fs
from pyspark.sql import DataFrameReader, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, even if the session is configured to ignore them."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the path is a directory or does not exist."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return (
        filesystem.getFileStatus(hadoop_path).getLen()
        if filesystem.isFile(hadoop_path)
        else None
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location on every node."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escaped_uri(spark: SparkSession, qualified_path: str) -> str:
    """Convert a qualified path to the percent-encoded URI that file scans report."""
    return hadoop_location(spark, qualified_path)[1].toUri().toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob. Intended for small listings; use ``list_files`` for data files."""
    filesystem, hadoop_path = hadoop_location(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def move_if_present(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or directory if it exists, and return whether it was moved."""
    filesystem, hadoop_path = hadoop_location(spark, source)
    if not filesystem.exists(hadoop_path):
        return False
    if not filesystem.rename(hadoop_path, hadoop_location(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
    return True


def open_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path for use in Python tasks."""
    scheme, authority, path = _URI.fullmatch(qualified_path).groups(default="")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, (base_path.rstrip("/") + path).rstrip("/")


def strip_scheme_and_authority(qualified_path: str) -> str:
    """Remove the URI scheme and authority from a qualified path."""
    return _URI.fullmatch(qualified_path)["path"].rstrip("/")


def hadoop_location(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
