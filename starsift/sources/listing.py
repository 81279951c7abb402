"""Distributed, recursive file listing on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, but audits
must report these files and scans must not silently drop them.
"""

import posixpath
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.operators.sizing import spread_by
from starsift.sources.filesystem import open_filesystem, qualify_path
from starsift.sources.globs import name_patterns

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_file", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)

# Without a pattern, the number of directory levels to distribute across tasks before each task walks its subtrees.
_FAN_OUT_LEVELS = 2

_BATCH_ENTRIES = 10_000

# Metadata files that Hadoop and Parquet writers create alongside the data.
_METADATA_FILE_PATTERNS = ("_SUCCESS", "_metadata", "_common_metadata", ".*.crc")

# Predicate on (path segments, is_file) that decides whether to list a file or descend into a directory.
_PathFilter = Callable[[list[str], bool], bool]


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Return the relative ``path`` of every file under ``root``, optionally filtered by a glob pattern.

    In ``pattern``, ``*``, ``?`` and ``[...]`` match within a single path segment. Paths are repartitioned
    evenly after each level, so a large directory does not skew downstream processing.
    """
    if pattern is None:
        files_df = _walk(spark, root, lambda segments, is_file: True, _FAN_OUT_LEVELS)
    else:
        files_df = _walk(
            spark,
            root,
            partial(_may_match_pattern, name_patterns(pattern)),
            pattern.count("/"),
        )
    return spread_by(files_df.select("path"), "path")


def matched_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``modified_at`` (UTC) for data files matching a glob under ``root``.

    Includes matching files, except markers and checksums, and the files of datasets in matching directories.
    Within a dataset, names that start with ``_`` or ``.`` are treated as internal to the writer and skipped.
    """
    return _walk(
        spark,
        root,
        partial(_may_contain_data, name_patterns(pattern)),
        pattern.count("/"),
    )


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file or directory because of its name."""
    name = posixpath.basename(path)
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _may_match_pattern(
    ways: list[list[str]], segments: list[str], is_file: bool
) -> bool:
    prefix_matches = (glob for glob in ways if all(map(fnmatchcase, segments, glob)))
    return any(
        len(segments) == len(glob) if is_file else len(segments) < len(glob)
        for glob in prefix_matches
    )


def _may_contain_data(
    ways: list[list[str]], segments: list[str], is_file: bool
) -> bool:
    name = segments[-1]
    if _may_match_pattern(ways, segments, is_file):
        return not any(
            fnmatchcase(name, pattern) for pattern in _METADATA_FILE_PATTERNS
        )
    depths = [
        len(segments) - len(glob)
        for glob in ways
        if all(map(fnmatchcase, segments, glob))
    ]
    return not is_hidden(name) and any(
        depth == 0 or (depth > 0 and (is_file or "=" in name)) for depth in depths
    )


def _walk(
    spark: SparkSession, root: str, is_wanted: _PathFilter, fan_out_levels: int
) -> DataFrame:
    expand = partial(_expand_directories, qualify_path(spark, root), is_wanted)
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    entries_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit("").alias("path"), F.lit(False).alias("is_file"))
        .to(schema)
    )
    for _ in range(fan_out_levels):
        entries_df = spread_by(
            entries_df.mapInArrow(partial(expand, False), schema), "path"
        )
    return entries_df.mapInArrow(partial(expand, True), schema).drop("is_file")


def _expand_directories(
    root: str,
    is_wanted: _PathFilter,
    to_the_end: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its matching entries, one directory at a time, recursing if ``to_the_end``."""
    filesystem, root_path = open_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
        pending_dirs = [
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ]
        while pending_dirs:
            entries = []
            for info in filesystem.get_file_info(
                fs.FileSelector(f"{root_path}/{pending_dirs.pop()}".rstrip("/") or "/")
            ):
                path = info.path[len(root_path) + 1 :]
                if not is_wanted(path.split("/"), info.is_file):
                    continue
                if to_the_end and not info.is_file:
                    pending_dirs.append(path)
                else:
                    entries.append(
                        dict(
                            zip(
                                _ENTRY_SCHEMA.names,
                                (path, info.is_file, info.size, info.mtime),
                            )
                        )
                    )
                if len(entries) == _BATCH_ENTRIES:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
