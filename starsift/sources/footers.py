"""Parquet file inspection that runs on executors and reads only the footers."""

from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.filesystem import open_filesystem, qualify_path
from starsift.sources.type_names import describe_columns

# Parquet file layout: magic bytes, data, footer, 4-byte footer length, magic bytes.
MAGIC = b"PAR1"
TAIL_BYTES = 8
MIN_FILE_BYTES = 12

READABLE = "ok"

_COLUMN = pa.struct(
    [("name", pa.string()), ("type", pa.string()), ("nullable", pa.bool_())]
)
_FOOTER_INFO_SCHEMA = pa.schema(
    [
        ("size_bytes", pa.int64()),
        ("footer_length", pa.int32()),
        ("num_rows", pa.int64()),
        ("row_groups", pa.int32()),
        ("columns", pa.list_(_COLUMN)),
        ("status", pa.string()),
    ]
)


def inspect_footers(files: DataFrame, root: str) -> DataFrame:
    """Add footer metadata to ``files``, a batch or streaming DataFrame with a ``path`` relative to ``root``.

    The new columns are ``size_bytes``, ``footer_length``, ``num_rows``, ``row_groups``, ``columns`` and
    ``status``, which is ``ok`` or the first failed check: ``too_small``, ``bad_magic``,
    ``bad_footer_length`` or ``bad_footer``. Corrupt files never fail a task. Storage errors propagate,
    so that Spark retries the task instead of marking a valid file as corrupt.
    """
    schema = StructType([*files.schema, *from_arrow_schema(_FOOTER_INFO_SCHEMA)])
    return files.mapInArrow(
        partial(_inspect_batches, qualify_path(files.sparkSession, root)), schema
    )


def stored_type(name: Column, columns: str = "columns") -> Column:
    """Return a column's type in an inspected file, or null if no column matches the name exactly."""
    return F.get(F.filter(columns, lambda column: column["name"] == name), 0)["type"]


def _inspect_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for batch in batches:
        metadata_rows = []
        for path in batch["path"].to_pylist():
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                metadata_rows.append(
                    {"size_bytes": file.size(), **_inspect_footer(file)}
                )
        metadata_batch = pa.RecordBatch.from_pylist(metadata_rows, _FOOTER_INFO_SCHEMA)
        yield pa.record_batch(
            batch.columns + metadata_batch.columns,
            batch.schema.names + _FOOTER_INFO_SCHEMA.names,
        )


def _inspect_footer(file: pa.NativeFile) -> dict[str, Any]:
    if file.size() < MIN_FILE_BYTES:
        return {"status": "too_small"}
    tail_offset = file.size() - TAIL_BYTES
    tail = file.read_at(TAIL_BYTES, tail_offset)
    if not tail.endswith(MAGIC):
        return {"status": "bad_magic"}
    length = int.from_bytes(tail.removesuffix(MAGIC), "little", signed=True)
    if not 0 <= length <= tail_offset:
        return {"footer_length": length, "status": "bad_footer_length"}
    return {
        "footer_length": length,
        **_decode_footer(MAGIC + file.read_at(length, tail_offset - length) + tail),
    }


def _decode_footer(metadata_only_file: bytes) -> dict[str, Any]:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(metadata_only_file))
        columns = describe_columns(parquet_file)
    except (pa.ArrowException, OSError, UnicodeDecodeError):
        return {"status": "bad_footer"}
    return {
        "num_rows": parquet_file.metadata.num_rows,
        "row_groups": parquet_file.num_row_groups,
        "columns": columns,
        "status": READABLE,
    }
