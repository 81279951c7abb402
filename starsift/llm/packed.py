"""Helpers for rows that store serialized NumPy arrays in binary columns.

An index or language model has an entry for nearly every word in the corpus. One row per entry would be many times
larger than the text itself, so entries are stored and shuffled in compressed blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.records import Record, arrow_schema
from starsift.llm.words import text_chunks


def pack(values: np.ndarray) -> bytes:
    """Serialize a 1-D array of floats or non-negative integers with byte shuffling and Zstandard compression."""
    downcast = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        if values.dtype.kind == "i"
        else values
    )
    byte_planes = (
        np.ascontiguousarray(downcast).view(np.uint8).reshape(-1, downcast.itemsize).T
    )
    return (values.dtype.str + downcast.dtype.str).encode() + zstandard.compress(
        byte_planes.copy().data, 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into the original array."""
    original_dtype = np.dtype(packed[:3].decode())
    stored_dtype = np.dtype(packed[3:6].decode())
    byte_planes = np.frombuffer(zstandard.decompress(packed[6:]), np.uint8).reshape(
        stored_dtype.itemsize, -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(stored_dtype)
        .ravel()
        .astype(original_dtype, copy=False)
    )


def map_chunks(
    texts: DataFrame,
    chunk_bytes: int,
    func: Callable[[pa.RecordBatch], Record],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of consecutive texts, producing one row per chunk."""
    encode = _make_record_encoder(schema)
    return texts.mapInArrow(
        lambda batches: map(encode, map(func, text_chunks(batches, chunk_bytes))),
        schema,
    )


def map_records(
    df: DataFrame, func: Callable[[Record], Record], schema: str
) -> DataFrame:
    """Apply ``func`` to each unpacked row, producing one output row per input row."""
    encode = _make_record_encoder(schema)
    return df.mapInArrow(
        lambda batches: map(encode, map(func, unpack_records(batches))), schema
    )


def cogroup_records(
    key: str,
    func: Callable[[int, Iterator[tuple[str, Record]]], Record],
    schema: str,
    **tables: DataFrame
) -> DataFrame:
    """Cogroup ``tables`` by ``key`` and apply ``func`` to produce one row per group.

    ``func`` receives the key value and an unordered iterator of ``(table_name, record)`` pairs.
    """
    encode = _make_record_encoder(schema)
    table_names = list(tables)

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (name, row)
            for batch in batches
            for name in table_names
            for row in batch[name]
            if row.is_valid
        )
        yield encode(
            func(
                group_key[0].as_py(),
                (
                    (name, _convert_nested(row.as_py(), bytes, unpack))
                    for name, row in rows
                ),
            )
        )

    tagged_dfs = [
        table.select(key, F.struct(*table.drop(key).columns).alias(name))
        for name, table in tables.items()
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return union_df.groupBy(key).applyInArrow(process_group, schema)


def unpack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Iterate over the rows of ``batches`` as records with their arrays unpacked."""
    return (
        _convert_nested(row.as_py(), bytes, unpack)
        for batch in batches
        for row in batch.to_struct_array()
    )


def _make_record_encoder(schema: str) -> Callable[[Record], pa.RecordBatch]:
    batch_schema = arrow_schema(schema)
    return lambda record: pa.RecordBatch.from_pylist(
        [_convert_nested(record, np.ndarray, pack)], batch_schema
    )


def _convert_nested(value: Any, source_type: type, converter: Callable) -> Any:
    """Recursively apply ``converter`` to every ``source_type`` value in nested dicts and lists."""
    if isinstance(value, dict):
        return {
            name: _convert_nested(field, source_type, converter)
            for name, field in value.items()
        }
    if isinstance(value, list):
        return [_convert_nested(item, source_type, converter) for item in value]
    return converter(value) if isinstance(value, source_type) else value
