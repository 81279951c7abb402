"""Process partitions as streams of dictionaries, exchanged with Spark in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Rows are converted _BATCH_ROWS at a time. Output is flushed early once its binary values reach _BATCH_BYTES.
_BATCH_ROWS = 1024
_BATCH_BYTES = 4 << 20


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_stream(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterator[Record]], schema: str
) -> DataFrame:
    """Stream each partition's records through ``func``, in order. Output fields not in ``schema`` are dropped."""
    output_schema = arrow_schema(schema)
    binary_columns = [
        column.name for column in output_schema if pa.types.is_binary(column.type)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        buffer, buffered_bytes = [], 0
        for result in func(record for chunk in chunks for record in chunk.to_pylist()):
            buffer.append(result)
            buffered_bytes += sum(len(result[name]) for name in binary_columns)
            if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, output_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, output_schema)

    return df.mapInArrow(process_partition, schema)
