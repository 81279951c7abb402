"""Map Parquet column types to Spark SQL type names."""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type

# Types that Spark can read from Parquet but cannot convert from Arrow. Unsigned integers are widened.
_ARROW_TO_SPARK_TYPE_NAMES = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "string_view": "string",
    "binary_view": "binary",
}


def describe_columns(parquet_file: pq.ParquetFile) -> list[dict[str, Any]]:
    """Return ``name``, Spark ``type`` and ``nullable`` for each top-level column, in file order."""
    physical_types = (
        parquet_file.schema.column(index).physical_type
        for index in range(len(parquet_file.schema))
    )
    return [
        {
            "name": column.name,
            "type": _get_spark_type_name(column.type, physical_types),
            "nullable": column.nullable,
        }
        for column in parquet_file.schema_arrow
    ]


def _get_spark_type_name(dtype: pa.DataType, physical_types: Iterator[str]) -> str:
    """Return the Spark SQL name of an Arrow type, consuming one item of ``physical_types`` per leaf column."""
    if isinstance(dtype, pa.BaseExtensionType):
        return _get_spark_type_name(dtype.storage_type, physical_types)
    if isinstance(dtype, pa.DictionaryType):
        return _get_spark_type_name(dtype.value_type, physical_types)
    if isinstance(dtype, pa.MapType):
        return f"map<{_get_spark_type_name(dtype.key_type, physical_types)},{_get_spark_type_name(dtype.item_type, physical_types)}>"
    if isinstance(dtype, (pa.ListType, pa.LargeListType, pa.FixedSizeListType)):
        return f"array<{_get_spark_type_name(dtype.value_type, physical_types)}>"
    if isinstance(dtype, pa.StructType):
        return f"struct<{','.join(f'{field.name}:{_get_spark_type_name(field.type, physical_types)}' for field in dtype)}>"
    return _get_leaf_type_name(dtype, next(physical_types))


def _get_leaf_type_name(dtype: pa.DataType, physical_type: str) -> str:
    # Arrow reads legacy INT96 timestamps as timezone-naive, whereas Spark reads them as instants.
    if physical_type == "INT96":
        return "timestamp"
    try:
        return (
            _ARROW_TO_SPARK_TYPE_NAMES.get(str(dtype))
            or from_arrow_type(dtype, prefer_timestamp_ntz=True).simpleString()
        )
    except PySparkTypeError:
        return f"unsupported({physical_type.lower()})"
