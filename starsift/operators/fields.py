"""Select, filter and convert the fields of any DataFrame.

Field name matching is exact and case-sensitive, unlike Spark's default column resolution.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from starsift.functions.scalars import field

FieldFunction = Callable[[Column], Column]
Conversion = FieldFunction | DataType | str


def require_fields(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    _require_names(rows.columns, names)


def _require_names(available: list[str], names: Iterable[str]) -> None:
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"missing fields {missing} among {available}")


def select_fields(rows: DataFrame, *names: str) -> DataFrame:
    """Select the named fields in the given order."""
    require_fields(rows, names)
    return rows.select(*map(field, names))


def filter_fields(
    rows: DataFrame, predicates: Mapping[str, FieldFunction]
) -> DataFrame:
    """Return the rows in which every named field satisfies its predicate."""
    require_fields(rows, predicates)
    for name, predicate in predicates.items():
        rows = rows.filter(predicate(field(name)))
    return rows


def convert_fields(rows: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Convert the named fields and leave the others unchanged.

    A conversion is either a type to cast to or a function of the column. Names that match no field are
    ignored, so that one mapping can be reused across tables.
    """
    converted = {
        name: _convert(field(name), conversions[name])
        for name in rows.columns
        if name in conversions
    }
    return rows.withColumns(converted)


def _convert(column: Column, conversion: Conversion) -> Column:
    return conversion(column) if callable(conversion) else column.cast(conversion)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, resolving them by name rather than by position.

    This also applies to struct fields, including those nested in arrays and maps. Unlike ``DataFrame.to``, this
    raises ``ValueError`` for a missing column or field instead of filling it with nulls.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return rows.select(*_conform_fields(field, rows.schema, target))


def _conform_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    _require_names(source.names, target.names)
    return [
        _conformed(get_field(name), source[name].dataType, target[name].dataType).alias(
            name
        )
        for name in target.names
    ]


def _conformed(column: Column, source: DataType, target: DataType) -> Column:
    """Cast a column to ``target``, rebuilding structs by name first because ``cast`` matches fields by position."""
    match source, target:
        case _ if source == target:
            return column
        case StructType(), StructType():
            column = F.when(
                column.isNotNull(),
                F.struct(*_conform_fields(column.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            column = F.transform(
                column,
                lambda element: _conformed(
                    element, source.elementType, target.elementType
                ),
            )
        case MapType(), MapType():
            column = F.transform_keys(
                column, lambda key, _: _conformed(key, source.keyType, target.keyType)
            )
            column = F.transform_values(
                column,
                lambda _, value: _conformed(value, source.valueType, target.valueType),
            )
    return column.cast(target)


def make_python_udf(
    function: Callable[[Any], Any], return_type: DataType | str
) -> FieldFunction:
    """Wrap a single-argument Python function as a UDF for use as a predicate or conversion.

    Values are transferred in Arrow batches, with nulls passed as ``None``. Prefer native column expressions
    where possible.
    """
    return F.udf(function, return_type, useArrow=True)
