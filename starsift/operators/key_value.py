"""Group rows into nested key/value structs and flatten them back to top-level columns."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift.functions.scalars import field
from starsift.operators.fields import Conversion, convert_fields, require_fields

KEY, VALUE = "key", "value"


def group_by_fields(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute the named aggregates per group in one pass, returning ``key`` and ``value`` struct columns.

    Null is a valid grouping key. Spark partially aggregates sums and means before the shuffle, so each
    group shuffles one row per task regardless of its size.
    """
    require_fields(rows, keys)
    key_fields = [field(name) for name in keys]
    value = F.struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    grouped_df = rows.groupBy(*key_fields).agg(value.alias("_aggregates"))
    return grouped_df.select(
        F.struct(*key_fields).alias(KEY), F.col("_aggregates").alias(VALUE)
    )


def has_key_and_value() -> Column:
    """Return a predicate that is true when both structs are non-null. Their fields may still be null."""
    return F.col(KEY).isNotNull() & F.col(VALUE).isNotNull()


def flatten_key_value(
    rows: DataFrame,
    types: Mapping[str, Conversion] | None = None,
    *,
    allow_null: bool = False,
) -> DataFrame:
    """Flatten the ``key`` and ``value`` structs, in that order, and drop all other columns.

    Only one level is flattened, and every output column is nullable. ``types`` specifies per-field type
    conversions. A null key or value fails the job unless ``allow_null`` is set, which yields null fields instead.
    """
    nested_fields = [
        (parent, child) for parent in _key_and_value(rows) for child in parent.dataType
    ]
    duplicates = [
        name
        for name, count in Counter(child.name for _, child in nested_fields).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"key and value share the field names {duplicates}")
    if not allow_null:
        # Assert inside a filter so the check survives column pruning when no struct field is used downstream.
        rows = rows.filter(
            F.assert_true(has_key_and_value(), "a row has a null key or value").isNull()
        )
    flat_df = rows.select(
        *(_as_nullable_field(parent, child) for parent, child in nested_fields)
    )
    return convert_fields(flat_df, types) if types else flat_df


def _key_and_value(rows: DataFrame) -> list[StructField]:
    require_fields(rows, (KEY, VALUE))
    parents = [rows.schema[KEY], rows.schema[VALUE]]
    for parent in parents:
        if not isinstance(parent.dataType, StructType):
            raise ValueError(
                f"{parent.name} must be a struct, not {parent.dataType.simpleString()}"
            )
    return parents


def _as_nullable_field(parent: StructField, child: StructField) -> Column:
    struct = F.col(parent.name)
    value = struct.getField(child.name)
    if not (parent.nullable or child.nullable):
        value = F.when(struct.isNotNull(), value)
    return value.alias(child.name)
