"""Exact profiling of multiple fields in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.scalars import field, zero_if_null
from starsift.operators.fields import require_fields


def profile_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, distinct count, minimum and maximum of each field.

    The minimum and maximum are computed in the field's own type and returned as strings. Grouping by
    field and value first distributes the work across all tasks and deduplicates the values.
    """
    require_fields(df, names)
    types = {name: df.schema[name].dataType for name in names}
    value_cols = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(types.values()))
    }

    def build_unpivot_struct(name: str) -> Column:
        values = {col: F.lit(None).cast(dtype) for dtype, col in value_cols.items()} | {
            value_cols[types[name]]: field(name)
        }
        return F.struct(
            F.lit(name).alias("field_name"),
            *(value.alias(col) for col, value in values.items()),
        )

    is_null = F.expr(" AND ".join(f"{col} IS NULL" for col in value_cols.values()))
    profiles = (
        df.select(F.inline(F.array(*map(build_unpivot_struct, names))))
        .groupBy("field_name", *value_cols.values())
        .count()
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("row_count"),
            zero_if_null(F.sum(F.when(is_null, F.col("count")))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.coalesce(
                *(F.min(col).cast("string") for col in value_cols.values())
            ).alias("min_value"),
            F.coalesce(
                *(F.max(col).cast("string") for col in value_cols.values())
            ).alias("max_value"),
        )
    )
    field_names_df = df.sparkSession.tvf.explode(F.lit(list(names))).toDF("field_name")
    return field_names_df.join(profiles, "field_name", "left").fillna(0)
