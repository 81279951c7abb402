"""Tests for grouping into key/value structs and flattening them."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.operators.key_value import flatten_key_value, group_by_fields
from tests.compare import assert_same_rows


@pytest.fixture
def nested(spark):
    return spark.sql(
        "SELECT struct(3 AS C, struct(4 AS E) AS D) AS value, 0 AS other, struct(1 AS A, 2 AS B) AS key"
    )


def test_grouping_returns_structs_ignores_nulls_and_does_not_overflow(spark):
    df = spark.sql(
        "VALUES ('big', 2147483647), ('big', 1), (NULL, 2), (NULL, NULL), ('none', NULL) t(value, n)"
    )
    grouped_df = group_by_fields(
        df, ["value"], {"total": F.sum("n"), "mean": F.avg("n")}
    )
    assert grouped_df.dtypes == [
        ("key", "struct<value:string>"),
        ("value", "struct<total:bigint,mean:double>"),
    ]
    assert_same_rows(
        flatten_key_value(grouped_df),
        [("big", 2**31, 2.0**30), (None, 2, 2.0), ("none", None, None)],
    )


def test_flatten_puts_key_fields_first_and_unnests_one_level(nested):
    flat_df = flatten_key_value(nested)
    assert flat_df.dtypes == [
        ("A", "int"),
        ("B", "int"),
        ("C", "int"),
        ("D", "struct<E:int>"),
    ]
    assert all(field.nullable for field in flat_df.schema)
    assert flat_df.collect() == [(1, 2, 3, (4,))]


def test_flatten_applies_type_overrides_by_exact_field_name(nested):
    flat_df = flatten_key_value(nested, {"C": "double", "a": "string", "absent": "int"})
    assert_same_rows(flat_df.drop("D"), [(1, 2, 3.0)])


def test_flatten_raises_on_null_struct_even_if_no_field_is_read(spark):
    df = spark.range(2).selectExpr(
        "if(id = 0, NULL, struct(id AS a)) AS key", "struct(id AS b) AS value"
    )
    with pytest.raises(PySparkException, match="null key or value"):
        flatten_key_value(df).count()
    assert_same_rows(flatten_key_value(df, allow_null=True), [(None, 0), (1, 1)])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("struct(1 AS a) AS key, struct(2 AS a) AS value", "share the field names"),
        ("1 AS key, struct(2 AS a) AS value", "must be a struct"),
        ("struct(1 AS a) AS key", "missing fields"),
    ],
)
def test_flatten_rejects_invalid_schema_before_reading_rows(spark, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        flatten_key_value(spark.sql(f"SELECT {columns}"))
