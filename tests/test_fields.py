"""Tests for field selection, filtering, conversion, schema conformance and SQL steps."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starsift.functions.scalars import is_positive, to_text
from starsift.operators.fields import (
    conform_to_schema,
    convert_fields,
    filter_fields,
    make_python_udf,
    select_fields,
)
from starsift.operators.sql_steps import apply_sql
from starsift.plans.steps import repaired_ratings
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan
from tests.tables import make_review, write_tables


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES (1, 'x', 10), (-2, NULL, 20), (NULL, 'z', 30) AS t(n, label, `a.b`)"
    )


def test_select_uses_literal_names_in_given_order(rows):
    assert_same_rows(select_fields(rows, "a.b", "n"), [(10, 1), (20, -2), (30, None)])


@pytest.mark.parametrize("name", ["absent", "LABEL"])
def test_rejects_unknown_field_names(rows, name):
    with pytest.raises(ValueError, match=name):
        select_fields(rows, name)
    with pytest.raises(ValueError, match=name):
        filter_fields(rows, {name: F.isnotnull})
    with pytest.raises(ValueError, match=name):
        conform_to_schema(rows, f"n int, {name} string")


def test_filter_requires_all_predicates_and_preserves_schema(rows):
    filtered_df = filter_fields(
        rows, {"a.b": is_positive, "n": F.isnotnull, "label": F.isnotnull}
    )
    assert filtered_df.schema == rows.schema
    assert_same_rows(filtered_df, [(1, "x", 10)])


def test_convert_accepts_functions_types_and_type_names(rows):
    converted_df = convert_fields(
        rows, {"n": to_text, "a.b": DoubleType(), "label": "binary"}
    )
    assert converted_df.dtypes == [
        ("n", "string"),
        ("label", "binary"),
        ("a.b", "double"),
    ]
    assert_same_rows(
        converted_df, [("1", b"x", 10.0), ("-2", None, 20.0), (None, b"z", 30.0)]
    )


def test_convert_ignores_names_without_exact_match(rows):
    assert convert_fields(rows, {"N": to_text, "absent": to_text}).schema == rows.schema


def test_conform_resolves_by_name_and_is_idempotent(rows):
    schema = "`a.b` string, n bigint"
    conformed_df = conform_to_schema(rows, schema)
    assert_same_rows(conformed_df, [("10", 1), ("20", -2), ("30", None)])
    assert (
        conform_to_schema(conformed_df, schema).dtypes
        == conformed_df.dtypes
        == [("a.b", "string"), ("n", "bigint")]
    )


def test_conform_resolves_nested_fields_by_name(spark):
    votes = "named_struct('helpful', 1, 'total', 9, 'extra', 0)"
    nested_df = spark.sql(
        f"SELECT {votes} AS one, array({votes}, NULL) AS listed, map({votes}, {votes}) AS keyed"
    )
    target_type = "struct<total: bigint, helpful: string>"
    conformed_df = conform_to_schema(
        nested_df,
        f"one {target_type}, listed array<{target_type}>, keyed map<{target_type}, {target_type}>",
    )
    assert conformed_df.first() == ((9, "1"), [(9, "1"), None], {(9, "1"): (9, "1")})
    with pytest.raises(ValueError, match="absent"):
        conform_to_schema(nested_df, "listed array<struct<absent: int>>")


def test_python_udfs_receive_nulls_and_integers(rows):
    filtered_df = filter_fields(
        rows, {"n": make_python_udf(lambda n: n is None or n > 0, "boolean")}
    )
    converted_df = convert_fields(
        filtered_df, {"n": make_python_udf(lambda n: repr(n), "string")}
    )
    assert_same_rows(converted_df.select("n"), [("1",), ("None",)])
    assert "BatchEvalPython" not in get_physical_plan(converted_df)


def test_repairs_ratings_when_purchase_is_verified_or_unknown(spark, tmp_path):
    # Intentionally malformed ratings mapped to their expected repaired values.
    repairs = {
        " 5": 5,
        "5\n": 5,
        "５": 5,
        "4.0": 4,
        None: 0,
        "05": None,
        "+5": None,
        "٤": None,
        "6": None,
        "": None,
    }
    reviews = [
        make_review(review_id=repr(text), star_rating=text, verified_purchase="Y")
        for text in repairs
    ]
    reviews += [
        make_review(verified_purchase=flag) for flag in ("y", None, "N", "", "Y ")
    ]
    expected = [(repr(text), "Y", rating) for text, rating in repairs.items()] + [
        ("r", "y", 5),
        ("r", None, 5),
    ]
    assert_same_rows(
        repaired_ratings(spark, write_tables(tmp_path, {"reviews": reviews})), expected
    )


def test_sql_steps_read_previous_output_under_same_table_name(spark, rows):
    query = "SELECT n * 2 AS n FROM input_rows WHERE n IS NOT NULL"
    assert_same_rows(apply_sql(rows, query, query), [(4,), (-8,)])
    assert not spark.catalog.tableExists("input_rows")


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT '{rows} {0} {' FROM input_rows WHERE n = 1;\n", ["{rows} {0} {"]),
        ("SELECT max(n) FROM input_rows -- the greatest", [1]),
        ("SELECT max(n) FROM input_rows; -- it's done; really", [1]),
        ("SELECT '; -- kept' /* ; */; /* and */ ;\n", ["; -- kept"]),
        (
            "WITH known AS (SELECT n FROM input_rows WHERE n IS NOT NULL) SELECT count(*) FROM known",
            [2],
        ),
        ("SELECT n FROM input_rows WHERE n = (SELECT min(n) FROM input_rows)", [-2]),
        ("SELECT input_rows.`a.b` FROM input_rows ORDER BY 1 DESC", [30, 20, 10]),
    ],
)
def test_sql_steps_accept_arbitrary_queries(rows, statement, expected):
    assert [value for (value,) in apply_sql(rows, statement).collect()] == expected


def test_sql_steps_preserve_existing_view_with_same_name(spark, rows):
    spark.range(7).createOrReplaceTempView("current_rows")
    assert (
        apply_sql(rows, "SELECT * FROM CURRENT_ROWS", table_name="current_rows").count()
        == 3
    )
    assert spark.table("current_rows").count() == 7
