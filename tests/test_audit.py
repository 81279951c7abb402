"""Tests for listing and auditing files in a landing directory."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from starsift.plans import audit
from starsift.sources.footers import inspect_footers
from starsift.sources.listing import list_files
from tests.compare import assert_same_rows
from tests.tables import (
    TABLE_SCHEMAS,
    INT,
    LONG,
    TEXT,
    read_archived_shards,
    make_corrupt_shards,
    make_review,
    shard,
    write_files,
)

EXPECTED_STATUSES = {
    "empty": "too_small",
    "only_magic": "too_small",
    "cut_off": "bad_magic",
    "wrong_trailing_magic": "bad_magic",
    "overlong_footer": "bad_footer_length",
    "negative_footer": "bad_footer_length",
    "no_footer": "bad_footer",
    "garbled_footer": "bad_footer",
}

PATHS = [
    "top",
    "a/_SUCCESS",
    "a/.hidden",
    "a/x.parquet",
    "a/b/y.parquet",
    "a/b/c/d/e/z.parquet",
    "é %/q.parquet",
]


def test_lists_all_files_recursively(spark, tmp_path):
    root = write_files(tmp_path, dict.fromkeys(PATHS, b""))
    assert_same_rows(list_files(spark, f"file://{root}/"), [(path,) for path in PATHS])


def test_wildcards_match_within_one_path_segment(spark, tmp_path):
    root = write_files(tmp_path, dict.fromkeys([*PATHS, "a/folder.parquet/inner"], b""))
    assert_same_rows(
        list_files(spark, root, "*/*.parquet"), [("a/x.parquet",), ("é %/q.parquet",)]
    )


def test_audit_reports_first_failed_check(spark, tmp_path):
    valid_shard = shard([make_review()])
    footer_length = int.from_bytes(valid_shard[-8:-4], "little")
    files = make_corrupt_shards() | {
        "sound": valid_shard,
        "wrong_leading_magic": b"NOPE" + valid_shard[4:],
    }
    declared_lengths = {
        "overlong_footer": len(valid_shard) - 7,
        "negative_footer": -1,
        "no_footer": 0,
        "garbled_footer": footer_length,
    }
    expected = [
        (name, len(files[name]), declared_lengths.get(name), None, status)
        for name, status in EXPECTED_STATUSES.items()
    ]
    expected += [
        (name, len(valid_shard), footer_length, 1, "ok")
        for name in ("sound", "wrong_leading_magic")
    ]
    assert_same_rows(audit.audit_files(spark, write_files(tmp_path, files)), expected)


def test_storage_error_is_not_reported_as_corruption(spark, tmp_path):
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        inspect_footers(
            spark.sql("SELECT 'gone.parquet' AS path"), str(tmp_path)
        ).collect()


@pytest.mark.parametrize("old_timestamps", [False, True])
def test_catalog_types_match_spark_inferred_schema(spark, tmp_path, old_timestamps):
    columns = TABLE_SCHEMAS["products"] | {
        "Tiny": pa.int8(),
        "unsigned": pa.uint32(),
        "huge": pa.uint64(),
        "long_text": pa.large_string(),
        "coded": pa.dictionary(INT, TEXT),
        "fixed": pa.binary(4),
        "instant": pa.timestamp("ms", "UTC"),
        "deep": pa.map_(
            TEXT, pa.list_(pa.struct({"at": pa.timestamp("us"), "score": pa.float64()}))
        ),
    }
    schema = pa.schema(columns).append(pa.field("required", LONG, nullable=False))
    content = shard([], schema, use_deprecated_int96_timestamps=old_timestamps)
    root = write_files(tmp_path, {"file": content, **make_corrupt_shards()})
    spark_dtypes = enumerate(spark.read.parquet(f"{root}/file").dtypes, start=1)
    expected = [
        ("file", ordinal, name, dtype, name != "required")
        for ordinal, (name, dtype) in spark_dtypes
    ]
    assert_same_rows(audit.catalog_schemas(spark, root), expected)


def test_schema_drift_uses_first_readable_file_as_baseline(spark, tmp_path):
    files = {
        "0": b"not parquet, made up for the test",
        "1": shard([], {"a": LONG, "b": TEXT}),
        "2": shard([], pa.schema([("b", TEXT, False), ("a", LONG)])),
        "3": shard([], {"a": INT, "B": TEXT}),
    }
    expected = [
        ("3", "a", "retyped", "bigint", "int"),
        ("3", "b", "missing", "string", None),
        ("3", "B", "added", None, "string"),
    ]
    assert_same_rows(
        audit.find_schema_drift(spark, write_files(tmp_path, files)), expected
    )


def test_sample_audit_matches_full_file_reads(spark, sample_dir):
    readable_shards = {
        path: table
        for path, table in read_archived_shards(sample_dir, "").items()
        if table is not None
    }
    valid_df = (
        audit.parquet_file_audit(spark, sample_dir)
        .filter("status = 'ok'")
        .select("path", "num_rows")
    )
    assert_same_rows(
        valid_df, [(path, len(table)) for path, table in readable_shards.items()]
    )

    schemas = {
        path: dict(zip(table.schema.names, table.schema.types))
        for path, table in readable_shards.items()
    }
    catalog_df = audit.parquet_schema_catalog(spark, sample_dir).select(
        "path", "ordinal", "name"
    )
    assert_same_rows(
        catalog_df,
        [
            (path, *column)
            for path in schemas
            for column in enumerate(schemas[path], start=1)
        ],
    )

    baseline = schemas[min(schemas)]
    expected_drift = [
        (path, name)
        for path, schema in schemas.items()
        for name in baseline | schema
        if baseline.get(name) != schema.get(name)
    ]
    assert_same_rows(
        audit.parquet_schema_drift(spark, sample_dir).select("path", "name"),
        expected_drift,
    )


@pytest.mark.parametrize(
    "query",
    [
        audit.parquet_file_audit,
        audit.parquet_schema_catalog,
        audit.parquet_schema_drift,
    ],
)
def test_empty_landing_directory_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
