"""Tests for erasing customer records from stored shards."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starsift.plans.erasure import customer_erasure, erase_customers
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import (
    LONG,
    SHARD_COLUMNS,
    TEXT,
    read_archived_shards,
    make_corrupt_shards,
    make_dataframe,
    make_review,
    shard,
    write_files,
)


def read_file_contents(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


@pytest.fixture
def customers(spark):
    return make_dataframe(
        spark, [make_review(customer_id=customer_id) for customer_id in (1, 1, 3, None)]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_rewrites_only_affected_files_and_preserves_schemas(spark, tmp_path, customers):
    custom_schema = pa.schema(
        [
            ("tags", pa.list_(TEXT)),
            pa.field("customer_id", LONG, nullable=False),
            ("on", pa.date32()),
        ]
    )
    files = {
        "mixed.parquet": shard(
            [
                make_review(customer_id=customer_id)
                for customer_id in (1, 2, None, 1, 3)
            ],
            row_group_size=2,
        ),
        "_emptied.parquet": shard([make_review()], custom_schema),
        "spared.parquet": shard(
            [make_review(customer_id=2, total_votes=None)],
            dict(reversed(SHARD_COLUMNS.items())),
        ),
        "no_rows.parquet": shard([]),
        "notes.txt": b"made-up notes",
    }
    root = write_files(tmp_path, files)
    unaffected_stat = os.stat(tmp_path / "spared.parquet")
    expected = [
        ("mixed.parquet", 3, 2, 4),
        ("_emptied.parquet", 1, 0, None),
        ("spared.parquet", 0, 1, None),
        ("no_rows.parquet", 0, 0, None),
    ]
    assert_same_rows(erase_customers(customers, root, "*.parquet"), expected)
    files_after = read_file_contents(tmp_path)
    assert files_after.keys() == files.keys() and os.path.samestat(
        unaffected_stat, os.stat(tmp_path / "spared.parquet")
    )
    for name, retained_slice in {
        "mixed.parquet": slice(1, 3),
        "_emptied.parquet": slice(0),
    }.items():
        assert (
            pq.read_table(pa.BufferReader(files_after[name]))
            == pq.read_table(pa.BufferReader(files[name]))[retained_slice]
        )

    # Simulate the first run failing before it rewrote this file.
    write_files(tmp_path, {"mixed.parquet": files["mixed.parquet"]})
    erase_customers(customers, root, "*.parquet")
    assert read_file_contents(tmp_path) == files_after


def test_spark_written_shards_remain_readable_after_erasure(spark, tmp_path, customers):
    make_dataframe(spark, [make_review(), make_review(customer_id=2)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/shards")
    erase_customers(customers, f"{tmp_path}/shards", "*.parquet")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards"),
        make_dataframe(spark, [make_review(customer_id=2)]).collect(),
    )


@pytest.mark.parametrize("damage", ["empty", "garbled_footer"])
def test_corrupt_file_fails_job_before_any_rewrite(tmp_path, customers, damage):
    files = {
        "1.parquet": shard([make_review()]),
        "2.parquet": make_corrupt_shards()[damage],
    }
    with pytest.raises(PySparkException, match="2.parquet"):
        erase_customers(customers, write_files(tmp_path, files), "*")
    assert read_file_contents(tmp_path) == files


def test_erasure_on_sample_data(spark, sample_dir):
    query = "SELECT r.customer_id FROM reviews r JOIN review_changes USING (review_id) WHERE change_type = 'delete'"
    erased_ids = {
        customer_id for (customer_id,) in fetch_sql_rows(query, sample_dir)
    } - {None}
    expected = []
    for path, table in read_archived_shards(sample_dir, "export/").items():
        retained_rows = [
            row for row in table.to_pylist() if row["customer_id"] not in erased_ids
        ]
        votes = [
            row["total_votes"]
            for row in retained_rows
            if row["total_votes"] is not None
        ]
        expected.append(
            (
                path,
                len(table) - len(retained_rows),
                len(retained_rows),
                sum(votes) if votes else None,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(customer_erasure(spark, sample_dir), expected)
