"""Tests for ingesting shards with schema drift and compacting small files."""

import io
import os
from collections import defaultdict
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.plans.compaction import compact_files, review_files_compaction
from starsift.plans.ingest import (
    ReviewIngest,
    StorageError,
    get_rejection_reason,
    review_files_ingest,
    review_files_quarantine,
)
from starsift.session import default_settings
from tests.compare import assert_same_rows
from tests.plans import counting_rows
from tests.stops import SimulatedFailure, stopping_in
from tests.tables import (
    INT,
    LONG,
    SHARD_COLUMNS,
    TEXT,
    read_archived_shards,
    make_corrupt_shards,
    read_rows,
    make_review,
    shard,
    write_files,
)


def make_ingest_job(spark, tmp_path, files):
    return ReviewIngest(
        spark, write_files(tmp_path / "landing", files), "*.parquet", f"{tmp_path}/out"
    )


def test_files_are_loaded_by_column_name_or_quarantined_with_reason(spark, tmp_path):
    retyped_schema = SHARD_COLUMNS | {
        "customer_id": TEXT,
        "star_rating": INT,
        "total_votes": LONG,
        "tags": pa.list_(TEXT),
    }
    renamed_schema = {
        name.replace("star_rating", "Star_Rating"): dtype
        for name, dtype in SHARD_COLUMNS.items()
    }
    files = {
        "reordered.parquet": shard(
            [make_review(), make_review(star_rating=None)],
            dict(reversed(SHARD_COLUMNS.items())),
        ),
        "retyped.parquet": shard(
            [make_review(customer_id="007", star_rating=9, total_votes=2**40)],
            retyped_schema,
        ),
        "_groups.parquet": shard([make_review()] * 3, row_group_size=2),
        "no_rows.parquet": shard([]),
        "renamed.parquet": shard(
            [make_review()], renamed_schema | {"total_votes": pa.float64()}
        ),
        "damaged.parquet": make_corrupt_shards()["cut_off"],
        "notes.txt": b"made-up notes",
    }
    job = make_ingest_job(spark, tmp_path, files)
    expected_rows = [
        ("reordered.parquet", "1", "A", "r", "5", 1, 2),
        ("reordered.parquet", "1", "A", "r", None, 1, 2),
        ("retyped.parquet", "007", "A", "r", "9", 1, 2**40),
        *[("_groups.parquet", "1", "A", "r", "5", 1, 2)] * 3,
    ]
    assert_same_rows(job.run(), expected_rows)
    expected_quarantine = [
        ("damaged.parquet", "bad_magic"),
        ("renamed.parquet", "star_rating is missing; total_votes is double"),
    ]
    assert_same_rows(job.quarantine(), expected_quarantine)


def test_corrupt_data_page_quarantines_entire_file_without_blocking_others(
    spark, tmp_path
):
    # Intentionally corrupt the second row group, leaving the first row group and the footer intact.
    valid_shard = shard([make_review()] * 4, row_group_size=2)
    page_offset = (
        pq.read_metadata(pa.BufferReader(valid_shard))
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    files = {
        "broken.parquet": valid_shard[:page_offset]
        + b"\xff" * 20
        + valid_shard[page_offset + 20 :],
        "unsigned.parquet": shard(
            [make_review(customer_id=2**64 - 1)],
            SHARD_COLUMNS | {"customer_id": pa.uint64()},
        ),
    }
    for _ in range(2):
        job = make_ingest_job(spark, tmp_path, files)
        assert_same_rows(
            job.run().select("path", "customer_id"),
            [("unsigned.parquet", str(2**64 - 1))],
        )
        assert_same_rows(job.quarantine(), [("broken.parquet", "bad_data")])


def test_storage_failure_raises_instead_of_rejecting_file():
    class FailingDisk(io.BytesIO):
        def read(self, size=-1):
            if 0 < self.tell() < 100:
                raise OSError("made-up outage")
            return super().read(size)

    with pytest.raises(StorageError, match="outage"):
        get_rejection_reason(pa.PythonFile(FailingDisk(shard([make_review()])), "r"), 0)


def test_listing_quarantined_files_writes_no_reviews(spark, sample_dir):
    with stopping_in("reviews"):
        assert review_files_quarantine(spark, sample_dir).count() > 0


def test_rerun_loads_only_new_and_repaired_files(spark, tmp_path):
    valid_shard = shard([make_review()])
    make_ingest_job(
        spark, tmp_path, {"1.parquet": valid_shard, "2.parquet": valid_shard[:-9]}
    ).run()
    job = make_ingest_job(
        spark, tmp_path, {"2.parquet": valid_shard, "3.parquet": valid_shard}
    )
    assert_same_rows(
        job.run().select("path"), [("1.parquet",), ("2.parquet",), ("3.parquet",)]
    )
    assert job.quarantine().isEmpty()


@pytest.mark.parametrize("dataset", ["decisions", "quarantine", "reviews"])
def test_rerun_recovers_from_interrupted_run(spark, tmp_path, dataset):
    with stopping_in(dataset), pytest.raises(SimulatedFailure):
        make_ingest_job(spark, tmp_path, {"1.parquet": shard([make_review()])}).run()
    assert make_ingest_job(spark, tmp_path, {}).reviews().isEmpty()
    assert make_ingest_job(spark, tmp_path, {}).run().count() == 1


def test_each_sample_inbox_file_is_fully_loaded_or_quarantined(spark, sample_dir):
    expected_rows, expected_quarantine = [], []
    for path, table in read_archived_shards(sample_dir, "inbox/").items():
        if table is None or not set(REVIEW_FIELDS) <= set(table.column_names):
            expected_quarantine.append((path,))
            continue
        for *values, helpful_votes, total_votes in zip(
            *table.select(REVIEW_FIELDS).to_pydict().values()
        ):
            expected_rows.append(
                (
                    path,
                    *(None if value is None else str(value) for value in values),
                    helpful_votes,
                    total_votes,
                )
            )
    assert_same_rows(review_files_ingest(spark, sample_dir), expected_rows)
    assert_same_rows(
        review_files_quarantine(spark, sample_dir).select("path"), expected_quarantine
    )


def test_sample_export_is_compacted_to_one_file_per_month(spark, sample_dir):
    modified_times = {
        file["path"]: file["modified_at"]
        for file in read_rows(sample_dir, "review_files")
    }
    votes_by_month = defaultdict(list)
    for path, table in read_archived_shards(sample_dir, "export/").items():
        votes_by_month[modified_times[path].date().replace(day=1)].append(
            table["total_votes"].to_pylist()
        )
    expected = []
    for month, votes_per_file in votes_by_month.items():
        num_rows = sum(map(len, votes_per_file))
        votes = [
            count
            for file_votes in votes_per_file
            for count in file_votes
            if count is not None
        ]
        expected.append(
            (
                month,
                len(votes_per_file),
                num_rows,
                sum(votes) if votes else None,
                min(num_rows, 1),
            )
        )
    assert_same_rows(review_files_compaction(spark, sample_dir), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_compaction_splits_large_partition_and_preserves_rows_and_columns(
    spark, tmp_path
):
    reviews = [make_review(customer_id=i) for i in range(40_000)]
    files = {
        "large.parquet": shard(reviews),
        "wider.parquet": shard(
            [make_review(extra="x")], SHARD_COLUMNS | {"extra": TEXT}
        ),
        "no rows.parquet": shard([]),
    }
    root = write_files(tmp_path / "landing", files)
    for name, month in {
        "large.parquet": 1,
        "wider.parquet": 1,
        "no rows.parquet": 2,
    }.items():
        os.utime(
            f"{root}/{name}", (0, datetime(2024, month, 1, tzinfo=UTC).timestamp())
        )

    target_bytes = len(files["large.parquet"]) // 3
    january, february = sorted(
        compact_files(
            spark, root, "*", f"{tmp_path}/out", target_bytes=target_bytes
        ).collect()
    )
    assert (
        january[:4] == (date(2024, 1, 1), 2, 40_001, 80_002)
        and 1 < january.files_out <= 4
    )
    assert february == (date(2024, 2, 1), 1, 0, None, 0)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.columns == [*SHARD_COLUMNS, "extra", "landing_month"]
    assert_same_rows(
        output_df.select("customer_id", "extra"),
        [(1, "x"), *((i, None) for i in range(40_000))],
    )
    assert {
        name: (tmp_path / "landing" / name).read_bytes() for name in os.listdir(root)
    } == files


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_compaction_reads_each_shard_once(spark, tmp_path, broadcast_limit):
    root = write_files(
        tmp_path / "landing",
        {f"{i}.parquet": shard([make_review()] * 1000) for i in range(3)},
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with default_settings(spark, settings), counting_rows(spark) as metrics:
        compact_files(spark, root, "*", f"{tmp_path}/out")
    assert 3000 <= metrics["read"] < 3100


def test_compaction_reads_multiple_small_shards_per_task(spark, tmp_path):
    num_shards = 20 * spark.sparkContext.defaultParallelism
    root = write_files(
        tmp_path / "landing",
        {f"{i}.parquet": shard([make_review()]) for i in range(num_shards)},
    )
    with default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m"}
    ), counting_rows(spark) as metrics:
        stats_df = compact_files(spark, root, "*", f"{tmp_path}/out")
    assert metrics["scan_tasks"] < num_shards / 2
    assert_same_rows(
        stats_df.drop("landing_month"), [(num_shards, num_shards, 2 * num_shards, 1)]
    )


@pytest.mark.parametrize(
    ("folder", "broadcast_limit"), [("landing", "10m"), ("é landing+1%", "-1")]
)
def test_compaction_partitions_by_month_with_nulls_duplicates_and_special_paths(
    spark, tmp_path, folder, broadcast_limit
):
    names = ["x", "x y", "x%20y", "x+y", "é[1]#?", "_x", ".x", "copy-of-_x"]
    schema = {"name": TEXT, "total_votes": INT}
    month_by_path = {
        f"d 1/{name}.parquet": date(2024, i, 1) for i, name in enumerate(names, 1)
    }
    files = {
        path: shard([{"name": path}, {"name": path}, {}], schema)
        for path in month_by_path
    }
    root = write_files(
        tmp_path / folder, files | {"d 1/x%2520y.parquet": shard([], schema)}
    )
    for path, month in (
        month_by_path | {"d 1/x%2520y.parquet": date(2024, 12, 1)}
    ).items():
        os.utime(
            f"{root}/{path}",
            (0, datetime(2024, month.month, 15, tzinfo=UTC).timestamp()),
        )

    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        stats_df = compact_files(spark, root, "*/*.parquet", f"{tmp_path}/out")
    empty_month_stats = (date(2024, 12, 1), 1, 0, None, 0)
    assert_same_rows(
        stats_df,
        [
            empty_month_stats,
            *((month, 1, 3, None, 1) for month in month_by_path.values()),
        ],
    )
    expected = [
        (name, None, month)
        for path, month in month_by_path.items()
        for name in (path, path, None)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
