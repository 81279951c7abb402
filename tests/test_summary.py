"""Tests for the product summary job and related cleaning jobs."""

import pyarrow.parquet as pq
import pytest

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.plans import summary
from starsift.plans.cleaning import deduplicate_reviews, quarantine_reviews
from starsift.session import default_settings
from starsift.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import counting_rows, get_physical_plan
from tests.tables import (
    read_archived_shards,
    make_dataframe,
    read_rows,
    make_review,
    shard,
    write_files,
    write_tables,
)

# Synthetic reviews, some intentionally invalid.
REVIEWS = [
    dict(zip(REVIEW_FIELDS, values))
    for values in [
        (1, "A", "r1", "5", 3, 4),
        (1, "A", "r1", "5", 3, 4),
        (2, "A", "r2", "3", 1, 2),
        (3, "A", "r3", "4", 0, 0),
        (4, "B", "r4", "1", 0, 10),
        (5, "B", "r5", "6", 1, 1),
        (6, "B", "r6", None, 1, 1),
        (7, "C", "r7", "5\n", 1, 1),
        (8, "C", "r8", "2", 1, None),
        (9, "D", "r9", "4", 3, 2),
        (10, None, "r10", "2", 1, 4),
        (11, "E", "r11", "3", -1, -1),
        (None, "F", None, "2", None, 5),
    ]
]

EXPECTED_SUMMARY = [
    ("A", 10, 7, 13 / 3, 2 / 3),
    ("B", 10, 0, 1.0, 0.0),
    ("D", 2, 3, 4.0, 1.5),
    ("F", 5, None, 2.0, None),
    (None, 4, 1, 2.0, 0.25),
]


def test_job_writes_summary_of_all_matched_files(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "1.parquet": shard(REVIEWS[:2]),
            "2.parquet": shard(REVIEWS[2:]),
            "notes": b"x",
        },
    )
    assert_same_rows(
        summary.run_summary(spark, f"{root}/*.parquet", f"{root}/out"), EXPECTED_SUMMARY
    )
    output_table = pq.read_table(f"{root}/out")
    assert all(field.nullable for field in output_table.schema)
    assert_same_rows(zip(*output_table.to_pydict().values()), EXPECTED_SUMMARY)


@pytest.mark.parametrize("chosen_cost", [None, "4m"])
def test_small_files_share_scan_tasks_unless_open_cost_is_configured(
    spark, tmp_path, chosen_cost
):
    num_cores = spark.sparkContext.defaultParallelism
    open_cost_key = "spark.sql.files.openCostInBytes"
    shards = [shard([row]) for row in REVIEWS] + [shard([])] * (10 * num_cores)
    root = write_files(
        tmp_path, {f"{i}.parquet": content for i, content in enumerate(shards)}
    )
    settings = {"spark.sql.files.maxPartitionBytes": "4m"} | (
        {open_cost_key: chosen_cost} if chosen_cost else {}
    )
    with default_settings(spark, settings), counting_rows(spark) as metrics:
        result = summary.run_summary(spark, f"{root}/*.parquet", f"{root}/out")
        assert spark.conf.get(open_cost_key, None) == chosen_cost
    assert_same_rows(result, EXPECTED_SUMMARY)
    min_tasks = len(shards) if chosen_cost else num_cores
    assert min_tasks <= metrics["scan_tasks"] <= 2 * min_tasks


def test_single_small_file_is_not_split_across_tasks(spark, tmp_path):
    reviews = [make_review(customer_id=i) for i in range(100_000)]
    root = write_files(tmp_path, {"1.parquet": shard(reviews)})
    with counting_rows(spark) as metrics:
        summary.run_summary(spark, f"{root}/1.parquet", f"{root}/out")
    assert metrics["scan_tasks"] == 1


@pytest.mark.parametrize(("unvoted", "unvoted_read"), [(10, 10), (100_000, 0)])
def test_row_groups_are_skipped_unless_files_are_tiny(
    spark, tmp_path, unvoted, unvoted_read
):
    zero_vote_shard = shard(
        [make_review(customer_id=i, total_votes=0) for i in range(unvoted)]
    )
    root = write_files(
        tmp_path, {"1.parquet": shard(REVIEWS), "2.parquet": zero_vote_shard}
    )
    with counting_rows(spark) as metrics:
        result = summary.run_summary(spark, f"{root}/*.parquet", f"{root}/out")
    # File listing reads one extra row, which represents the root directory.
    assert metrics["read"] == 1 + len(REVIEWS) + unvoted_read
    assert_same_rows(result, EXPECTED_SUMMARY)


@pytest.mark.parametrize("partitions", [1, 5])
def test_summary_does_not_depend_on_row_order_or_partitions(spark, partitions):
    assert_same_rows(
        summary.summarise_products(
            make_dataframe(spark, REVIEWS[::-1]).repartition(partitions)
        ),
        EXPECTED_SUMMARY,
    )


def test_summary_plan_has_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    result = summary.summarise_products(read_table(spark, sample_dir, "reviews"))
    assert get_physical_plan(result).count("Exchange") == 1
    plan = get_physical_plan(result, "formatted")
    assert (
        "ReadSchema: struct<product_id:string,star_rating:string,helpful_votes:int,total_votes:int>"
        in plan
    )
    assert (
        "In(star_rating, [1,2,3,4,5])" in plan and "GreaterThan(total_votes,0)" in plan
    )
    assert "partial_sum" in plan and "Python" not in plan


def read_exported_rows(data_dir):
    return [
        row
        for table in read_archived_shards(data_dir, "export/").values()
        for row in table.to_pylist()
    ]


def test_summary_from_files_matches_reference_sql(spark, sample_dir, tmp_path):
    reference_dir = write_tables(tmp_path, {"reviews": read_exported_rows(sample_dir)})
    assert_matches_sql(
        summary.product_summary_from_files(spark, sample_dir),
        summary.PRODUCT_SUMMARY_SQL,
        reference_dir,
    )


def test_all_sources_summary_matches_reference_sql(spark, sample_dir, tmp_path):
    records = read_rows(sample_dir, "keyed_reviews")
    log_reviews = [
        record["key"] | record["value"]
        for record in records
        if record["key"] and record["value"]
    ]
    reviews = (
        read_rows(sample_dir, "reviews") + log_reviews + read_exported_rows(sample_dir)
    )
    reference_dir = write_tables(tmp_path, {"reviews": reviews})
    assert_matches_sql(
        summary.all_sources_summary(spark, sample_dir),
        summary.PRODUCT_SUMMARY_SQL,
        reference_dir,
    )


def test_union_of_accepted_and_quarantined_reviews_equals_input(spark, tmp_path):
    rejected = quarantine_reviews(make_dataframe(spark, REVIEWS), str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    assert_same_rows(
        accepted.union(rejected.select(*REVIEW_FIELDS)),
        [row.values() for row in REVIEWS],
    )


def test_deduplication_quarantines_rows_with_null_review_id(spark, tmp_path):
    reviews = [
        make_review(review_id=None),
        make_review(review_id=None),
        make_review(total_votes=9, received_at=None),
        make_review(),
    ]
    latest = deduplicate_reviews(make_dataframe(spark, reviews), str(tmp_path))
    assert latest.select("review_id", "total_votes", "versions").collect() == [
        ("r", 2, 2)
    ]
    assert spark.read.parquet(f"{tmp_path}/unidentified").count() == 2
