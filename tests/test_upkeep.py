"""Tests for incremental updates to stored summaries and reviews across reruns, failures and late data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift.plans.backfill import backfill_months, write_monthly_summary
from starsift.plans.changes import StoredReviews, latest_changes, refresh_summary
from starsift.plans.history import review_versions, versions_as_of
from starsift.plans.incremental import StoredSummary, stage_yearly_batches
from starsift.sources.arrivals import arrival_range_filters
from tests.compare import assert_same_rows
from tests.plans import counting_rows
from tests.stops import SimulatedFailure, stopping_in
from tests.tables import timestamp_at, make_change, make_dataframe, make_review


def make_change_feed(spark, *changes):
    return make_dataframe(spark, changes, "review_changes")


def test_batches_are_merged_exactly_once_across_failures_and_reruns(spark, tmp_path):
    path = f"{tmp_path}/summary"
    first_batch = make_dataframe(spark, [make_review(helpful_votes=None)])
    second_batch = make_dataframe(
        spark, [make_review(star_rating="2"), make_review(product_id=None)]
    )
    StoredSummary(spark, path).merge(first_batch, "first")
    with stopping_in("summary"), pytest.raises(SimulatedFailure):
        StoredSummary(spark, path).merge(second_batch, "second")
    assert_same_rows(StoredSummary(spark, path).read(), [("A", 2, None, 5.0, None)])
    for batch, batch_id in [
        (second_batch, "second"),
        (first_batch, "first"),
        (second_batch, "second"),
    ]:
        StoredSummary(spark, path).merge(batch, batch_id)
    assert_same_rows(
        StoredSummary(spark, path).read(),
        [("A", 4, 1, 3.5, 0.5), (None, 2, 1, 5.0, 0.5)],
    )


def test_merges_and_backfills_do_not_reread_earlier_batches(spark, tmp_path):
    reviews = make_dataframe(
        spark,
        [
            make_review(received_at=received_at)
            for received_at in (timestamp_at(), timestamp_at(days=365), None)
        ],
    )
    summary = StoredSummary(spark, f"{tmp_path}/summary")
    monthly_dir = f"{tmp_path}/monthly"
    batches = stage_yearly_batches(reviews)
    assert len(batches) == 3
    for batch_id, batch in batches.items():
        summary.merge(batch, batch_id)
        monthly_summary = backfill_months(batch, monthly_dir, batch_id)
        for file in batch.inputFiles():
            Path(file.removeprefix("file://")).write_bytes(b"overwritten on purpose")
    assert (
        summary.read().first().grand_total_votes
        == monthly_summary.first().grand_total_votes
        == 6
    )


def test_retracting_large_ratios_does_not_lose_precision(spark, tmp_path):
    summary = StoredSummary(spark, str(tmp_path))
    outliers = make_dataframe(
        spark, [make_review(helpful_votes=2**31 - 1, total_votes=1)] * 1000
    )
    summary.merge(make_dataframe(spark, [make_review(total_votes=3)]), "small")
    summary.merge(outliers, "huge")
    summary.exchange(outliers, make_dataframe(spark, []), "withdrawal")
    assert summary.read().first().mean_helpfulness == 1 / 3


def test_refresh_adds_updates_and_removes_products_idempotently(spark, tmp_path):
    product_by_review = {
        "moves": "old",
        "edited": None,
        "stays": None,
        "apart": "untouched",
    }
    reviews = make_dataframe(
        spark,
        [
            make_review(review_id=review_id, product_id=product_id)
            for review_id, product_id in product_by_review.items()
        ],
    )
    changes = make_change_feed(
        spark,
        make_change(1, "update", "moves", product_id="new"),
        make_change(2, "update", "edited", product_id=None, star_rating="1"),
        make_change(3, "delete", "unknown"),
    )
    summary = StoredSummary(spark, str(tmp_path))
    summary.merge(reviews, "export")
    for _ in range(2):
        refresh_summary(summary, reviews, latest_changes(changes), "refresh")
    assert_same_rows(
        summary.read(),
        [
            ("new", 2, 1, 5.0, 0.5),
            (None, 4, 2, 3.0, 0.5),
            ("untouched", 2, 1, 5.0, 0.5),
        ],
    )
    affected = summary.affected_products("refresh").select(
        "product_id", "action", "grand_total_votes"
    )
    assert_same_rows(
        affected, [("new", "added", 2), (None, "updated", 4), ("old", "removed", None)]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path, order
):
    batches = [
        make_change_feed(
            spark,
            make_change(1, "update", "edited", total_votes=11),
            make_change(2, "update", "deleted"),
        ),
        make_change_feed(
            spark,
            make_change(3, "update", "edited", total_votes=None),
            make_change(4, "delete", "deleted"),
        ),
    ]
    stored_reviews = StoredReviews(spark, str(tmp_path))
    stored_reviews.load(
        make_dataframe(
            spark,
            [
                make_review(review_id=review_id)
                for review_id in ("edited", "edited", "deleted", None, None)
            ],
        )
    )
    for attempt, batch_index in enumerate(order):
        stored_reviews.merge(batches[batch_index], f"attempt-{attempt}")
        stored_reviews.table.compact()
    expected = [("edited", None, 3), (None, 2, None), (None, 2, None)]
    assert_same_rows(
        stored_reviews.read().select("review_id", "total_votes", "change_id"), expected
    )


def test_small_merge_uses_single_pruned_lookup(spark, tmp_path):
    reviews = make_dataframe(
        spark, [make_review(review_id=str(i)) for i in range(50_000)]
    )
    stored_reviews = StoredReviews(spark, f"{tmp_path}/reviews", 10_000)
    summary = StoredSummary(spark, f"{tmp_path}/summary")
    stored_reviews.load(reviews)
    summary.merge(reviews, "export")
    with counting_rows(spark) as metrics:
        stored_reviews.merge(
            make_change_feed(spark, make_change(1, "delete", "7")), "batch", summary
        )
    assert 0 < metrics["read"] < 50_000 / 20
    assert (
        summary.read().first().total_helpful_votes
        == stored_reviews.read().count()
        == 49_999
    )


def test_failed_merge_leaves_previous_table_version_readable(spark, tmp_path):
    StoredReviews(spark, f"{tmp_path}/reviews").load(
        make_dataframe(spark, [make_review()])
    )
    with stopping_in("reviews"), pytest.raises(SimulatedFailure):
        StoredReviews(spark, f"{tmp_path}/reviews").merge(
            make_change_feed(spark, make_change(1, "delete", "r")), "batch"
        )
    assert StoredReviews(spark, f"{tmp_path}/reviews").read().count() == 1


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    march, april, may = (timestamp_at(days=31 * months) for months in range(3))
    initial_reviews = [
        make_review(reviewed_at=march),
        make_review(reviewed_at=april),
        make_review(reviewed_at=april, product_id="B"),
    ]
    late_reviews = [
        make_review(reviewed_at=april),
        make_review(reviewed_at=may),
        make_review(reviewed_at=march, total_votes=0),
    ]
    monthly_dir = tmp_path / "monthly"
    write_monthly_summary(make_dataframe(spark, initial_reviews), str(monthly_dir))
    march_mtimes = {
        file: file.stat().st_mtime_ns
        for file in monthly_dir.glob("review_month=2024-03-01/*")
    }
    expected = [
        (date(2024, 3, 1), "A", 2, False),
        (date(2024, 4, 1), "A", 4, True),
        (date(2024, 4, 1), "B", 2, True),
        (date(2024, 5, 1), "A", 2, True),
    ]
    for batch, batch_id in (
        (late_reviews, "late"),
        (late_reviews, "late"),
        ([], "none"),
    ):
        monthly_summary = backfill_months(
            make_dataframe(spark, batch), str(monthly_dir), batch_id
        )
        assert_same_rows(
            monthly_summary.select(
                "review_month", "product_id", "grand_total_votes", "rewritten"
            ),
            expected,
        )
    assert (
        march_mtimes
        and {file: file.stat().st_mtime_ns for file in march_mtimes} == march_mtimes
    )


@pytest.mark.parametrize(
    ("minute", "in_force"), [(0, []), (1, [1]), (2, [2]), (3, []), (9, [4])]
)
def test_versions_as_of_returns_version_valid_at_timestamp(spark, minute, in_force):
    operations = ["insert", "update", "delete", "update"]
    history = review_versions(
        make_change_feed(
            spark,
            *(
                make_change(change_id, operation, "r")
                for change_id, operation in enumerate(operations, 1)
            ),
        )
    )
    as_of = F.lit(str(timestamp_at(minutes=minute))).cast("timestamp_ntz")
    assert [
        version.change_id for version in versions_as_of(history, as_of).collect()
    ] == in_force


def test_batches_follow_arrival_order_and_contain_each_row_once(spark):
    reviews = [
        make_review(customer_id=hour, received_at=timestamp_at(hours=hour))
        for hour in range(9)
    ]
    df = make_dataframe(
        spark, [*reversed(reviews), make_review(customer_id=-1, received_at=None)]
    )
    customers_by_batch = [
        sorted(row.customer_id for row in df.filter(range_filter).collect())
        for range_filter in arrival_range_filters(df)
    ]
    assert len(customers_by_batch) == 3 and all(customers_by_batch)
    assert [
        customer_id for batch in customers_by_batch for customer_id in batch
    ] == list(range(-1, 9))
