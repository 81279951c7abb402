"""Tests for streaming jobs across micro-batch boundaries, late data, failures and restarts."""

from collections import defaultdict
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starsift.session import default_settings
from starsift.sources.workspace import materialize
from starsift.streaming import (
    changes,
    cleaning,
    daily,
    early_votes,
    intake,
    sessions,
    summary,
    tally,
)
from starsift.streaming.runtime import LateDataError, await_all, read_parquet_stream
from tests.compare import assert_same_rows
from tests.plans import counting_rows
from tests.stops import stopping_in
from tests.tables import (
    TABLE_SCHEMAS,
    read_archived_shards,
    timestamp_at,
    make_change,
    make_corrupt_shards,
    make_dataframe,
    read_rows,
    make_review,
    shard,
    make_vote,
    write_files,
)


class LandingDirectory:
    """A streaming source directory for a standard table, with one Parquet file per batch."""

    def __init__(self, spark, tmp_path, table="reviews"):
        self._folder = tmp_path / f"landed_{table}"
        self._table = table
        self.land()
        self.stream = read_parquet_stream(spark, str(self._folder))

    def land(self, *rows):
        filename = f"{len(list(self._folder.glob('*')))}.parquet"
        write_files(self._folder, {filename: shard(rows, TABLE_SCHEMAS[self._table])})


def fail_and_resume(start_job, dataset, finished):
    """Run a job with a failure injected at its write to the dataset, then restart it."""
    with stopping_in(dataset, finished), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        await_all(start_job())
    await_all(start_job())


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.mark.parametrize("finished", [False, True])
def test_summary_counts_retried_batch_exactly_once(spark, tmp_path, out, finished):
    source = LandingDirectory(spark, tmp_path)
    source.land(make_review(), make_review(product_id=None))
    fail_and_resume(
        lambda: summary.start_summary(source.stream, out), "summary", finished
    )
    assert_same_rows(
        summary.read_summary(spark, out),
        [("A", 2, 1, 5.0, 0.5), (None, 2, 1, 5.0, 0.5)],
    )
    source.land(make_review(star_rating="2", helpful_votes=None))
    await_all(summary.start_summary(source.stream, out))
    assert_same_rows(
        summary.read_summary(spark, out),
        [("A", 4, 1, 3.5, 0.5), (None, 2, 1, 5.0, 0.5)],
    )


def test_max_files_limits_batch_size_for_backlog(spark, tmp_path, out):
    backlog_dir = write_files(
        tmp_path / "backlog", {f"{i}.parquet": shard([make_review()]) for i in range(3)}
    )
    queries = summary.start_summary(
        read_parquet_stream(spark, backlog_dir, max_files=2), out
    )
    await_all(queries)
    assert [progress.numInputRows for progress in queries[0].recentProgress] == [2, 1]
    assert_same_rows(summary.read_summary(spark, out), [("A", 6, 3, 5.0, 0.5)])


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, out):
    source = LandingDirectory(spark, tmp_path)
    (query,) = summary.start_summary(source.stream, out, interval="100 milliseconds")
    try:
        for expected_votes in (2, 4):
            make_dataframe(spark, [make_review()]).write.parquet(
                f"{tmp_path}/landed_reviews", mode="append"
            )
            query.processAllAvailable()
            assert (
                summary.read_summary(spark, out).first().grand_total_votes
                == expected_votes
            )
    finally:
        query.stop()


def test_cleaning_deduplicates_across_runs_and_quarantines_invalid_rows(
    spark, tmp_path, out
):
    source = LandingDirectory(spark, tmp_path)
    products = make_dataframe(
        spark, [{"product_id": "A", "product_category": "Travel"}], "products"
    )
    null_key_row = make_review(customer_id=None, product_id=None, helpful_votes=None)
    for year in range(2):
        source.land(
            make_review(reviewed_at=timestamp_at(days=365 * year)),
            null_key_row,
            null_key_row,
            make_review(total_votes=0),
        )
        await_all(cleaning.start_cleaning(source.stream, products, out))
    expected = [
        ("1", "A", "r", 5, 1, 2, 0.5, "Travel"),
        (None, None, "r", 5, None, 2, None, None),
    ]
    assert_same_rows(cleaning.read_clean_reviews(spark, out), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine").select("votes_problem"), [("zero",)] * 2
    )


@pytest.mark.parametrize("finished", [False, True])
def test_cleaning_appends_retried_batch_exactly_once(spark, tmp_path, out, finished):
    source = LandingDirectory(spark, tmp_path)
    products = make_dataframe(spark, [], "products")
    for review_ids in ("aab", "bc"):
        source.land(*(make_review(review_id=review_id) for review_id in review_ids))
        fail_and_resume(
            lambda: cleaning.start_cleaning(source.stream, products, out),
            "clean",
            finished,
        )
    assert_same_rows(
        cleaning.read_clean_reviews(spark, out).select("review_id"),
        [("a",), ("b",), ("c",)],
    )


def test_large_catalog_is_not_shuffled_for_small_batch(spark):
    catalog = materialize(
        spark.range(100_000).selectExpr(
            "string(id) AS product_id", "'Travel' AS product_category"
        )
    )
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}
    ), counting_rows(spark) as metrics:
        enriched = cleaning.with_category(
            make_dataframe(spark, [make_review(product_id="7"), make_review()]), catalog
        )
        assert_same_rows(
            enriched.select("product_id", "product_category"),
            [("7", "Travel"), ("A", None)],
        )
    assert metrics["shuffled"] + metrics["stored"] < 20


@pytest.mark.parametrize("start", [daily.start_daily_summary, sessions.start_sessions])
def test_on_time_reviews_ingested_out_of_order_raise_late_data_error(
    spark, tmp_path, out, start
):
    source = LandingDirectory(spark, tmp_path)
    source.land(make_review(reviewed_at=timestamp_at(days=60)))
    await_all(start(source.stream, out))
    source.land(make_review())
    with pytest.raises(LateDataError):
        await_all(start(source.stream, out))


def test_intake_counts_corrupt_files_and_recovers_from_failure(spark, tmp_path, out):
    files = {
        f"a/b/{name}.parquet": content
        for name, content in make_corrupt_shards().items()
    }
    files |= {"a/b/_SUCCESS": b"", "a/c/sound.parquet": shard([make_review()] * 3)}
    root = write_files(tmp_path / "landing", files)
    source = LandingDirectory(spark, tmp_path, "review_files")
    source.land(
        *(
            {"path": path, "modified_at": timestamp_at(days=day)}
            for day, path in enumerate(files)
        )
    )
    fail_and_resume(
        lambda: intake.start_intake(source.stream, root, out),
        "deliveries",
        finished=True,
    )
    expected = [
        ("a/b", 8, 8, 0, timestamp_at(days=7)),
        ("a/c", 1, 0, 3, timestamp_at(days=9)),
    ]
    assert_same_rows(intake.read_intake_account(spark, out), expected)


def test_intake_stats_match_full_read_of_sample_files(spark, sample_dir):
    modified_at_by_path = {
        file["path"]: file["modified_at"]
        for file in read_rows(sample_dir, "review_files")
    }
    stats_by_delivery = defaultdict(list)
    for path, table in read_archived_shards(sample_dir, "").items():
        stats_by_delivery[path.rpartition("/")[0]].append(
            (
                table is None,
                0 if table is None else len(table),
                modified_at_by_path[path],
            )
        )
    expected = []
    for delivery, file_stats in stats_by_delivery.items():
        corrupt_flags, row_counts, timestamps = zip(*file_stats)
        expected.append(
            (
                delivery,
                len(file_stats),
                sum(corrupt_flags),
                sum(row_counts),
                max(timestamps),
            )
        )
    assert_same_rows(intake.stream_file_intake(spark, sample_dir), expected)


def test_daily_summary_accepts_late_data_for_one_week_then_evicts_state(
    spark, tmp_path, out
):
    source = LandingDirectory(spark, tmp_path)
    end_of_day = {"days": 1, "microseconds": -1}
    source.land(
        make_review(), make_review(reviewed_at=timestamp_at(weeks=1, **end_of_day))
    )
    fail_and_resume(
        lambda: daily.start_daily_summary(source.stream, out), "days", finished=False
    )
    source.land(
        make_review(
            reviewed_at=timestamp_at(**end_of_day),
            received_at=timestamp_at(weeks=1, **end_of_day),
        ),
        make_review(review_id="too late", received_at=timestamp_at(days=9)),
        make_review(reviewed_at=timestamp_at(days=60)),
    )
    queries = daily.start_daily_summary(source.stream, out)
    await_all(queries)
    daily_counts = daily.read_daily_summary(spark, out).select(
        "review_date", "review_count"
    )
    assert_same_rows(
        daily_counts,
        [
            (timestamp_at().date(), 2),
            (timestamp_at(days=7).date(), 1),
            (timestamp_at(days=60).date(), 1),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/set_aside").select("review_id"), [("too late",)]
    )
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("dataset", "finished"), [("reviews", False), ("summary", False), ("summary", True)]
)
def test_cdc_merge_applies_changes_exactly_once_after_failure(
    spark, tmp_path, out, dataset, finished
):
    source = LandingDirectory(spark, tmp_path, "review_changes")
    initial_reviews = make_dataframe(
        spark,
        [make_review(), make_review(), make_review(review_id="other", product_id="B")],
    )

    def start_job():
        return changes.start_cdc_merge(source.stream, initial_reviews, out)

    source.land(make_change(5, "update", "r", product_id="C"))
    await_all(start_job())
    source.land(
        make_change(4, "delete", "r"),
        make_change(6, "update", "other", product_id="C", star_rating="1"),
    )
    fail_and_resume(start_job, dataset, finished)
    assert_same_rows(changes.read_changed_summary(spark, out), [("C", 4, 2, 3.0, 0.5)])


@pytest.mark.parametrize(
    ("dataset", "finished"),
    [("standing", False), ("counters", False), ("counters", True)],
)
def test_tally_keeps_latest_vote_per_voter_after_failure(
    spark, tmp_path, out, dataset, finished
):
    source = LandingDirectory(spark, tmp_path, "review_votes")
    source.land(
        make_vote(1, "r", 1),
        make_vote(2, "r", 2),
        make_vote(3, "r", 3),
        make_vote(4, "r", None),
    )
    await_all(tally.start_tally(source.stream, out))
    changed_vote = make_vote(5, "r", 1, False)
    stale_vote = make_vote(6, "r", 2, False, voted_at=timestamp_at(days=-99))
    duplicate_vote = make_vote(3, "r", 3)
    source.land(changed_vote, stale_vote, duplicate_vote, make_vote(7, "r", 4))
    fail_and_resume(lambda: tally.start_tally(source.stream, out), dataset, finished)
    assert_same_rows(tally.read_tally(spark, out), [("r", 4, 3, 0.75)])


def test_tally_updates_only_affected_state_without_reading_stored_counters(
    spark, tmp_path, out
):
    source = LandingDirectory(spark, tmp_path, "review_votes")
    source.land(*(make_vote(i, f"r{i}", 1) for i in range(500)))
    await_all(tally.start_tally(source.stream, out))
    for file in tmp_path.glob("out/counters/*/*.parquet"):
        file.write_bytes(b"overwritten on purpose")
    source.land(make_vote(500, "r7", 1, False))
    (query,) = tally.start_tally(source.stream, out)
    await_all([query])
    assert [
        (state.numRowsUpdated, state.numRowsTotal)
        for state in query.lastProgress.stateOperators
    ] == [(1, 500)]
    assert spark.read.parquet(f"{out}/standing/*").count() == 1


def test_voter_can_change_vote_in_every_batch(spark, tmp_path, out):
    source = LandingDirectory(spark, tmp_path, "review_votes")
    vote_ids = count()
    for helpful_flags in ([True, False], [False], [False, True], [True, False]):
        source.land(
            *(
                make_vote(next(vote_ids), "r", 1, is_helpful)
                for is_helpful in helpful_flags
            )
        )
        await_all(tally.start_tally(source.stream, out))
        assert tally.read_tally(spark, out).first()[1:3] == (1, int(helpful_flags[-1]))


@pytest.mark.parametrize("dataset", ["events", "early_votes"])
def test_early_votes_join_reviews_regardless_of_arrival_order(
    spark, tmp_path, out, dataset
):
    review_source = LandingDirectory(spark, tmp_path)
    vote_source = LandingDirectory(spark, tmp_path, "review_votes")

    def start_job():
        return early_votes.start_early_votes(
            review_source.stream, vote_source.stream, out
        )

    vote_source.land(
        make_vote(1, "r", None),
        make_vote(2, "r", 1, voted_at=timestamp_at(microseconds=-1)),
    )
    await_all(start_job())
    review_source.land(
        make_review(received_at=timestamp_at(days=6)), make_review(review_id="unvoted")
    )
    fail_and_resume(start_job, dataset, finished=False)
    assert_same_rows(
        early_votes.read_early_votes(spark, out),
        [("r", timestamp_at(), 1, 1, timestamp_at())],
    )
    boundary_vote = make_vote(
        3, "r", 1, False, voted_at=timestamp_at(weeks=1, microseconds=-1)
    )
    vote_source.land(
        boundary_vote,
        boundary_vote,
        make_vote(4, "r", 2, voted_at=timestamp_at(weeks=1)),
    )
    await_all(start_job())
    assert_same_rows(
        early_votes.read_early_votes(spark, out),
        [("r", timestamp_at(), 2, 1, timestamp_at())],
    )


def test_late_review_merges_two_sessions_and_open_sessions_are_reported(
    spark, tmp_path, out
):
    source = LandingDirectory(spark, tmp_path)
    week_later = timestamp_at(weeks=1, minutes=30)
    source.land(
        make_review(),
        make_review(reviewed_at=timestamp_at(minutes=60)),
        make_review(customer_id=2, reviewed_at=week_later),
    )
    await_all(sessions.start_sessions(source.stream, out))
    after_gap = timestamp_at(minutes=90, microseconds=1)
    source.land(
        make_review(
            reviewed_at=timestamp_at(minutes=30),
            received_at=week_later,
            star_rating=None,
        ),
        make_review(reviewed_at=after_gap, received_at=week_later, star_rating="5 "),
        make_review(reviewed_at=timestamp_at(days=30)),
    )
    await_all(sessions.start_sessions(source.stream, out))
    expected = [
        (1, timestamp_at(), timestamp_at(minutes=60), 3, 2),
        (1, after_gap, after_gap, 1, 0),
        (2, week_later, week_later, 1, 1),
        (1, timestamp_at(days=30), timestamp_at(days=30), 1, 1),
    ]
    assert_same_rows(sessions.read_sessions(spark, out), expected)
    assert_same_rows(spark.read.parquet(f"{out}/closed_sessions"), expected[:3])


@pytest.mark.parametrize(
    "unwritten",
    [["checkpoints/*/commits"], ["checkpoints/*/commits", "*/_spark_metadata"]],
)
def test_sessions_count_retried_batch_exactly_once(spark, tmp_path, out, unwritten):
    source = LandingDirectory(spark, tmp_path)
    with default_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        for event_times in (
            [timestamp_at(), timestamp_at(days=30)],
            [timestamp_at(days=30, minutes=1)],
        ):
            source.land(
                *(make_review(reviewed_at=event_time) for event_time in event_times)
            )
            await_all(sessions.start_sessions(source.stream, out))
    # Simulate the second batch failing after writing its state and files, but before committing to these logs.
    for log_dir in unwritten:
        (log_entry,) = tmp_path.glob(f"out/{log_dir}/1")
        log_entry.unlink()
    await_all(sessions.start_sessions(source.stream, out))
    assert_same_rows(
        sessions.read_sessions(spark, out).select("review_count"), [(1,), (2,)]
    )


def test_unknown_session_state_schema_is_rejected(spark):
    with pytest.raises(RuntimeError, match="cannot read open sessions"):
        sessions.extract_sessions_from_state(spark.range(1))
