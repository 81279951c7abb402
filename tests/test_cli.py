"""End-to-end CLI tests, from argument parsing to output directories."""

import pytest

from starsift.cli import main
from starsift.plans.changes import StoredReviews
from tests.compare import assert_same_rows
from tests.tables import (
    timestamp_at,
    make_change,
    make_review,
    shard,
    make_vote,
    write_files,
    write_tables,
)

EXPECTED_SUMMARY = [("A", 4, 2, 5.0, 0.5)]


@pytest.fixture
def data_dir(tmp_path):
    reviews = [
        make_review(),
        make_review(),
        make_review(review_id="unvoted", total_votes=0),
    ]
    write_files(
        tmp_path / "landing",
        {f"{prefix}/d1/1.parquet": shard(reviews) for prefix in ("export", "inbox")},
    )
    tables = {
        "reviews": reviews,
        "review_changes": [
            make_change(1, "delete", "r"),
            make_change(2, "insert", "new"),
        ],
        "review_votes": [make_vote(1, "r", 2)],
        "review_files": [
            {"path": "export/d1/1.parquet", "modified_at": timestamp_at()}
        ],
    }
    return write_tables(tmp_path, tables)


def run(command_line, data_dir):
    main([arg.replace("~", data_dir) for arg in command_line.split()])


@pytest.mark.parametrize(
    ("command_line", "rows_by_folder"),
    [
        ("summary ~/landing/*/*/*.parquet ~/out", {"": 1}),
        ("clean ~/reviews.parquet ~/out", {"": 2}),
        ("quarantine ~/reviews.parquet ~/out", {"accepted": 2, "quarantine": 1}),
        ("deduplicate ~/reviews.parquet ~/out", {"latest": 2}),
        ("monthly ~/reviews.parquet ~/out", {"review_month=2024-03-01": 1}),
        ("backfill ~/reviews.parquet ~/out monday", {"review_month=2024-03-01": 1}),
        ("audit ~/landing ~/out", {"files": 2, "columns": 14, "drift": 0}),
        ("ingest ~/landing ~/out --pattern */*/*", {"reviews/*": 6}),
        ("compact ~/landing ~/out", {"reviews": 3, "account": 1}),
        (
            "erase ~/reviews.parquet ~/landing ~/out",
            {"": 1, "../landing/export/d1": 0, "../landing/inbox/d1": 3},
        ),
        ("query reports.quality.review_field_profile ~ ~/out", {"": 6}),
    ],
)
def test_commands_write_expected_outputs(spark, data_dir, command_line, rows_by_folder):
    run(command_line, data_dir)
    assert {
        name: spark.read.parquet(f"{data_dir}/out/{name}").count()
        for name in rows_by_folder
    } == rows_by_folder


def test_merge_delivery_and_publish_are_idempotent(spark, data_dir):
    for _ in range(2):
        run("merge-delivery ~/reviews.parquet ~/stored monday", data_dir)
        run("publish-summary ~/stored ~/out --mode overwrite", data_dir)
    assert_same_rows(spark.read.parquet(f"{data_dir}/out"), EXPECTED_SUMMARY)


def test_merges_cdc_records_into_loaded_table(spark, data_dir):
    run("load-reviews ~/reviews.parquet ~/stored", data_dir)
    run("merge-changes ~/review_changes.parquet ~/stored monday", data_dir)
    assert_same_rows(
        StoredReviews(spark, f"{data_dir}/stored").read().select("review_id"),
        [("unvoted",), ("new",)],
    )


@pytest.mark.parametrize(
    ("command_line", "reader"),
    [
        ("stream-summary ~/reviews.*", "summary.read_summary"),
        ("stream-daily ~/reviews.*", "daily.read_daily_summary"),
        ("stream-sessions ~/reviews.*", "sessions.read_sessions"),
        ("stream-tally ~/review_votes.*", "tally.read_tally"),
        (
            "stream-clean ~/landing/export/d1 ~/products.parquet",
            "cleaning.read_clean_reviews",
        ),
        (
            "stream-changes ~/review_changes.* ~/reviews.parquet",
            "changes.read_changed_summary",
        ),
        (
            "stream-early-votes ~/reviews.* ~/review_votes.*",
            "early_votes.read_early_votes",
        ),
        ("stream-intake ~/review_files.* ~/landing", "intake.read_intake_account"),
    ],
)
def test_streaming_command_output_can_be_published(
    spark, data_dir, command_line, reader
):
    run(f"{command_line} ~/stored", data_dir)
    run(f"query streaming.{reader} ~/stored ~/out", data_dir)
    assert spark.read.parquet(f"{data_dir}/out").count() == 1


def test_missing_arguments_are_reported(capsys):
    with pytest.raises(SystemExit):
        main(["summary", "only-the-input"])
    assert "output_dir" in capsys.readouterr().err
