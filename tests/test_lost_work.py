"""Tests that jobs return complete, correct results after losing shuffle output, as in an executor failure."""

import threading
from contextlib import contextmanager

import pytest

from starsift.plans import app_votes, changes
from starsift.reports import trends
from tests.compare import assert_matches_sql


@contextmanager
def losing_map_outputs(spark):
    """Unregister one completed map output per new shuffle, and yield the list of affected shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, affected_ids = threading.Event(), []

    def get_shuffle_ids() -> set[int]:
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def drop_map_outputs(existing_ids: set[int]):
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - set(affected_ids):
                status = tracker.shuffleStatuses().get(shuffle_id)
                first_map_status = (
                    status.get().mapStatuses()[0] if status.isDefined() else None
                )
                if first_map_status is not None:
                    tracker.unregisterMapOutput(
                        shuffle_id, 0, first_map_status.location()
                    )
                    affected_ids.append(shuffle_id)

    fault_injector = threading.Thread(
        target=drop_map_outputs, args=(get_shuffle_ids(),)
    )
    fault_injector.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            app_votes.product_summary_with_app_votes,
            app_votes.SUMMARY_WITH_APP_VOTES_SQL,
        ),
        (trends.rating_at_review_time, trends.EARLIER_RATING_SQL),
        (changes.product_summary_refresh, changes.AFFECTED_PRODUCTS_SQL),
    ],
    ids=["salted join", "ranged window", "stored summary"],
)
def test_jobs_recover_from_lost_shuffle_output(spark, awkward_dir, query, statement):
    with losing_map_outputs(spark) as affected_ids:
        assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
    assert affected_ids
