"""First-week vote counts for each review, computed from the review and vote streams.

A stream-stream join would keep all votes for a popular review in one state partition and match them with
every exported copy of it. Instead, both streams are unioned into one event log, and each micro-batch
recomputes the affected reviews from a bounded time range of that log. Either side may arrive first,
with any delay between them.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import is_on_time
from starsift.functions.scalars import zero_if_null
from starsift.functions.times import MICROS_PER_SECOND, epoch_micros
from starsift.operators.reviews import drop_nulls
from starsift.operators.running import running_min, running_sum, with_preceding
from starsift.operators.skew import skew_join
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.parquet import write_parquet
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize_if_large
from starsift.sql_terms import REVIEW_ON_TIME
from starsift.streaming.replay import replay
from starsift.streaming.runtime import start_foreach_batch

WEEK_MICROS = 168 * 3600 * MICROS_PER_SECOND

# The event log is partitioned into periods of this length, so a batch scans only one or two partitions.
PERIOD_MICROS = 13 * WEEK_MICROS

_RESULT_SCHEMA = (
    "review_id string, reviewed_at timestamp_ntz, early_votes bigint, early_helpful_votes bigint, "
    "first_voted_at timestamp_ntz"
)


def start_early_votes(
    reviews: DataFrame, votes: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append on-time reviews and votes to ``events`` and upsert per-review counts into ``early_votes``.

    Appending a batch again after a restart is safe, because events are deduplicated before counting.
    """
    table = _get_result_table(reviews.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        time_range = Observation()
        observed_df = batch_df.observe(
            time_range, F.min("micros").alias("first"), F.max("micros").alias("last")
        )
        event_log = write_parquet(
            observed_df, f"{output_dir}/events", "append", partition_by=["period"]
        )
        if time_range.get["first"] is not None:
            table.upsert(
                count_early_votes(
                    _get_affected_events(event_log, batch_df, **time_range.get)
                ),
                batch_label,
            )

    events = _build_events(votes, "voted_at", "vote_id", "is_helpful").unionByName(
        _build_events(reviews, "reviewed_at"), allowMissingColumns=True
    )
    return [start_foreach_batch(events, process_batch, output_dir, interval)]


def read_early_votes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts for reviews with at least one first-week vote, as of the last completed batch."""
    return _get_result_table(spark, output_dir).read()


def count_early_votes(events: DataFrame) -> DataFrame:
    """Count each review's first-week votes as the votes since the week's start minus those since its end.

    Both are running totals over the events of a review ID, which avoids joining reviews to votes.
    """
    is_vote = F.isnotnull("vote_id")
    sign = F.col("sign")
    signed_events = events.withColumn(
        "sign", F.explode(F.when(is_vote, F.lit([0])).otherwise(F.lit([1, -1])))
    )
    # Totals cover strictly later votes, so a review's two marker rows sit 1 microsecond before the week's boundaries.
    position = F.col("micros") + F.when(sign == 0, 0).when(sign == 1, -1).otherwise(
        WEEK_MICROS - 1
    )
    later_vote_aggs = {
        "votes": running_sum(is_vote.cast("int")),
        "helpful": running_sum(F.col("is_helpful").cast("int")),
        "next_vote_at": running_min(F.when(is_vote, F.col("happened_at"))),
    }
    return (
        with_preceding(signed_events, ["review_id"], -position, later_vote_aggs)
        .filter(sign != 0)
        .groupBy("review_id", F.col("happened_at").alias("reviewed_at"))
        .agg(
            F.sum(sign * zero_if_null("votes")).alias("early_votes"),
            F.sum(sign * zero_if_null("helpful")).alias("early_helpful_votes"),
            F.min("next_vote_at").alias("first_voted_at"),
        )
        .filter("early_votes > 0")
    )


def _build_events(df: DataFrame, time_col: str, *extra_cols: str) -> DataFrame:
    on_time_df = drop_nulls(df, "review_id").filter(is_on_time(time_col))
    events = on_time_df.select(
        "review_id", F.col(time_col).alias("happened_at"), *extra_cols
    )
    return events.withColumn("micros", epoch_micros("happened_at")).withColumn(
        "period", _get_period_index(F.col("micros"))
    )


def _get_affected_events(
    event_log: DataFrame, batch_df: DataFrame, first: int, last: int
) -> DataFrame:
    """Return the reviews whose counts the batch may have changed and all their first-week votes, deduplicated."""
    start = F.lit(first - WEEK_MICROS)
    end = F.lit(last + WEEK_MICROS)
    in_range_df = event_log.filter(
        F.col("period").between(_get_period_index(start), _get_period_index(end))
        & F.col("micros").between(start, end)
    )
    candidates_df = in_range_df.filter(
        F.isnotnull("vote_id") | (F.col("micros") <= last)
    )
    affected_df = skew_join(
        candidates_df, batch_df.select("review_id").distinct(), ["review_id"], "semi"
    )
    return materialize_if_large(affected_df.distinct())


def _get_period_index(micros: Column) -> Column:
    return F.floor(micros / PERIOD_MICROS)


def _get_result_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/early_votes", ["review_id", "reviewed_at"], _RESULT_SCHEMA
    )


def stream_early_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews and votes together through the job and return the first-week vote counts."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "reviewed_at", "received_at"
    )
    return read_early_votes(
        spark,
        replay(start_early_votes, reviews, read_table(spark, data_dir, "review_votes")),
    )


EARLY_VOTES_SQL = f"""
    SELECT review_id, reviewed_at, count(*) AS early_votes, count(*) FILTER (is_helpful) AS early_helpful_votes,
           min(voted_at) AS first_voted_at
    FROM (SELECT DISTINCT review_id, reviewed_at FROM reviews WHERE {REVIEW_ON_TIME})
    JOIN (SELECT DISTINCT * FROM review_votes
          WHERE received_at BETWEEN voted_at AND voted_at + INTERVAL 168 HOURS) USING (review_id)
    WHERE voted_at >= reviewed_at AND voted_at < reviewed_at + INTERVAL 168 HOURS
    GROUP BY review_id, reviewed_at
"""
