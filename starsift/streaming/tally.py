"""Streaming vote counts per review, counting only each voter's latest vote."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.reviews import helpfulness
from starsift.operators.ranking import greatest_per_group
from starsift.operators.reviews import drop_nulls
from starsift.operators.votes import VOTE_KEY, LATEST_VOTES_SQL, VOTE_ORDER
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import read_table
from starsift.sources.workspace import TempTableStore
from starsift.streaming.replay import replay
from starsift.streaming.runtime import start_foreach_batch

_CURRENT_VOTE_SCHEMA = (
    "review_id string, voter_id bigint, is_helpful boolean, was_helpful boolean"
)
_COUNTER_SCHEMA = "review_id string, total_votes bigint, helpful_votes bigint"


def start_tally(
    votes: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain per-review vote counts in ``counters``. Each batch adds deltas without reading existing counts.

    Current votes are kept in Spark's keyed state, which never expires because a vote can be replaced at any time.
    The state also gives the vote's value before the batch, except for the few voters who have voted both ways on a
    review. Their previous votes are looked up in the ``standing`` table.
    """
    vote_table = KeyedTable(
        votes.sparkSession, f"{output_dir}/standing", VOTE_KEY, _CURRENT_VOTE_SCHEMA
    )
    counter_table = _get_counter_table(votes.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with TempTableStore() as temp_store:
            current_votes = temp_store.store(batch_df)
            if not vote_table.has(batch_label):
                flipped_votes = vote_table.attach(
                    current_votes.filter("voted_both_ways")
                )
                was_helpful = F.coalesce("stored.is_helpful", "was_helpful")
                vote_table.upsert(
                    flipped_votes.withColumn("was_helpful", was_helpful), batch_label
                )
            stable_votes = current_votes.filter("NOT voted_both_ways").select(
                *vote_table.schema.names
            )
            counter_table.upsert(
                _compute_vote_deltas(
                    stable_votes.union(vote_table.upserted(batch_label))
                ),
                batch_label,
            )

    return [
        start_foreach_batch(
            _get_current_votes(votes), process_batch, output_dir, interval
        )
    ]


def read_tally(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each review's vote counts and helpfulness as of the last completed batch."""
    return (
        _get_counter_table(spark, output_dir)
        .read()
        .withColumn("helpfulness", helpfulness())
    )


def _get_current_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote for each voter and review.

    ``was_helpful`` is true if earlier batches had a helpful vote, false if they had only unhelpful votes,
    and null if they had neither.
    """

    def seen_in_earlier_batch(condition: Column) -> Column:
        # In a streaming query, current_timestamp() is the batch timestamp and stays the same on retries.
        batch_times = F.when(condition, F.col("batch_time"))
        return (F.min(batch_times) != F.current_timestamp()) | (
            F.max(batch_times) != F.current_timestamp()
        )

    helpful = F.col("is_helpful")
    return greatest_per_group(
        drop_nulls(votes, "voter_id").withColumn("batch_time", F.current_timestamp()),
        VOTE_KEY,
        [*VOTE_ORDER, "is_helpful"],
        F.when(seen_in_earlier_batch(helpful), True)
        .when(seen_in_earlier_batch(~helpful), False)
        .alias("was_helpful"),
        (F.min(helpful) < F.max(helpful)).alias("voted_both_ways"),
    )


def _compute_vote_deltas(current_votes: DataFrame) -> DataFrame:
    return current_votes.groupBy("review_id").agg(
        F.count_if(F.isnull("was_helpful")).alias("total_votes"),
        (F.count_if("is_helpful") - F.count_if("was_helpful")).alias("helpful_votes"),
    )


def _get_counter_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/counters", ["review_id"], _COUNTER_SCHEMA, additive=True
    )


def stream_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the votes through the job and return the per-review counts."""
    return read_tally(
        spark, replay(start_tally, read_table(spark, data_dir, "review_votes"))
    )


VOTE_TALLY_SQL = f"""
    SELECT review_id, count(*) AS total_votes, count(*) FILTER (is_helpful) AS helpful_votes,
           helpful_votes / total_votes AS helpfulness
    FROM ({LATEST_VOTES_SQL}) GROUP BY review_id
"""
