"""Sessionize each customer's reviews to detect accounts that post in bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.reviews import drop_nulls
from starsift.session import default_settings
from starsift.sources.filesystem import literal_pattern
from starsift.sources.tables import read_table
from starsift.sql_terms import REVIEW_ON_TIME
from starsift.streaming.replay import replay
from starsift.streaming.runtime import (
    get_checkpoint_dir,
    filter_on_time_reviews,
    start_appending,
)

SESSION_GAP = "30 minutes"

_CLOSED_SESSIONS_DIR = "closed_sessions"

# The state store names each aggregate field after its aggregate function.
_EXPECTED_STATE_FIELDS = [
    ("customer_id", "bigint"),
    ("min", "timestamp_ntz"),
    ("max", "timestamp_ntz"),
    ("count", "bigint"),
    ("sum", "bigint"),
]

# Merge sessions within each partition first, so a very active account shuffles few rows to its state partition.
_LOCAL_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each session to ``closed_sessions`` once no on-time review can extend it."""
    sessions = (
        filter_on_time_reviews(drop_nulls(reviews, "customer_id"))
        .groupBy("customer_id", F.session_window("event_time", SESSION_GAP))
        .agg(
            F.min("reviewed_at").alias("session_start"),
            F.max("reviewed_at").alias("session_end"),
            F.count("*").alias("review_count"),
            F.sum(F.col("star_rating").eqNullSafe("5").cast("int")).alias(
                "five_star_count"
            ),
        )
        .drop("session_window")
    )
    with default_settings(reviews.sparkSession, _LOCAL_MERGE_SETTINGS):
        return [start_appending(sessions, output_dir, _CLOSED_SESSIONS_DIR, interval)]


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read closed sessions from the sink and open ones from the checkpoint. Call only while the job is stopped."""
    closed_sessions = spark.read.parquet(
        literal_pattern(f"{output_dir}/{_CLOSED_SESSIONS_DIR}")
    )
    state_df = spark.read.format("statestore").load(
        get_checkpoint_dir(output_dir, _CLOSED_SESSIONS_DIR)
    )
    return closed_sessions.union(
        extract_sessions_from_state(state_df.select("value.*"))
    )


def extract_sessions_from_state(state_df: DataFrame) -> DataFrame:
    """Extract sessions from state store rows, validating the schema because it is internal to Spark."""
    sessions = state_df.drop("session_window")
    if sessions.dtypes != _EXPECTED_STATE_FIELDS:
        raise RuntimeError(
            f"cannot read open sessions: this Spark stores {sessions.dtypes}, not {_EXPECTED_STATE_FIELDS}"
        )
    return sessions


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews through the job in arrival order and return all sessions."""
    reviews = read_table(spark, data_dir, "reviews")
    input_df = reviews.select(
        "customer_id", "star_rating", "reviewed_at", "received_at"
    )
    return read_sessions(spark, replay(start_sessions, input_df))


SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT customer_id, reviewed_at, star_rating,
               reviewed_at > lag(reviewed_at) OVER (PARTITION BY customer_id ORDER BY reviewed_at)
                             + INTERVAL 30 MINUTES AS after_pause
        FROM reviews WHERE customer_id IS NOT NULL AND {REVIEW_ON_TIME}
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY reviewed_at) AS sitting
        FROM marked
    )
    SELECT customer_id, min(reviewed_at) AS session_start, max(reviewed_at) AS session_end,
           count(*) AS review_count, count(*) FILTER (star_rating = '5') AS five_star_count
    FROM numbered GROUP BY customer_id, sitting
"""
