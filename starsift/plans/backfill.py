"""Product summary partitioned by month, where late-arriving reviews overwrite only the affected partitions.

Each batch's counts and sums per month and product are stored alongside the summary in ``_totals``. Partitions are
rebuilt from these partial aggregates, so reviews are never reprocessed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import start_of_month, start_of_day
from starsift.operators.reviews import drop_nulls, valid_reviews
from starsift.operators.totals import (
    totals_merge_aggregates,
    measures_from_totals,
    review_totals,
)
from starsift.sources.commits import CommitLog
from starsift.sources.filesystem import literal_pattern, matching_paths
from starsift.sources.parquet import read_folders
from starsift.sources.tables import read_table
from starsift.sources.workspace import generate_unique_path
from starsift.sql_terms import METRICS_SQL, REVIEW_MONTH, IS_VALID_REVIEW

# Initial load cutoff for the standard tables. Reviews received on or after this date are backfilled.
FIRST_RUN_ON = date(2024, 12, 1)

_KEYS = ("review_month", "product_id")


def write_monthly_summary(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the summary per review month and product, partitioned by ``review_month``."""
    if matching_paths(reviews.sparkSession, literal_pattern(output_dir)):
        raise FileExistsError(f"{output_dir} already exists")
    return _merge_batch(reviews, output_dir, "first-run", rewritten=False)


def backfill_months(late_reviews: DataFrame, output_dir: str, label: str) -> DataFrame:
    """Overwrite the month partitions affected by valid ``late_reviews`` and return the full dataset.

    Each ``label`` is counted once, so backfills are idempotent. Other partitions are left unchanged.
    """
    return _merge_batch(late_reviews, output_dir, f"backfill-{label}", rewritten=True)


def _merge_batch(
    reviews: DataFrame, output_dir: str, label: str, rewritten: bool
) -> DataFrame:
    spark = reviews.sparkSession
    batch = valid_reviews(drop_nulls(reviews, "reviewed_at")).withColumn(
        "review_month", start_of_month("reviewed_at")
    )
    totals = review_totals(batch, *_KEYS)
    commit_log = CommitLog(spark, f"{output_dir}/_totals")
    if not commit_log.find(label):
        # Sort by month so that scans filtered on month can skip unrelated Parquet pages.
        commit_log.append(totals.sortWithinPartitions("review_month"), "totals", label)

    committed_totals = read_folders(spark, totals.schema, commit_log.find(label).folder)
    affected_months = [
        month
        for (month,) in committed_totals.select("review_month").distinct().collect()
    ]
    summary = (
        read_folders(spark, totals.schema, *commit_log.folders())
        .filter(F.col("review_month").isin(affected_months))
        .groupBy(*_KEYS)
        .agg(*totals_merge_aggregates())
        .select(*_KEYS, *measures_from_totals(), F.lit(rewritten).alias("rewritten"))
    )
    # Rebalancing produces few files per month while still splitting months that are too large for one task.
    writer = summary.hint("rebalance", "review_month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output_dir, mode="overwrite", partitionBy="review_month")
    return read_folders(spark, summary.schema, output_dir).select(summary.columns)


def monthly_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary as of ``FIRST_RUN_ON``, then backfill the reviews received since."""
    reviews = read_table(spark, data_dir, "reviews")
    output_dir = generate_unique_path(spark, "monthly-summary")
    is_new = F.isnotnull("received_at") & (
        F.col("received_at") >= start_of_day(FIRST_RUN_ON)
    )
    write_monthly_summary(reviews.filter(~is_new), output_dir)
    return backfill_months(reviews.filter(is_new), output_dir, f"since-{FIRST_RUN_ON}")


MONTHLY_SUMMARY_SQL = f"""
    SELECT {REVIEW_MONTH} AS review_month, product_id, {METRICS_SQL},
           bool_or(coalesce(max(received_at) >= DATE '{FIRST_RUN_ON}', false))
               OVER (PARTITION BY {REVIEW_MONTH}) AS rewritten
    FROM reviews WHERE {IS_VALID_REVIEW} AND reviewed_at IS NOT NULL
    GROUP BY {REVIEW_MONTH}, product_id
"""
