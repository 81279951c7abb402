"""Run a review job from the command line.

Streaming commands process the available data and exit, or keep running if given a trigger interval such as '1 minute'.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsift.plans import (
    audit,
    backfill,
    changes,
    cleaning,
    compaction,
    erasure,
    incremental,
    ingest,
    summary,
)
from starsift.plans.scans import EXPORT_PATTERN, INBOX_PATTERN
from starsift.session import build_session
from starsift.sources.parquet import read_parquet, write_parquet
from starsift.streaming.changes import start_cdc_merge
from starsift.streaming.cleaning import start_cleaning
from starsift.streaming.daily import start_daily_summary
from starsift.streaming.early_votes import start_early_votes
from starsift.streaming.intake import start_intake
from starsift.streaming.runtime import await_all, read_parquet_stream
from starsift.streaming.sessions import start_sessions
from starsift.streaming.summary import start_summary
from starsift.streaming.tally import start_tally

Job = Callable[..., None]

COMMANDS: dict[str, Job] = {}


def command(job: Job) -> Job:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""
    COMMANDS[job.__name__.strip("_").replace("_", "-")] = job
    return job


@command
def _summary(
    spark: SparkSession, input_pattern: str, output_dir: str, mode: str = "error"
) -> None:
    """Write the product summary for the review files matching a glob pattern."""
    summary.run_summary(spark, input_pattern, output_dir, mode)


@command
def _clean(spark: SparkSession, input_pattern: str, output_dir: str) -> None:
    """Write valid reviews with typed columns and a helpfulness ratio."""
    cleaning.export_clean_reviews(read_parquet(spark, input_pattern), output_dir)


@command
def _quarantine(spark: SparkSession, input_pattern: str, output_dir: str) -> None:
    """Split reviews into accepted and quarantined records, with rejection reasons."""
    cleaning.quarantine_reviews(read_parquet(spark, input_pattern), output_dir)


@command
def _deduplicate(spark: SparkSession, input_pattern: str, output_dir: str) -> None:
    """Write the latest version of each review."""
    cleaning.deduplicate_reviews(read_parquet(spark, input_pattern), output_dir)


@command
def _merge_delivery(
    spark: SparkSession, input_pattern: str, summary_dir: str, label: str
) -> None:
    """Add a delivery of reviews to a stored summary, unless its label was merged before."""
    incremental.StoredSummary(spark, summary_dir).merge(
        read_parquet(spark, input_pattern), label
    )


@command
def _publish_summary(
    spark: SparkSession, summary_dir: str, output_dir: str, mode: str = "error"
) -> None:
    """Write a stored summary as a plain Parquet folder."""
    write_parquet(
        incremental.StoredSummary(spark, summary_dir).read(), output_dir, mode
    )


@command
def _monthly(spark: SparkSession, input_pattern: str, output_dir: str) -> None:
    """Write the summary by review month."""
    backfill.write_monthly_summary(read_parquet(spark, input_pattern), output_dir)


@command
def _backfill(
    spark: SparkSession, input_pattern: str, output_dir: str, label: str
) -> None:
    """Merge a batch into a monthly summary, once per label, and rewrite the affected months."""
    backfill.backfill_months(read_parquet(spark, input_pattern), output_dir, label)


@command
def _load_reviews(spark: SparkSession, input_pattern: str, table_dir: str) -> None:
    """Initialize a stored reviews table from an export."""
    changes.StoredReviews(spark, table_dir).load(read_parquet(spark, input_pattern))


@command
def _merge_changes(
    spark: SparkSession, input_pattern: str, table_dir: str, label: str
) -> None:
    """Apply a batch of inserts, updates and deletes to a stored reviews table."""
    changes.StoredReviews(spark, table_dir).merge(
        read_parquet(spark, input_pattern), label
    )


@command
def _audit(spark: SparkSession, root: str, output_dir: str) -> None:
    """Write status, column and schema drift reports for all files in a landing directory."""
    write_parquet(audit.audit_files(spark, root), f"{output_dir}/files")
    write_parquet(audit.catalog_schemas(spark, root), f"{output_dir}/columns")
    write_parquet(audit.find_schema_drift(spark, root), f"{output_dir}/drift")


@command
def _ingest(
    spark: SparkSession, root: str, output_dir: str, pattern: str = INBOX_PATTERN
) -> None:
    """Ingest new shards from a landing directory with a common schema and quarantine incompatible ones."""
    ingest.ReviewIngest(spark, root, pattern, output_dir).run()


@command
def _compact(
    spark: SparkSession, root: str, output_dir: str, pattern: str = EXPORT_PATTERN
) -> None:
    """Compact the shards in a landing directory into a few large files per month."""
    report = compaction.compact_files(spark, root, pattern, f"{output_dir}/reviews")
    write_parquet(report, f"{output_dir}/account")


@command
def _erase(
    spark: SparkSession,
    customers: str,
    root: str,
    output_dir: str,
    pattern: str = EXPORT_PATTERN,
) -> None:
    """Delete the listed customers from a landing directory's shards in place and write a report."""
    write_parquet(
        erasure.erase_customers(read_parquet(spark, customers), root, pattern),
        output_dir,
    )


@command
def _stream_summary(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Update the product summary as review files arrive."""
    await_all(
        start_summary(read_parquet_stream(spark, input_dir), output_dir, interval)
    )


@command
def _stream_daily(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Update the summary by review date as review files arrive."""
    await_all(
        start_daily_summary(read_parquet_stream(spark, input_dir), output_dir, interval)
    )


@command
def _stream_sessions(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Sessionize each customer's reviews as review files arrive."""
    await_all(
        start_sessions(read_parquet_stream(spark, input_dir), output_dir, interval)
    )


@command
def _stream_tally(
    spark: SparkSession, votes_dir: str, output_dir: str, interval: str | None = None
) -> None:
    """Update each review's vote counts as vote files arrive."""
    await_all(start_tally(read_parquet_stream(spark, votes_dir), output_dir, interval))


@command
def _stream_clean(
    spark: SparkSession,
    input_dir: str,
    catalog: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Append valid, deduplicated reviews, enriched with their catalog category, to a clean dataset."""
    reviews = read_parquet_stream(spark, input_dir)
    await_all(
        start_cleaning(reviews, read_parquet(spark, catalog), output_dir, interval)
    )


@command
def _stream_changes(
    spark: SparkSession,
    changes_dir: str,
    export: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Apply CDC files to an export's reviews and their summary as the files arrive."""
    change_feed = read_parquet_stream(spark, changes_dir)
    await_all(
        start_cdc_merge(change_feed, read_parquet(spark, export), output_dir, interval)
    )


@command
def _stream_early_votes(
    spark: SparkSession,
    input_dir: str,
    votes_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Count each review's first-week votes as review and vote files arrive."""
    reviews = read_parquet_stream(spark, input_dir)
    votes = read_parquet_stream(spark, votes_dir)
    await_all(start_early_votes(reviews, votes, output_dir, interval))


@command
def _stream_intake(
    spark: SparkSession,
    notices_dir: str,
    root: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Validate shards in a landing directory as notifications arrive and maintain a report per delivery."""
    await_all(
        start_intake(
            read_parquet_stream(spark, notices_dir), root, output_dir, interval
        )
    )


@command
def _query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, mode: str = "error"
) -> None:
    """Run a named query, such as reports.trends.review_bursts, on the standard tables and write the result."""
    write_parquet(
        pkgutil.resolve_name(f"starsift.{name}")(spark, data_dir), output_dir, mode
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(
        dest="command", metavar="command", required=True
    )
    for name, job in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subcommand.add_argument(parameter.name)
            else:
                subcommand.add_argument(
                    f"--{parameter.name}", default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the arguments and block until its output is written."""
    arguments = vars(build_parser().parse_args(argv))
    job = COMMANDS[arguments.pop("command")]
    spark = build_session(settings=dict(arguments.pop("conf")))
    job(spark, **arguments)
