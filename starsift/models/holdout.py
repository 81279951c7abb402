"""Time-based train/test split for reviews."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.times import start_of_day

HOLDOUT_FROM = date(2024, 7, 1)


def written_before(cutoff_date: date) -> Column:
    """Return true for reviews written before ``cutoff_date`` and false otherwise, including for null timestamps."""
    return F.isnotnull("reviewed_at") & (
        F.col("reviewed_at") < start_of_day(cutoff_date)
    )
