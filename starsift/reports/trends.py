"""Product rating trends over time.

Reviews are pre-aggregated by product and day or month before applying window functions, so window
partition size is bounded by the number of periods, regardless of a product's review volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.scalars import zero_if_null, ratio
from starsift.functions.times import day_of, epoch_micros, month_number, start_of_month
from starsift.operators.ranking import top_per_group
from starsift.operators.reviews import rated_reviews
from starsift.operators.running import running_sum, with_preceding
from starsift.sources.tables import read_table
from starsift.sql_terms import HAS_VALID_RATING, RATING, REVIEW_MONTH

TRAILING_MONTHS = 3

# Burst thresholds: a minimum daily review count and a minimum multiple of the daily mean over the lookback window.
BURST_MIN_REVIEWS = 5
BURST_FACTOR = 5
BURST_PRIOR_DAYS = 28

# Minimum number of reviews on each side of a change point.
SHIFT_MIN_REVIEWS = 10

# Up to this many reviews per product, 38-digit decimals can compare split strengths exactly as fractions.
_EXACT_REVIEWS = 2**30


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute the monthly, trailing three-month and cumulative mean rating for each product and month."""
    month_window = Window.partitionBy("product_id").orderBy("month_number")
    trailing_window = month_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    cumulative_window = month_window.rangeBetween(Window.unboundedPreceding, 0)
    monthly_totals = _aggregate_by_period(
        reviews, start_of_month("reviewed_at").alias("review_month")
    )
    return monthly_totals.withColumn(
        "month_number", month_number("review_month")
    ).select(
        "product_id",
        "review_month",
        "review_count",
        ratio("rating_sum", "review_count").alias("mean_rating"),
        _mean_over(trailing_window).alias("trailing_mean_rating"),
        F.sum("review_count").over(cumulative_window).alias("cumulative_count"),
        _mean_over(cumulative_window).alias("cumulative_mean_rating"),
    )


def find_bursts(reviews: DataFrame) -> DataFrame:
    """Find days when a product's review volume spikes above its recent baseline, which may indicate a campaign."""
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy("day_number")
        .rangeBetween(-BURST_PRIOR_DAYS, -1)
    )
    daily_totals = _aggregate_by_period(
        reviews, day_of("reviewed_at").alias("review_date")
    )
    with_baseline = daily_totals.withColumn(
        "day_number", F.unix_date("review_date")
    ).select(
        "product_id",
        "review_date",
        "review_count",
        zero_if_null(F.sum("review_count").over(lookback_window)).alias("prior_count"),
        ratio("rating_sum", "review_count").alias("mean_rating"),
        _mean_over(lookback_window).alias("prior_mean_rating"),
    )
    review_count = F.col("review_count")
    return with_baseline.filter(
        (review_count >= BURST_MIN_REVIEWS)
        & (BURST_PRIOR_DAYS * review_count >= BURST_FACTOR * F.col("prior_count"))
    )


def find_change_points(reviews: DataFrame) -> DataFrame:
    """Find the date of the strongest change in mean rating for each product.

    A split's ``strength`` is its reduction in the sum of squared errors. Ties go to the earliest date.
    Strengths are compared as fractions because floating-point rounding could make equal values differ.
    """
    date_window = Window.partitionBy("product_id").orderBy("shift_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_columns = {}
    for metric, name in (("count", "review_count"), ("sum", "rating_sum")):
        split_columns[f"{metric}_before"] = F.sum(name).over(preceding_window)
        split_columns[f"{metric}_after"] = F.sum(name).over(full_window) - F.sum(
            name
        ).over(preceding_window)
    splits = _aggregate_by_period(
        reviews, day_of("reviewed_at").alias("shift_date")
    ).withColumns(split_columns)

    # strength = diff^2 / n_pairs / n, where n is constant across a product's splits.
    n_before, n_after = (
        F.col(name).cast("decimal(16,0)") for name in ("count_before", "count_after")
    )
    diff = F.col("sum_after") * n_before - F.col("sum_before") * n_after
    n_pairs = n_before * n_after
    n = n_before + n_after
    squared_diff = diff.cast("decimal(19,0)") * diff.cast("decimal(19,0)")
    divisor = n_pairs.cast("decimal(18,0)")
    exact_sort_key = F.struct(
        F.call_function("div", squared_diff, divisor), squared_diff % divisor / divisor
    )
    scored_splits = splits.filter(
        F.least("count_before", "count_after") >= SHIFT_MIN_REVIEWS
    ).select(
        "product_id",
        "shift_date",
        "count_before",
        "count_after",
        ratio("sum_before", "count_before").alias("mean_before"),
        ratio("sum_after", "count_after").alias("mean_after"),
        (diff.cast("double") ** 2 / n_pairs / n).alias("strength"),
        F.when(n <= _EXACT_REVIEWS, exact_sort_key).alias("exact"),
    )
    sort_order = [
        F.desc("exact"),
        F.when(F.isnull("exact"), F.col("strength")).desc(),
        F.asc("shift_date"),
    ]
    return top_per_group(scored_splits, ["product_id"], sort_order, 1).drop(
        "exact", "place"
    )


def with_earlier_rating(reviews: DataFrame) -> DataFrame:
    """Return each rated review with the count and mean rating of its product's strictly earlier reviews."""
    rated = rated_reviews(reviews, "product_id", "reviewed_at").select(
        "review_id", "product_id", "reviewed_at", F.col("star_rating").alias("rating")
    )
    running_sums = {
        "count_before": running_sum(F.lit(1)),
        "sum_before": running_sum(F.col("rating")),
    }
    return with_preceding(
        rated, ["product_id"], epoch_micros("reviewed_at"), running_sums
    ).select(
        *rated.columns,
        zero_if_null("count_before").alias("earlier_count"),
        ratio("sum_before", "count_before").alias("earlier_mean_rating"),
    )


def _aggregate_by_period(reviews: DataFrame, period: Column) -> DataFrame:
    return (
        rated_reviews(reviews, "product_id", "reviewed_at")
        .groupBy("product_id", period)
        .agg(
            F.count("*").alias("review_count"), F.sum("star_rating").alias("rating_sum")
        )
    )


def _mean_over(window: WindowSpec) -> Column:
    return ratio(F.sum("rating_sum").over(window), F.sum("review_count").over(window))


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly rating trend for each product in the export."""
    return monthly_trend(read_table(spark, data_dir, "reviews"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spikes in daily review volume for each product in the export."""
    return find_bursts(read_table(spark, data_dir, "reviews"))


def product_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strongest rating change point for each product."""
    return find_change_points(read_table(spark, data_dir, "reviews"))


def rating_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product's point-in-time mean rating just before each review was written."""
    return with_earlier_rating(read_table(spark, data_dir, "reviews"))


_DATED_SQL = f"""
    SELECT review_id, product_id, reviewed_at, {RATING} AS rating FROM reviews
    WHERE {HAS_VALID_RATING} AND product_id IS NOT NULL AND reviewed_at IS NOT NULL
"""

MONTHLY_TREND_SQL = f"""
    WITH dated AS (SELECT *, {REVIEW_MONTH} AS written_in FROM ({_DATED_SQL}))
    SELECT product_id, review_month,
           count(*) FILTER (written_in = review_month) AS review_count,
           avg(rating) FILTER (written_in = review_month) AS mean_rating,
           avg(rating) FILTER (written_in >= review_month - INTERVAL 2 MONTHS) AS trailing_mean_rating,
           count(*) AS cumulative_count, avg(rating) AS cumulative_mean_rating
    FROM (SELECT DISTINCT product_id, written_in AS review_month FROM dated) JOIN dated USING (product_id)
    WHERE written_in <= review_month GROUP BY product_id, review_month
"""

BURSTS_SQL = f"""
    SELECT product_id, reviewed_at::DATE AS review_date, count(*) AS review_count,
           coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS prior_count, avg(rating) AS mean_rating,
           sum(sum(rating)) OVER earlier / sum(count(*)) OVER earlier AS prior_mean_rating
    FROM ({_DATED_SQL}) GROUP BY product_id, review_date
    WINDOW earlier AS (PARTITION BY product_id ORDER BY review_date
                       RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY review_count >= 5 AND 28 * review_count >= 5 * prior_count
"""

CHANGE_POINTS_SQL = f"""
    WITH dated AS (SELECT *, reviewed_at::DATE AS written_on FROM ({_DATED_SQL}))
    SELECT product_id, shift_date,
           count(*) FILTER (written_on < shift_date) AS count_before,
           count(*) FILTER (written_on >= shift_date) AS count_after,
           avg(rating) FILTER (written_on < shift_date) AS mean_before,
           avg(rating) FILTER (written_on >= shift_date) AS mean_after,
           (mean_after - mean_before) ** 2 * count_before * count_after / count(*) AS strength
    FROM (SELECT DISTINCT product_id, written_on AS shift_date FROM dated) JOIN dated USING (product_id)
    GROUP BY product_id, shift_date HAVING count_before >= 10 AND count_after >= 10
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(strength, 10) DESC, shift_date) = 1
"""

EARLIER_RATING_SQL = f"""
    SELECT *, count(*) OVER earlier AS earlier_count, avg(rating) OVER earlier AS earlier_mean_rating
    FROM ({_DATED_SQL})
    WINDOW earlier AS (PARTITION BY product_id ORDER BY reviewed_at
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""
