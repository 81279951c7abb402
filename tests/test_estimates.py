"""Tests that estimates match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starsift.reports import estimates, intervals
from starsift.sql_terms import HELPFULNESS, RATING, IS_USABLE_REVIEW, IS_VALID_REVIEW
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_dataframe, make_review


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimate_is_within_five_percent(spark, data_dir):
    query = """
        SELECT product_category, year(reviewed_at) AS review_year, count(*), count(DISTINCT customer_id)
        FROM reviews LEFT JOIN products USING (product_id)
        WHERE customer_id IS NOT NULL AND reviewed_at IS NOT NULL
        GROUP BY product_category, ROLLUP (review_year)
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(query, data_dir)}
    actual = estimates.approx_distinct_reviewers(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], exact_counts)
    assert all(
        row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05) for row in actual
    )


def test_distinct_estimate_ignores_duplicates_and_order(spark):
    columns = [
        "id AS customer_id",
        "'A' AS product_id",
        "TIMESTAMP_NTZ '2024-01-01' AS reviewed_at",
    ]
    reviews_df = spark.range(200_000, numPartitions=1).selectExpr(columns)
    products_df = make_dataframe(spark, [], "products")
    baseline = (
        estimates.estimate_customers(reviews_df, products_df).first().approx_reviewers
    )
    with_duplicates = (
        estimates.estimate_customers(
            reviews_df.union(reviews_df).repartition(5), products_df
        )
        .first()
        .approx_reviewers
    )
    assert baseline == with_duplicates == pytest.approx(200_000, rel=0.03)


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    query = f"""
        SELECT rating, measure, list(value ORDER BY value)
        FROM (SELECT {RATING} AS rating, total_votes::DOUBLE AS total_votes, {HELPFULNESS} AS helpfulness
              FROM reviews WHERE {IS_VALID_REVIEW})
        UNPIVOT (value FOR measure IN (total_votes, helpfulness)) GROUP BY ALL
    """
    values_by_group = {row[:2]: row[2] for row in fetch_sql_rows(query, data_dir)}
    actual = estimates.approx_vote_quantiles(spark, data_dir).collect()
    expected = [
        (*group, pct, len(values_by_group[group]))
        for group in values_by_group
        for pct in (10, 50, 90, 99)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for rating, measure, pct, count, estimate in actual:
        sorted_values = values_by_group[rating, measure]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / estimates.PERCENTILE_ACCURACY + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def test_most_reviewed_products_includes_all_heavy_hitters(spark, data_dir):
    counts = dict(
        fetch_sql_rows(
            "SELECT product_id, count(*) FROM reviews WHERE product_id NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    total = sum(counts.values())
    actual = estimates.approx_most_reviewed_products(spark, data_dir).collect()
    assert {row.product_id for row in actual} >= {
        product_id for product_id in counts if counts[product_id] >= 0.005 * total
    }
    for product_id, approx_count, total_rows in actual:
        assert (
            counts[product_id] >= 0.004 * total
            and abs(approx_count - counts[product_id]) <= 0.001 * total
        )
        assert total_rows == total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id < 5000 THEN 'early' WHEN id % 1000 < 4 THEN 'short' WHEN id % 100 = 9 THEN 'even'"
    reviews_df = spark.range(1_000_000, numPartitions=7).selectExpr(
        f"{product_expr} ELSE string(id) END AS product_id"
    )
    actual = {
        row.product_id: row.approx_count
        for row in estimates.most_reviewed_products(reviews_df).collect()
    }
    assert actual == pytest.approx({"early": 5000, "even": 9950}, abs=500)


def test_sampled_preview_approximates_full_summary(spark, data_dir):
    query = f"SELECT marketplace, count(*), avg({RATING}) FROM reviews WHERE {IS_VALID_REVIEW} GROUP BY 1"
    exact_stats = {row[0]: row[1:] for row in fetch_sql_rows(query, data_dir)}
    preview = estimates.sampled_summary_preview(spark, data_dir).collect()
    assert {row.marketplace for row in preview} >= {
        name for name in exact_stats if exact_stats[name][0] >= 200
    }
    for marketplace, sample_size, estimated_count, mean_rating in preview:
        count, mean = exact_stats[marketplace]
        assert (
            estimated_count == 10 * sample_size
            and abs(sample_size - count / 10) <= 1.5 * math.sqrt(count) + 3
        )
        assert abs(mean_rating - mean) <= 7 / math.sqrt(sample_size)


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    query = f"""
        SELECT product_id, count(*), avg({HELPFULNESS}), stddev_pop({HELPFULNESS}) / sqrt(count(*))
        FROM reviews WHERE {IS_USABLE_REVIEW} AND product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
    """
    exact_stats = {row[0]: row for row in fetch_sql_rows(query, data_dir)}
    actual = intervals.helpfulness_bootstrap_interval(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [row[:3] for row in exact_stats.values()]
    )
    num_matches = 0
    for product_id, _, mean, lower, upper in actual:
        std_error = exact_stats[product_id][3]
        assert 0 <= lower <= upper <= 1
        num_matches += (lower, upper) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.6 * std_error
        )
    assert num_matches >= 0.95 * len(actual)


def test_multi_block_bootstrap_is_accurate_and_deterministic(spark):
    count = 3 * intervals.BLOCK_VALUES
    uniform_rows = [
        make_review(helpful_votes=votes, total_votes=count - 1)
        for votes in range(count)
    ]
    reviews_df = make_dataframe(
        spark,
        uniform_rows
        + [make_review(product_id="same")] * 30
        + [make_review(product_id="few")] * 29,
    )
    margin = 1.96 / math.sqrt(12 * count)
    actual = intervals.bootstrap_helpfulness(reviews_df).collect()
    assert_same_rows(
        actual,
        [("A", count, 0.5, 0.5 - margin, 0.5 + margin), ("same", 30, 0.5, 0.5, 0.5)],
        margin / 4,
    )
    assert_same_rows(intervals.bootstrap_helpfulness(reviews_df.repartition(3)), actual)
