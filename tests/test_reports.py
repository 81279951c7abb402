"""Tests for report boundary conditions against hand-computed expected rows."""

import math
from datetime import date, datetime

from starsift.functions.reviews import REVIEW_FIELDS
from starsift.operators.profile import profile_fields
from starsift.plans.app_votes import product_summary_with_app_votes
from starsift.reports import categories, customers, products, quality, trends
from tests.compare import assert_same_rows
from tests.tables import (
    timestamp_at,
    make_dataframe,
    make_review,
    make_vote,
    write_tables,
)


def make_reviews_with_ratings(ratings, **overrides):
    return [make_review(star_rating=rating, **overrides) for rating in ratings]


def catalog(spark, **category_by_product):
    rows = [
        {"product_id": product, "product_category": category}
        for product, category in category_by_product.items()
    ]
    return make_dataframe(spark, rows, "products")


def test_daily_quality_allows_exactly_five_percent_invalid_and_one_week_delay(spark):
    reviews = [
        *make_reviews_with_ratings("5" * 17),
        make_review(star_rating=None, helpful_votes=3),
    ]
    reviews += [
        make_review(
            reviewed_at=timestamp_at(weeks=-1, microseconds=offset),
            received_at=timestamp_at(),
        )
        for offset in (0, -1)
    ]
    reviews += [
        *make_reviews_with_ratings("5" * 18, received_at=None),
        make_review(star_rating="5 ", total_votes=None, received_at=None),
    ]
    expected = [
        (timestamp_at().date(), 20, 1, 0, 19, 1, 1, True),
        (None, 19, 1, 1, 18, 0, 0, False),
    ]
    assert_same_rows(quality.daily_quality(make_dataframe(spark, reviews)), expected)


def test_summary_bias_reports_mean_of_ratios_and_ratio_of_sums(spark):
    reviews = [
        make_review(helpful_votes=1, total_votes=1),
        make_review(helpful_votes=0, total_votes=3),
        make_review(star_rating="2", helpful_votes=None, total_votes=100),
        make_review(star_rating="1", total_votes=0),
        make_review(product_id=None, total_votes=None),
    ]
    expected = [("A", 4, 3, 3.25, 4.0, 0.5, 0.25), (None, 1, 0, 5.0, None, None, None)]
    assert_same_rows(quality.summary_bias(make_dataframe(spark, reviews)), expected)


def test_catalog_coverage_assigns_first_matching_status(spark):
    reviews = [
        make_review(),
        make_review(product_id=None),
        *(make_review(product_id=product, total_votes=0) for product in "ABa"),
    ]
    coverage_df = quality.reconcile_catalog(
        make_dataframe(spark, reviews), catalog(spark, A=None, B=None, C=None)
    )
    statuses = [
        ("A", 2, 1, "summarised"),
        ("B", 1, 0, "no_valid_review"),
        ("C", 0, 0, "unreviewed"),
    ]
    assert_same_rows(coverage_df, [*statuses, ("a", 1, 0, "unlisted")])


def test_profile_orders_numbers_numerically_and_strings_bytewise(spark):
    values = [(9, ""), (10, "é"), (10, "z"), (None, None)]
    reviews = [
        make_review(customer_id=customer, product_id=product, helpful_votes=None)
        for customer, product in values
    ]
    profile = {
        row[0]: row[1:]
        for row in profile_fields(
            make_dataframe(spark, reviews), REVIEW_FIELDS
        ).collect()
    }
    assert profile["customer_id"] == (4, 1, 2, "9", "10")
    assert profile["product_id"] == (4, 1, 3, "", "é")
    assert profile["helpful_votes"] == (4, 4, 0, None, None)


def test_median_and_stddev_for_even_count_single_and_constant_ratings(spark):
    reviews = [
        *make_reviews_with_ratings("1255"),
        *make_reviews_with_ratings("3", product_id=None),
        *make_reviews_with_ratings("444x", product_id="B"),
    ]
    expected = [
        ("A", 4, 1, 1, 0, 0, 2, 3.5, math.sqrt(12.75 / 3)),
        (None, 1, 0, 0, 1, 0, 0, 3.0, None),
        ("B", 3, 0, 0, 0, 3, 0, 4.0, 0.0),
    ]
    assert_same_rows(
        products.rating_distribution(make_dataframe(spark, reviews)), expected
    )


def test_trailing_quarter_includes_calendar_months_without_reviews(spark):
    timestamps = {
        "11": datetime(2023, 12, 31, 23, 59),
        "4": datetime(2024, 2, 1),
        "5": datetime(2024, 3, 1),
    }
    reviews = [
        review
        for ratings, timestamp in timestamps.items()
        for review in make_reviews_with_ratings(ratings, reviewed_at=timestamp)
    ]
    expected = [
        ("A", date(2023, 12, 1), 2, 1.0, 1.0, 2, 1.0),
        ("A", date(2024, 2, 1), 1, 4.0, 2.0, 3, 2.0),
        ("A", date(2024, 3, 1), 1, 5.0, 4.5, 4, 2.75),
    ]
    assert_same_rows(trends.monthly_trend(make_dataframe(spark, reviews)), expected)


def test_burst_baseline_uses_28_day_lookback_window(spark):
    history = {"just": (28, 28), "busy": (29, 28), "long ago": (29, 29)}
    reviews = make_reviews_with_ratings("5555", product_id="few")
    for product, (count, days_ago) in history.items():
        reviews += make_reviews_with_ratings(
            "55555", product_id=product
        ) + make_reviews_with_ratings(
            "1" * count, product_id=product, reviewed_at=timestamp_at(days=-days_ago)
        )
    bursts = [
        row
        for row in trends.find_bursts(make_dataframe(spark, reviews)).collect()
        if row.review_date == timestamp_at().date()
    ]
    assert_same_rows(
        bursts,
        [
            ("just", timestamp_at().date(), 5, 28, 5.0, 1.0),
            ("long ago", timestamp_at().date(), 5, 0, 5.0, None),
        ],
    )


def test_change_point_requires_ten_reviews_per_side_and_breaks_ties_by_earliest_date(
    spark,
):
    ratings_by_product = {
        "tie": ["1" * 10, "5" * 13, "1" * 10],
        "fall": ["5" * 10, "5" * 10, "1" * 10],
        "flat": ["3" * 10, "3", "3" * 10],
        "few": ["5" * 9, "1" * 30],
    }
    reviews = [
        review
        for product, daily_ratings in ratings_by_product.items()
        for day, ratings in enumerate(daily_ratings)
        for review in make_reviews_with_ratings(
            ratings, product_id=product, reviewed_at=timestamp_at(days=day)
        )
    ]
    expected = [
        (
            "tie",
            timestamp_at(days=1).date(),
            10,
            23,
            1.0,
            75 / 23,
            (52 / 23) ** 2 * 230 / 33,
        ),
        ("fall", timestamp_at(days=2).date(), 20, 10, 5.0, 1.0, 16 * 200 / 30),
        ("flat", timestamp_at(days=1).date(), 10, 11, 3.0, 3.0, 0.0),
    ]
    assert_same_rows(
        trends.find_change_points(make_dataframe(spark, reviews)), expected
    )


def test_cube_distinguishes_null_group_from_subtotal(spark):
    reviews = [
        make_review(marketplace="US"),
        make_review(product_id="unlisted", star_rating="1"),
    ]
    cube_df = categories.summary_cube(
        make_dataframe(spark, reviews), catalog(spark, A="Travel")
    )
    expected = [
        ("both", "Travel", "US", 5.0),
        ("category", "Travel", None, 5.0),
        ("marketplace", None, "US", 5.0),
    ]
    expected += [
        (level, None, None, 1.0) for level in ("both", "category", "marketplace")
    ]
    expected += [("total", None, None, 3.0)]
    assert_same_rows(
        cube_df.select("group_level", "product_category", "marketplace", "mean_rating"),
        expected,
    )


def test_ranking_breaks_ties_by_review_count_then_product_id(spark):
    ratings_by_product = {"a": "3", "B": "3", "C": "33", "D": "5", "unlisted": "1"}
    reviews = [
        review
        for product, ratings in ratings_by_product.items()
        for review in make_reviews_with_ratings(ratings, product_id=product)
    ]
    top_df = categories.best_products(
        make_dataframe(spark, reviews),
        catalog(spark, a=None, B=None, C=None, D=None),
        count=3,
    )
    assert_same_rows(
        top_df,
        [(None, 1, "D", 1, 35 / 11), (None, 2, "C", 2, 3.0), (None, 3, "B", 1, 3.0)],
    )


def test_verified_gap_statistic_is_null_for_zero_variance_or_too_few_reviews(spark):
    ratings_by_product = {
        "spread": ("55", "13"),
        "flat": ("55", "11"),
        "single": ("5", "13"),
        "empty": ("45", ""),
    }
    reviews = make_reviews_with_ratings("1", product_id="spread", verified_purchase="")
    for product, (verified, unverified) in ratings_by_product.items():
        reviews += make_reviews_with_ratings(
            verified, product_id=product, verified_purchase="y"
        )
        reviews += make_reviews_with_ratings(
            unverified, product_id=product, verified_purchase="N"
        )
    expected = [
        ("spread", 2, 2, 5.0, 2.0, 3.0),
        ("flat", 2, 2, 5.0, 1.0, None),
        ("single", 1, 2, 5.0, 2.0, None),
        ("empty", 2, 0, 4.5, None, None),
    ]
    catalog_df = catalog(spark, **{product: product for product in ratings_by_product})
    assert_same_rows(
        categories.compare_verified(make_dataframe(spark, reviews), catalog_df),
        expected,
    )


def test_customer_summary_includes_only_valid_reviews(spark):
    reviews = [
        *make_reviews_with_ratings("52"),
        make_review(product_id=None, reviewed_at=None),
        make_review(total_votes=0, reviewed_at=timestamp_at(days=9)),
    ]
    summary_df = customers.summarise_customers(
        make_dataframe(spark, [*reviews, make_review(customer_id=None)])
    )
    assert_same_rows(
        summary_df, [(1, 3, 1, 6, 3, 4.0, 0.5, timestamp_at(), timestamp_at())]
    )


def test_duplicate_review_ids_are_not_counted_as_repeat_reviews(spark):
    reviews = [
        *make_reviews_with_ratings("51"),
        *make_reviews_with_ratings(
            "3", review_id="again", reviewed_at=timestamp_at(days=1)
        ),
        *make_reviews_with_ratings("55", customer_id=2),
    ]
    assert_same_rows(
        customers.find_repeat_reviews(make_dataframe(spark, reviews)),
        [(1, "A", 2, 1, 5, timestamp_at(), timestamp_at(days=1))],
    )


def test_retention_uses_calendar_months_and_omits_inactive_months(spark):
    activity = [
        (1, (2023, 12, 31)),
        (2, (2023, 12, 1)),
        (1, (2024, 1, 1)),
        (1, (2024, 1, 2)),
        (2, (2024, 3, 1)),
    ]
    reviews = [
        make_review(customer_id=customer, reviewed_at=datetime(*day), star_rating=None)
        for customer, day in activity
    ]
    expected = [
        (date(2023, 12, 1), months, active, 2, active / 2)
        for months, active in ((0, 2), (1, 1), (3, 1))
    ]
    assert_same_rows(
        customers.cohort_retention(make_dataframe(spark, reviews)), expected
    )


def test_app_votes_make_zero_vote_review_valid_and_preserve_null_counts(
    spark, tmp_path
):
    reviews = [
        make_review(helpful_votes=0, total_votes=0),
        make_review(product_id="null", total_votes=None),
        make_review(product_id="full", helpful_votes=None, total_votes=2**31 - 1),
    ]
    votes = [
        make_vote(1, "r", 1),
        make_vote(2, "r", 1, False),
        *[make_vote(3, "r", 2)] * 2,
        make_vote(4, "r", None),
        make_vote(5, "unknown", 1),
    ]
    data_dir = write_tables(tmp_path, {"reviews": reviews, "review_votes": votes})
    expected = [("A", 2, 1, 5.0, 0.5), ("full", 2**31 + 1, None, 5.0, None)]
    assert_same_rows(product_summary_with_app_votes(spark, data_dir), expected)
