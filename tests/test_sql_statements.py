"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from starsift.plans import (
    app_votes,
    backfill,
    changes,
    cleaning,
    history,
    incremental,
    listings,
    scans,
    steps,
    summary,
)
from starsift.reports import (
    categories,
    customers,
    products,
    quality,
    related,
    texts,
    trends,
    voting,
)
from starsift.streaming import changes as live_changes
from starsift.streaming import cleaning as live_cleaning
from starsift.streaming import daily, early_votes, sessions, tally
from starsift.streaming import summary as live_summary
from tests.compare import assert_matches_sql
from tests.plans import get_physical_plan

STATEMENTS = {
    summary.product_review_summary: summary.PRODUCT_SUMMARY_SQL,
    app_votes.product_summary_with_app_votes: app_votes.SUMMARY_WITH_APP_VOTES_SQL,
    listings.merged_listing_summary: listings.LISTING_SUMMARY_SQL,
    incremental.product_summary_incremental: summary.PRODUCT_SUMMARY_SQL,
    backfill.monthly_summary_backfill: backfill.MONTHLY_SUMMARY_SQL,
    changes.product_summary_refresh: changes.AFFECTED_PRODUCTS_SQL,
    changes.reviews_upsert: changes.CHANGED_REVIEWS_SQL,
    cleaning.clean_reviews_export: cleaning.CLEAN_REVIEWS_SQL,
    cleaning.review_quarantine: cleaning.REJECTED_REVIEWS_SQL,
    cleaning.reviews_deduplicate: cleaning.LATEST_VERSIONS_SQL,
    history.review_history: history.REVIEW_VERSIONS_SQL,
    scans.parquet_scan: scans.ALL_REVIEWS_SQL,
    scans.parquet_sink: scans.FLAT_CATALOG_SQL,
    steps.review_fields: steps.REVIEW_FIELDS_SQL,
    steps.voted_reviews: steps.VOTED_REVIEWS_SQL,
    steps.accepted_reviews: steps.ACCEPTED_REVIEWS_SQL,
    steps.rating_texts: steps.RATING_TEXTS_SQL,
    steps.customers_as_text: steps.CUSTOMERS_AS_TEXT_SQL,
    steps.parsed_ratings: steps.PARSED_RATINGS_SQL,
    steps.raw_helpfulness: steps.RAW_HELPFULNESS_SQL,
    steps.converted_reviews: steps.CONVERTED_REVIEWS_SQL,
    steps.conformed_reviews: steps.CONFORMED_REVIEWS_SQL,
    steps.marketplace_helpfulness: steps.MARKETPLACE_HELPFULNESS_SQL,
    steps.vote_sums: steps.VOTE_SUMS_SQL,
    steps.product_means: steps.PRODUCT_MEANS_SQL,
    steps.votes_by_marketplace: steps.VOTES_BY_MARKETPLACE_SQL,
    steps.flat_log_records: steps.FLAT_LOG_RECORDS_SQL,
    steps.retyped_log_records: steps.RETYPED_LOG_RECORDS_SQL,
    quality.review_field_profile: quality.FIELD_PROFILE_SQL,
    quality.delivery_quality_gate: quality.DAILY_QUALITY_SQL,
    quality.vote_filter_bias: quality.SUMMARY_BIAS_SQL,
    quality.catalog_coverage: quality.CATALOG_COVERAGE_SQL,
    products.product_rating_distribution: products.RATING_DISTRIBUTION_SQL,
    products.top_helpful_reviews: products.MOST_HELPFUL_REVIEWS_SQL,
    trends.product_rating_trend: trends.MONTHLY_TREND_SQL,
    trends.rating_at_review_time: trends.EARLIER_RATING_SQL,
    trends.review_bursts: trends.BURSTS_SQL,
    trends.product_rating_shifts: trends.CHANGE_POINTS_SQL,
    categories.category_summary_cube: categories.SUMMARY_CUBE_SQL,
    categories.top_products_by_category: categories.BEST_PRODUCTS_SQL,
    categories.verified_rating_gap: categories.VERIFIED_GAP_SQL,
    customers.reviewer_summary: customers.CUSTOMER_SUMMARY_SQL,
    customers.repeat_reviews: customers.REPEAT_REVIEWS_SQL,
    customers.reviewer_cohort_retention: customers.COHORT_RETENTION_SQL,
    texts.rating_words: texts.WORD_RATINGS_SQL,
    texts.helpfulness_by_rating_and_length: texts.HELPFULNESS_QUARTILES_SQL,
    related.also_reviewed_products: related.RELATED_PRODUCTS_SQL,
    voting.vote_rings: voting.VOTE_RINGS_SQL,
    live_summary.stream_product_summary: summary.PRODUCT_SUMMARY_SQL,
    live_cleaning.stream_clean_reviews: live_cleaning.DISTINCT_CLEAN_REVIEWS_SQL,
    live_changes.stream_summary_from_changes: changes.CHANGED_SUMMARY_SQL,
    daily.stream_daily_product_ratings: daily.DAILY_SUMMARY_SQL,
    tally.stream_vote_tally: tally.VOTE_TALLY_SQL,
    early_votes.stream_early_votes: early_votes.EARLY_VOTES_SQL,
    sessions.stream_reviewer_sessions: sessions.SESSIONS_SQL,
}

pytestmark = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), STATEMENTS[query], sample_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_case_tables_without_broadcast(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, STATEMENTS[query], awkward_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)
