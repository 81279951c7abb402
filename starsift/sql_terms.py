"""Shared terms of the ``*_SQL`` statements that close most modules.

Each statement says in DuckDB SQL what a query returns. Jobs never run them; the tests do, and compare.
"""

HAS_VALID_RATING = "star_rating IN ('1', '2', '3', '4', '5')"
IS_VALID_REVIEW = f"({HAS_VALID_RATING} AND total_votes > 0)"
IS_USABLE_REVIEW = f"({IS_VALID_REVIEW} AND helpful_votes BETWEEN 0 AND total_votes)"
RATING = "TRY_CAST(star_rating AS INTEGER)"
HELPFULNESS = "(helpful_votes / NULLIF(total_votes, 0)::DOUBLE)"
REVIEW_MONTH = "date_trunc('month', reviewed_at)::DATE"
REVIEW_ON_TIME = "received_at BETWEEN reviewed_at AND reviewed_at + INTERVAL 168 HOURS"
REVIEW_COLUMNS = (
    "customer_id, product_id, review_id, star_rating, helpful_votes, total_votes"
)

METRICS_SQL = f"""
    sum(total_votes)::BIGINT AS grand_total_votes,
    sum(helpful_votes)::BIGINT AS total_helpful_votes,
    avg({RATING}) AS mean_rating,
    avg({HELPFULNESS}) AS mean_helpfulness
"""
