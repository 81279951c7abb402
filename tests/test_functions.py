"""Edge case tests for column expressions."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.functions import scalars, text, times
from starsift.functions.reviews import RATING_PATTERN, is_on_time, is_rated
from starsift.functions.statistics import wilson_lower_bound
from tests.tables import CORRUPT_RATINGS, timestamp_at, make_dataframe, make_review


def evaluate(spark, expr, **field_values):
    """Evaluate a column expression on review rows built from the given lists of field values."""
    rows = [
        make_review(**dict(zip(field_values, row)))
        for row in zip(*field_values.values())
    ]
    return [value for (value,) in make_dataframe(spark, rows).select(expr).collect()]


def test_rating_pattern_and_predicate_accept_only_one_to_five(spark):
    ratings = [*"12345", *CORRUPT_RATINGS]
    expected = [True] * 5 + [False] * len(CORRUPT_RATINGS)
    assert (
        evaluate(
            spark,
            scalars.full_match("star_rating", RATING_PATTERN),
            star_rating=ratings,
        )
        == expected
    )
    assert evaluate(spark, is_rated(), star_rating=ratings) == expected


def test_full_match_anchors_every_alternative(spark):
    matches = evaluate(
        spark,
        scalars.full_match("review_id", "a|ab"),
        review_id=["a", "ab", "abc", "cab"],
    )
    assert matches == [True, True, False, False]


def test_is_positive_is_never_null(spark):
    assert (
        evaluate(
            spark, scalars.is_positive("total_votes"), total_votes=[1, 0, -1, None]
        )
        == [True] + [False] * 3
    )


def test_to_text_preserves_null(spark):
    assert evaluate(
        spark, scalars.to_text("customer_id"), customer_id=[2**40, None]
    ) == [str(2**40), None]


def test_parse_int_accepts_signs_and_leading_zeros(spark):
    inputs = ["5", "+5", "-3", "0000000000005", "-2147483648", None]
    assert evaluate(spark, scalars.parse_int("star_rating"), star_rating=inputs) == [
        5,
        5,
        -3,
        5,
        -(2**31),
        0,
    ]


@pytest.mark.parametrize("malformed", [" 5", "5\n", "5.0", "x", "", "+", "2147483648"])
def test_parse_int_rejects_malformed_input(spark, malformed):
    with pytest.raises(PySparkException, match="not a 32-bit integer"):
        evaluate(spark, scalars.parse_int("star_rating"), star_rating=[malformed])


def test_ratio_is_unclamped_and_null_for_zero_or_null_divisor(spark):
    ratio = scalars.ratio("helpful_votes", "total_votes")
    ratios = evaluate(
        spark,
        ratio,
        helpful_votes=[1, 3, -1, 1, None, 1],
        total_votes=[2, 2, -1, 0, 2, None],
    )
    assert ratios == [0.5, 1.5, 1.0, None, None, None]


def test_tokenize_words_returns_lowercase_letter_sequences(spark):
    bodies = ["Isn't <b>GRÖSSE</b> 2go", "cafés 表紙", "ΟΔΟΣ.Α", "", None]
    expected = [
        ["isn", "t", "b", "grösse", "b", "go"],
        ["cafe", "s", "表紙"],
        ["οδος", "α"],
        [],
        [],
    ]
    assert (
        evaluate(spark, text.tokenize_words("review_body"), review_body=bodies)
        == expected
    )


def test_text_length_counts_code_points(spark):
    assert evaluate(
        spark, text.text_length("review_body"), review_body=["😀", "é", None]
    ) == [1, 2, 0]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps = [timestamp_at(minutes=150, microseconds=7), timestamp_at(days=-30_000)]
    micros = evaluate(spark, times.epoch_micros("reviewed_at"), reviewed_at=timestamps)
    assert micros == [1_710_037_800_000_007, (1_710_028_800 - 30_000 * 86_400) * 10**6]
    assert (
        evaluate(
            spark,
            F.unix_micros(times.to_instant("reviewed_at")),
            reviewed_at=timestamps,
        )
        == micros
    )
    assert (
        evaluate(
            spark,
            times.to_utc_ntz(times.to_instant("reviewed_at")),
            reviewed_at=timestamps,
        )
        == timestamps
    )
    assert evaluate(
        spark, times.start_of_month("reviewed_at"), reviewed_at=[timestamp_at(days=-9)]
    ) == [date(2024, 3, 1)]


def test_is_on_time_uses_inclusive_delay_bounds(spark):
    arrival_times = [
        timestamp_at(),
        timestamp_at(hours=168),
        timestamp_at(hours=168, microseconds=1),
        timestamp_at(microseconds=-1),
        None,
    ]
    assert evaluate(spark, is_on_time("reviewed_at"), received_at=arrival_times) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_wilson_lower_bound_penalizes_small_samples(spark):
    lower_bound = wilson_lower_bound("helpful_votes", "total_votes")
    scores = evaluate(
        spark,
        lower_bound,
        helpful_votes=[1, 90, 2**31 - 1],
        total_votes=[1, 100, 2**31 - 1],
    )
    assert scores == pytest.approx([0.2065, 0.8256, 1.0], abs=1e-4)
