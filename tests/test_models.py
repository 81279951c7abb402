"""Tests for models against closed-form solutions, held-out reviews and synthetic data with known structure."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import chain, filterfalse, islice

import numpy as np
import pytest

from starsift.models import (
    helpfulness,
    offsets,
    recommendations,
    segments,
    suspicion,
    text_rating,
    topics,
)
from starsift.session import default_settings
from starsift.sources.tables import read_table
from starsift.sql_terms import HELPFULNESS, HAS_VALID_RATING, RATING, IS_USABLE_REVIEW
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import timestamp_at, make_dataframe, read_rows, make_review, make_vote

IN_EARLY_PERIOD = "reviewed_at < DATE '2024-07-01'"
IN_RECENT_PERIOD = "reviewed_at >= DATE '2024-07-01'"
HAS_RATING_AND_IDS = (
    f"{HAS_VALID_RATING} AND customer_id IS NOT NULL AND product_id IS NOT NULL"
)


def rmse(pairs):
    return math.sqrt(
        np.mean([(actual - predicted) ** 2 for actual, predicted in pairs])
    )


@pytest.mark.parametrize(
    "query",
    [
        offsets.debiased_product_ratings,
        offsets.rating_prediction,
        helpfulness.helpfulness_prediction,
        text_rating.rating_from_text,
        recommendations.product_recommendations,
        segments.reviewer_segments,
        topics.review_topics,
        suspicion.discounted_product_summary,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def solve_ridge_ratings(ratings):
    """Compute adjusted ratings by closed-form ridge regression on (customer, product, rating, count) rows."""
    entity_ids = list({entity_id for row in ratings for entity_id in row[:2]})
    design = np.array(
        [[entity_id in row[:2] for entity_id in entity_ids] for row in ratings], float
    )
    stars, counts = np.array([row[2:] for row in ratings]).T
    mean = np.average(stars, weights=counts)
    weighted = design.T * counts
    solution = np.linalg.solve(
        weighted @ design + 5 * np.eye(len(entity_ids)), weighted @ (stars - mean)
    )
    return [
        (
            entity_id,
            int(weights.sum()),
            float(np.average(stars, weights=weights)),
            float(mean + offset),
        )
        for entity_id, weights, offset in zip(entity_ids, weighted, solution)
        if isinstance(entity_id, str)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_adjusted_ratings_match_ridge_solution(spark, awkward_dir):
    ratings = fetch_sql_rows(
        f"SELECT customer_id, product_id, {RATING}, 1 FROM reviews WHERE {HAS_RATING_AND_IDS}",
        awkward_dir,
    )
    assert_same_rows(
        offsets.debiased_product_ratings(spark, awkward_dir),
        solve_ridge_ratings(ratings),
        1e-6,
    )


def test_adjusted_ratings_converge_with_heavily_duplicated_reviews(spark):
    rng = random.Random(5)
    ratings = [
        (rng.randrange(60), f"P{rng.randrange(30)}", rng.randint(1, 5), 1)
        for _ in range(300)
    ]
    ratings += [(0, "P0", 1, 500_000), (99, "alone", 5, 500_000)]
    rows = [
        make_review(
            customer_id=customer,
            product_id=product,
            star_rating=str(stars),
            total_votes=count,
        )
        for customer, product, stars, count in ratings
    ]
    reviews_df = make_dataframe(spark, rows).selectExpr(
        "*", "explode(sequence(1, total_votes))"
    )
    assert_same_rows(
        offsets.adjust_ratings(reviews_df), solve_ridge_ratings(ratings), 1e-6
    )


def test_predicted_ratings_beat_mean_baseline_on_held_out_reviews(spark, sample_dir):
    predictions = offsets.rating_prediction(spark, sample_dir).collect()
    holdout_sql = f"SELECT review_id, customer_id, product_id, {RATING} FROM reviews WHERE {HAS_RATING_AND_IDS} AND {IN_RECENT_PERIOD}"
    assert_same_rows(
        [row[:4] for row in predictions], fetch_sql_rows(holdout_sql, sample_dir)
    )
    ((mean,),) = fetch_sql_rows(
        f"SELECT avg({RATING}) FROM reviews WHERE {HAS_RATING_AND_IDS} AND {IN_EARLY_PERIOD}",
        sample_dir,
    )
    assert all(1 <= row.predicted_rating <= 5 for row in predictions)
    assert rmse(row[3:] for row in predictions) < 0.95 * rmse(
        (row.rating, mean) for row in predictions
    )


def test_models_predict_without_training_data(spark):
    recent_df = make_dataframe(spark, [make_review(reviewed_at=timestamp_at(days=200))])
    assert offsets.predict_ratings(recent_df).first().predicted_rating == 3
    assert text_rating.predict_from_text(recent_df).first().predicted_rating == 3
    assert (
        0
        <= helpfulness.predict_helpfulness(recent_df).first().predicted_helpfulness
        <= 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_helpfulness_effects_match_least_squares(spark, request, tables):
    statement = f"""
        SELECT 1, {RATING}, ln(1 + coalesce(length(review_body), 0)),
               coalesce(verified_purchase IN ('Y', 'y'), false), {HELPFULNESS}
        FROM reviews WHERE {IS_USABLE_REVIEW}
    """
    data_dir = request.getfixturevalue(tables)
    rows = np.array(fetch_sql_rows(statement, data_dir), float)
    coefficients, (squared_error,), _, _ = np.linalg.lstsq(rows[:, :-1], rows[:, -1])
    r_squared = float(1 - squared_error / len(rows) / rows[:, -1].var())
    terms = zip(
        ["intercept", "rating", "log_length", "verified"], coefficients.tolist()
    )
    expected = [(*term, len(rows), r_squared) for term in terms]
    assert_same_rows(helpfulness.helpfulness_effects(spark, data_dir), expected)


@pytest.mark.parametrize(
    "flags",
    ["", "YYYYYY", "YNYNYN"],
    ids=["no rows", "constant term", "dependent terms"],
)
def test_effects_are_null_when_design_matrix_is_rank_deficient(spark, flags):
    reviews = [
        make_review(
            verified_purchase=flag,
            star_rating="51"[i % 2],
            review_body="x" * i,
            helpful_votes=i % 3,
        )
        for i, flag in enumerate(flags)
    ]
    effects_df = helpfulness.explain_helpfulness(make_dataframe(spark, reviews))
    assert effects_df.drop("term").collect() == [(None, len(flags), None)] * 4


@pytest.mark.parametrize(
    "constant", [{"verified_purchase": "Y"}, {"review_body": "x" * 36}], ids=str
)
def test_constant_feature_is_detected_regardless_of_partitioning(spark, constant):
    rng = random.Random(1)
    base_rows = [
        make_review(
            star_rating=rng.choice("12345"),
            verified_purchase=rng.choice("YN"),
            review_body="x" * i,
        )
        for i in range(98)
    ]
    reviews_df = make_dataframe(
        spark,
        [row | constant | {"helpful_votes": rng.randrange(3)} for row in base_rows],
    )
    for num_partitions in range(2, 14):
        effects_df = helpfulness.explain_helpfulness(
            reviews_df.repartition(num_partitions)
        )
        assert effects_df.drop("term").collect() == [(None, 98, None)] * 4


def test_predicted_helpfulness_beats_mean_baseline_without_target_leakage(
    spark, sample_dir
):
    predictions = helpfulness.helpfulness_prediction(spark, sample_dir).collect()
    holdout_sql = f"""
        SELECT review_id, product_id, if({IS_USABLE_REVIEW}, {HELPFULNESS}, NULL) FROM reviews WHERE {HAS_VALID_RATING} AND {IN_RECENT_PERIOD}
    """
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(holdout_sql, sample_dir)
    )
    ((mean,),) = fetch_sql_rows(
        f"SELECT avg({HELPFULNESS}) FROM reviews WHERE {IS_USABLE_REVIEW} AND {IN_EARLY_PERIOD}",
        sample_dir,
    )
    labelled_pairs = [row[2:] for row in predictions if row.helpfulness is not None]
    assert rmse(labelled_pairs) < 0.97 * rmse(
        (actual, mean) for actual, _ in labelled_pairs
    )

    reviews_df = read_table(spark, sample_dir, "reviews")
    masked_df = reviews_df.selectExpr(
        "* EXCEPT (total_votes)",
        f"if({IN_EARLY_PERIOD}, total_votes, 0) AS total_votes",
    )
    masked_predictions_df = helpfulness.predict_helpfulness(masked_df).select(
        "predicted_helpfulness"
    )
    assert_same_rows(masked_predictions_df, [row[3:] for row in predictions])


def test_text_rating_model_beats_best_constant_baseline(spark, sample_dir):
    predictions = text_rating.rating_from_text(spark, sample_dir).collect()
    non_training_sql = f"SELECT review_id, if({HAS_VALID_RATING}, {RATING}, NULL) FROM reviews WHERE ({HAS_VALID_RATING} AND {IN_EARLY_PERIOD}) IS NOT TRUE"
    assert_same_rows(
        [row[:2] for row in predictions], fetch_sql_rows(non_training_sql, sample_dir)
    )
    assert {row.predicted_rating for row in predictions} <= {1, 2, 3, 4, 5}
    actual, predicted = np.array([row[1:] for row in predictions if row.rating]).T
    assert (
        abs(actual - predicted).mean() < 0.85 * abs(actual - np.median(actual)).mean()
    )


def test_text_rating_model_handles_negation_at_end_of_long_text(spark):
    rating_by_text = {"good": "5", "not bad": "5", "bad": "2", "not good": "2"}
    train_rows = [
        make_review(review_body=body, star_rating=stars)
        for body, stars in rating_by_text.items()
    ] * 10
    filler = "filler " * 20_000
    test_rows = [
        make_review(review_id=body, review_body=filler + body, star_rating=None)
        for body in ("not bad", "not good")
    ]
    predictions_df = text_rating.predict_from_text(
        make_dataframe(spark, train_rows + test_rows)
    )
    assert_same_rows(predictions_df, [("not bad", None, 5), ("not good", None, 2)])


def get_products_by_customer(data_dir, period_filter):
    statement = f"SELECT customer_id, list(product_id) FROM reviews WHERE {HAS_RATING_AND_IDS} AND {period_filter} GROUP BY 1"
    return dict(fetch_sql_rows(statement, data_dir))


def get_validated_recommendations(spark, data_dir):
    history = get_products_by_customer(data_dir, IN_EARLY_PERIOD)
    catalog = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for row in sorted(
        recommendations.product_recommendations(spark, data_dir).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= history.keys()
    for customer, reviewed in history.items():
        rows, eligible_count = recs_by_customer[customer], len(catalog) - len(
            set(reviewed)
        )
        assert [row.place for row in rows] == list(
            range(1, min(10, eligible_count) + 1)
        )
        assert len(
            {row.product_id for row in rows}.difference(reviewed) & catalog
        ) == len(rows)
        assert all(
            math.inf > row.score >= next_row.score
            for row, next_row in zip(rows, rows[1:])
        )
    return {
        customer: [row.product_id for row in rows]
        for customer, rows in recs_by_customer.items()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    recs_by_customer = get_validated_recommendations(spark, data_dir)
    train, holdout = (
        get_products_by_customer(data_dir, period)
        for period in (IN_EARLY_PERIOD, IN_RECENT_PERIOD)
    )
    popular = [
        product
        for product, _ in Counter(chain.from_iterable(train.values())).most_common()
    ]
    baseline = {
        customer: list(islice(filterfalse(reviewed.__contains__, popular), 10))
        for customer, reviewed in train.items()
    }

    def count_hits(recs):
        return sum(
            not set(recs[customer]).isdisjoint(holdout.get(customer, ()))
            for customer in train
        )

    assert count_hits(recs_by_customer) > 1.1 * count_hits(baseline)


@pytest.mark.usefixtures("no_broadcast")
def test_recommendations_are_complete_for_customers_with_few_candidates(
    spark, awkward_dir
):
    assert (
        min(map(len, get_validated_recommendations(spark, awkward_dir).values())) < 10
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers = segments.reviewer_segments(spark, sample_dir).collect()
    profiles_sql = f"""
        SELECT customer_id, count(*), avg({RATING}), avg({HELPFULNESS})
        FROM reviews WHERE {IS_USABLE_REVIEW} AND customer_id IS NOT NULL GROUP BY 1
    """
    assert_same_rows(
        [row[:4] for row in customers], fetch_sql_rows(profiles_sql, sample_dir)
    )
    features = np.array([(math.log(row[1]), row[2], row[3]) for row in customers])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in customers])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.95
    assert ((features - centroids[labels]) ** 2).sum() < 0.45 * (features**2).sum()


def test_identical_customers_form_one_segment(spark):
    segments_df = segments.segment_customers(
        make_dataframe(spark, [make_review(customer_id=i) for i in range(3)])
    )
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]


def test_topic_model_recovers_synthetic_topics_and_counts_every_review(spark):
    rng = random.Random(3)
    words_by_topic = {
        "food": "sauce broth pastry oven salt pan",
        "space": "orbit comet rocket alien moon star",
    }
    reviews = [
        make_review(
            product_id=f"{topic}-{i}",
            review_body="the book has " + " ".join(rng.sample(text.split(), 3)),
        )
        for topic, text in words_by_topic.items()
        for i in list(range(10)) * 8
    ]
    reviews += [
        make_review(product_id=f"plain-{i % 10}", review_body="the book has")
        for i in range(160)
    ]
    topic_rows = topics.summarise_topics(
        make_dataframe(spark, reviews), topics=2
    ).collect()
    assert sum(row.review_count for row in topic_rows) == len(reviews)
    for row in topic_rows:
        assert set((row.topic_words or "").split()) == set(
            words_by_topic.get(row.product_id.split("-")[0], "").split()
        )


def test_topic_model_covers_rare_terms_in_large_vocabulary_regardless_of_partitioning(
    spark,
):
    def make_text(topic):
        return " ".join(
            f"{topic}x{i}".translate(str.maketrans("0123456789", "abcdefghij"))
            for i in range(50)
        )

    # 500 synthetic topics of 50 words each. The last has the fewest reviews, some with a null product_id.
    topic_products = [
        (topic, f"{topic}-{i}") for topic in range(499) for i in range(3)
    ] * 3
    topic_products += [(499, product) for product in ("rare-1", "rare-2", None)] * 2
    reviews_df = make_dataframe(
        spark,
        [
            make_review(product_id=product, review_body=make_text(topic))
            for topic, product in topic_products
        ],
    )
    topic_rows = topics.summarise_topics(reviews_df, topics=3).collect()
    assert sum(row.review_count for row in topic_rows if row.topic is not None) == len(
        topic_products
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            topics.summarise_topics(reviews_df.repartition(3), topics=3), topic_rows
        )


def test_sample_topics_align_with_catalog_categories(spark, sample_dir):
    category_by_product = dict(
        fetch_sql_rows("SELECT product_id, product_category FROM products", sample_dir)
    )
    counts_by_topic = defaultdict(Counter)
    for row in (
        topics.review_topics(spark, sample_dir).filter("topic IS NOT NULL").collect()
    ):
        counts_by_topic[row.topic][
            category_by_product.get(row.product_id)
        ] += row.review_count
    assert sum(max(counts.values()) for counts in counts_by_topic.values()) > 0.6 * sum(
        counts.total() for counts in counts_by_topic.values()
    )


def test_synthetic_fakes_score_above_genuine_reviews_and_are_downweighted(spark):
    # All reviews are synthetic: genuine ones spread over time, a paid campaign and a two-customer vote ring.
    def make_genuine_review(review_id, index, **overrides):
        defaults = {
            "reviewed_at": timestamp_at(days=3 * index),
            "star_rating": "23"[index % 2],
            "verified_purchase": "Y",
        }
        return (
            make_review(
                review_id=review_id,
                customer_id=index,
                review_body=f"{'x' * index} " * 20,
                **defaults,
            )
            | overrides
        )

    reviews = [make_genuine_review(f"honest-{i}", i) for i in range(1, 21)] * 2
    reviews += [
        make_review(
            review_id=f"campaign-{i}",
            customer_id=100 + i,
            review_body="best book ever " * 5,
        )
        for i in range(10)
    ]
    reviews += [
        make_genuine_review(f"traded-{i}", i, customer_id=i % 2 + 200)
        for i in range(30, 34)
    ]
    votes = [make_vote(i, f"traded-{i}", 201 - i % 2) for i in range(30, 34)]
    votes += [make_vote(i, f"honest-{i}", 300 + i) for i in range(1, 21)]

    scored_df = suspicion.score_reviews(
        make_dataframe(spark, reviews), make_dataframe(spark, votes, "review_votes")
    )
    scores = defaultdict(list)
    for row in scored_df.collect():
        scores[row.review_id.split("-")[0]].append(row.suspicion)
    assert {group: len(values) for group, values in scores.items()} == {
        "honest": 20,
        "campaign": 10,
        "traded": 4,
    }
    assert (
        max(scores["honest"]) < 0.1
        and min(scores["traded"]) > 0.5
        and min(scores["campaign"]) > 0.8
    )
    summary = suspicion.summarise_weighted_reviews(scored_df).first()
    assert summary.mean_rating > 3.2 and 2.5 < summary.discounted_rating < 2.7


def test_reviews_labelled_fake_by_moderators_score_higher(spark, sample_dir):
    verdicts = sorted(
        read_rows(sample_dir, "review_verdicts"),
        key=lambda verdict: verdict["verdict_id"],
    )
    is_fake = {verdict["review_id"]: verdict["is_fake"] for verdict in verdicts}
    scored_rows = suspicion.suspicious_review_scores(spark, sample_dir).collect()
    fake_scores, genuine_scores = (
        [row.suspicion for row in scored_rows if is_fake.get(row.review_id) is label]
        for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(fake_scores, genuine_scores)).mean() + 1) / 2
    assert roc_auc > 0.7


@pytest.mark.usefixtures("no_broadcast")
def test_every_rated_review_gets_one_score_between_0_and_1(spark, awkward_dir):
    scored_rows = suspicion.suspicious_review_scores(spark, awkward_dir).collect()
    distinct_id_rows = fetch_sql_rows(
        f"SELECT DISTINCT review_id FROM reviews WHERE {HAS_VALID_RATING} AND review_id IS NOT NULL",
        awkward_dir,
    )
    null_id_rows = fetch_sql_rows(
        f"SELECT review_id FROM reviews WHERE {HAS_VALID_RATING} AND review_id IS NULL",
        awkward_dir,
    )
    assert len(null_id_rows) > 1
    assert_same_rows([row[:1] for row in scored_rows], distinct_id_rows + null_id_rows)
    assert all(
        0 <= row[column] <= 1
        for row in scored_rows
        for column in [*suspicion.SIGNAL_WEIGHTS, "suspicion"]
    )
