"""Tests for the Gibbs sampling steps and the language model's counts, normalisation and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import seating
from starsift.llm.language_model import (
    SamplerConfig,
    document_scores,
    in_fold,
    score_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_random_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.tables import read_rows


def tokenize(text):
    return [*words_of(lower_ascii(text)), None]


def compute_unigram_scores(rows):
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for (_, text), is_held_out in zip(rows, held_out)
        if not is_held_out
        for token in tokenize(text)
    )
    total = counts.total()
    for (doc_id, text), is_held_out in zip(rows, held_out):
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def compute_table_count_posterior(dishes, parent_probs, strength):
    """Return the exact posterior over the table counts of two dishes by enumerating all seating sequences."""
    weights, customers = {(0, 0): 1.0}, [0, 0]
    for dish in dishes:
        next_weights = Counter()
        for tables, weight in weights.items():
            with_new_table = tuple(
                count + (i == dish) for i, count in enumerate(tables)
            )
            next_weights[tables] += weight * (
                customers[dish] - seating.DISCOUNT * tables[dish]
            )
            next_weights[with_new_table] += (
                weight
                * (strength + seating.DISCOUNT * sum(tables))
                * parent_probs[dish]
            )
        weights, customers[dish] = next_weights, customers[dish] + 1
    return {tables: weight / weights.total() for tables, weight in weights.items()}


def test_gibbs_sampler_converges_to_exact_posterior():
    rng = np.random.default_rng(1)
    num_chains = 100_000
    customers = np.array([5, 3])
    parent_probs = np.array([0.6, 0.1])
    tables = np.ones((num_chains, 2), np.int64)
    for _ in range(15):
        rates = seating.sample_rates(rng, 2.0, tables.sum(axis=1))
        tables = seating.sample_table_counts(
            rng, customers, tables, rates[:, None] * parent_probs, steps=1
        )
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, probability in compute_table_count_posterior(
        [0] * 5 + [1] * 3, parent_probs, 2.0
    ).items():
        assert state_counts[state] / num_chains == pytest.approx(probability, abs=0.005)


def test_mean_of_sampled_distributions_matches_predictive_distribution():
    rng = np.random.default_rng(2)
    customers = np.array([6, 1, 0])
    tables = np.array([3, 1, 0])
    rates = seating.sample_rates(rng, 1.5, np.full(20_000, 4))
    samples = np.array(
        [seating.sample_weights(rng, customers, tables, rate / 3) for rate in rates]
    )
    mean = (samples / samples.sum(axis=1, keepdims=True)).mean(axis=0)
    assert mean == pytest.approx(
        seating.predict(customers, tables, 7, 4, 1.5, 1 / 3), abs=0.005
    )


def test_recovers_strength_parameter_from_simulated_table_counts():
    rng = np.random.default_rng(3)
    tables = np.zeros(2000, np.int64)
    for num_customers in range(60):
        tables += rng.random(len(tables)) < (16 + seating.DISCOUNT * tables) / (
            16 + num_customers
        )
    assert (
        seating.sample_strength(
            rng, seating.strength_log_likelihood(np.full(len(tables), 60), tables)
        )
        == 16
    )


def test_counts_are_exact_and_scores_are_deterministic_with_small_tasks(spark):
    rng = random.Random(4)
    vocabulary = [f"W{i}" for i in range(3000)] + ["the"] * 1500
    rows = [
        (doc_id, generate_random_text(rng, vocabulary, 150)) for doc_id in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (777, "the cat " * 60_000)]
    config = SamplerConfig(burn_in=0, samples=1, task_tokens=15_000)
    scores = score_documents(
        with_conflicting_columns(table(spark, rows)), in_fold(2, 7), config
    ).collect()
    assert_same_rows([row[:6] for row in scores], compute_unigram_scores(rows))
    assert_same_rows(
        score_documents(table(spark, reversed(rows)), in_fold(2, 7), config), scores
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(5)
    train_texts = [generate_random_text(rng, "aaabbcdefg", 6) for _ in range(150)]
    words = [*"abcdefg", "unseen"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    docs = table(spark, [*enumerate(eval_texts), *((-1, text) for text in train_texts)])
    scores = score_documents(
        docs, F.col("doc_id") >= 0, SamplerConfig(burn_in=1, samples=2, task_tokens=100)
    )
    probs = 10 ** np.array(
        [row.score for row in sorted(scores.filter("held_out").collect())]
    )
    # P(u v) / P(u) is the transition probability from u to v, up to factors that cancel over any text.
    one_word_probs = probs[1 : len(words) + 1]
    transitions = (
        probs[len(words) + 1 :].reshape(len(words), -1) / one_word_probs[:, None]
    )
    assert probs[0] + (
        one_word_probs @ np.linalg.inv(np.eye(len(words)) - transitions)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    scores = document_scores(spark, sample_dir).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_same_rows([row[:6] for row in scores], compute_unigram_scores(rows))
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    config = SamplerConfig(burn_in=0, samples=1)
    scores = score_documents(table(spark, [(1, "a b")]), F.lit(True), config)
    assert_same_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(table(spark, []), F.lit(False), config).collect() == []
