"""Tests for the quality rules, using reference metrics and synthetic low-quality documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm.quality import (
    assess_quality,
    document_quality,
    fit_language_profiles,
    jensen_shannon,
    keep_quality,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    generate_random_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.plans import get_physical_plan
from tests.tables import read_rows


def compute_expected_quality_metrics(doc_id, text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def planted():
    """Return good documents with non-negative IDs and low-quality documents with negative IDs."""
    rng = random.Random(1)
    rows = [
        (doc_id, generate_prose(rng, rng.randint(50, 400), lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 30)
    ]
    rows += [
        (100, generate_prose(rng, 300, "de"), "en"),
        (101, generate_prose(rng, 300, "de"), None),
        (102, generate_prose(rng, 300), "tlh"),
    ]
    return rows + [
        (-1, generate_prose(rng, 200).upper(), "en"),
        (-2, generate_prose(rng, 200).replace(" ", "$$$ "), "en"),
        (-3, " ".join(str(rng.random()) for _ in range(200)), "en"),
        (
            -4,
            " ".join(
                word for word in generate_prose(rng, 600).split() if len(word) > 4
            ),
            "en",
        ),
        (-5, generate_prose(rng, 49), "en"),
        (-6, f"{generate_prose(rng, 100)} " * 2, "en"),
    ]


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "É", "#", "<|>", " ", " ", "\n", "\n", "\r", "\u00a0"]
    rows = [
        (doc_id, generate_random_text(rng, fragments, 300, "")) for doc_id in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (999, generate_prose(rng, 350_000) + " x y z x y z")]
    metrics = assess_quality(with_conflicting_columns(table(spark, rows))).collect()
    assert_same_rows(
        [row[:7] for row in metrics],
        [compute_expected_quality_metrics(*row) for row in rows],
    )
    assert not any(row.kept for row in metrics if row.base_failed)
    assert all(row.word_distance is None for row in metrics if row.n_words < 100)


@pytest.mark.parametrize(
    ("counts", "shares", "divergence"),
    [
        ([2, 2], [0.5, 0.5], 0),
        ([4, 0], [0.0, 1.0], 1),
        ([4, 0], [0.5, 0.5], 1.5 - 0.75 * math.log2(3)),
    ],
)
def test_jensen_shannon_distance_is_sqrt_of_divergence_in_bits(
    spark, counts, shares, divergence
):
    (distance,) = (
        spark.range(1)
        .select(jensen_shannon(F.lit(counts), F.lit(4), F.lit(shares)))
        .first()
    )
    assert distance == pytest.approx(math.sqrt(divergence))


def test_filter_drops_low_quality_documents_and_preserves_schema(spark, planted):
    docs = with_conflicting_columns(
        table(spark, [*planted, planted[0], *EDGE_CASE_ROWS])
    )
    filtered_df = keep_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert get_physical_plan(filtered_df).count("measure(") == 1
    assert_same_rows(filtered_df, docs.filter("doc_id BETWEEN 0 AND 102").collect())


def test_low_quality_duplicates_do_not_affect_language_profiles(spark, planted):
    with_duplicates = planted + [(1000 + i, *planted[-5][1:]) for i in range(500)]
    assert fit_language_profiles(
        table(spark, with_duplicates)
    ) == fit_language_profiles(table(spark, planted))


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(table(spark, [])).collect() == []


def test_filter_agrees_with_labels_on_sample_data(spark, sample_dir):
    is_good = {
        label["doc_id"]: label["quality"] for label in read_rows(sample_dir, "labels")
    }
    candidates = [
        row
        for row in document_quality(spark, sample_dir).collect()
        if not row.base_failed
    ]
    good_kept, bad_kept = (
        [row.kept for row in candidates if is_good.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_kept) > 0.99 * len(good_kept) and sum(bad_kept) < 0.2 * len(
        bad_kept
    )
