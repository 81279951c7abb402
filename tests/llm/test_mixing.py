"""Tests for source mixing: targets against iterative redistribution, and sampling against a per-source sort."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm.mixing import MixConfig, document_mix, mix_sources, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns, words_of
from tests.tables import read_rows


def compute_source_targets(sizes, weights, total_share=1.0):
    targets = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in targets
        )
        scale = (total_share * sum(sizes.values()) - sum(targets.values())) / (
            uncapped_weight or 1
        )
        capped = {
            source: 3.0 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if capped.keys() <= targets.keys():
            return {source: scale * weights[source] for source in sizes} | targets
        targets |= capped


def assert_meets_targets(plan, rows, weights=None, total_share=1.0):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_source_targets(
        sizes,
        weights or {source: i % 3 + 1 for i, source in enumerate(sources)},
        total_share,
    )
    expected = [
        (doc_id, len(words_of(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 40
        + ["b", "b", "b", "Z", "é", "\uffff", "\U0001f600", ""] * 2
        + [None] * 5
        + ["tiny"]
    )
    synthetic = [
        (doc_id, "w " * rng.randint(1, 60), "en", rng.choice(sources))
        for doc_id in range(3000)
    ]
    return (
        synthetic
        + [(*row, None, None) for row in EDGE_CASE_ROWS]
        + [(-2, "", "en", "blank"), (-3, "w " * 10**5, "en", "x")]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_mix_meets_targets_and_matches_plan_without_python_udfs(
    spark, rows, stored_plans
):
    plan = plan_mix(table(spark, rows)).collect()
    assert_meets_targets(plan, rows)
    docs = with_conflicting_columns(table(spark, reversed(rows)))
    mixed_df = mix_sources(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )
    assert stored_plans and not re.search("Python|Arrow|Pandas", "".join(stored_plans))


@pytest.mark.parametrize("share", [0.5, 10.0])
def test_explicit_weights_exclude_unlisted_sources(spark, rows, share):
    weights = {"hot": 1, "b": 2.5, "tiny": 9}
    plan = plan_mix(table(spark, rows), MixConfig(weights, total_share=share)).collect()
    assert_meets_targets(plan, rows, defaultdict(int, weights), share)


def test_samples_documents_with_lowest_odds_ratio(spark):
    preference = F.lit([1, 1, 1, 1, 3, 3, 3, 3, 3, 31])[
        F.col("doc_id").cast("int") % 10
    ]
    docs = table(
        spark, [(doc_id, "one", "en", "s") for doc_id in range(5000)]
    ).withColumn("liking", preference)
    plan = plan_mix(docs, MixConfig(total_share=1.2, preference="liking"))

    def odds_ratio(row):
        draw = row.bits % 2**64 / 2**64
        inclusion_prob = min(0.2 * row.liking / 5, 1)
        return draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob

    hashed_rows = docs.select(
        "doc_id", "liking", F.xxhash64(F.lit(0), "doc_id", "text").alias("bits")
    ).collect()
    expected = [
        (row.doc_id, 2 if rank < 1000 else 1)
        for rank, row in enumerate(sorted(hashed_rows, key=odds_ratio))
    ]
    assert_same_rows(plan.select("doc_id", "copies"), expected)


def test_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"], None, doc["source"])
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_meets_targets(document_mix(spark, sample_dir).collect(), rows)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [])).collect() == []
