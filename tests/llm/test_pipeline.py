"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from starsift.llm.token_store import read_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.tables import LONG, TEXT

CLEAN_DOC_IDS = range(40)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents from two equally sized sources, plus documents for each stage to drop."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts, benchmark_text = [
        generate_prose(rng, 300) for _ in CLEAN_DOC_IDS
    ], generate_prose(rng, 30)
    texts += [
        texts[0],
        texts[1].lower(),
        generate_prose(rng, 200).upper(),
        f"{generate_prose(rng, 200)} {benchmark_text}",
    ]
    rows = [(doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    with_conflicting_columns(
        table(spark, [*rows, rows[2], *EDGE_CASE_ROWS])
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, benchmark_text)], {"item_id": LONG, "text": TEXT}).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_tokenizes_only_clean_documents_and_applies_source_weights(spark, data_dir):
    stored = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    assert {row.doc_id for row in stored} <= set(CLEAN_DOC_IDS) and set(
        CLEAN_DOC_IDS[1::2]
    ) <= {row.doc_id for row in stored}
    assert Counter(row.doc_id % 2 for row in stored) == {0: 13, 1: 27}
    assert all(
        prev.start + prev.n_tokens == curr.start and prev.doc_id <= curr.doc_id
        for prev, curr in pairwise(stored)
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def mock_filter_stage(*conditions):
        remaining = iter(conditions)
        return Mock(
            side_effect=lambda spark, docs, sf_dir: docs.filter(next(remaining))
        )

    first = mock_filter_stage("doc_id BETWEEN 3 AND 8")
    second = mock_filter_stage("assert_true(doc_id < 8, 'stop') IS NULL", "doc_id > 5")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first), ("second", second), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(PySparkException, match="stop"):
        corpus_pipeline.prepare_corpus(spark, data_dir, str(tmp_path))
    (tmp_path / "tokens-0001" / "shards").mkdir(parents=True)

    store_dir = corpus_pipeline.prepare_corpus(spark, data_dir, str(tmp_path))
    assert store_dir.endswith("/tokens-0002")
    assert sorted(row.doc_id for row in read_tokens(spark, store_dir).collect()) == [
        6,
        7,
        8,
    ]
    assert corpus_pipeline.prepare_corpus(spark, data_dir, str(tmp_path)) == store_dir
    assert (first.call_count, second.call_count) == (1, 2)


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 0),
        ("near_duplicates", 7),
        ("decontamination", 10),
        ("source_mix", 10),
        ("token_output", 10),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, rows_out):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "long " * 500_000)])
    )
    result = stage(spark, docs, data_dir)
    assert len(result.collect()) == rows_out
    assert name == "token_output" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).collect() == []
