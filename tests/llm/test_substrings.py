"""Tests for relative Lempel-Ziv parsing and passage deduplication against brute-force references."""

import hashlib
import random

import pytest

from starsift.llm.relative_lz import ReferenceBlock
from starsift.llm.substrings import document_remainders, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    generate_random_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.tables import read_rows


def remove_duplicate_spans_reference(rows, window_size):
    def enumerate_ngrams(words):
        return enumerate(
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        masked_words = list(words)
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                masked_words[start : start + window_size] = [None] * window_size
        yield doc_id, len(words), masked_words.count(None), " ".join(
            filter(None, masked_words)
        )


@pytest.mark.parametrize("seed", range(3))
def test_factors_are_maximal_matches_in_reference_block(seed):
    rng = random.Random(seed)
    for _ in range(300):
        *passages, text = (
            generate_random_text(rng, "aabbc", 14, "") for _ in range(rng.randint(1, 4))
        )
        block = ReferenceBlock()
        for passage in passages:
            block.add(passage)
        offsets = range(len(text) + 1)
        matches = {
            (a, b)
            for a in offsets
            for b in offsets[a + 1 :]
            if any(text[a:b] in passage for passage in passages)
        }
        assert list(block.factors(text)) == sorted(
            (a, b) for a, b in matches if not {(a - 1, b), (a, b + 1)} & matches
        )


def test_finds_match_across_factor_boundary():
    block = ReferenceBlock()
    block.add("abc")
    block.add("bcdef")
    assert list(block.factors("abcdef")) == [(0, 3), (1, 6)]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("window", "block_passages"), [(12, 2048), (12, 60), (2, 1)])
def test_passage_deduplication_matches_brute_force(spark, window, block_passages):
    rng = random.Random(block_passages)
    rows = [
        (rng.randrange(100), generate_random_text(rng, "aaabbB", 90))
        for _ in range(120)
    ]
    rows += [*EDGE_CASE_ROWS, (None, rows[0][1]), rows[1], (9999, "three short words")]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows)), window, block_passages
    ).collect()
    assert_same_rows(
        [(*row[:3], row.text) for row in cleaned],
        remove_duplicate_spans_reference(rows, window),
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in cleaned
    )


def test_minimum_match_length_is_50_words_even_in_long_texts(spark):
    shared_words = generate_prose(random.Random(1), 150_000).split()
    rows = [
        (1, " ".join(shared_words)),
        (2, " ".join(["before", *shared_words[-50:], "after"])),
        (3, " ".join(["other", *shared_words[-49:], "words"])),
        (4, "la " * 20_000),
        (5, "la " * 20_000 + "end"),
    ]
    cleaned = remove_repeated_passages(table(spark, rows)).select("doc_id", "n_removed")
    assert_same_rows(cleaned, [(1, 0), (2, 50), (3, 0), (4, 0), (5, 20_000)])


def test_deduplicated_text_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in remove_duplicate_spans_reference(rows, 50)
    ]
    assert_same_rows(document_remainders(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
