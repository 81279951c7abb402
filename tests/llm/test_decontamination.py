"""Test indexed phrase and proximity search against a brute-force scan of every document."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starsift.llm.decontamination import (
    document_contamination,
    drop_contaminated,
    find_contamination,
)
from starsift.llm.phrase_index import build_index, find_phrases, indexed_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.tables import LONG, TEXT, read_rows

ITEM_COLUMNS = {"item_id": LONG, "text": TEXT}


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_expected_contamination(rows, items, window):
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - window + 1, min(len(terms), 1))):
            item_ids_by_phrase[tuple(terms[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_phrase))
    for doc_id, text in rows:
        terms, hit_positions, matched_item_ids = extract_terms(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(terms) - length + 1)
        ):
            if (phrase := tuple(terms[start : start + length])) in item_ids_by_phrase:
                hit_positions.update(range(start, start + length))
                matched_item_ids |= item_ids_by_phrase[phrase]
        yield doc_id, len(terms), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    synthetic_rows = [
        (doc_id, generate_random_text(rng, ["a", "A,", "b", "c_d", "É", "7"], 40))
        for doc_id in range(300)
    ]
    return [*synthetic_rows, *EDGE_CASE_ROWS, (999, "z " * 600_000 + "rare end")]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory):
    index_dir = f"{tmp_path_factory.mktemp('phrases')}/index"
    build_index(
        with_conflicting_columns(table(spark, rows)), index_dir, segment_bytes=3000
    )
    return spark.read.parquet(index_dir)


@pytest.mark.parametrize("window", [3, 6])
def test_contamination_matches_brute_force_scan(spark, rows, index, window):
    rng = random.Random(window)
    items = [
        (item_id, " ".join(rng.choices("abcdÉ7é", k=rng.randint(3, 12))))
        for item_id in range(40)
    ]
    items += [
        (50, None),
        (51, "?!"),
        (52, "ONE"),
        (52, "ONE"),
        (None, "short words"),
        (53, "z z z z z z rare end"),
    ]
    result_df = find_contamination(
        index, with_conflicting_columns(table(spark, items, ITEM_COLUMNS)), window
    )
    assert_same_rows(
        result_df.drop("text_key"), compute_expected_contamination(rows, items, window)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_matches_brute_force_scan_with_many_item_blocks(
    spark, rows, index, slop
):
    rng = random.Random(slop)
    phrases = [rng.choices("abcdÉ7", k=rng.randint(2, 6)) for _ in range(25)]

    def has_subsequence(terms, phrase):
        remaining = iter(terms)
        return all(term in remaining for term in phrase)

    doc_terms = {doc_id: extract_terms(text) for doc_id, text in rows[:-1]}
    expected = {
        (doc_id, item_id)
        for doc_id, terms in doc_terms.items()
        for item_id, phrase in enumerate(phrases)
        if any(
            has_subsequence(terms[start : start + len(phrase) + slop], phrase)
            for start in range(len(terms))
        )
    }
    matches = find_phrases(
        index,
        table(spark, enumerate(map(" ".join, phrases)), ITEM_COLUMNS),
        slop=slop,
        block_bytes=200,
    )
    match_rows = matches.join(indexed_documents(index), ["segment", "slot"]).collect()
    assert {(row.doc_id, int(row.item_id)) for row in match_rows} == expected
    assert all(
        has_subsequence(
            doc_terms[row.doc_id][row.start : row.end], phrases[int(row.item_id)]
        )
        for row in match_rows
    )


def test_drops_contaminated_rows_and_preserves_schema(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs, table(spark, [(1, "WORDS!")], ITEM_COLUMNS))
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        clean_df, docs.filter("text IS NULL OR text NOT ILIKE '%words'").collect()
    )


def test_empty_benchmark_or_corpus_has_no_hits(spark, rows, index):
    assert find_contamination(index, table(spark, [], ITEM_COLUMNS)).filter(
        "n_hit = 0"
    ).count() == len(rows)
    assert (
        drop_contaminated(
            table(spark, []), table(spark, [(1, "a")], ITEM_COLUMNS)
        ).collect()
        == []
    )


def test_document_contamination_on_sample_data(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, ids in compute_expected_contamination(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(document_contamination(spark, sample_dir), expected)
