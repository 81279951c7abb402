"""Tests for Golay keys and near-duplicate clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from starsift.llm import golay
from starsift.llm.simhash import (
    document_groups,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.tables import read_rows


def simhash(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_expected_clusters(rows, max_distance):
    fingerprints = [simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, fingerprint in enumerate(fingerprints):
        neighbour_labels = {
            labels[j]
            for j in range(i)
            if (fingerprint ^ fingerprints[j]).bit_count() <= max_distance
        }
        labels = [i if label in neighbour_labels else label for label in labels]
    for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_near_duplicates(rng):
    """Generate clusters of near-duplicates by repeatedly copying an earlier text and replacing one word."""
    texts = [generate_prose(rng, 500).split() for _ in range(3)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        words[rng.randrange(len(words))] = f"edit{len(texts)}"
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_decoding_maps_equal_number_of_inputs_to_each_codeword():
    assert set(np.bincount(golay.decode(np.arange(1 << golay.CODE_BITS))).tolist()) == {
        2048
    }


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fingerprints_within_max_distance_share_one_of_at_most_16_keys(max_distance):
    for fingerprint in np.random.default_rng(1).integers(-(2**63), 2**63, 25):
        _, keys = golay.fuzzy_keys(np.array([fingerprint]), max_distance)
        neighbours = fingerprint ^ golay.generate_flip_masks(64, max_distance)
        key_fingerprints, neighbour_keys = golay.fuzzy_keys(neighbours, max_distance)
        assert len(keys) <= 16 and set(
            key_fingerprints[np.isin(neighbour_keys, keys)]
        ) == set(neighbours)


def test_key_collisions_are_rare_for_random_fingerprints():
    _, keys = golay.fuzzy_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 20_000), 2
    )
    assert len(keys) - len(np.unique(keys)) < 20


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 64), (2, 3), (3, 1), (0, 64)]
)
def test_clusters_match_brute_force(spark, max_distance, bucket_limit):
    rows = [
        *enumerate(generate_near_duplicates(random.Random(bucket_limit))),
        *EDGE_CASE_ROWS,
    ]
    clusters = near_duplicate_groups(
        with_conflicting_columns(table(spark, rows)), 3, max_distance, bucket_limit
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in clusters
    ]
    assert_same_rows(actual, compute_expected_clusters(rows, max_distance))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_text = generate_prose(random.Random(3), 300_000)
    rows = [
        (5, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        *EDGE_CASE_ROWS,
        (9005, "One", "en"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(4,), (9001,), (9004,), (9005,), (9005,), (None,), (-(2**63),)],
    )


def test_clusters_match_reference_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in compute_expected_clusters(rows, 2)
    ]
    assert_same_rows(document_groups(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
