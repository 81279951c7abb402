"""Test array packing, word splitting, text chunking and scratch storage."""

import os

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.packed import pack, unpack
from starsift.llm.scratch import ScratchStorage, store
from starsift.llm.words import split_words, text_chunks
from tests.llm.corpus import EDGE_CASE_ROWS, words_of


@pytest.mark.parametrize(
    "values",
    [
        np.zeros(0, np.int64),
        np.array([0, 255]),
        np.array([7, 2**40]),
        np.uint64([2**64 - 1]),
        np.float32([-0.5]),
    ],
)
def test_pack_round_trip_preserves_values_and_dtype(values):
    restored = unpack(pack(values))
    assert restored.dtype == values.dtype and restored.tolist() == values.tolist()


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        words.vocabulary.take(ids).to_pylist()
        for ids in np.split(words.ids, words.bounds[1:-1])
    ]
    assert actual == [words_of(text) for text in texts]


def test_chunks_contain_each_text_once_and_exceed_limit_by_at_most_one_text():
    texts = ["x" * length for length in [0, 10, 5000, 300, 300, 300, 0] * 9]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=5)
    chunks = [chunk["text"].to_pylist() for chunk in text_chunks(batches, 1000)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in chunks)


def test_scratch_storage_cleans_up_only_its_own_tables(spark):
    with ScratchStorage() as scratch:
        temp_df = scratch.store(spark.range(5))
        persistent_df = store(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in temp_files
    )
    assert not any(os.path.exists(file.removeprefix("file://")) for file in temp_files)
    assert persistent_df.count() == 5
