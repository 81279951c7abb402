"""Round-trip tests for the token store, checked against tokenizing each full text directly."""

import hashlib
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from starsift.llm.token_store import MAGIC, read_tokens, write_and_verify, write_tokens
from starsift.llm.tokenizing import TextEncoder, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows


def encode_texts(tokenizer_file, texts, eos_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_encoder_matches_full_text_tokenization(name, end_id):
    rng = random.Random(1)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u3000\u0301Σİ語\U0001f600\x00.'s7A",
        "the",
        "<|endoftext|>",
    ]
    texts = [generate_random_text(rng, fragments, 20, "") for _ in range(3000)]
    encoder = TextEncoder(load_tokenizer(tokenizer_path), end_id, {})
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == encode_texts(tokenizer_path, texts, end_id)


@pytest.mark.parametrize("folds_case", [True, False])
def test_caches_words_by_stem_only_when_token_ids_are_unchanged(
    tokenizer_file, folds_case
):
    rng = random.Random(3)
    tokenizer = load_tokenizer(tokenizer_file)
    cache = {}
    if not folds_case:
        tokenizer.normalizer = normalizers.NFC()
    fragments = [
        *map(chr, range(0x180)),
        *" .,!?)eE" * 40,
        "J\u030c",
        "'S",
        "<|ENDOFTEXT|>",
        "<|endoftext|>",
        "</w>",
    ]
    texts = [
        "Étoile?!",
        *(generate_random_text(rng, fragments, 30, "") for _ in range(5000)),
    ]
    encoder = TextEncoder(tokenizer, 2, cache)
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert ("étoile".encode() in cache) == folds_case


def test_encodes_blank_texts_and_invalid_utf8(tokenizer_file):
    encoder = TextEncoder(load_tokenizer(tokenizer_file), 2, {})
    assert encoder.encode(pa.array([], pa.string())) == []
    assert encoder.encode(pa.array(["", " "])) == [b"\x02\x00"] * 2
    # Synthetic input with deliberately invalid UTF-8 bytes.
    (ids,) = encoder.encode(pa.array([b"Caf\xc3 \xff. Bar!"]).view(pa.string()))
    assert [np.frombuffer(ids, encoder.id_type).tolist()] == encode_texts(
        tokenizer_file, ["Caf\ufffd \ufffd. Bar!"]
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_file):
    rows = [*EDGE_CASE_ROWS, (3, generate_prose(random.Random(2), 1000) * 400)]
    write_tokens(
        with_conflicting_columns(table(spark, rows)),
        f"{tmp_path}/a store",
        tokenizer_file,
    )
    stored = read_tokens(spark, f"{tmp_path}/a store").orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored] == [0, *accumulate(map(len, token_ids[:-1]))]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_texts(tokenizer_file, [text for _, text in rows]),
    )
    assert_same_rows(zip((row.doc_id for row in stored), token_ids), expected)


def test_store_matches_documented_format_and_supports_random_access(
    spark, sample_dir, tmp_path, tokenizer_file
):
    store_dir = tmp_path / "store"
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    token_ids = [
        np.array(ids, "<u4")
        for ids in encode_texts(tokenizer_file, [doc["text"] for doc in docs])
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, token_ids)
    ]
    assert_same_rows(
        write_and_verify(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), str(store_dir)
        ),
        expected,
    )

    dictionary = (store_dir / "dictionary.zstd").read_bytes()
    shards = {
        int(path.stem): path.read_bytes() for path in (store_dir / "shards").iterdir()
    }
    assert all(
        shard.startswith(MAGIC + b"\x02" + hashlib.sha256(dictionary).digest())
        for shard in shards.values()
    )
    index = sorted(
        spark.read.parquet(f"{store_dir}/index").collect(),
        key=lambda entry: (entry.shard, entry.offset),
    )
    frames = [
        shards[entry.shard][entry.offset : entry.offset + entry.size] for entry in index
    ]
    serialized = [ids.astype("<u2").tobytes() for ids in token_ids]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert list(map(decompressor.decompress, frames)) == serialized
    short_docs = [
        (frame, raw) for frame, raw in zip(frames, serialized) if len(raw) < 1000
    ]
    assert sum(len(frame) for frame, _ in short_docs) < 0.95 * sum(
        len(zstandard.compress(raw)) for _, raw in short_docs
    )

    filtered_df = read_tokens(
        spark,
        str(store_dir),
        F.col("doc_id").isin(docs[7]["doc_id"], docs[9]["doc_id"]),
    )
    assert [bytes(row.ids) for row in sorted(filtered_df.collect())] == [
        token_ids[7].tobytes(),
        token_ids[9].tobytes(),
    ]

    Path(store_dir, "dictionary.zstd").write_bytes(dictionary[:-1])
    with pytest.raises(PySparkException, match="this store's dictionary"):
        read_tokens(spark, str(store_dir)).collect()


def test_sample_size_limit_affects_dictionary_but_not_token_ids(
    spark, tmp_path, tokenizer_file
):
    texts = [generate_prose(random.Random(seed), 30) for seed in range(20)]
    docs = table(spark, enumerate(texts))
    expected = encode_texts(tokenizer_file, texts)
    write_tokens(docs, f"{tmp_path}/store", sample_documents=1)
    single_doc_dictionaries = [
        bytes(8) + np.array(ids, "<u2").tobytes() for ids in expected
    ]
    assert (
        tmp_path / "store" / "dictionary.zstd"
    ).read_bytes() in single_doc_dictionaries
    stored = sorted(read_tokens(spark, f"{tmp_path}/store").collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    with pytest.raises(ValueError, match="at least one document"):
        write_tokens(docs, f"{tmp_path}/other", sample_documents=0)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    assert (
        write_and_verify(
            table(spark, []), f"{tmp_path}/store", tokenizer_file
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, []), f"{tmp_path}/store", tokenizer_file)
