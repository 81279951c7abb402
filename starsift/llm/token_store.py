"""Store a tokenized corpus in binary shards with random access to individual documents.

Each document is a separate Zstandard frame. Small frames compress poorly on their own, so all frames share a
dictionary trained on serialized token ids. A store directory contains:

``dictionary.zstd``
    The compression dictionary.
``shards/00000000.tok``, ...
    ``MAGIC``, one byte for the token id width, the dictionary's SHA-256, then frames in ascending ``doc_id`` order.
``index/``
    Parquet rows of ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens``, ``shard``,
    and the frame's ``offset`` and ``size`` in bytes. The index is written last, so it marks the store as complete.
"""

import hashlib
import math
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.documents import select_keyed_texts, empty_if_null, read_corpus_table
from starsift.llm.scratch import ScratchStorage, write_step
from starsift.llm.tokenizing import TextEncoder, load_tokenizer
from starsift.llm.words import as_bytes, text_chunks
from starsift.operators.sizing import estimated_bytes
from starsift.session import parallel_tasks
from starsift.sources.filesystem import file_size, open_filesystem, qualify_path
from starsift.sources.parquet import read_folders
from starsift.sources.workspace import generate_unique_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

MAGIC = b"STARTOK1"
SHARD_BYTES = 128 << 20
COMPRESSION_LEVEL = 3

# Limits for the hash-based dictionary training sample: default document count and maximum bytes per document.
SAMPLE_DOCUMENTS = 2000
SAMPLE_TEXT_BYTES = 8192
DICTIONARY_BYTES = 64 << 10

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard long, offset long, size long"
)
_FRAME_SCHEMA = "doc_id long, text_key long, n_tokens long, frame binary"

# Contiguous frames are coalesced into reads of about this many bytes.
_READ_BYTES = 2 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write a token store to a new folder, and return its index.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment
    variable. The compression dictionary is trained on at most ``sample_documents`` short documents, which affects
    the store's size but not its token ids.

    Null or empty text encodes to just the end id, and long texts are not truncated. Rows are not deduplicated, so
    documents upsampled by a data mix keep their repeats. Ties on ``doc_id`` are ordered by text hash, and null ids
    sort last. Other columns are ignored, and empty input produces a store with no shards.

    Each shard is written to a temporary file and renamed on completion, so failed or duplicate tasks are safe.
    """
    if sample_documents < 1:
        raise ValueError("the dictionary needs a sample of at least one document")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    filesystem, root = open_filesystem(folder)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} exists")
    tokenizer = load_tokenizer(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoder = TextEncoder(tokenizer, end_id, {})
    dictionary = train_dictionary(encoder.encode(_sample_texts(docs, sample_documents)))
    filesystem.create_dir(f"{root}/shards")
    with filesystem.open_output_stream(
        f"{root}/dictionary.zstd", compression=None
    ) as file:
        file.write(dictionary)
    header = (
        MAGIC + bytes([encoder.id_type.itemsize]) + hashlib.sha256(dictionary).digest()
    )

    with ScratchStorage() as scratch:
        # Broadcast so each Python worker loads one tokenizer and word cache instead of accumulating a copy per task.
        encoder_args = spark.sparkContext.broadcast((tokenizer, end_id, {}))
        compressed = select_keyed_texts(docs).mapInArrow(
            partial(_compress, encoder_args, dictionary), _FRAME_SCHEMA
        )
        # Materialize so the range partitioner's sampling pass does not re-tokenize. The task id breaks duplicate ties.
        frames = scratch.store(
            compressed.withColumn("task", F.spark_partition_id()), packed=True
        )
        encoder_args.unpersist()
        n_shards = max(
            math.ceil(estimated_bytes(frames) / shard_bytes), parallel_tasks(spark)
        )
        sort_keys = (F.col("doc_id").asc_nulls_last(), "text_key", "task")
        sorted_frames = frames.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        entries = scratch.store(
            sorted_frames.mapInArrow(
                partial(_write_shard, folder, header), INDEX_SCHEMA
            )
        )

        # The unpartitioned window is safe because its input has only one row per shard.
        totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        offsets = totals.select(
            "shard",
            (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("base"),
        )
        index = entries.join(scratch.store(offsets), "shard").withColumn(
            "start", F.col("base") + F.col("start")
        )
        return write_step(index.select(*entries.columns), f"{folder}/index")


def is_store_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a fully written token store."""
    return file_size(spark, f"{folder}/index/_SUCCESS") is not None


def read_tokens(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` per document, optionally filtering the index by ``predicate``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the selected frames are read. Reading fails if a
    shard was written with a different dictionary or a frame fails its checksum.
    """
    index = read_folders(spark, INDEX_SCHEMA, f"{folder}/index")
    filtered_index = index if predicate is None else index.filter(predicate)
    ordered = filtered_index.repartitionByRange(
        parallel_tasks(spark), "start"
    ).sortWithinPartitions("start")
    return ordered.mapInArrow(
        partial(_read_frames, qualify_path(spark, folder)),
        "doc_id long, start long, ids binary",
    )


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # The leading zeros prevent the raw content from being parsed as a trained dictionary.
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _sample_texts(docs: DataFrame, max_docs: int) -> pa.Array:
    text = empty_if_null("text")
    hashed = docs.select(text.alias("text"), F.xxhash64("doc_id", text).alias("draw"))
    # Downsample first so that each task does not send a full-size sample.
    sampled = hashed.filter(
        F.pmod("draw", F.lit(max(docs.count() // (2 * max_docs), 1))) == 0
    )
    short_docs = sampled.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return pa.array(
        [row.text for row in short_docs.orderBy("draw").take(max_docs)], pa.string()
    )


def _compress(
    parts: Broadcast, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(*parts.value)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for chunk in text_chunks(batches):
        encoded = encoder.encode(chunk["text"])
        n_tokens = pa.array(
            [len(ids) // encoder.id_type.itemsize for ids in encoded], pa.int64()
        )
        frames = pa.array([compressor.compress(ids) for ids in encoded], pa.binary())
        yield chunk.drop_columns("text").append_column(
            "n_tokens", n_tokens
        ).append_column("frame", frames)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:08d}.tok"


def _write_shard(
    folder: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames as one shard and yield their index rows, with ``start`` relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, root = open_filesystem(folder)
    shard = TaskContext.get().partitionId()
    start = 0
    offset = len(header)
    temp_path = f"{root}/shards/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            frames, n_tokens = as_bytes(batch["frame"]), batch["n_tokens"].to_numpy()
            sizes = np.fromiter(map(len, frames), np.int64)
            file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": start + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                    "shard": np.full(len(batch), shard),
                    "offset": offset + np.cumsum(sizes) - sizes,
                    "size": sizes,
                }
            )
            start, offset = start + n_tokens.sum(), offset + sizes.sum()
    filesystem.move(temp_path, _shard_path(root, shard))


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(folder)
    with filesystem.open_input_file(f"{root}/dictionary.zstd") as file:
        dictionary = file.read()
    digest = hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
        path, ends = (
            _shard_path(root, run["shard"][0].as_py()),
            np.cumsum(run["size"].to_numpy()).tolist(),
        )
        with filesystem.open_input_file(path) as file:
            header = file.read(len(MAGIC) + 1 + len(digest))
            if not (header.startswith(MAGIC) and header.endswith(digest)):
                raise ValueError(
                    f"{path} is no shard that was written with this store's dictionary"
                )
            data = file.read_at(ends[-1], run["offset"][0].as_py())
        serialized = (
            decompressor.decompress(data[start:end])
            for start, end in zip([0, *ends], ends)
        )
        ids = [
            np.frombuffer(buffer, f"<u{header[len(MAGIC)]}").astype("<u4").tobytes()
            for buffer in serialized
        ]
        yield run.select(["doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _split_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index rows into runs of contiguous frames that can each be fetched in one read."""
    shard, offset, size = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    same_run = (
        (np.diff(shard) == 0)
        & (np.diff(offset) == size[:-1])
        & (np.diff(offset // _READ_BYTES) == 0)
    )
    bounds = [0, *(np.flatnonzero(~same_run) + 1).tolist(), len(entries)]
    return (entries[start:end] for start, end in zip(bounds, bounds[1:]) if start < end)


def write_and_verify(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a store, read it back, and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    By default, the store is written to a unique path in the shared folder.
    """
    folder = folder or generate_unique_path(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's token offset, token count and checksum."""
    return write_and_verify(read_corpus_table(spark, data_dir, "documents"))
