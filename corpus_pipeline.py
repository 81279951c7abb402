"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns, regardless of their names.
Empty input produces empty output. See each operator for how it handles nulls, ties and duplicate rows.

``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` runs ``prepare_corpus`` and prints the token store path.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import decontamination, mixing, quality, simhash, token_store
from starsift.llm.documents import read_corpus_table
from starsift.llm.scratch import ScratchStorage, step_settings, store
from starsift.session import build_session
from starsift.sources.commits import CommitLog
from starsift.sources.filesystem import literal_pattern, matching_paths, qualify_path
from starsift.sources.parquet import read_folders


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical of its language."""
    return quality.keep_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster SimHash fingerprints within Hamming distance 2 and keep the row with the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears up to three times and keeps its id."""
    return mixing.mix_sources(
        docs, mixing.MixConfig(weights=(1, 2, 3), total_share=1.0, max_copies=3)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store to the shared directory and read back each row's position, length and checksum."""
    return token_store.write_and_verify(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    *document_stages, (_, last_stage) = STAGES
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchStorage() as scratch:
        for _, stage in document_stages:
            docs, previous_docs = scratch.store(stage(spark, docs, sf_dir)), docs
            if previous_docs is not source_docs:
                scratch.release(previous_docs)
        return store(last_stage(spark, docs, sf_dir))


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_file: str | None = None,
) -> str:
    """Run the same pipeline as ``run``, persist all results under ``output_dir`` and return the token store path.

    Stage outputs are written to ``stages/`` and the token store to ``tokens-<attempt>``. Repeating an interrupted
    call resumes from the first incomplete stage, whose partial output is ignored but not deleted.
    An output directory is therefore tied to one input and one tokenizer, and does not support concurrent writers.
    """
    commit_log = CommitLog(spark, f"{output_dir}/stages")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        if commit_log.find(name) is None:
            stage_output = stage(spark, docs, data_dir)
            with step_settings(spark):
                commit_log.append(stage_output, "documents", name)
        docs = read_folders(spark, docs.schema, commit_log.find(name).folder)

    attempt_dirs = matching_paths(spark, f"{literal_pattern(output_dir)}/tokens-[0-9]*")
    if attempt_dirs and token_store.is_store_complete(spark, attempt_dirs[-1]):
        return attempt_dirs[-1]
    next_attempt = int(attempt_dirs[-1].rpartition("-")[2]) + 1 if attempt_dirs else 1
    store_dir = qualify_path(spark, f"{output_dir}/tokens-{next_attempt:04d}")
    token_store.write_tokens(docs, store_dir, tokenizer_file)
    return store_dir


def main() -> None:
    """Parse the command-line arguments and run ``prepare_corpus``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="where the results go; name it again to resume a run that stopped",
    )
    parser.add_argument(
        "--tokenizer_file",
        help=f"by default {token_store.TOKENIZER_FILE} in $TOKENIZER_DIR",
    )
    arguments = vars(parser.parse_args())
    print(prepare_corpus(build_session(), **arguments))


if __name__ == "__main__":
    main()
