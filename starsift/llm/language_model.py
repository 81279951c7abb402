"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus.

In Chinese restaurant process terms, each context token has a restaurant for the tokens that follow it. These share
one parent, the unigram restaurant, whose base distribution is uniform over the vocabulary plus one unknown token.
No pruning or feature hashing is applied.

Sampler state is partitioned on the ``word_pairs`` grid. A *cell* holds the table counts of its bigrams. A *band* holds
its tokens' context totals and their counts in the parent. A Gibbs sweep resamples all cells given the bands, then all
bands given the cells; see ``seating``. Only a few aggregates per band are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import seating
from starsift.llm.documents import empty_if_null, read_corpus_table
from starsift.llm.packed import cogroup_records
from starsift.llm.records import Record
from starsift.llm.scratch import ScratchStorage, store
from starsift.llm.word_pairs import Grid, group_by_table, count_pairs, merge_counts
from starsift.operators.sizing import repartition_if_small

# Each array<binary> column holds one packed array per retained sweep, oldest first. A cell stores only bigrams with
# multiple customers, since the rest always have one table. Its ``changes`` are the deltas to apply to the band totals.
_CELL_SCHEMA = """
    cell long, gaps binary, customers binary, tables array<binary>,
    changes array<struct<band: long, total: string, gaps: binary, added: binary, taken: binary>>
"""
_BAND_SCHEMA = """
    band long, context_customers binary, context_tables array<binary>,
    parent_customers array<binary>, parent_tables array<binary>, repeated_pairs binary, weights binary,
    sums struct<customers: long, tables: long, weight: double, evidence: array<double>>
"""
_PREDICTION_SCHEMA = "replies array<struct<block: long, cell: long, logs: binary>>"
_SCORE_SCHEMA = """
    documents array<struct<
        doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base_score: double, score: double>>
"""

# ``seating.sample_table_counts`` steps per sweep. The parent needs more, as its customer counts change between sweeps.
_CELL_STEPS = 2
_PARENT_STEPS = 4

# RNG stream ids, which keep the different draws within a sweep independent.
_FOR_RATES, _FOR_CELL, _FOR_BAND, _FOR_STRENGTHS = range(4)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions are averaged over ``samples`` sweeps, after ``burn_in`` sweeps.

    The chain starts with one table per dish. Each task processes about ``task_tokens`` tokens at a time and needs a
    few hundred bytes per token. Increase it for larger corpora to keep the number of blocks below one million.
    """

    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    task_tokens: int = 2_000_000


class _SweepState(NamedTuple):
    """Global sampler state after a sweep, shared with all tasks."""

    strength: float
    parent_strength: float
    parent_customers: int
    parent_tables: int
    parent_rate: float
    total_weight: float


def score_documents(
    docs: DataFrame, held_out: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are the words, with A-Z lowercased, plus an end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model
    with add-one smoothing), ``score`` (log10 probability under the full model) and ``perplexity``. Results are
    deterministic regardless of partitioning.

    Null or empty text yields only the end token, and long texts are not truncated. Every row is counted and scored,
    including duplicates and rows with a null id. With no training data, every token is unknown and scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    if config.samples < 1 or config.burn_in < 0:
        raise ValueError(
            "at least one sample is needed, and burn_in cannot be negative"
        )
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = repartition_if_small(docs).select(
        F.col("doc_id").cast("long"), held_out, empty_if_null("text").alias("text")
    )
    with ScratchStorage() as scratch:
        blocks, grid = count_pairs(texts, config.task_tokens, scratch)
        requests = blocks.select(F.inline("requests"))
        cells, bands, sweeps = _run_sampler(requests, grid, config, scratch)
        predictions = cogroup_records(
            "cell",
            partial(_predict, grid, sweeps),
            _PREDICTION_SCHEMA,
            requests=requests,
            seated=cells.select("cell", "tables"),
            contexts=_replicate_bands_to_cells(
                bands, grid, "context_customers", "context_tables", as_context=True
            ),
            parent=_replicate_bands_to_cells(
                bands, grid, "parent_customers", "parent_tables", as_context=False
            ),
        )
        replies = predictions.select(F.inline("replies"))
        scored_blocks = cogroup_records(
            "block",
            _sum_document_scores,
            _SCORE_SCHEMA,
            own=blocks.drop("requests"),
            replies=replies,
        )
        scores = store(scored_blocks.select(F.inline("documents")))
    train_tokens = F.lit(grid.train_tokens).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def _run_sampler(
    requests: DataFrame, grid: Grid, config: SamplerConfig, scratch: ScratchStorage
) -> tuple[DataFrame, DataFrame, list[_SweepState]]:
    """Run the Gibbs sampler and return the cells, bands and retained sweep states. Sweep 0 initializes the state."""
    cells, bands, sweeps = None, None, []
    for sweep_idx in range(config.burn_in + config.samples + 1):
        seed = (config.seed, sweep_idx)
        kept = max(sweep_idx - config.burn_in, 1)
        if sweep_idx == 0:
            new_cells = cogroup_records(
                "cell", partial(_initialize_cell, grid), _CELL_SCHEMA, requests=requests
            )
            previous_state = {}
            parent_rate = grid.known_tokens + 1.0
        else:
            new_cells = cogroup_records(
                "cell",
                partial(_resample_cell, grid, seed, kept, sweeps[-1]),
                _CELL_SCHEMA,
                seated=cells.drop("changes"),
                contexts=_replicate_bands_to_cells(
                    bands,
                    grid,
                    F.element_at("context_tables", -1).alias("tables"),
                    as_context=True,
                ),
                parent=_replicate_bands_to_cells(
                    bands, grid, "weights", as_context=False
                ),
            )
            previous_state = {"earlier": bands.drop("weights", "sums")}
            parent_rate = sweeps[-1].parent_rate
        new_cells = scratch.store(new_cells, packed=True)
        resample_band = partial(_resample_band, grid, seed, kept, parent_rate)
        new_bands = cogroup_records(
            "band",
            resample_band,
            _BAND_SCHEMA,
            changes=new_cells.select(F.inline("changes")),
            **previous_state,
        )
        new_bands = scratch.store(new_bands, packed=True)
        if sweep_idx:
            scratch.release(cells, bands)
        cells, bands = new_cells, new_bands
        sweeps.append(_finalize_sweep(bands, grid, seed, parent_rate))
    return cells, bands, sweeps[-config.samples :]


def _finalize_sweep(
    bands: DataFrame, grid: Grid, seed: tuple[int, int], parent_rate: float
) -> _SweepState:
    """Aggregate the per-band sums in a deterministic order and sample the global parameters."""
    band_sums = [row.sums for row in sorted(bands.select("band", "sums").collect())]
    rng = np.random.default_rng([*seed, _FOR_STRENGTHS])
    customers = sum(sums.customers for sums in band_sums)
    tables = sum(sums.tables for sums in band_sums)
    strength = seating.sample_strength(
        rng, np.sum([sums.evidence for sums in band_sums], axis=0)
    )
    parent_log_likelihood = seating.strength_log_likelihood(
        np.array([customers]), np.array([tables])
    )
    parent_strength = seating.sample_strength(rng, parent_log_likelihood)
    (unknown_weight,) = seating.sample_weights(
        rng, np.zeros(1), np.zeros(1), parent_rate / (grid.known_tokens + 1)
    )
    next_rate = seating.sample_rates(rng, parent_strength, max(tables, 1))
    return _SweepState(
        strength,
        parent_strength,
        customers,
        tables,
        next_rate,
        sum(sums.weight for sums in band_sums) + unknown_weight,
    )


def _replicate_bands_to_cells(
    bands: DataFrame, grid: Grid, *columns: Column | str, as_context: bool
) -> DataFrame:
    """Replicate each band's ``columns`` to every cell in its grid row if ``as_context``, else in its grid column."""
    replicated = bands.select(
        "band",
        *columns,
        F.explode(F.sequence(F.lit(0), F.lit(grid.bands - 1))).alias("other"),
    )
    grid_row, grid_col = ("band", "other") if as_context else ("other", "band")
    return replicated.withColumn(
        "cell", F.col(grid_row).cast("long") * grid.bands + F.col(grid_col)
    ).drop("band", "other")


def _build_band_delta(
    band: int, total_name: str, indices: np.ndarray, amounts: np.ndarray | None = None
) -> Record:
    """Build a sparse delta that adds ``amounts`` (1 each by default) to the named band total at ``indices``."""
    deltas = np.bincount(indices, amounts).astype(np.int64)
    changed = np.flatnonzero(deltas)
    increments = np.maximum(deltas[changed], 0)
    decrements = np.maximum(-deltas[changed], 0)
    return {
        "band": band,
        "total": total_name,
        "gaps": np.diff(changed, prepend=0),
        "added": increments,
        "taken": decrements,
    }


def _merge_pair_counts(
    requests: list[Record],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    return merge_counts(
        [np.cumsum(request.pop("gaps")) for request in requests],
        [request["counts"] for request in requests],
    )


def _initialize_cell(
    grid: Grid, cell: int, rows: Iterator[tuple[str, Record]]
) -> Record:
    pairs, customers = _merge_pair_counts(group_by_table(rows)["requests"])[:2]
    pairs = pairs[customers > 0]
    customers = customers[customers > 0]
    (grid_row, grid_col), (contexts, tokens), is_repeated = (
        divmod(cell, grid.bands),
        np.divmod(pairs, grid.width),
        customers > 1,
    )
    return {
        "cell": cell,
        "gaps": np.diff(pairs[is_repeated], prepend=0),
        "customers": customers[is_repeated],
        "tables": [np.ones_like(customers[is_repeated])],
        "changes": [
            _build_band_delta(grid_row, "context_customers", contexts, customers),
            _build_band_delta(grid_row, "context_tables", contexts),
            _build_band_delta(grid_col, "parent_customers", tokens),
            _build_band_delta(grid_col, "repeated_pairs", tokens[is_repeated]),
        ],
    }


def _resample_cell(
    grid: Grid,
    seed: tuple[int, int],
    kept: int,
    last: _SweepState,
    cell: int,
    rows: Iterator[tuple[str, Record]],
) -> Record:
    inputs = group_by_table(rows)
    empty = np.zeros(0, np.int64)
    (cell_state,) = inputs["seated"] or [
        {"gaps": empty, "customers": empty, "tables": [empty]}
    ]
    (grid_row, grid_col), (contexts, tokens) = divmod(cell, grid.bands), np.divmod(
        np.cumsum(cell_state["gaps"]), grid.width
    )
    previous_tables = tables = cell_state["tables"][-1]
    if len(tables):
        # Cells in a grid row share the same restaurants, so seed by row to draw identical rates.
        rate_rng = np.random.default_rng([*seed, _FOR_RATES, grid_row])
        rates = seating.sample_rates(
            rate_rng, last.strength, inputs["contexts"][0]["tables"]
        )
        new_table_weights = (
            rates[contexts] * inputs["parent"][0]["weights"][tokens] / last.total_weight
        )
        rng = np.random.default_rng([*seed, _FOR_CELL, cell])
        tables = seating.sample_table_counts(
            rng,
            cell_state["customers"],
            previous_tables,
            new_table_weights,
            _CELL_STEPS,
        )
    table_deltas = tables - previous_tables
    changes = [
        _build_band_delta(grid_row, "context_tables", contexts, table_deltas),
        _build_band_delta(grid_col, "parent_customers", tokens, table_deltas),
    ]
    return cell_state | {
        "cell": cell,
        "tables": [*cell_state["tables"], tables][-kept:],
        "changes": changes,
    }


def _resample_band(
    grid: Grid,
    seed: tuple[int, int],
    kept: int,
    parent_rate: float,
    band: int,
    rows: Iterator[tuple[str, Record]],
) -> Record:
    fixed_fields = ("context_customers", "repeated_pairs")
    sampled_fields = ("context_tables", "parent_customers", "parent_tables")
    totals = {
        name: np.zeros(grid.width, np.int64)
        for name in (*fixed_fields, *sampled_fields)
    }
    history = {name: [] for name in sampled_fields}
    for input_name, row in rows:
        if input_name == "changes":
            totals[row["total"]][np.cumsum(row["gaps"])] += row["added"] - row["taken"]
        else:
            history = row
            for name in totals:
                totals[name] += row[name] if name in fixed_fields else row[name][-1]

    rng = np.random.default_rng([*seed, _FOR_BAND, band])
    new_table_weight = parent_rate / (grid.known_tokens + 1)
    customers = totals["parent_customers"]
    tables = totals["parent_tables"] = np.minimum(
        np.maximum(totals["parent_tables"], 1), customers
    )
    is_repeated = customers > 1
    is_known = customers > 0
    tables[is_repeated] = seating.sample_table_counts(
        rng,
        customers[is_repeated],
        tables[is_repeated],
        new_table_weight,
        _PARENT_STEPS,
    )
    weights = np.zeros(grid.width)
    weights[is_known] = seating.sample_weights(
        rng, customers[is_known], tables[is_known], new_table_weight
    )

    log_likelihood = seating.strength_log_likelihood(
        totals["context_customers"], totals["context_tables"]
    ).tolist()
    return {
        "band": band,
        **{name: totals[name] for name in fixed_fields},
        **{name: [*history[name], totals[name]][-kept:] for name in sampled_fields},
        # Cells only need weights for repeated bigrams. Zero the rest so they compress well.
        "weights": np.where(totals["repeated_pairs"] > 0, weights, 0).astype(
            np.float32
        ),
        "sums": {
            "customers": customers.sum(),
            "tables": tables.sum(),
            "weight": weights.sum(),
            "evidence": log_likelihood,
        },
    }


def _predict(
    grid: Grid,
    sweeps: Sequence[_SweepState],
    cell: int,
    rows: Iterator[tuple[str, Record]],
) -> Record:
    """Return, for each block, the log10 of the mean predictive probability of each of its bigrams in this cell."""
    inputs = group_by_table(rows)
    if not inputs["requests"]:
        return {"replies": []}
    pairs, customers, request_indices = _merge_pair_counts(inputs["requests"])
    contexts, tokens = np.divmod(pairs, grid.width)
    (cell_state,), (context_band,), (parent_band,) = (
        inputs["seated"],
        inputs["contexts"],
        inputs["parent"],
    )
    tables = np.minimum(customers, 1)
    context_customers = context_band["context_customers"][contexts]
    prob_sum = 0.0
    for i, sweep in enumerate(sweeps):
        tables[customers > 1] = cell_state["tables"][i]
        parent_counts = (
            parent_band["parent_customers"][i],
            parent_band["parent_tables"][i],
        )
        parent_probs = seating.predict(
            *parent_counts,
            sweep.parent_customers,
            sweep.parent_tables,
            sweep.parent_strength,
            1 / (grid.known_tokens + 1),
        )
        context_tables = context_band["context_tables"][i][contexts]
        prob_sum += seating.predict(
            customers,
            tables,
            context_customers,
            context_tables,
            sweep.strength,
            parent_probs[tokens],
        )
    log_probs = np.log10(prob_sum / len(sweeps)).astype(np.float32)
    blocks = (request["block"] for request in inputs["requests"])
    return {
        "replies": [
            {"block": block, "cell": cell, "logs": log_probs[indices]}
            for block, indices in zip(blocks, request_indices)
        ]
    }


def _sum_document_scores(block: int, rows: Iterator[tuple[str, Record]]) -> Record:
    inputs = group_by_table(rows)
    (block_record,) = inputs["own"]
    log_probs = np.concatenate(
        [
            reply["logs"]
            for reply in sorted(inputs["replies"], key=lambda reply: reply["cell"])
        ]
    )
    scores = np.bincount(
        block_record["owners"], np.repeat(log_probs, block_record["repeats"])
    )
    return {
        "documents": [
            document | {"score": score}
            for document, score in zip(block_record["documents"], scores.tolist())
        ]
    }


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned by the CRC-32 of its id string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )
