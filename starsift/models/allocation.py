"""Latent Dirichlet allocation by batch variational inference (Blei, Ng and Jordan, 2003).

Spark ML's optimizers sample or initialize randomly per partition. Here every pass processes every document, so the
result depends only on the input bags of words and the seed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 12

# E-step iterations for each bag's topic mixture per pass, and the number of bags a task processes at a time.
_BAG_STEPS = 25
_BAG_BATCH_SIZE = 128


def fit_topics(
    bags: DataFrame, n_features: int, n_topics: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the expected feature-topic counts, with shape ``(n_features, n_topics)``.

    Each row's ``bag`` must be a non-empty array of ``feature`` and ``weight`` structs.
    """
    used = np.sort(
        bags.select(F.explode("bag.feature")).distinct().toArrow()[0].to_numpy()
    )
    counts = np.random.default_rng(seed).gamma(100, 0.01, (len(used), n_topics))
    names = [f"topic_{topic}" for topic in range(n_topics)]
    schema = ", ".join(["place long", *(f"{name} double" for name in names)])
    for _ in range(PASSES if len(used) else 0):
        smoothed = counts + 1 / n_topics
        likelihoods = _exp_digamma(smoothed) / _exp_digamma(smoothed.sum(axis=0))
        partial_counts = bags.select("bag").mapInArrow(
            partial(_compute_expected_counts, used, likelihoods, names), schema
        )
        totals = partial_counts.groupBy("place").sum(*names).toArrow().sort_by("place")
        counts = np.column_stack([column.to_numpy() for column in totals.columns[1:]])
    all_counts = np.zeros((n_features, n_topics))
    all_counts[used] = counts
    return all_counts


def _compute_expected_counts(
    used: np.ndarray,
    likelihoods: np.ndarray,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(likelihoods)
    chunks = (
        batch.slice(start, _BAG_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BAG_BATCH_SIZE)
    )
    for bags in (chunk["bag"] for chunk in chunks):
        entries = bags.flatten()
        lengths = pc.list_value_length(bags).to_numpy()
        feature_indices = np.searchsorted(used, entries.field("feature"))
        weights = entries.field("weight").to_numpy()
        entry_likelihoods = likelihoods[feature_indices]
        topic_weights = np.ones((len(bags), len(names)))
        for _ in range(_BAG_STEPS):
            entry_counts = entry_likelihoods * np.repeat(topic_weights, lengths, axis=0)
            entry_counts *= (weights / entry_counts.sum(axis=1))[:, None]
            topic_weights = _exp_digamma(
                np.add.reduceat(entry_counts, np.cumsum(lengths) - lengths)
                + 1 / len(names)
            )
        np.add.at(counts, feature_indices, entry_counts)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([nonzero_rows, *counts[nonzero_rows].T], ["place", *names])


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to within 1% using three recurrence steps and the asymptote ``x - 1/2``."""
    return (x + 2.5) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
