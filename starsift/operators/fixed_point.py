"""Repeating a linear update of a vector until its values settle.

Plain repetition converges slowly, and every update is a shuffle. So after a few jobs the solver jumps to
the mix of their results that would change least (reduced rank extrapolation; Sidi, 1991). Only the inner
products of the changes, a matrix of fixed size, leave the executors.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starsift.operators.vectors import VECTOR_SCHEMA, unpack, vector_block
from starsift.sources.workspace import TempTableStore

JOBS_PER_EXTRAPOLATION = 4
MAX_EXTRAPOLATIONS = 200


def solve_fixed_point(
    start: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float,
    scratch: TempTableStore,
) -> DataFrame:
    """Return the vector in blocks that ``update``, which keeps the blocks, leaves unchanged, stored in ``scratch``.

    It sets out from ``start`` and runs each update as a job. It stops once a job's changes, relative for values
    above 1, have a Euclidean length within ``tolerance``.
    """
    values = scratch.store(start)
    for _ in range(MAX_EXTRAPOLATIONS):
        results = [values]
        for _ in range(JOBS_PER_EXTRAPOLATION):
            results.append(scratch.store(update(results[-1])))
        mix, change = _extrapolate(results)
        values = scratch.store(mix)
        scratch.release(*results)
        if change <= tolerance:
            return values
    raise RuntimeError(
        f"no convergence: values still change by {change:g} after {MAX_EXTRAPOLATIONS} jumps"
    )


def _extrapolate(results: Sequence[DataFrame]) -> tuple[DataFrame, float]:
    """The best mix of successive results, and the length of the change that it leaves."""
    numbered = (rows.withColumn("job", F.lit(job)) for job, rows in enumerate(results))
    blocks = reduce(DataFrame.union, numbered).groupBy("block")
    weights, change = _minimise_residual(_inner_products(blocks, len(results) - 1))

    def mix(key: tuple, block: pa.Table) -> pa.Table:
        return vector_block(key, np.einsum("i,ij", weights, _stack_iterates(block)[1:]))

    return blocks.applyInArrow(mix, VECTOR_SCHEMA), change


def _inner_products(blocks: GroupedData, count: int) -> np.ndarray:
    """The inner products of the ``count`` relative changes between successive results, summed over all blocks."""

    def multiply(block: pa.Table) -> pa.Table:
        results = _stack_iterates(block)
        changes = np.diff(results, axis=0) / np.maximum(1, np.abs(results[-1]))
        return pa.table({"products": [np.einsum("ik,jk", changes, changes).ravel()]})

    sums = (f"coalesce(sum(products[{place}]), 0)" for place in range(count * count))
    (products,) = (
        blocks.applyInArrow(multiply, "products array<double>")
        .selectExpr(*sums)
        .collect()
    )
    return np.reshape(list(products), (count, count))


def _stack_iterates(block: pa.Table) -> np.ndarray:
    """A block's values with one row per result, the earliest first."""
    return unpack(block.sort_by("job")["values"]).reshape(len(block), -1)


def _minimise_residual(products: np.ndarray) -> tuple[np.ndarray, float]:
    """The weights, summing to 1, of the shortest mix of vectors with these inner products, and its length."""
    lengths = np.sqrt(np.diag(products))
    if lengths.min() == 0:
        return np.eye(len(lengths))[lengths.argmin()], 0.0
    # The small ridge stands for rounding, so that changes which merely seem to cancel out are not trusted.
    cosines = products / np.outer(lengths, lengths) + 1e-12 * np.eye(len(lengths))
    weights = np.linalg.solve(cosines, 1 / lengths) / lengths
    return weights / weights.sum(), float(abs(weights.sum()) ** -0.5)
