"""Solving a symmetric system ``A x = b`` whose vectors are tables and whose matrix is a join."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.workspace import TempTableStore, materialize_with_metrics

MAX_ITERATIONS = 1000


def conjugate_gradients(
    system: DataFrame, multiply: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Return ``id`` and ``value`` of ``x``, each value within ``tolerance`` of the exact one.

    ``system`` is stored and has, per ``id``, the ``target`` b and the ``diagonal`` and ``row_sum`` of A.
    Row sums must be positive and entries off the diagonal not; then no error exceeds the greatest ratio
    of residual to row sum. ``multiply`` takes the system's rows with a ``value`` and returns ``id`` and
    A times these values. Each step is one job (Chronopoulos and Gear, 1989).
    """
    zeros = dict.fromkeys(("solution", "direction", "effect"), F.lit(0.0))
    state = system.withColumns({"residual": F.col("target"), **zeros})
    measures = {
        "worst_error": F.expr("coalesce(max(abs(residual) / row_sum), 0)"),
        "slope": F.expr("sum(value * residual)"),
        "curvature": F.expr("sum(value * image)"),
    }
    last_slope = step = float("inf")
    with TempTableStore() as scratch:
        for _ in range(MAX_ITERATIONS):
            scaled = state.withColumn("value", F.expr("residual / diagonal"))
            imaged = scaled.join(multiply(scaled).toDF("id", "image"), "id")
            stored, measured = materialize_with_metrics(
                imaged, scratch.store, **measures
            )
            if measured["worst_error"] <= tolerance:
                return scratch.keep(stored).selectExpr("id", "solution AS value")
            scratch.release_all_but(stored)
            slope = measured["slope"]
            momentum = slope / last_slope
            step, last_slope = (
                slope / (measured["curvature"] - momentum * slope / step),
                slope,
            )
            state = _advance(stored, momentum, step)
    raise RuntimeError(
        f"no convergence: values may still be off by {measured['worst_error']:g}"
    )


def _advance(state: DataFrame, momentum: float, step: float) -> DataFrame:
    """Turn the search ``direction``, whose image under A is ``effect``, and take a step along it."""
    direction = F.col("value") + momentum * F.col("direction")
    effect = F.col("image") + momentum * F.col("effect")
    advanced = {
        "direction": direction,
        "effect": effect,
        "solution": F.col("solution") + step * direction,
        "residual": F.col("residual") - step * effect,
    }
    return state.withColumns(advanced).drop("image")
