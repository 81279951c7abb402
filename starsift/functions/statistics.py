"""Scores computed from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.scalars import field, ratio

Z_95 = 1.96


def wilson_lower_bound(
    successes: Column | str, trials: Column | str, z: float = Z_95
) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, which penalizes small samples."""
    proportion = ratio(successes, trials)
    n = field(trials).cast("double")
    margin = z * F.sqrt(proportion * (1 - proportion) / n + z * z / (4 * n * n))
    return (proportion + z * z / (2 * n) - margin) / (1 + z * z / n)


def damped_mean(
    total: Column, count: Column, prior: Column | float, weight: float
) -> Column:
    """Return the Bayesian average: the mean after adding ``weight`` pseudo-observations equal to ``prior``."""
    return (total + weight * prior) / (count + weight)


def ranking_score(score: Column | str) -> Column:
    """Round a score to nine decimal places so that floating-point noise does not break ties."""
    return F.round(field(score), 9)
