"""Single-pass ordinary least squares regression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this relative tolerance.
_SINGULARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """Fitted ``coefficients`` for the intercept and each term. ``is_unique`` is false for a rank-deficient fit."""

    coefficients: dict[str, float]
    row_count: int
    r_squared: float | None
    is_unique: bool

    def predict(self, terms: Mapping[str, Column]) -> Column:
        """Return a column of predictions, given the same terms used for fitting."""
        weighted_terms = (
            self.coefficients[name] * term for name, term in terms.items()
        )
        return sum(weighted_terms, F.lit(self.coefficients[INTERCEPT]))


def fit_least_squares(
    df: DataFrame, terms: Mapping[str, Column], target: Column
) -> LinearFit:
    """Regress ``target`` on an intercept and ``terms``, which must be non-null.

    The coefficients are computed from means and covariances aggregated on the executors. Unlike
    Spark ML's regression, this reports collinear terms and handles empty input.
    """
    names = [f"x{i}" for i in range(len(terms) + 1)]
    numeric_df = df.select(
        *(column.cast("double") for column in [*terms.values(), target])
    ).toDF(*names)
    upper_indices = np.triu_indices(len(names))
    row_count, means, has_variance, covariances = numeric_df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in names)),
        F.array(*(F.min(name) < F.max(name) for name in names)),
        F.array(*(F.covar_pop(names[i], names[j]) for i, j in zip(*upper_indices))),
    ).first()
    if row_count == 0:
        return LinearFit(
            dict.fromkeys([INTERCEPT, *terms], 0.0), 0, None, is_unique=False
        )

    covariance = np.zeros((len(names), len(names)))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    # Zero out constant columns, since merging partial aggregates leaves floating-point error in their variance.
    covariance *= np.outer(has_variance, has_variance)
    slopes, is_unique = _solve(covariance[:-1, :-1], covariance[:-1, -1])
    coefficients = [means[-1] - slopes @ means[:-1], *slopes]
    target_variance = covariance[-1, -1]
    r_squared = (
        float(slopes @ covariance[:-1, -1] / target_variance)
        if target_variance
        else None
    )
    return LinearFit(
        dict(zip([INTERCEPT, *terms], map(float, coefficients))),
        row_count,
        r_squared,
        is_unique,
    )


def _solve(cov_xx: np.ndarray, cov_xy: np.ndarray) -> tuple[np.ndarray, bool]:
    stddev = np.sqrt(np.where(np.diag(cov_xx) > 0, np.diag(cov_xx), 1.0))
    correlation = cov_xx / np.outer(stddev, stddev)
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlation, cov_xy / stddev, rcond=_SINGULARITY_TOLERANCE
    )
    return scaled_slopes / stddev, bool(rank == len(stddev))
