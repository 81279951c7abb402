"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process (Teh, 2006).

In each restaurant (context), the customers (observations) of a dish (word type) are assigned to one or more tables,
and each table adds one customer to the parent restaurant. Prediction needs only the table counts, so individual
assignments are not stored.

Two auxiliary variables allow all dishes to be sampled at once. Dishes are conditionally independent given the
restaurant's *rate*: a dish with ``c`` customers and parent probability ``p`` has ``t`` tables with probability
proportional to ``(DISCOUNT * rate * p) ** t * S(c, t)``, where ``S`` is a generalised Stirling number. For a discount
of 0.5, ``S(c, t)`` is ``Gamma(2c - t) / ((t - 1)! (c - t)! 4 ** (c - t))``, and ``t`` is binomial given an auxiliary
gamma variable for the numerator. The cost of a step is therefore independent of the customer count.
"""

import math

import numpy as np

DISCOUNT = 0.5

# Sampling grid for the strength (concentration) parameter, from 0.25 to about a billion.
STRENGTHS = 2.0 ** np.arange(-2, 30, 0.5)


def sample_rates(
    rng: np.random.Generator, strength: float, total_tables: np.ndarray | int
) -> np.ndarray:
    """Sample each restaurant's auxiliary rate given its total table count."""
    return rng.gamma(strength / DISCOUNT + total_tables)


def sample_table_counts(
    rng: np.random.Generator,
    n_customers: np.ndarray,
    n_tables: np.ndarray,
    scaled_rate: np.ndarray | float,
    steps: int,
) -> np.ndarray:
    """Sample each dish's table count. ``scaled_rate`` is the restaurant's rate times the dish's parent probability.

    A dish's first customer always opens a table, and every other customer opens one with the same probability.
    """
    weight = 4 * DISCOUNT * scaled_rate
    for _ in range(steps):
        n_tables = 1 + rng.binomial(
            n_customers - 1, weight / (weight + rng.gamma(2 * n_customers - n_tables))
        )
    return n_tables


def sample_weights(
    rng: np.random.Generator,
    n_customers: np.ndarray,
    n_tables: np.ndarray,
    scaled_rate: float,
) -> np.ndarray:
    """Sample a restaurant's unnormalized distribution over dishes given its customer and table counts.

    Each weight is the sum of a gamma term for occupied tables and an inverse Gaussian term for unoccupied ones.
    """
    return rng.gamma(n_customers - DISCOUNT * n_tables) + rng.wald(
        scaled_rate / 2, scaled_rate**2 / 2, len(n_customers)
    )


def strength_log_likelihood(
    total_customers: np.ndarray, total_tables: np.ndarray
) -> np.ndarray:
    """Return the log likelihood of each value in ``STRENGTHS``, up to a constant, given per-restaurant totals."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        return (
            log_gamma(bases[:, None] + unique_lengths) - log_gamma(bases)[:, None]
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTHS / DISCOUNT, total_tables
    ) - sum_log_rising_factorials(STRENGTHS, total_customers)


def sample_strength(rng: np.random.Generator, log_likelihood: np.ndarray) -> float:
    """Sample from the posterior over ``STRENGTHS``, using a prior that favours smaller values."""
    return float(
        STRENGTHS[
            np.argmax(
                log_likelihood - np.log1p(STRENGTHS) + rng.gumbel(size=len(STRENGTHS))
            )
        ]
    )


def predict(
    n_customers: np.ndarray,
    n_tables: np.ndarray,
    total_customers: np.ndarray | int,
    total_tables: np.ndarray | int,
    strength: float,
    parent_prob: np.ndarray | float,
) -> np.ndarray:
    """Return each dish's predictive probability given its customer and table counts and its restaurant's totals."""
    new_table_mass = (strength + DISCOUNT * total_tables) * parent_prob
    return (n_customers - DISCOUNT * n_tables + new_table_mass) / (
        strength + total_customers
    )
