"""Helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sha256_of_list(items: Column, separator: str) -> Column:
    """Return the SHA-256 hex digest of the joined strings. A null array is treated as empty."""
    return F.sha2(F.concat_ws(separator, items), 256)
