"""Arithmetic whose edge cases differ from Spark's defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning NaN for 0/0 and signed infinity for any other division by zero."""
    return F.when(denominator == 0, numerator * float("inf")).otherwise(
        numerator / denominator
    )


def mean_amount(total: Column, count: Column) -> Column:
    """Divide a monetary total by a count, returning a double, or null if the count is 0.

    Both operands are scaled to whole numbers first, so equal means such as 0.3/3 and 0.1/1 tie in a ranking.
    """
    return F.try_divide((total * 10_000).cast("double"), count * 10_000.0)


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clamp a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    if low is not None:
        value = F.when(value < low, low).otherwise(value)
    if high is not None:
        value = F.when(value > high, high).otherwise(value)
    return value


def band(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the zero-based bucket index: the number of thresholds the value meets or exceeds."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), F.lit(0))


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across retries and repartitioning."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
