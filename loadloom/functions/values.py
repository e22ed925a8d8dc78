"""Small helpers for numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    """
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def lot(*keys: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(*keys) / 2.0**64 + 0.5
