"""Mergeable summary statistics: ``struct(n, total, m2, low, high)``.

``m2`` is the sum of squared deviations from the mean. Summaries are merged without computing a raw sum
of squares, which would cause catastrophic cancellation for large values with a small variance.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.values import column

_FIELDS = ("n", "total", "m2", "low", "high")


def _summary_struct(*fields: Column) -> Column:
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, _FIELDS, strict=True))
    )


def summarize(value: Column | str) -> Column:
    """Aggregate: summary statistics of a group's values."""
    n = F.count(value)
    return _summary_struct(
        n, F.sum(value), F.var_pop(value) * n, F.min(value), F.max(value)
    )


def summarize_constant(value: Column | str, count: Column | str) -> Column:
    """Return the summary of a single value repeated ``count`` times."""
    value, count = column(value), column(count)
    return _summary_struct(count, value * count, F.lit(0.0), value, value)


def pool(part: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate: merge the partial summaries in a group or window frame, ignoring nulls.

    The between-group sum of squares, ``sum(n * (mean - overall) ** 2)``, equals
    ``sxy(total, mean) - overall * sxy(n, mean)``, and Spark's ``sxy`` is numerically stable.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    part = column(part)
    n = apply_window(F.sum(part["n"]))
    total = apply_window(F.sum(part["total"]))
    sxy_total, sxy_n = (
        apply_window(F.regr_sxy(part[field], mean(part))) for field in ("total", "n")
    )
    m2 = apply_window(F.sum(part["m2"])) + sxy_total - total / n * sxy_n
    return _summary_struct(
        n,
        total,
        m2,
        apply_window(F.min(part["low"])),
        apply_window(F.max(part["high"])),
    )


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two summary columns row by row. ``right`` may be empty."""
    a, b = column(left), column(right)
    n, delta = a["n"] + b["n"], mean(a) - mean(b)
    m2 = a["m2"] + b["m2"] + delta * delta * a["n"] * b["n"] / n
    merged = _summary_struct(
        n,
        a["total"] + b["total"],
        m2,
        F.least(a["low"], b["low"]),
        F.greatest(a["high"], b["high"]),
    )
    return F.when(b["n"] > 0, merged).otherwise(a)


def mean(summary: Column | str) -> Column:
    """Return the mean of the summarized values."""
    summary = column(summary)
    return summary["total"] / summary["n"]


def sample_stddev(summary: Column | str) -> Column:
    """Return the sample standard deviation: null for a single value, exactly 0 for multiple equal values."""
    summary = column(summary)
    m2 = F.when(summary["low"] == summary["high"], 0.0).otherwise(
        F.greatest(summary["m2"], F.lit(0.0))
    )
    return F.when(summary["n"] > 1, F.sqrt(m2 / (summary["n"] - 1)))
