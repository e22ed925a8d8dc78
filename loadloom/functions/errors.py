"""Per-row forecast errors and aggregate error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.values import column


def abs_error(actual: Column | str, predicted: Column | str) -> Column:
    """Return the absolute error."""
    return F.abs(column(actual) - column(predicted))


def rel_error(actual: Column | str, predicted: Column | str) -> Column:
    """Return the absolute error relative to the actual value, or null where the actual is 0."""
    return F.try_divide(abs_error(actual, predicted), F.abs(actual))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Aggregate: root mean squared error over rows where both values are non-null."""
    error = abs_error(actual, predicted)
    return F.sqrt(F.avg(error * error))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Aggregate: mean absolute error over rows where both values are non-null."""
    return F.avg(abs_error(actual, predicted))


def error_terms(actual: Column | str, predicted: Column | str) -> dict[str, Column]:
    """Return the per-row terms for :func:`scores_from_terms`. They are additive across any grouping."""
    error = abs_error(actual, predicted)
    return {
        "n_scored": F.lit(1).cast("long"),
        "n_zero": (column(actual) == 0).cast("long"),
        "actual": column(actual),
        "predicted": column(predicted),
        "absolute": error,
        "squared": error * error,
        "relative": rel_error(actual, predicted),
    }


def scores_from_terms(*names: str, **aliases: str) -> list[Column]:
    """Aggregate :func:`error_terms` into the metrics in ``names``, followed by any given as ``alias=metric``.

    Available metrics are ``n_scored``, ``mean_actual``, ``mean_predicted``, ``mse``, ``rmse``, ``mae``, ``mape`` in
    percent, and ``n_zero``, the number of zero actuals excluded from MAPE.
    """
    n_scored = F.sum("n_scored")
    n_zero = F.sum("n_zero")
    metrics = {
        "n_scored": n_scored,
        "n_zero": n_zero,
        "mean_actual": F.sum("actual") / n_scored,
        "mean_predicted": F.sum("predicted") / n_scored,
        "mse": F.sum("squared") / n_scored,
        "rmse": F.sqrt(F.sum("squared") / n_scored),
        "mae": F.sum("absolute") / n_scored,
        "mape": 100 * F.try_divide(F.sum("relative"), n_scored - n_zero),
    }
    return [metrics[name].alias(name) for name in names] + [
        metrics[name].alias(alias) for alias, name in aliases.items()
    ]
