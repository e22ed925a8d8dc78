"""Aggregate error terms over all reading-forecast pairs that share a timestamp.

A timestamp normally has only a few forecasts, so a join enumerates its pairs. For skewed timestamps with
many forecasts, that join would be quadratic. Their readings and forecasts are instead sorted together by
value, and running sums give each forecast its totals over all readings below and above it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import moments
from loadloom.functions.errors import abs_error, error_terms
from loadloom.operators.ordering import make_aggregate_fn, with_running_aggregates
from loadloom.operators.providers import find_skewed_timestamps
from loadloom.operators.skew import join_summary
from loadloom.series import LOAD
from loadloom.sources.scratch import checkpoint

PairingStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def pair_error_terms(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the ``forecasts`` columns with ``error_terms`` that sum to each forecast's totals over all its pairs.

    Both inputs must contain only valid rows, and ``forecasts`` must be deduplicated.
    """

    def join_strategy(readings_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        terms = error_terms("mw", "predicted_mw")
        return (
            readings_df.join(forecasts_df, LOAD.instant)
            .withColumns(terms)
            .select(*forecasts_df.columns, *terms)
        )

    def sort_strategy(readings_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        return _with_summed_error_terms(readings_df, forecasts_df).drop(
            "n_below", "n_above"
        )

    return _dispatch_by_skew(readings, forecasts, join_strategy, sort_strategy)


def baseline_comparison_terms(
    readings: DataFrame, forecasts: DataFrame, rival: str
) -> DataFrame:
    """Like :func:`pair_error_terms`, but compare each forecast against a baseline.

    ``rival`` names the column of ``readings`` that holds the per-timestamp baseline forecast. The terms are
    ``n_scored``, the ``absolute`` and ``rival_absolute`` errors, and ``n_wins``, the number of pairs where
    the forecast's error is strictly lower than the baseline's.
    """

    def join_strategy(readings_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        forecast_error = abs_error("mw", "predicted_mw")
        baseline_error = abs_error("mw", rival)
        terms = {
            "n_scored": F.lit(1),
            "absolute": forecast_error,
            "rival_absolute": baseline_error,
            "n_wins": (forecast_error < baseline_error).cast("long"),
        }
        return (
            readings_df.join(forecasts_df, LOAD.instant)
            .withColumns(terms)
            .select(*forecasts_df.columns, *terms)
        )

    def sort_strategy(readings_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        # A forecast has a lower error than the baseline for readings on its side of the midpoint between the two.
        with_baseline_df = join_summary(
            forecasts_df,
            readings_df.groupBy(*LOAD.instant).agg(F.max(rival).alias(rival)),
            LOAD.instant,
        )
        forecast = F.col("own")
        baseline = F.col(rival)
        role = F.col("role")
        values_by_role = F.create_map(
            F.lit("own"),
            forecast,
            F.lit("rival"),
            baseline,
            F.lit("midpoint"),
            forecast / 2 + baseline / 2,
        )
        eval_points_df = with_baseline_df.withColumnRenamed("predicted_mw", "own")
        eval_points_df = eval_points_df.select(
            "*", F.explode(values_by_role).alias("role", "predicted_mw")
        )
        win_count = (
            F.when(forecast < baseline, F.col("n_below"))
            .when(forecast > baseline, F.col("n_above"))
            .otherwise(0)
        )
        terms = {
            "n_scored": F.when(role == "own", F.col("n_scored")),
            "absolute": F.when(role == "own", F.col("absolute")),
            "rival_absolute": F.when(role == "rival", F.col("absolute")),
            "n_wins": F.when(role == "midpoint", win_count),
        }
        scored_df = _with_summed_error_terms(readings_df, eval_points_df).withColumns(
            terms | {"predicted_mw": forecast}
        )
        return scored_df.select(*forecasts_df.columns, *terms)

    return _dispatch_by_skew(readings, forecasts, join_strategy, sort_strategy)


def _dispatch_by_skew(
    readings: DataFrame,
    forecasts: DataFrame,
    join_strategy: PairingStrategy,
    sort_strategy: PairingStrategy,
) -> DataFrame:
    """Apply ``sort_strategy`` to skewed timestamps and ``join_strategy`` to the rest. Both count every pair."""
    skewed_keys_df = find_skewed_timestamps(forecasts)
    if skewed_keys_df.isEmpty():
        return join_strategy(readings, forecasts)
    skewed_dfs = (
        join_summary(df, skewed_keys_df, LOAD.instant) for df in (readings, forecasts)
    )
    return join_strategy(
        readings, forecasts.join(skewed_keys_df, LOAD.instant, "left_anti")
    ).unionByName(sort_strategy(*skewed_dfs))


def _with_summed_error_terms(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add each forecast's summed ``error_terms`` and the counts of readings strictly below and above it."""
    value = F.col("predicted_mw")
    reading_count = F.col("times")
    key_cols = [*LOAD.instant, "predicted_mw"]
    values_df = readings.select(
        *LOAD.instant, F.col("mw").alias("predicted_mw"), F.lit(1).alias("times")
    )
    values_df = values_df.unionByName(
        forecasts.select(*key_cols, F.lit(0).alias("times"))
    )
    # |mw - p| and |mw - p| / |mw| are linear in p on either side of mw, with these coefficients.
    coefficients = {
        "count": reading_count,
        "total": reading_count * value,
        "inverse": F.coalesce(F.try_divide(reading_count, F.abs(value)), F.lit(0.0)),
        "sign": reading_count * F.signum(value),
    }
    values_df = checkpoint(
        values_df.groupBy(*key_cols)
        .agg(F.sum(reading_count).alias("times"))
        .withColumns(coefficients)
    )
    timestamp_stats_df = (
        values_df.filter(reading_count > 0)
        .groupBy(*LOAD.instant)
        .agg(
            *(F.sum(name).alias(f"{name}_in_all") for name in coefficients),
            F.sum(F.when(value == 0, reading_count).otherwise(0)).alias("n_zero"),
            moments.pool(moments.summarize_constant(value, reading_count)).alias(
                "actuals"
            ),
        )
    )
    running_sum_cols = {f"{name}_below": name for name in coefficients}
    running_sums_df = with_running_aggregates(
        values_df,
        LOAD.instant,
        ["predicted_mw"],
        make_aggregate_fn(F.sum),
        running_sum_cols,
    )
    running_sums_df = join_summary(
        running_sums_df.fillna(0, list(running_sum_cols)),
        timestamp_stats_df,
        LOAD.instant,
    )

    def sum_above(name: str) -> Column:
        return F.col(f"{name}_in_all") - F.col(f"{name}_below") - F.col(name)

    def sum_abs_errors(slope_col: str, offset_col: str) -> Column:
        error_below = value * F.col(f"{slope_col}_below") - F.col(f"{offset_col}_below")
        return F.greatest(
            error_below + sum_above(offset_col) - value * sum_above(slope_col),
            F.lit(0.0),
        )

    totals_df = running_sums_df.select(
        *key_cols,
        F.col("count_in_all").alias("n_scored"),
        "n_zero",
        F.col("total_in_all").alias("actual"),
        (value * F.col("count_in_all")).alias("predicted"),
        sum_abs_errors("count", "total").alias("absolute"),
        (
            F.col("actuals.m2")
            + F.col("count_in_all") * (moments.mean("actuals") - value) ** 2
        ).alias("squared"),
        sum_abs_errors("inverse", "sign").alias("relative"),
        F.col("count_below").alias("n_below"),
        sum_above("count").alias("n_above"),
    )
    return join_summary(forecasts, totals_df, key_cols)
