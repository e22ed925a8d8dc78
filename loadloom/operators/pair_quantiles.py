"""Error quantiles over all reading-forecast pairs that share a zone and timestamp."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.errors import abs_error
from loadloom.operators.distributions import exact_quantiles, approx_quantiles
from loadloom.operators.ordering import with_group_position
from loadloom.operators.providers import FORECASTS, find_skewed_timestamps, tiled_join
from loadloom.operators.skew import broadcast_if_small, join_summary
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint


def pair_error_quantiles(
    readings: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute absolute error quantiles and exact ``n_pairs`` and ``max_error``, grouped by the forecasts' ``keys``.

    ``quantiles`` maps output column names to probabilities. The rank of each quantile is off by at most ``rank_error``
    times the number of pairs. Both inputs must contain only usable rows, and forecasts must be deduplicated.

    Pairs are normally joined and aggregated into a quantile sketch. For skewed timestamps, each side is first
    compressed to a bounded number of weighted values, and only those are joined.
    """
    keys, error = list(keys), abs_error("mw", "predicted_mw").alias("error")

    def compute_errors(df: DataFrame) -> DataFrame:
        return readings.join(df, LOAD.instant).select(*keys, error)

    def select_output(df: DataFrame) -> DataFrame:
        return df.select(
            *keys,
            F.col("n_values").alias("n_pairs"),
            *quantiles,
            F.col("highest").alias("max_error")
        )

    def estimate_quantiles(df: DataFrame) -> DataFrame:
        return select_output(
            approx_quantiles(
                compute_errors(df), keys, "error", quantiles, rank_error / 2
            )
        )

    hot_keys = find_skewed_timestamps(forecasts)
    if hot_keys.isEmpty():
        return estimate_quantiles(forecasts)

    max_buckets = math.ceil(2 / rank_error)
    actual = _build_quantile_sketch(
        join_summary(readings, hot_keys, LOAD.instant), LOAD, [], max_buckets, "actual"
    )
    predicted = _build_quantile_sketch(
        join_summary(forecasts, hot_keys, LOAD.instant),
        FORECASTS,
        keys,
        max_buckets,
        "predicted",
    )
    max_error = F.greatest(
        F.col("actual.high") - F.col("predicted.low"),
        F.col("predicted.high") - F.col("actual.low"),
    )
    weight = F.col("actual.times") * F.col("predicted.times")
    skewed_errors = tiled_join(actual, predicted).select(
        *keys, error, weight.alias("times"), max_error.alias("highest")
    )

    # The approximate sketch does not support weights, so groups with a skewed timestamp use exact weighted
    # quantiles, which also include their non-skewed pairs.
    skewed_groups = broadcast_if_small(predicted.select(*keys).distinct())
    regular_errors = compute_errors(
        forecasts.join(skewed_groups, keys, "left_semi").join(
            hot_keys, LOAD.instant, "left_anti"
        )
    )
    errors = skewed_errors.unionByName(
        regular_errors.withColumns({"times": F.lit(1), "highest": F.col("error")})
    )
    max_error_agg = F.max("highest").alias("highest")
    counts = checkpoint(
        errors.groupBy(*keys, "error").agg(F.sum("times").alias("times"), max_error_agg)
    )
    skewed_quantiles = exact_quantiles(counts, keys, "error", quantiles).join(
        counts.groupBy(*keys).agg(max_error_agg), keys
    )
    return estimate_quantiles(
        forecasts.join(skewed_groups, keys, "left_anti")
    ).unionByName(select_output(skewed_quantiles))


def _build_quantile_sketch(
    df: DataFrame, series: Series, keys: Sequence[str], max_buckets: int, stats_col: str
) -> DataFrame:
    """Split each timestamp's sorted values into at most ``max_buckets`` buckets, each represented by its middle value.

    The count in any value interval is then off by less than ``1 / max_buckets`` of the total.
    """
    group_cols = list(dict.fromkeys([*series.instant, *keys]))
    value_col = series.value
    numbered = with_group_position(
        df, group_cols, [value_col, *series.arrival], size="n_values"
    )
    bucket_size = F.ceil(F.col("n_values") / max_buckets)
    middle_value = F.max(
        F.when(F.col("pos") % bucket_size <= bucket_size / 2, F.col(value_col))
    )
    stats = F.struct(
        F.count("*").alias("times"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    buckets = numbered.groupBy(
        *group_cols, F.floor(F.col("pos") / bucket_size).alias("run")
    )
    return checkpoint(
        buckets.agg(middle_value.alias(value_col), stats.alias(stats_col)).drop("run")
    )
