"""Outlier detection from per-series statistics, for cases where a single fixed threshold does not fit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import moments
from loadloom.operators.distributions import value_counts
from loadloom.operators.rolling import with_rolling
from loadloom.operators.skew import join_summary
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint


def find_rolling_anomalies(
    readings: DataFrame,
    window_size: int = 24,
    z_threshold: float = 3.0,
    series: Series = LOAD,
) -> DataFrame:
    """Return readings whose absolute z-score against the preceding ``window_size`` rows exceeds ``z_threshold``."""
    rolling_df = with_rolling(
        readings, series, [window_size], ["mean", "std"], include_current=False
    )
    rolling_df = rolling_df.withColumnsRenamed(
        {f"mean_{window_size}": "past_mean", f"std_{window_size}": "past_std"}
    )
    z_score = F.try_divide(F.col(series.value) - F.col("past_mean"), "past_std")
    return rolling_df.withColumn("z_score", z_score).filter(
        F.abs("z_score") > z_threshold
    )


def clipping_limits(
    readings: DataFrame, z_threshold: float = 3.0, series: Series = LOAD
) -> DataFrame:
    """Sigma-clip each series until no value is more than ``z_threshold`` standard deviations from the mean.

    Returns ``n_rounds`` (the number of iterations that dropped values), ``n_kept``, ``n_dropped``, and the ``low``,
    ``high`` and ``mean`` of the remaining values. Each iteration is one aggregation over the value counts of the
    series that have not yet converged.
    """
    if z_threshold < 1:
        raise ValueError("clipping at less than one deviation could drop every value")
    keys, stats = series.keys, F.col("kept")
    counts = value_counts(readings, keys, series.value)
    stats_agg = moments.pool(moments.summarize_constant(series.value, "times")).alias(
        "kept"
    )

    def is_outlier(value):
        has_variance = stats["low"] < stats["high"]
        return has_variance & (
            F.abs(value - moments.mean(stats))
            > z_threshold * moments.sample_stddev(stats)
        )

    state = counts.groupBy(*keys).agg(
        F.sum("times").alias("n_values"), F.lit(0).alias("n_rounds"), stats_agg
    )
    state = checkpoint(state)
    has_outliers = is_outlier(stats["low"]) | is_outlier(stats["high"])
    while not state.filter(has_outliers).isEmpty():
        value = F.col(series.value)
        inliers = join_summary(counts, state.filter(has_outliers), keys).filter(
            value.between(stats["low"], stats["high"]) & ~is_outlier(value)
        )
        clipped = inliers.groupBy(
            *keys, "n_values", (F.col("n_rounds") + 1).alias("n_rounds")
        ).agg(stats_agg)
        state = checkpoint(
            state.filter(~has_outliers).unionByName(clipped).hint("rebalance")
        )

    return state.select(
        *keys,
        "n_rounds",
        stats["n"].alias("n_kept"),
        (F.col("n_values") - stats["n"]).alias("n_dropped"),
        stats["low"].alias(f"low_{series.value}"),
        stats["high"].alias(f"high_{series.value}"),
        moments.mean(stats).alias(f"mean_{series.value}"),
    )
