"""Deduplicate and classify provider forecasts, and join them to actual load readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import month_interval
from loadloom.functions.values import lot
from loadloom.limits import PAIRED_FORECASTS
from loadloom.operators.cleaning import usable
from loadloom.operators.grids import explode_steps
from loadloom.operators.skew import repartition_without_coalescing, join_summary
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

FORECASTS = Series(value="predicted_mw", arrival=("forecast_id",))

# Forecasts less than three months ahead are short-term, those more than two years ahead long-term.
_SHORT_MONTHS, _LONG_MONTHS = 3, 24
# Expected number of sampled forecasts for a timestamp at the skew threshold. Determines the sampling fraction.
_EXPECTED_SAMPLE_HITS = 10


def deduplicate_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct forecasts that have a timestamp and a finite value, keeping ``provider`` and ``extra_cols``."""
    return (
        usable(forecasts, FORECASTS)
        .select(*FORECASTS.columns, "provider", *extra_cols)
        .distinct()
    )


def find_skewed_timestamps(forecasts: DataFrame) -> DataFrame:
    """Return the (zone, timestamp) keys with more than roughly ``PAIRED_FORECASTS`` forecasts.

    Counts are estimated from a sample and are only used to choose a plan.
    """
    threshold = PAIRED_FORECASTS.of(forecasts.sparkSession)
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
    sample_counts = (
        forecasts.filter(lot("forecast_id") <= fraction).groupBy(*LOAD.instant).count()
    )
    return checkpoint(
        sample_counts.filter(F.col("count") > threshold * fraction).drop("count")
    )


def join_forecasts(
    readings: DataFrame, forecasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join readings to the output of :func:`deduplicate_forecasts` on zone and timestamp.

    Adaptive execution splits keys with many readings. However, it detects skew by input bytes and would leave all
    pairs of a key with many forecasts in one task, so those keys go through :func:`tiled_join`.
    """
    forecasts = deduplicate_forecasts(forecasts)
    hot_keys = find_skewed_timestamps(forecasts)
    if hot_keys.isEmpty():
        return readings.join(forecasts, LOAD.instant, how)
    actual, predicted = (
        df.join(hot_keys, LOAD.instant, "left_anti") for df in (readings, forecasts)
    )
    skewed_sides = (
        join_summary(df, hot_keys, LOAD.instant) for df in (readings, forecasts)
    )
    return actual.join(predicted, LOAD.instant, how).unionByName(
        tiled_join(*skewed_sides)
    )


def tiled_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on zone and timestamp, salting both sides to spread each key's pairs across tasks.

    For each key, both sides are hashed into buckets of about ``PAIRED_FORECASTS`` rows. Each bucket is replicated
    once per bucket of the other side, so every pair of buckets (a tile) has its own join key.
    """
    n_buckets = F.ceil(F.count("*") / PAIRED_FORECASTS.of(left.sparkSession))
    grid_sizes = left.groupBy(*LOAD.instant).agg(n_buckets.alias("_rows"))
    grid_sizes = checkpoint(
        grid_sizes.join(
            right.groupBy(*LOAD.instant).agg(n_buckets.alias("_columns")), LOAD.instant
        )
    )
    tile_keys = [*LOAD.instant, "_row", "_column"]
    n_grids = grid_sizes.count()

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s"))
        salted = join_summary(df, grid_sizes, LOAD.instant, n_rows=n_grids).withColumn(
            salt_col, salt
        )
        return repartition_without_coalescing(
            explode_steps(salted, F.col(f"{replica_col}s"), replica_col).drop(
                "_rows", "_columns"
            ),
            tile_keys,
        )

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row").hint("merge"), tile_keys)
        .drop(*tile_keys[-2:])
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest usable forecast issued before each timestamp, per zone and across all providers.

    Ties are broken by the highest ``forecast_id``.
    """
    sort_key = F.struct("issued_at", "forecast_id", "predicted_mw")
    eligible = usable(forecasts, FORECASTS).filter(F.col("issued_at") < F.col("ts"))
    latest = eligible.groupBy(*LOAD.instant).agg(F.max(sort_key).alias("latest"))
    return latest.select(*LOAD.instant, "latest.forecast_id", "latest.predicted_mw")


def classify_horizon() -> Column:
    """Classify the forecast horizon as short, medium, long, after the fact or unknown."""
    issued_at, ts = F.col("issued_at"), F.col("ts")
    return (
        F.when(issued_at.isNull(), "unknown")
        .when(issued_at >= ts, "after_the_fact")
        .when(ts < issued_at + month_interval(_SHORT_MONTHS), "short")
        .when(ts > issued_at + month_interval(_LONG_MONTHS), "long")
        .otherwise("medium")
    )
