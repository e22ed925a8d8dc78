"""Lag features at exact time offsets.

Unlike row-based lags, these stay correct across gaps: a lag is null unless the timestamp matches exactly.
For duplicate timestamps, the reading that arrived last is used, so lookups never add rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.defaults import YEAR, YEARLY_LAGS
from loadloom.functions.clock import (
    DAY,
    HOUR,
    epoch_days,
    duration_interval,
    epoch_microseconds,
    month_interval,
)
from loadloom.operators.cleaning import latest_per_instant
from loadloom.operators.grids import future_grid, series_extent
from loadloom.operators.skew import (
    repartition_without_coalescing,
    dispatch_by_group_size,
    join_lookup,
    join_summary,
)
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

# Bits needed to hold the number of microseconds in a year.
_PHASE_BITS = 45


def with_lags(
    df: DataFrame,
    history: DataFrame,
    offsets: Mapping[str, Column],
    series: Series = LOAD,
) -> DataFrame:
    """Add a lag column from ``history`` for each ``{name: interval}`` in ``offsets``, using one join per lag."""
    observed = latest_per_instant(
        history.filter(F.col(series.value).isNotNull()), series
    )
    lagged = df
    for name, offset in offsets.items():
        lag_time = F.col(series.time) - offset
        lookup = observed.select(
            *series.keys,
            F.col(series.time).alias("_then"),
            F.col(series.value).alias(name),
        )
        lagged = join_lookup(
            lagged.withColumn("_then", lag_time),
            lookup,
            [*series.keys, "_then"],
            how="left",
            sized_by=df.withColumn("_then", lag_time),
        )
    return lagged.select(*df.columns, *offsets)


def with_monthly_lags(
    history: DataFrame, months: Sequence[int] = (1, 12), series: Series = LOAD
) -> DataFrame:
    """Add ``lag_<n>m``: the value on the same day of the month and time of day, ``n`` months earlier."""
    return with_lags(
        history, history, {f"lag_{n}m": month_interval(n) for n in months}, series
    )


def cycle_and_phase(time_col: str, period: timedelta = YEAR) -> tuple[Column, Column]:
    """Split a timestamp into its cycle (the index of its ``period``) and its phase (the position within it).

    Two timestamps have the same phase if and only if they are a whole number of periods apart.
    """
    if period < DAY or period % DAY:
        raise ValueError(
            f"the period must be a positive number of whole days, got {period}"
        )
    cycle = F.floor(epoch_days(time_col) / period.days)
    return cycle, F.col(time_col) - duration_interval(period) * cycle


def with_seasonal_lags(
    df: DataFrame,
    series: Series = LOAD,
    period: timedelta = YEAR,
    names: Sequence[str] = YEARLY_LAGS,
    has_repeats: bool = True,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the series' values from one, two, ... periods earlier as the columns ``names``.

    A row and all of its lags share a phase, so one shuffle by phase replaces a join per lag and distributes
    even the largest series across all tasks. Rows with a null value get lags but are never a lag source.
    Only a heavily duplicated timestamp can skew a phase; ``has_repeats=False`` skips skew detection,
    and ``sized_by`` provides a cheaper DataFrame to run it on.

    The rows of a series stay contiguous within a partition, so later steps can process them in batches.
    """
    cycle, phase = cycle_and_phase(series.time, period)
    keys = ["_phase", *series.keys]
    # Spark sorts on a prefix of the first key, so encode both the series and the phase in one number.
    phase = F.shiftleft(F.xxhash64(*series.keys), _PHASE_BITS).bitwiseXOR(
        epoch_microseconds(phase)
    )
    is_lag_source = F.col(series.value).isNotNull() & F.col(series.time).isNotNull()
    latest_value = F.max_by(series.value, F.when(is_lag_source, series.recency))

    def build_lag_cols(agg_expr: Column) -> dict[str, Column]:
        phase_window = Window.partitionBy(*keys).orderBy("_cycle")
        return {
            name: agg_expr.over(phase_window.rangeBetween(-lag, -lag))
            for lag, name in enumerate(names, 1)
        }

    def handle_regular(subset: DataFrame) -> DataFrame:
        return subset.withColumns(build_lag_cols(latest_value))

    def handle_skewed(subset: DataFrame) -> DataFrame:
        deduplicated = subset.groupBy(*keys, "_cycle").agg(
            latest_value.alias("_latest")
        )
        deduplicated = deduplicated.withColumns(build_lag_cols(F.max("_latest"))).drop(
            "_latest"
        )
        return join_summary(subset, deduplicated, [*keys, "_cycle"], "left")

    keyed_df = df.drop(*names).withColumns({"_cycle": cycle, "_phase": phase})
    sizing_df = None if sized_by is None else sized_by.withColumn("_phase", phase)
    lagged = (
        dispatch_by_group_size(keyed_df, keys, handle_regular, handle_skewed, sizing_df)
        if has_repeats
        else handle_regular(keyed_df)
    )
    return lagged.drop("_cycle", "_phase")


def with_seasonal_lags_from(
    points: DataFrame, history: DataFrame, series: Series = LOAD
) -> DataFrame:
    """Add yearly lags to arbitrary points in time, using only values from ``history``."""
    observed = history.select(
        *series.instant,
        F.col(series.value).alias("_known"),
        series.recency.alias("_recency"),
    )
    combined = points.withColumn("_wanted", F.lit(True)).unionByName(
        observed, allowMissingColumns=True
    )
    lagged = with_seasonal_lags(
        combined, replace(series, value="_known", arrival=("_recency",))
    )
    return lagged.filter("_wanted").select(*points.columns, *YEARLY_LAGS)


def future_with_lags(
    history: DataFrame, horizon: timedelta, series: Series = LOAD
) -> DataFrame:
    """Build the hourly :func:`~loadloom.operators.grids.future_grid` for a history, with yearly lags for each step.

    A reading's offset from the end of its series determines which steps use it as a lag, so no lookup
    or sort is needed, and unused readings are never shuffled.
    """
    extent = checkpoint(series_extent(history, series))
    timestamp = F.col(series.time)
    series_key = F.struct(*series.keys).alias("_series")
    cutoffs = extent.select(
        series_key,
        (F.col("last_ts") - duration_interval(len(YEARLY_LAGS) * YEAR)).alias(
            "_earliest"
        ),
    )
    observed = history.filter(F.col(series.value).isNotNull()).select(
        *dict.fromkeys(series.columns)
    )
    observed = dispatch_by_group_size(
        observed,
        series.instant,
        lambda df: df,
        lambda df: latest_per_instant(df, series),
    )
    observed = observed.select(
        series_key,
        timestamp,
        F.col(series.value).alias("_known"),
        series.recency.alias("_recency"),
    )
    observed = join_summary(
        observed, cutoffs, ["_series"], n_rows=extent.count()
    ).filter(timestamp >= F.col("_earliest"))

    observed = observed.withColumn(
        "_hours", F.floor((timestamp - F.col("_earliest")).cast("long") / HOUR.seconds)
    )
    hours_per_year = YEAR // HOUR
    last_step = horizon // HOUR
    hours = F.col("_hours")
    # Source readings for the oldest lag start at hour 0, and those for each newer lag start a year later.
    first_year = F.greatest(F.ceil((hours - last_step) / hours_per_year), F.lit(0))
    last_year = F.floor(hours / hours_per_year)
    is_lag_source = (first_year <= last_year) & (
        F.col("_earliest") + duration_interval(HOUR) * hours == timestamp
    )
    lags = observed.withColumn(
        "_year", F.explode(F.when(is_lag_source, F.sequence(first_year, last_year)))
    )
    lags = lags.select(
        "_series.*",
        (hours - F.col("_year") * hours_per_year).alias("step_no"),
        "_year",
        "_known",
        "_recency",
    )

    combined = future_grid(extent, horizon, series=series).unionByName(
        lags, allowMissingColumns=True
    )
    lag_cols = (
        F.max_by(
            "_known",
            F.when(F.col("_year") == len(YEARLY_LAGS) - lag, F.col("_recency")),
        ).alias(name)
        for lag, name in enumerate(YEARLY_LAGS, 1)
    )
    step_keys = [*series.keys, "step_no"]
    return (
        repartition_without_coalescing(combined, step_keys)
        .groupBy(*step_keys)
        .agg(F.max(timestamp).alias(series.time), *lag_cols)
    )
