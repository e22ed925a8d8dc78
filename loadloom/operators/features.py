"""Feature sets for the forecasting models."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.defaults import FRAME_SIZES, HORIZON, YEAR, YEARLY_LAGS
from loadloom.functions.calendar import CALENDAR_PARTS, calendar_parts
from loadloom.functions.clock import epoch_days
from loadloom.operators.cleaning import latest_per_instant
from loadloom.operators.grids import future_grid, series_extent
from loadloom.operators.lags import (
    future_with_lags,
    with_seasonal_lags,
    with_seasonal_lags_from,
)
from loadloom.operators.rolling import with_rolling
from loadloom.operators.skew import split_by_bloom_filter
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

# Model inputs. Order matters: a tree breaks ties between equally good splits by taking the earlier feature.
CALENDAR_FEATURES = ("dayofyear", "hour", "dayofweek", "quarter", "month", "year")
YEARLY_FEATURES = (*CALENDAR_FEATURES, *YEARLY_LAGS)
# All features available when forecasting up to a year ahead.
YEAR_AHEAD_FEATURES = (*CALENDAR_PARTS, *YEARLY_LAGS)
RECENT_FEATURES = (
    "lag_6",
    "lag_24",
    *(
        f"{statistic}_{size}"
        for statistic in ("mean", "std", "max", "min")
        for size in FRAME_SIZES
    ),
)
ROLLING_FEATURES = (*CALENDAR_PARTS, *RECENT_FEATURES)


def validate_features(features: Sequence[str], available: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``features`` is empty, has duplicates or includes a feature not in ``available``."""
    if not features or len(set(features) & set(available)) < len(features):
        raise ValueError(
            f"choose distinct features from {', '.join(available)}; got {', '.join(features)}"
        )


def with_calendar(df: DataFrame, series: Series = LOAD) -> DataFrame:
    """Add or overwrite the eight calendar features."""
    return df.withColumns(calendar_parts(series.time))


def with_yearly_features(history: DataFrame, series: Series = LOAD) -> DataFrame:
    """Add yearly lags and calendar features."""
    return with_calendar(with_seasonal_lags(history, series), series)


def with_yearly_features_from(
    points: DataFrame, history: DataFrame, series: Series = LOAD
) -> DataFrame:
    """Compute and checkpoint yearly features for a few points in time, given a much larger history.

    Before the lookup, a Bloom filter prunes the history to the days and within-hour offsets that the lags need.
    Pruned rows are never shuffled.
    """
    points = checkpoint(points)
    time_keys = {
        "_day": epoch_days(series.time),
        "_minute": F.minute(series.time),
        "_second": F.second(series.time),
    }
    lag_days = F.explode(
        F.array(
            *(F.col("_day") - lag * YEAR.days for lag, _ in enumerate(YEARLY_LAGS, 1))
        )
    )
    lookup_keys_df = (
        points.withColumns(time_keys)
        .select(*series.keys, *time_keys)
        .withColumn("_day", lag_days)
    )
    pruned_history, _ = split_by_bloom_filter(
        history.withColumns(time_keys), lookup_keys_df, lookup_keys_df.columns
    )
    return with_calendar(
        checkpoint(with_seasonal_lags_from(points, pruned_history, series)), series
    )


def with_rolling_features(df: DataFrame, series: Series = LOAD) -> DataFrame:
    """Add row lags, rolling statistics that include the current row, and calendar features."""
    return with_calendar(with_rolling(df, series), series)


def build_past_only_features(history: DataFrame, series: Series = LOAD) -> DataFrame:
    """Build calendar features, plus lags and rolling statistics of preceding rows only, for each timestamp.

    Readings are deduplicated first, since a resent reading would leak a row's own value into its features.
    """
    deduplicated = latest_per_instant(history, series)
    return with_calendar(
        with_rolling(deduplicated, series, include_current=False, sized_by=history),
        series,
    )


def validate_horizon(horizon: timedelta) -> None:
    """Raise ``ValueError`` if the horizon is negative or so long that the shortest lag would need future data."""
    if not timedelta(0) <= horizon <= YEAR:
        raise ValueError(
            f"the horizon must lie between 0 and the shortest lag of {YEAR.days} days, got {horizon}"
        )


def history_and_future(
    history: DataFrame, horizon: timedelta = HORIZON, series: Series = LOAD
) -> DataFrame:
    """Append hourly future rows with null values, flagged ``is_future``, to the history and add yearly features."""
    validate_horizon(horizon)
    future = future_grid(
        checkpoint(series_extent(history, series)), horizon, series=series
    ).drop("step_no")
    combined = history.withColumn("is_future", F.lit(False)).unionByName(
        future.withColumn("is_future", F.lit(True)), allowMissingColumns=True
    )
    return with_yearly_features(combined, series)


def future_rows(
    history: DataFrame, horizon: timedelta = HORIZON, series: Series = LOAD
) -> DataFrame:
    """Return only the hourly future rows, with ``step_no`` and yearly features."""
    validate_horizon(horizon)
    return with_calendar(checkpoint(future_with_lags(history, horizon, series)), series)
