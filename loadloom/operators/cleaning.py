"""Filter out invalid readings and outliers, and deduplicate by timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.defaults import OUTLIER_FLOOR_MW
from loadloom.functions.values import finite_or_null, is_finite
from loadloom.operators.skew import aggregate_high_cardinality
from loadloom.series import LOAD, Series


def is_usable(series: Series = LOAD) -> Column:
    """Return a predicate for readings with a non-null timestamp and a finite value."""
    return F.col(series.time).isNotNull() & is_finite(series.value)


def is_clean(floor: float = OUTLIER_FLOOR_MW, series: Series = LOAD) -> Column:
    """Return a predicate for usable readings strictly above the outlier floor."""
    return is_usable(series) & (F.col(series.value) > floor)


def timed(readings: DataFrame, series: Series = LOAD) -> DataFrame:
    """Drop readings with a null timestamp and replace non-finite values with null."""
    return readings.filter(F.col(series.time).isNotNull()).withColumn(
        series.value, finite_or_null(series.value)
    )


def usable(readings: DataFrame, series: Series = LOAD) -> DataFrame:
    """Return the readings with a non-null timestamp and a finite value."""
    return readings.filter(is_usable(series))


def clean(
    readings: DataFrame, floor: float = OUTLIER_FLOOR_MW, series: Series = LOAD
) -> DataFrame:
    """Return the usable readings strictly above the outlier floor."""
    return readings.filter(is_clean(floor, series))


def filter_below_floor(
    readings: DataFrame, floor: float = OUTLIER_FLOOR_MW, series: Series = LOAD
) -> DataFrame:
    """Return finite readings strictly below the floor. Like :func:`clean`, this excludes the floor itself."""
    return readings.filter(is_finite(series.value) & (F.col(series.value) < floor))


def latest_per_instant(
    readings: DataFrame, series: Series = LOAD, also: tuple[Column, ...] = ()
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the reading that arrived last.

    ``also`` adds aggregates computed over all readings at that timestamp.
    """
    latest_cols = (
        F.max_by(name, series.recency).alias(name)
        for name in (*series.arrival, series.value)
    )
    return aggregate_high_cardinality(readings, series.instant, [*latest_cols, *also])
