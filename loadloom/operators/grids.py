"""Regular time grids for requested ranges, forecast horizons and gap filling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import HOUR, duration_interval, epoch_hours, hour_start
from loadloom.limits import shuffle_partitions
from loadloom.operators.cleaning import latest_per_instant
from loadloom.operators.skew import repartition_without_coalescing
from loadloom.series import LOAD, Series

_CHUNK_SIZE = 2048


def explode_steps(
    df: DataFrame, n_steps: Column, step_col: str, spread: bool = True
) -> DataFrame:
    """Repeat each row ``n_steps`` times, with a zero-based index in ``step_col``.

    Steps are generated in chunks to avoid building one huge array. With ``spread``, the chunks
    are repartitioned across all tasks first, which helps when a few rows expand into many.
    """
    last_step = F.col("_last")
    chunk_start = F.col("_first")
    chunks = df.withColumn("_last", n_steps.cast("long") - 1).filter(last_step >= 0)
    chunks = chunks.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_step, F.lit(_CHUNK_SIZE)))
    )
    if spread:
        chunks = chunks.repartition(shuffle_partitions(df.sparkSession))
    steps = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _CHUNK_SIZE - 1, last_step))
    )
    return chunks.withColumn(step_col, steps).drop("_first", "_last")


def series_extent(df: DataFrame, series: Series = LOAD) -> DataFrame:
    """Return the ``first_ts`` and ``last_ts`` of each series."""
    return df.groupBy(*series.keys).agg(
        F.min(series.time).alias("first_ts"), F.max(series.time).alias("last_ts")
    )


def future_grid(
    extent: DataFrame, horizon: timedelta, step: timedelta = HOUR, series: Series = LOAD
) -> DataFrame:
    """Generate steps from ``last_ts`` to ``last_ts + horizon``, inclusive, for each series in :func:`series_extent`."""
    steps = explode_steps(extent, F.lit(horizon // step + 1), "step_no")
    timestamp = F.col("last_ts") + duration_interval(step) * F.col("step_no")
    return steps.select(*series.keys, "step_no", timestamp.alias(series.time))


def resample_hourly(readings: DataFrame, series: Series = LOAD) -> DataFrame:
    """Resample each series to one row per clock hour, from its first reading to its last.

    ``n_readings`` counts the hour's deduplicated readings and the value is their mean. In an empty hour the value
    is null, and ``filled_<value>`` is linearly interpolated between the nearest observed hours on either side.
    """
    value = F.col(series.value)
    hours_ahead = F.col("ahead")
    hourly = (
        latest_per_instant(readings, series)
        .groupBy(*series.keys, epoch_hours(series.time).alias("hour"))
        .agg(F.count("*").alias("n_readings"), F.avg(value).alias(series.value))
    )
    # However dense a series is, it has at most one row per calendar hour from here on.
    window = Window.partitionBy(*series.keys).orderBy("hour")
    segments = repartition_without_coalescing(hourly, series.keys).withColumns(
        {
            "length": F.coalesce(F.lead("hour").over(window) - F.col("hour"), F.lit(1)),
            "rise": F.lead(value).over(window) - value,
        }
    )
    is_observed = hours_ahead == 0
    interpolated = value + F.col("rise") * hours_ahead / F.col("length")
    return explode_steps(segments, F.col("length"), "ahead", spread=False).select(
        *series.keys,
        hour_start(F.col("hour") + hours_ahead).alias("hour_start"),
        F.when(is_observed, F.col("n_readings")).otherwise(0).alias("n_readings"),
        F.when(is_observed, value).alias(series.value),
        F.when(is_observed, value)
        .otherwise(interpolated)
        .alias(f"filled_{series.value}"),
    )
