"""Rolling statistics over time-based windows rather than row-based ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.defaults import FRAME_SIZES
from loadloom.functions import moments
from loadloom.functions.clock import date_of, epoch_hours, hour_start, seconds_between
from loadloom.limits import SPARSE_DAY_ROWS
from loadloom.operators.ordering import make_aggregate_fn, with_running_aggregates
from loadloom.operators.skew import (
    repartition_without_coalescing,
    join_lookup,
    join_summary,
)
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

_STATISTICS = ("count", "mean", "std", "max", "min")
_MICROS_PER_HOUR = 3_600_000_000


def with_time_windows(
    readings: DataFrame, hours: Sequence[int] = FRAME_SIZES, series: Series = LOAD
) -> DataFrame:
    """Add ``count_N, mean_N, std_N, max_N, min_N`` over the last N hours to usable readings.

    A window excludes its start and includes every reading at the current row's timestamp. Spark recomputes a
    sliding window for each row, which is cheap for hourly meters but quadratic for meters that
    report every second, so series with a dense day use a plan that is linear in their size.
    """
    offset = (seconds_between(hour_start("_hour"), series.time) * 1_000_000).cast(
        "long"
    )
    df = readings.withColumn("_hour", epoch_hours(series.time)).withColumn(
        "_offset", offset
    )
    output_cols = [
        *readings.columns,
        *(f"{statistic}_{n}" for statistic in _STATISTICS for n in hours),
    ]

    daily_counts = readings.groupBy(*series.keys, date_of(series.time)).count()
    dense_days = daily_counts.filter(
        F.col("count") > SPARSE_DAY_ROWS.of(readings.sparkSession)
    )
    dense_series = checkpoint(
        dense_days.select(*series.keys, F.lit(True).alias("_dense")).distinct()
    )
    if dense_series.isEmpty():
        return _aggregate_sliding_windows(df, hours, series).select(*output_cols)

    df = join_summary(df, dense_series, series.keys, "left")
    sparse_df = _aggregate_sliding_windows(
        df.filter(F.col("_dense").isNull()), hours, series
    )
    dense_df = _merge_partial_aggregates(df.filter("_dense"), hours, series)
    return sparse_df.select(*output_cols).unionByName(dense_df.select(*output_cols))


def _aggregate_sliding_windows(
    df: DataFrame, hours: Sequence[int], series: Series
) -> DataFrame:
    window = Window.partitionBy(*series.keys).orderBy("_micros")
    aggregates = zip(
        _STATISTICS, (F.count, F.avg, F.stddev_samp, F.max, F.min), strict=True
    )
    df = repartition_without_coalescing(
        df.withColumn("_micros", F.col("_hour") * _MICROS_PER_HOUR + F.col("_offset")),
        series.keys,
    )
    return df.withColumns(
        {
            f"{statistic}_{n}": agg_fn(series.value).over(
                window.rangeBetween(1 - n * _MICROS_PER_HOUR, 0)
            )
            for statistic, agg_fn in aggregates
            for n in hours
        }
    )


def _merge_partial_aggregates(
    df: DataFrame, hours: Sequence[int], series: Series
) -> DataFrame:
    """Compute each window by merging the aggregates of its partial first hour, whole hours and partial last hour."""
    hour_keys = ["_hour", *series.keys]
    partials = checkpoint(_summarize_partial_hours(df, series))
    frames = _with_lagged_tails(partials, hours, series).join(
        _summarize_whole_hours(partials, hours, series), hour_keys
    )
    frames = frames.withColumns(
        {f"frame_{n}": moments.merge("head", f"whole_{n}") for n in hours}
    )
    frames = frames.withColumns(
        {f"frame_{n}": moments.merge(f"frame_{n}", f"tail_{n}") for n in hours}
    )

    stat_cols = []
    for n in hours:
        frame = F.col(f"frame_{n}")
        values = (
            frame["n"],
            moments.mean(frame),
            moments.sample_stddev(frame),
            frame["high"],
            frame["low"],
        )
        stat_cols += [
            value.alias(f"{name}_{n}")
            for name, value in zip(_STATISTICS, values, strict=True)
        ]
    return join_lookup(
        df, frames.select(*hour_keys, "_offset", *stat_cols), [*hour_keys, "_offset"]
    )


def _summarize_partial_hours(df: DataFrame, series: Series) -> DataFrame:
    """Compute each timestamp's inclusive prefix (``head``) and suffix (``tail``) aggregates within its hour."""
    hour_keys = ["_hour", *series.keys]
    partials = df.groupBy(*hour_keys, "_offset").agg(
        moments.summarize(series.value).alias("part")
    )
    partials = with_running_aggregates(
        partials, hour_keys, ["_offset"], moments.pool, {"head": "part"}, sized_by=df
    )
    partials = with_running_aggregates(
        partials,
        hour_keys,
        [F.desc("_offset")],
        moments.pool,
        {"tail": "part"},
        sized_by=df,
    )
    return partials.withColumns(
        {side: moments.merge("part", side) for side in ("head", "tail")}
    )


def _summarize_whole_hours(
    partials: DataFrame, hours: Sequence[int], series: Series
) -> DataFrame:
    """Aggregate the N - 1 hours preceding each hour. A series has at most one row per calendar hour."""
    first_of_hour = partials.filter(F.col("head.n") == F.col("part.n"))
    window = Window.partitionBy(*series.keys).orderBy("_hour")
    null_summary = F.lit(None).cast(partials.schema["tail"].dataType)
    whole_hour_cols = (
        (
            moments.pool("tail", window.rangeBetween(1 - n, -1))
            if n > 1
            else null_summary
        ).alias(f"whole_{n}")
        for n in hours
    )
    return first_of_hour.select("_hour", *series.keys, *whole_hour_cols)


def _with_lagged_tails(
    partials: DataFrame, hours: Sequence[int], series: Series
) -> DataFrame:
    """Return each timestamp's ``head`` and the ``tail`` covering the partial first hour of each N-hour window.

    Every tail is copied N hours ahead. Among the copies after a timestamp in that hour, the nearest has the
    highest count, so a running maximum finds it. Tails that start exactly on the hour are never needed.
    """
    shift = F.col("shift")
    hour_keys = ["_hour", *series.keys]
    shifts = F.when(F.col("_offset") > 0, F.lit([0, *hours])).otherwise(F.lit([0]))
    shifted = partials.withColumn("shift", F.explode(shifts)).withColumn(
        "_hour", F.col("_hour") + shift
    )
    shifted = shifted.select(
        *hour_keys,
        "_offset",
        shift,
        F.when(shift == 0, F.col("head")).alias("head"),
        *(F.when(shift == n, F.col("tail")).alias(f"copy_{n}") for n in hours),
    )
    tail_cols = {f"tail_{n}": f"copy_{n}" for n in hours}
    return with_running_aggregates(
        shifted,
        hour_keys,
        [F.desc("_offset"), shift],
        make_aggregate_fn(F.max),
        tail_cols,
    ).filter(shift == 0)
