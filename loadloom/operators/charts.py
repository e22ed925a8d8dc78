"""Reduce time series of any length to tables small enough to preview or plot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import seconds_between
from loadloom.functions.values import lot
from loadloom.operators.grids import series_extent
from loadloom.operators.ordering import first_rows, last_rows
from loadloom.operators.skew import join_summary
from loadloom.series import LOAD, Series


def head_and_tail(
    readings: DataFrame, count: int = 5, series: Series = LOAD
) -> DataFrame:
    """Return the first and last ``count`` rows of each series, with ``side`` and an ascending ``row_no``."""
    head = first_rows(readings, series.keys, series.order, count, "row_no").withColumn(
        "side", F.lit("head")
    )
    tail = last_rows(readings, series.keys, series.order, count, "row_no").withColumn(
        "side", F.lit("tail")
    )
    return head.unionByName(tail)


def downsample(
    readings: DataFrame, buckets: int = 1500, series: Series = LOAD
) -> DataFrame:
    """Split each series into equal time buckets and keep the first, last, minimum and maximum value of each.

    A line through these points looks like the full series at a width of ``buckets`` pixels.
    """
    time = F.col(series.time)
    value = F.col(series.value)
    with_extent = join_summary(readings, series_extent(readings, series), series.keys)
    elapsed = seconds_between("first_ts", time)
    span = seconds_between("first_ts", "last_ts")
    raw_bucket = F.when(span == 0, 0).otherwise(
        F.call_function("div", elapsed * buckets, span)
    )
    bucket = F.least(raw_bucket, F.lit(buckets - 1))
    sort_key = F.struct(*series.order)
    return with_extent.groupBy(*series.keys, bucket.cast("int").alias("bucket_no")).agg(
        F.count("*").alias("n_readings"),
        F.min_by(value, sort_key).alias(f"first_{series.value}"),
        F.max_by(value, sort_key).alias(f"last_{series.value}"),
        F.min(value).alias(f"min_{series.value}"),
        F.min_by(time, F.struct(value, time)).alias("min_ts"),
        F.max(value).alias(f"max_{series.value}"),
        F.min_by(time, F.struct(-value, time)).alias("max_ts"),
    )


def sample_per_series(
    readings: DataFrame, size: int = 500, seed: int = 0, series: Series = LOAD
) -> DataFrame:
    """Sample ``size`` readings from each series without replacement. Shorter series are returned in full.

    Each reading's identity is hashed to a pseudorandom value and the lowest values are selected, so the sample does
    not depend on the table's physical layout. ``sample_no`` is in time order, and ``weight`` is the number of readings
    each row represents.
    """
    row_counts = readings.groupBy(*series.keys).agg(F.count("*").alias("n_rows"))
    candidates = join_summary(readings, row_counts, series.keys).withColumn(
        "lot", lot(F.lit(seed), *series.arrival)
    )
    # Prefilter to about this many rows per series. The probability of keeping fewer than `size` is below exp(-100).
    expected_candidates = 2 * size + 200
    candidates = candidates.filter(
        F.col("lot") <= expected_candidates / F.col("n_rows")
    )
    sampled = first_rows(candidates, series.keys, ["lot", *series.arrival], size)
    return sampled.select(
        *series.keys,
        F.row_number()
        .over(Window.partitionBy(*series.keys).orderBy(*series.order))
        .alias("sample_no"),
        (F.col("n_rows") / F.least("n_rows", F.lit(size))).alias("weight"),
        *series.arrival,
        series.time,
        series.value,
    )
