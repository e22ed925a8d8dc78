"""Sessionize readings into episodes with gaps of at most one hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import HOUR, duration_interval, epoch_hours
from loadloom.series import LOAD, Series


def hourly_spans(readings: DataFrame, series: Series = LOAD) -> DataFrame:
    """Aggregate each non-empty clock hour into a span: ``first_ts``, ``last_ts``, ``n_readings`` and the minimum value.

    Readings in the same hour always share an episode, so this shrinks a dense series without changing its episodes.
    """
    spans = readings.groupBy(*series.keys, epoch_hours(series.time).alias("hour")).agg(
        F.min(series.time).alias("first_ts"),
        F.max(series.time).alias("last_ts"),
        F.count("*").alias("n_readings"),
        F.min(series.value).alias(f"min_{series.value}"),
    )
    return spans.drop("hour")


def merge_spans(spans: DataFrame, series: Series = LOAD) -> DataFrame:
    """Merge spans that overlap or are at most an hour apart into episodes, which can be merged again as spans."""
    window = Window.partitionBy(*series.keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.col("first_ts") > max_previous_end + duration_interval(HOUR)
    )
    numbered = flagged.withColumn("episode", F.count_if("opens").over(window))
    episodes = numbered.groupBy(*series.keys, "episode").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.min(f"min_{series.value}").alias(f"min_{series.value}"),
    )
    return episodes.drop("episode")
