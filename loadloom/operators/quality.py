"""Data quality reports on the completeness, arrival order and feature correlations of each series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.defaults import OUTLIER_FLOOR_MW
from loadloom.functions.clock import (
    HOUR,
    epoch_days,
    duration_interval,
    epoch_hours,
    hours_between,
)
from loadloom.functions.values import finite_or_null
from loadloom.operators.cleaning import is_clean
from loadloom.operators.grids import explode_steps
from loadloom.operators.ordering import make_aggregate_fn, with_running_aggregates
from loadloom.operators.skew import broadcast_if_small
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_health(
    readings: DataFrame,
    received_col: str = "received_at",
    floor: float = OUTLIER_FLOOR_MW,
    series: Series = LOAD,
) -> DataFrame:
    """Report each series' time range, maximum delay, and counts of missing, low, duplicate and out-of-order rows.

    A row is out of order if a reading with a later timestamp arrived before it.
    """
    ts = F.col(series.time)
    value = finite_or_null(series.value)
    counts = {
        "n_rows": F.count("*"),
        "n_no_ts": F.count_if(ts.isNull()),
        "n_missing": F.count_if(value.isNull()),
        "n_low": F.count_if(value <= floor),
        "n_repeats": F.greatest(F.count(ts) - 1, F.lit(0)),
        "n_out_of_order": F.count_if(ts < F.col("reached")),
    }
    with_max_ts = with_running_aggregates(
        readings,
        series.keys,
        series.arrival,
        make_aggregate_fn(F.max),
        {"reached": series.time},
    )
    per_timestamp = with_max_ts.groupBy(*series.instant).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(received_col).alias(received_col),
    )
    return per_timestamp.groupBy(*series.keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max(hours_between(ts, received_col)).alias("max_delay_hours"),
    )


def find_gaps(
    readings: DataFrame, floor: float = OUTLIER_FLOOR_MW, series: Series = LOAD
) -> DataFrame:
    """Find gaps longer than an hour between clean readings, counting the dropped readings in each as ``n_dropped``.

    A gap with no dropped readings is an outage; any other gap was at least partly caused by cleaning.
    """
    keys, ts = list(series.keys), F.col(series.time)
    gap_start = F.col("before_ts")
    gap_end = F.col("after_ts")
    is_valid = F.coalesce(is_clean(floor, series), F.lit(False))

    # These gaps cannot fit within a clock hour, so first aggregate each series to one row per hour.
    hourly = readings.filter(is_clean(floor, series)).groupBy(
        *keys, epoch_hours(ts).alias("hour")
    )
    hourly = hourly.agg(F.min(ts).alias("after_ts"), F.max(ts).alias("last_ts"))
    lagged = hourly.withColumn(
        "before_ts", F.lag("last_ts").over(Window.partitionBy(*keys).orderBy("hour"))
    )
    gaps = checkpoint(
        lagged.filter(gap_end > gap_start + duration_interval(HOUR)).select(
            *keys, gap_start, gap_end
        )
    )

    # Join on day so that each dropped timestamp is compared only with the few gaps that overlap its day.
    gap_days = explode_steps(
        gaps, epoch_days(gap_end) - epoch_days(gap_start) + 1, "day", spread=False
    )
    gap_days = broadcast_if_small(
        gap_days.withColumn("day", epoch_days(gap_start) + F.col("day"))
    )
    dropped = (
        readings.filter(ts.isNotNull() & ~is_valid).groupBy(*series.instant).count()
    )
    matched = dropped.withColumn("day", epoch_days(ts)).join(gap_days, [*keys, "day"])
    dropped_in_gaps = matched.filter((ts > gap_start) & (ts < gap_end)).select(
        *gaps.columns, "count"
    )
    return (
        dropped_in_gaps.unionByName(gaps.withColumn("count", F.lit(0)))
        .groupBy(*gaps.columns)
        .agg(
            hours_between(gap_start, gap_end).alias("gap_hours"),
            F.sum("count").alias("n_dropped"),
        )
    )


def estimate_coverage(readings: DataFrame, series: Series = LOAD) -> DataFrame:
    """Count readings (``n_readings``) and estimate distinct timestamps (``n_instants``) per series and year.

    Each series also gets an ``'all'`` row that merges its yearly HyperLogLog sketches, so the readings are
    sketched only once.
    """
    yearly = readings.groupBy(*series.keys, F.year(series.time).alias("year")).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg(F.xxhash64(series.time), _SKETCH_BITS).alias("sketch"),
    )
    labelled = yearly.withColumn(
        "year_label", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    return labelled.groupBy(*series.keys, "year_label").agg(
        F.sum("n_readings").alias("n_readings"),
        F.least(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n_readings")
        ).alias("n_instants"),
    )


def feature_correlations(
    df: DataFrame, features: Sequence[str], series: Series = LOAD
) -> DataFrame:
    """Compute each feature's non-null and null counts and its Pearson correlation with the value, per series.

    The correlation is null if either variable is constant over the rows where the feature is present.
    """
    unpivoted = df.select(
        *series.keys,
        series.value,
        F.posexplode(F.array(*(F.col(name).cast("double") for name in features))).alias(
            "feature_no", "x"
        ),
    )
    x = F.col("x")
    y = F.when(x.isNotNull(), F.col(series.value))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    stats = unpivoted.groupBy(*series.keys, "feature_no").agg(
        F.lit(list(features))[F.col("feature_no")].alias("feature"),
        F.count(x).alias("n_present"),
        F.count_if(x.isNull()).alias("n_missing"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    return stats.drop("feature_no")
