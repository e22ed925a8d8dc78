"""Profile the load data: data quality, distributions, outliers and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.values import is_finite
from loadloom.operators import charts, distributions, outliers, quality
from loadloom.operators.autocorrelation import autocorrelation
from loadloom.operators.cleaning import clean, timed, usable
from loadloom.operators.features import YEARLY_FEATURES, with_yearly_features
from loadloom.sources.tables import read_readings, read_table


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's time range and counts of missing, low, duplicate and out-of-order readings."""
    return quality.summarize_health(read_table(spark, data_dir, "load_readings"))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each cleaned series, distinguishing outages from gaps introduced by cleaning."""
    return quality.find_gaps(read_readings(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's distinct clean timestamp count, per year and overall, to assess backtest coverage."""
    return quality.estimate_coverage(clean(read_readings(spark, data_dir)))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly-lag model feature's completeness and correlation with the load, per zone."""
    return quality.feature_correlations(
        with_yearly_features(clean(read_readings(spark, data_dir))), YEARLY_FEATURES
    )


def load_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone autocorrelation at lags up to a week and around a year, to choose lags and window sizes."""
    return autocorrelation(clean(read_readings(spark, data_dir)))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finite load values in 500 equal-width bins, for choosing the outlier floor."""
    return distributions.histogram(
        read_readings(spark, data_dir).filter(is_finite("mw")), "mw"
    )


def box_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the load by hour of day, across all zones."""
    readings = usable(read_readings(spark, data_dir)).withColumn("hour", F.hour("ts"))
    return distributions.box_stats(readings, ["hour"], "mw")


def box_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the load by zone and month of year."""
    readings = usable(read_readings(spark, data_dir)).withColumn("month", F.month("ts"))
    return distributions.box_stats(readings, ["zone_id", "month"], "mw")


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load quartiles by zone and hour of day in a single pass."""
    readings = usable(read_readings(spark, data_dir)).withColumn("hour", F.hour("ts"))
    quartiles = distributions.approx_quantiles(
        readings, ["zone_id", "hour"], "mw", distributions.QUARTILES, 0.004
    )
    return quartiles.withColumnsRenamed({"lowest": "min_mw", "highest": "max_mw"})


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than three standard deviations from the mean of the previous 24 readings."""
    return outliers.find_rolling_anomalies(usable(read_readings(spark, data_dir)))


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone outlier bounds by iterating three-sigma clipping until convergence."""
    return outliers.clipping_limits(
        read_readings(spark, data_dir).filter(is_finite("mw"))
    )


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five readings of each zone."""
    head_tail = charts.head_and_tail(timed(read_readings(spark, data_dir)))
    return head_tail.select("zone_id", "side", "row_no", "reading_id", "ts", "mw")


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each zone's history to at most 1,500 time buckets, preserving each bucket's min and max."""
    return charts.downsample(usable(read_readings(spark, data_dir)))


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 readings per zone for scatter plots."""
    return charts.sample_per_series(usable(read_readings(spark, data_dir)))
