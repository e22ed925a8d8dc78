"""Queries over user-requested time ranges."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.cleaning import timed
from loadloom.operators.providers import latest_forecasts
from loadloom.operators.ranges import (
    range_grids,
    rows_in_ranges,
    with_bounds,
    get_rejected_requests,
)
from loadloom.operators.skew import join_lookup
from loadloom.plans.reporting import report_rows
from loadloom.series import LOAD
from loadloom.sources.folders import Folder
from loadloom.sources.scratch import scratch_path
from loadloom.sources.tables import read_readings, read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_bounds(read_table(spark, data_dir, "range_requests"))


def parse_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed bounds and validation status of each request."""
    return _read_requests(spark, data_dir).select(
        "request_id", "start_ts", "end_ts", "status"
    )


def requested_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an hourly, daily or month-start time grid for each request and report rejected requests."""
    requests = _read_requests(spark, data_dir)
    report_rows(
        get_rejected_requests(requests),
        Folder(spark, scratch_path(spark, "rejected-requests")),
        "requests rejected",
    )
    return range_grids(requests).select("request_id", "step_no", "zone_id", "ts")


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings in each requested range to the latest forecast issued before their timestamp."""
    forecasts = latest_forecasts(read_table(spark, data_dir, "outside_forecasts"))
    joined = join_lookup(
        timed(read_readings(spark, data_dir)), forecasts, LOAD.instant, "left"
    )
    return rows_in_ranges(joined, _read_requests(spark, data_dir)).select(
        "request_id", *LOAD.columns, "forecast_id", "predicted_mw"
    )
