"""Parse requested time ranges, expand them into time grids and join them to series rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import (
    DAY,
    HOUR,
    epoch_days,
    duration_interval,
    month_interval,
)
from loadloom.functions.date_text import try_parse_date
from loadloom.operators.grids import explode_steps
from loadloom.operators.skew import broadcast_if_small
from loadloom.series import LOAD, Series

STEPS = ("hour", "day", "month")


def with_bounds(requests: DataFrame) -> DataFrame:
    """Parse ``start_text`` and ``end_text`` into ``start_ts`` and ``end_ts``.

    Also adds ``status``, which is ``'unreadable'``, ``'reversed'`` or ``'ok'``.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    parsed = requests.withColumns(
        {"start_ts": try_parse_date("start_text"), "end_ts": try_parse_date("end_text")}
    )
    status = (
        F.when(start <= end, "ok").when(start > end, "reversed").otherwise("unreadable")
    )
    return parsed.withColumn("status", status)


def get_rejected_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return the requests that :func:`range_grids` rejects, with a ``reason`` column."""
    status = F.col("status")
    reason = (
        F.when(status != "ok", status)
        .when(F.col("step").isin(*STEPS), None)
        .otherwise("unknown_step")
    )
    return (
        parsed_requests.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("status")
    )


def range_grids(parsed_requests: DataFrame) -> DataFrame:
    """Explode each request into one row per grid timestamp ``ts``, numbered by ``step_no``. Bounds are inclusive.

    A request's ``step`` is ``'hour'``, ``'day'`` or ``'month'`` (the start of each calendar month).
    """
    start, end, step, step_no = map(F.col, ("start_ts", "end_ts", "step", "step_no"))
    first_month = F.date_add(F.last_day(F.date_sub(start, 1)), 1).cast("timestamp_ntz")
    n_days = F.datediff(end, start).cast("long")
    n_steps = (
        F.when(step == "hour", n_days * 24 + 1)
        .when(step == "day", n_days + 1)
        .when(
            step == "month",
            (F.year(end) - F.year(first_month)) * 12
            + F.month(end)
            - F.month(first_month)
            + 1,
        )
    )
    grid_ts = (
        F.when(step == "hour", start + duration_interval(HOUR) * step_no)
        .when(step == "day", start + duration_interval(DAY) * step_no)
        .otherwise(first_month + month_interval(step_no))
    )
    # The step count is null for unparseable bounds and non-positive for reversed ones, so neither produces rows.
    return explode_steps(parsed_requests, n_steps, "step_no").withColumn("ts", grid_ts)


def rows_in_ranges(
    df: DataFrame, parsed_requests: DataFrame, series: Series = LOAD
) -> DataFrame:
    """Join each row to every ``request_id`` of its series whose range contains it. Bounds are exclusive.

    Bounds fall on midnight, so each request can be exploded into days. An equi-join on the day then replaces a
    range join that would compare every request of a series with every one of its rows.
    """
    request_days = explode_steps(
        parsed_requests, F.datediff("end_ts", "start_ts"), "_day"
    )
    day = (epoch_days("start_ts") + F.col("_day")).alias("_day")
    request_days = broadcast_if_small(
        request_days.select("request_id", *series.keys, "start_ts", day)
    )
    matched = df.withColumn("_day", epoch_days(series.time)).join(
        request_days, [*series.keys, "_day"]
    )
    return matched.filter(F.col(series.time) > F.col("start_ts")).drop(
        "_day", "start_ts"
    )
