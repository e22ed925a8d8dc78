"""Query tests on small synthetic inputs with hand-computed expected results."""

from datetime import datetime

import pytest
from loadloom.boosting import analysis
from loadloom.plans import evaluation, profiling, ranges, staff
from tests.made_up import HOUR, split
from tests.support import write_tables

START = datetime(2015, 1, 1)


def readings(*rows):
    """Build zone 1 readings from ``(time, mw)`` pairs in arrival order. Numeric times are hours after ``START``."""
    times = (
        START + time * HOUR if isinstance(time, int | float) else time
        for time, _ in rows
    )
    return [
        (reading_id, 1, ts, mw, START)
        for reading_id, (ts, (_, mw)) in enumerate(zip(times, rows, strict=True))
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_gap_report_distinguishes_outages_from_dropped_readings(run):
    rows = readings(
        (0, 20_000), (1, 20_000), (3.5, 20_000), (4, 0), (4, None), (6, 20_000), (9, 5)
    )
    assert run(profiling.gap_report, load_readings=rows).sort(
        "before_ts"
    ).collect() == [
        (1, START + HOUR, START + 3.5 * HOUR, 2.5, 0),
        (1, START + 3.5 * HOUR, START + 6 * HOUR, 2.5, 2),
    ]


def test_downsampling_keeps_first_last_and_earliest_min_max_per_bucket(run):
    rows = readings((0, 5), (0.5, 9), (1, -1), (1.5, 9), (1.5, 4), (2, 7), (3000, 8))
    assert run(profiling.chart_downsample, load_readings=rows).sort("bucket_no").drop(
        "zone_id"
    ).collect() == [
        (0, 5, 5, 4, -1, START + HOUR, 9, START + HOUR / 2),
        (1, 1, 7, 7, 7, START + 2 * HOUR, 7, START + 2 * HOUR),
        (1499, 1, 8, 8, 8, START + 3000 * HOUR, 8, START + 3000 * HOUR),
    ]


def test_medium_horizon_spans_3_to_24_months_inclusive(run):
    issue_times = [
        None,
        START,
        datetime(2014, 10, 2),
        datetime(2014, 10, 1),
        datetime(2013, 1, 1),
        datetime(2012, 12, 31),
    ]
    values = [101, 102, 103, 99, 107, 106]
    forecasts = [
        (index, "p", 1, START, *row)
        for index, row in enumerate(zip(issue_times, values, strict=True))
    ]
    result_df = run(
        evaluation.error_by_horizon,
        load_readings=readings((0, 100)),
        outside_forecasts=forecasts * 2,
    )
    assert {row.horizon: row[2:] for row in result_df.collect()} == {
        "unknown": (1, 1, 1),
        "after_the_fact": (1, 2, 2),
        "short": (1, 3, 3),
        "medium": (2, 4, 5),
        "long": (1, 6, 6),
    }


def test_grids_include_both_endpoints_and_align_months_to_first_day(run):
    requests = [
        (1, 1, " 02-28-2016", "01-MAR-2016", "day"),
        (2, 1, "2016-01-15", "2016-03-01", "month"),
        (3, 1, "2016-01-15", "2016-01-15", "hour"),
        (4, 1, "2016-01-15", "2016-01-14", "day"),
        (5, 1, "2016-01-15", "2016-01-16", "Day"),
    ]
    grids = (
        run(ranges.requested_grids, range_requests=requests)
        .sort("request_id", "step_no")
        .collect()
    )
    points = [(row.request_id, row.step_no, row.ts.month, row.ts.day) for row in grids]
    assert points == [
        (1, 0, 2, 28),
        (1, 1, 2, 29),
        (1, 2, 3, 1),
        (2, 0, 2, 1),
        (2, 1, 3, 1),
        (3, 0, 1, 15),
    ]


def test_alternating_series_autocorrelation_is_negative_at_lag_1_and_positive_at_lag_2(
    run,
):
    alternating = [(hour, 20_000 + 1000 * (hour % 2)) for hour in range(-2, 3)]
    zero_variance_lag = [(0.25, 25_000), (0.75, 25_000), (5.25, 26_000), (5.75, 27_000)]
    rows = readings(
        (0, 50_000), *alternating, *zero_variance_lag, (0.5, 30_000), (8904.5, 31_000)
    )
    actual = {
        row.lag_hours: row[2:]
        for row in run(profiling.load_autocorrelation, load_readings=rows).collect()
    }
    correlated_lags = {
        1: (4, pytest.approx(-1)),
        2: (3, pytest.approx(1)),
        3: (2, pytest.approx(-1)),
    }
    assert len(actual) == 183
    assert actual == dict.fromkeys(actual, (0, None)) | correlated_lags | {
        4: (1, None),
        5: (2, None),
        8904: (1, None),
    }


def test_each_staff_search_populates_only_its_selected_columns(run):
    staff_rows = [
        (2, "OLD", 40, 100_000, "DOCTOR"),
        (5, " ADA ", 39, 100_000, "DOCTOR"),
        (6, "BO", 20, 100_000, "CHEF"),
        (7, "CY", 21, 200_000, "PILOT"),
        (8, "DI", 22, 5, "ACTOR"),
        (9, "LOWER", 22, 5, "actor"),
        (10, "UNKNOWN", None, 5, "ACTOR"),
    ]
    assert run(staff.staff_searches, staff=staff_rows).sort("search_no").collect() == [
        (1, 5, None, " ADA ", None, None, "DOCTOR"),
        (2, 5, 1, " ADA ", 39, 100_000, "DOCTOR"),
        (3, 6, None, "BO", 20, 100_000, "CHEF"),
        (4, 7, None, "CY", 21, 200_000, None),
        (5, 8, None, "DI", 22, 5, "ACTOR"),
    ]


def test_best_round_ignores_ties_but_accepts_tiny_improvements(spark):
    curves = [
        ("tie", 0, 1000.0),
        ("tie", 1, 1000.0),
        ("gain", 0, 1000.0),
        ("gain", 1, 1000 - 5e-11),
    ]
    curves = spark.createDataFrame(curves, "curve string, round_no int, rmse double")
    stopping_rounds = analysis.find_early_stopping_rounds(curves, ["curve"])
    assert dict(stopping_rounds.select("curve", "best_round").collect()) == {
        "tie": 0,
        "gain": 1,
    }
