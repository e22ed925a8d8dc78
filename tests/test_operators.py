"""Unit tests for the operators, with inputs small enough to verify by hand."""

import math
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadloom import limits
from loadloom.functions.clock import at, duration_interval
from loadloom.functions.date_text import parse_moment
from loadloom.operators import charts, cleaning, distributions, features, filters, lags
from loadloom.operators.clock_frames import with_time_windows
from loadloom.operators.outliers import clipping_limits
from loadloom.operators.splits import (
    TimeFolds,
    RowFolds,
    is_after_cutoff,
    is_at_or_after_cutoff,
    is_strictly_between,
)
from tests.made_up import HOUR, YEAR, make_seasonal_load
from tests.support import (
    assert_same_rows,
    collect_column,
    make_readings_df,
    with_limits,
)

START = datetime(2015, 1, 1)


def make_hourly_df(spark, values):
    return make_readings_df(
        spark,
        [(index, 1, START + index * HOUR, value) for index, value in enumerate(values)],
    )


def test_calendar_features_count_weekdays_from_monday_and_use_iso_weeks(spark):
    timestamps = [
        datetime(2002, 1, 1, 1),
        datetime(2016, 1, 1),
        datetime(2016, 12, 31, 23),
    ]
    df = features.with_calendar(
        make_readings_df(spark, [(n, 1, ts, None) for n, ts in enumerate(timestamps)])
    )
    assert [row[4:] for row in df.orderBy("ts").collect()] == [
        (1, 1, 1, 1, 2002, 1, 1, 1),
        (0, 4, 1, 1, 2016, 1, 1, 53),
        (23, 5, 4, 12, 2016, 366, 31, 52),
    ]


def test_value_equal_to_floor_is_neither_clean_nor_outlier(spark):
    df = make_hourly_df(
        spark, [18999.0, 19000.0, 19001.0, math.nan, math.inf, -math.inf, None]
    )
    assert collect_column(cleaning.clean(df), "mw") == [19001.0]
    assert collect_column(cleaning.filter_below_floor(df), "mw") == [18999.0]
    assert collect_column(cleaning.clean(df, floor=18999), "mw") == [19000.0, 19001.0]


def test_yearly_lags_use_latest_reading_at_exact_timestamp(spark):
    rows = [
        (1, 1, START, 20.0),
        (2, 1, START, 10.0),
        (3, 1, START + YEAR, 30.0),
        (4, 1, START + YEAR + HOUR, 40.0),
        (5, 1, START + 3 * YEAR, 50.0),
        (6, 2, START + YEAR, 60.0),
    ]
    lagged = lags.with_seasonal_lags(make_readings_df(spark, rows))
    assert collect_column(lagged, "lag1") == [None, None, 10, None, None, None]
    assert lagged.filter("reading_id = 5").select("lag2", "lag3").first() == (30, 10)


def test_past_only_features_do_not_leak_current_or_future_values(spark):
    values = [20000.0 + index**2 for index in range(40)]

    def build_features(loads):
        return (
            features.build_past_only_features(make_hourly_df(spark, loads))
            .filter("reading_id <= 30")
            .drop("mw")
        )

    assert_same_rows(
        build_features(values[:30] + [99999.0] * 10),
        build_features(values),
        tolerance=0,
    )


def test_time_window_stddev_on_dense_series_is_numerically_stable_after_large_value(
    spark,
):
    values = [1e12] + [30000.0 + (index % 3) * 1e-3 for index in range(60)]
    df = make_readings_df(
        spark, [(n, 1, START + n * HOUR / 6, value) for n, value in enumerate(values)]
    )
    with with_limits(spark, {limits.SPARSE_DAY_ROWS: 5}):
        last_row = (
            with_time_windows(df, hours=[1, 10]).filter("reading_id = 60").first()
        )
    assert (last_row.count_1, last_row.count_10) == (6, 60)
    assert last_row.std_10 == pytest.approx(statistics.stdev(values[1:]), rel=1e-6)


@pytest.mark.parametrize("cutoff", ["01-01-2015", "01-Jan-2015", "2015-01-01", START])
def test_row_at_cutoff_matches_only_inclusive_predicate(spark, cutoff):
    predicates = (
        is_at_or_after_cutoff(cutoff),
        is_after_cutoff(cutoff),
        is_strictly_between(cutoff, "01-08-2015"),
    )
    assert make_hourly_df(spark, [1.0]).select(*predicates).first() == (
        True,
        False,
        False,
    )


def test_dates_are_parsed_month_first():
    assert parse_moment("01-08-2010") == datetime(2010, 1, 8)
    with pytest.raises(ValueError, match="cannot read"):
        parse_moment("31-01-2010")


def test_each_fold_of_long_series_has_one_year_test_set(spark):
    df = spark.range(145_351).select(
        F.col("id").alias("reading_id"),
        F.lit(1).alias("zone_id"),
        (at(START) + duration_interval(HOUR) * F.col("id")).alias("ts"),
    )
    layout = RowFolds().layout(df).orderBy("fold").collect()
    assert [fold.n_train for fold in layout] == [
        101_527,
        110_287,
        119_047,
        127_807,
        136_567,
    ]
    assert {
        (fold.n_test, fold.first_test_ts - fold.last_train_ts) for fold in layout
    } == {(8760, 25 * HOUR)}
    assert layout[-1].last_test_ts == START + 145_350 * HOUR


def test_series_too_short_for_folds_is_reported(spark):
    df = make_hourly_df(spark, [1.0] * 10)
    folds = RowFolds(count=3, test_size=3, gap=4)
    assert folds.too_short(df).collect() == [(1, 10)]
    assert folds.assign(df).isEmpty()


@pytest.mark.parametrize("kind", [RowFolds, TimeFolds])
def test_fewer_than_two_folds_are_rejected(kind):
    with pytest.raises(ValueError, match="at least two folds"):
        kind(count=1)


def test_horizon_beyond_shortest_lag_is_rejected(spark):
    for build in (features.future_rows, features.history_and_future):
        with pytest.raises(ValueError, match="shortest lag"):
            build(make_hourly_df(spark, [20000.0]), YEAR + HOUR)


@pytest.mark.parametrize(
    ("values", "counts", "low"),
    [([0.0, 2.0, 5.0, 10.0], [1, 1, 1, 0, 1], 0), ([3.0, 3.0], [0, 0, 2, 0, 0], 2.5)],
)
def test_histogram_includes_empty_bins_and_upper_edge_of_last_bin(
    spark, values, counts, low
):
    bins = (
        distributions.histogram(make_hourly_df(spark, values), "mw", bins=5)
        .orderBy("bin_no")
        .collect()
    )
    assert ([row.n_values for row in bins], bins[0].bin_low) == (counts, low)


def test_box_stats_interpolate_quartiles_and_put_whiskers_on_observed_values(spark):
    stats = distributions.box_stats(
        make_hourly_df(spark, [10.0, 2.0, 3.0, 1.0]), ["zone_id"], "mw"
    ).first()
    assert stats == (1, 4, 1.75, 2.5, 4.75, 1, 3, 1)


def test_clipping_detects_outlier_masked_by_larger_outlier(spark):
    actual = clipping_limits(
        make_hourly_df(spark, [9.0, 11.0] * 10 + [100.0, 1e6])
    ).first()
    assert actual == (1, 2, 20, 2, 9, 11, 10)


def test_sample_is_independent_of_partitioning(spark):
    df = make_readings_df(spark, make_seasonal_load(1, START, 2000))
    assert_same_rows(
        charts.sample_per_series(df.repartition(5), size=20),
        charts.sample_per_series(df, size=20),
    )


@pytest.mark.parametrize("text", ["mw >", "load > 1", "mw + 1", "sum(mw) > 1", ""])
def test_invalid_filter_condition_is_rejected(spark, text):
    with pytest.raises(ValueError, match="cannot use the condition"):
        filters.with_mask(make_hourly_df(spark, [1.0]), text)
