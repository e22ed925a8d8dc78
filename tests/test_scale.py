"""Tests for query plans: shuffles, broadcasts, pushdown and skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadloom import limits
from loadloom.functions.clock import HOUR, at, duration_interval
from loadloom.operators.clock_frames import with_time_windows
from loadloom.operators.lags import with_seasonal_lags
from loadloom.operators.pair_quantiles import pair_error_quantiles
from loadloom.operators.providers import join_forecasts
from loadloom.operators.skew import detect_skewed_groups, join_summary
from loadloom.plans import evaluation, history, profiling, splits
from tests.support import get_physical_plan, with_limits

ROWS = 60_000


def count_shuffles(df):
    return len(
        re.findall(
            r"Exchange (hash|range|RoundRobin|SinglePartition)", get_physical_plan(df)
        )
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (splits.align_splits, 0),
        (splits.week_slice, 0),
        (splits.walk_forward_folds, 1),
        (splits.hour_based_folds, 1),
        (profiling.series_health, 1),
        (evaluation.naive_worst_days, 2),
    ],
)
def test_queries_have_expected_shuffle_count_and_stay_in_jvm(
    spark, small_data, query, expected
):
    df = query(spark, small_data)
    assert count_shuffles(df) == expected
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", get_physical_plan(df))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        plan = get_physical_plan(history.list_outliers(spark, small_data))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(mw,19000.0)" in plan
    assert "received_at" not in plan


def test_head_tail_rows_applies_partial_limit_before_shuffle(spark, small_data):
    assert "5, Partial" in get_physical_plan(
        profiling.head_tail_rows(spark, small_data)
    )


@pytest.fixture
def one_instant(spark, unmerged_partitions):
    """Yield skewed readings that all share the same zone and timestamp."""
    with with_limits(spark, {limits.GROUP_ROWS: 1000}):
        yield spark.range(ROWS).select(
            F.col("id").alias("reading_id"),
            F.floor(F.col("id") / ROWS).alias("zone_id"),
            (
                at(datetime(2015, 1, 1))
                + duration_interval(HOUR) * F.floor(F.col("id") / ROWS)
            ).alias("ts"),
            F.col("id").cast("double").alias("mw"),
        )


def test_time_windows_are_linear_and_exact_with_half_of_timestamps_in_one_hour(
    one_instant,
):
    half = ROWS // 2
    offset_expr = f"make_dt_interval(0, if(reading_id < {half}, 0, 6), 0, reading_id % {half} * 0.1)"
    windowed_df = with_time_windows(
        one_instant.withColumn("ts", F.expr(f"ts + {offset_expr}"))
    )
    is_valid = f"""count_12 = mw + 1 and count_6 = least(mw + 1, {half}) and min_6 = mw + 1 - count_6
                   and abs(nvl(std_6, sqrt(1 / 6)) - sqrt(count_6 * (count_6 + 1) / 12)) < 1e-6"""
    assert windowed_df.filter(is_valid).count() == ROWS


def readings_to_forecasts(readings):
    return readings.toDF("forecast_id", "zone_id", "ts", "predicted_mw").withColumn(
        "provider", F.lit("p")
    )


def test_join_forecasts_distributes_skewed_key_across_tasks(one_instant):
    readings = one_instant.filter("reading_id < 4000")
    pairs = join_forecasts(
        readings, readings_to_forecasts(readings), "left"
    ).withColumn("task", F.spark_partition_id())
    tasks = (
        pairs.groupBy("task")
        .agg(F.count("*").alias("rows"), F.sum(F.col("mw") * F.col("predicted_mw")))
        .collect()
    )
    assert [sum(column) for column in zip(*tasks)][1:] == [
        4000**2,
        sum(range(4000)) ** 2,
    ]
    assert max(task.rows for task in tasks) < 4000**2 / 3


def test_pair_error_quantiles_meet_rank_error_bound_without_materializing_pairs(
    one_instant,
):
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    result = pair_error_quantiles(
        one_instant, readings_to_forecasts(one_instant), ["provider"], probs, 0.002
    ).first()
    assert (result.n_pairs, result.max_error) == (ROWS**2, ROWS - 1)
    for name, prob in probs.items():
        pairs_above_quantile = (ROWS - result[name]) * (ROWS - result[name] - 1)
        assert 1 - pairs_above_quantile / ROWS**2 == pytest.approx(prob, abs=0.002)


def test_skew_detection_flags_only_disproportionately_large_groups(spark):
    key = F.when(F.col("id") < ROWS / 3, -1).otherwise(F.floor(F.col("id") / 2000))
    df = spark.range(ROWS).withColumn("key", key)
    assert detect_skewed_groups(df, ["key"]) is None
    with with_limits(spark, {limits.GROUP_ROWS: 1000}):
        assert df.filter(detect_skewed_groups(df, ["key"])).select(
            "key"
        ).distinct().collect() == [(-1,)]


def test_summary_is_broadcast_only_within_row_limit(spark):
    def has_broadcast_hint():
        joined_df = join_summary(
            spark.range(1000), spark.range(100).withColumn("x", F.lit(1)), ["id"]
        )
        return "broadcast" in joined_df._jdf.queryExecution().optimizedPlan().toString()

    assert has_broadcast_hint()
    with with_limits(spark, {limits.BROADCAST_ROWS: 99}):
        assert not has_broadcast_hint()
