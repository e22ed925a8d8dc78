"""Tests that optimizations reduce write and shuffle volume without changing results."""

import re
import threading
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadloom import limits
from loadloom.operators.autocorrelation import autocorrelation
from loadloom.operators.cleaning import latest_per_instant
from loadloom.operators.features import with_yearly_features_from
from loadloom.operators.grids import future_grid, series_extent
from loadloom.operators.lags import future_with_lags, with_seasonal_lags
from loadloom.operators.skew import split_by_bloom_filter, anti_join_keys
from loadloom.sources.tables import SCHEMAS
from tests.made_up import split
from tests.support import assert_same_rows, get_physical_plan, with_limits

HOURS = 100_000


def make_archive_df(spark):
    # Synthetic data with deliberately inconsistent line endings.
    contents = [
        "Datetime,É_MW\n2016-05-09 14:00:00,1\r",
        None,
        "",
        "\ufeffhead\r\nline\r\n",
    ] * 5
    rows = [
        (index, index % 3, "meter.csv", content)
        for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows * 2, SCHEMAS["load_files"])


@pytest.mark.parametrize(("bitmap_rows", "most_suspects"), [(1, 5000), (1000, 110)])
def test_bloom_filter_prunes_most_rows_without_false_negatives(
    spark, bitmap_rows, most_suspects
):
    df = spark.range(-5000, 5000).selectExpr("id", "nullif(id, 7) as key")
    excluded_keys = spark.range(-5000, 5000, 100).selectExpr(
        "int(nullif(id, 0)) as key"
    )
    with with_limits(spark, {limits.BROADCAST_ROWS: bitmap_rows}):
        assert (
            99
            <= split_by_bloom_filter(df, excluded_keys, ["key"])[0].count()
            <= most_suspects
        )
        assert_same_rows(
            anti_join_keys(df, excluded_keys, ["key"]),
            df.where("id % 100 != 0 or id = 0"),
        )


@contextmanager
def shuffling_under(spark, most_bytes):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    initial_bytes = get_shuffle_write_bytes()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with with_limits(spark, {limits.BROADCAST_ROWS: 50}):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < get_shuffle_write_bytes() - initial_bytes < most_bytes


@pytest.fixture
def long_history(spark):
    return spark.range(HOURS).selectExpr(
        "id as reading_id",
        f"id div {HOURS} as zone_id",
        "timestamp_ntz'2005-01-01 00:00:00' + make_dt_interval(0, int(id)) as ts",
        "double(20000 + id) as mw",
    )


def test_lag_lookup_shuffles_only_required_days_of_history(spark, long_history):
    target_df = long_history.where(f"reading_id >= {HOURS - 480}")
    with shuffling_under(spark, 3 * HOURS):
        rows = with_yearly_features_from(target_df, long_history).collect()
    assert [(row.mw - row.lag1, row.mw - row.lag3) for row in rows] == [
        (8736, 3 * 8736)
    ] * 480


def test_autocorrelation_does_not_materialize_pairs(long_history):
    df_with_gaps = long_history.where("reading_id % 11 > 0").withColumn(
        "mw", F.expr("1e6 + reading_id % 1009")
    )
    result_df = autocorrelation(df_with_gaps, (1, 168, 8736, 2 * HOURS))
    assert get_physical_plan(result_df).count("Generate") == 1
    *paired, unpaired = result_df.orderBy("lag_hours").collect()
    assert (len(paired), unpaired.n_pairs, unpaired.correlation) == (3, 0, None)
    for row in paired:
        reading_ids = np.arange(row.lag_hours, HOURS)
        reading_ids = reading_ids[
            (reading_ids % 11 > 0) & ((reading_ids - row.lag_hours) % 11 > 0)
        ]
        expected = np.corrcoef(
            reading_ids % 1009, (reading_ids - row.lag_hours) % 1009
        )[0, 1]
        assert (row.n_pairs, row.correlation) == (
            len(reading_ids),
            pytest.approx(expected, rel=1e-9),
        )


@pytest.fixture
def few_revisions(long_history):
    revised_df = long_history.where("reading_id < 20")
    return revised_df.selectExpr(
        "reading_id as revision_id",
        "zone_id",
        "ts",
        "mw + 1 as mw",
        "false as withdrawn",
    )


def test_seasonal_lags_keep_rows_clustered_by_zone_within_partitions(long_history):
    multi_zone_df = long_history.withColumn("zone_id", F.col("reading_id") % 48)
    lagged_df = with_seasonal_lags(multi_zone_df).select(
        "zone_id", "mw", "lag1", F.spark_partition_id().alias("part")
    )
    lagged_df = lagged_df.toPandas()
    assert (
        np.count_nonzero(np.diff(lagged_df["zone_id"]))
        < 48 * lagged_df["part"].nunique()
    )
    assert (lagged_df["mw"] - lagged_df["lag1"]).dropna().tolist() == [8736] * (
        HOURS - 8736
    )


@pytest.mark.parametrize(
    "copies", [0, 50_000], ids=["no repeats", "one crowded instant"]
)
def test_deduplication_keeps_partition_size_bounded(spark, long_history, copies):
    duplicates = spark.range(HOURS, HOURS + copies).selectExpr(
        "id", "0L", "timestamp_ntz'2005-01-01'", "double(id)"
    )
    with with_limits(spark, {limits.GROUP_ROWS: 1000}):
        pdf = (
            latest_per_instant(long_history.union(duplicates))
            .withColumn("part", F.spark_partition_id())
            .toPandas()
        )
    assert pdf["part"].value_counts().max() < 6000
    assert pdf.sort_values("ts")["reading_id"].tolist() == [
        HOURS + copies - 1 if copies else 0,
        *range(1, HOURS),
    ]


@pytest.mark.parametrize("days", [0, 2, 364])
def test_future_lags_avoid_sort_and_match_lag_lookup(spark, long_history, days):
    recent_df = long_history.where(
        f"reading_id > {HOURS - 30_000} and reading_id % 3 = 0"
    )
    shifted_df = recent_df.withColumn(
        "ts", F.expr("ts - interval '0.5' second")
    ).withColumn("mw", F.lit(1.0))
    duplicates = recent_df.where("mw % 2 = 1").selectExpr(
        f"reading_id + {HOURS}", "zone_id", "ts", "nullif(mw % 5, 0)"
    )
    skewed_df = spark.range(2 * HOURS, 2 * HOURS + 9000).crossJoin(
        recent_df.where(f"reading_id = {HOURS - 1 - 8736}")
    )
    history = (
        recent_df.union(shifted_df)
        .union(duplicates)
        .union(skewed_df.selectExpr("id", "zone_id", "ts", "double(id)"))
    )
    history = history.union(shifted_df.withColumn("zone_id", F.lit(None)))
    with with_limits(spark, {limits.GROUP_ROWS: 1000}):
        result_df = future_with_lags(history, timedelta(days))
    assert "Sort" not in get_physical_plan(result_df)
    expected_df = with_yearly_features_from(
        future_grid(series_extent(history), timedelta(days)), history
    )
    assert_same_rows(result_df, expected_df.select(*result_df.columns), tolerance=0)
