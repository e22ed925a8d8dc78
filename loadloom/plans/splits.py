"""Train/test splits and cross-validation folds of the load history."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.defaults import HOLDOUT_CUTOFF
from loadloom.functions.clock import at, date_of
from loadloom.functions.date_text import parse_moment
from loadloom.operators.cleaning import clean, timed
from loadloom.operators.splits import (
    TimeFolds,
    RowFolds,
    is_after_cutoff,
    is_at_or_after_cutoff,
    split_label,
    is_strictly_between,
)
from loadloom.plans.reporting import report_rows
from loadloom.sources.folders import Folder, get_published_folder, publishing
from loadloom.sources.scratch import scratch_path
from loadloom.sources.tables import read_readings

# A winter week from the training period and a spring week from the test period (MM-DD-YYYY).
INSPECTED_WEEKS = (("01-01-2010", "01-08-2010"), ("04-01-2018", "04-08-2018"))


def publish_holdout(
    readings: DataFrame,
    output_path: str,
    cutoff: datetime | str = HOLDOUT_CUTOFF,
    train_on_cutoff: bool = False,
) -> DataFrame:
    """Publish the readings as ``train`` and ``test`` tables and return their union, labelled by ``side``.

    Readings with a null timestamp are excluded from both splits.
    """
    spark = readings.sparkSession
    is_test = (
        is_after_cutoff(cutoff) if train_on_cutoff else is_at_or_after_cutoff(cutoff)
    )
    with publishing(spark, output_path) as staging:
        (staging / "train").write(readings.filter(~is_test))
        (staging / "test").write(readings.filter(is_test))
    train, test = (
        (get_published_folder(spark, output_path) / split)
        .read(readings.schema)
        .withColumn("side", F.lit(split))
        for split in ("train", "test")
    )
    return train.unionByName(test)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading as train or test under both boundary rules: cutoff in test and cutoff in train."""
    splits = publish_holdout(
        read_readings(spark, data_dir), scratch_path(spark, "holdout")
    )
    return splits.select(
        "reading_id",
        "zone_id",
        "ts",
        F.col("side").alias("cutoff_in_test"),
        split_label(is_after_cutoff(HOLDOUT_CUTOFF)).alias("cutoff_in_train"),
    )


def align_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test and training load as two columns on one time axis. The splits are disjoint, so no join is needed."""
    is_test = is_after_cutoff(HOLDOUT_CUTOFF)
    mw = F.col("mw")
    return timed(read_readings(spark, data_dir)).select(
        "zone_id",
        "ts",
        F.when(is_test, mw).alias("test_set"),
        F.when(~is_test, mw).alias("training_set"),
    )


def week_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within :data:`INSPECTED_WEEKS`, excluding both bounds of each week."""
    week_filters = {
        parse_moment(start): is_strictly_between(start, end)
        for start, end in INSPECTED_WEEKS
    }
    week_start = F.coalesce(
        *(
            F.when(in_week, date_of(at(start)))
            for start, in_week in week_filters.items()
        )
    )
    readings = timed(read_readings(spark, data_dir)).filter(
        reduce(or_, week_filters.values())
    )
    return readings.select(
        "reading_id", "zone_id", week_start.alias("week_start"), "ts", "mw"
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone's clean readings to five expanding-window folds with a gap between train and test."""
    history = clean(read_readings(spark, data_dir))
    folds = RowFolds()
    report_folder = Folder(spark, scratch_path(spark, "short-zones"))
    report_rows(folds.too_short(history), report_folder, "zones too short for folds")
    return folds.assign(history.drop("mw")).select(
        "fold",
        "reading_id",
        "zone_id",
        "pos",
        split_label(F.col("is_test")).alias("side"),
    )


def fold_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges of each zone's walk-forward folds. Folds are row-based, so ranges vary by zone."""
    return RowFolds().layout(clean(read_readings(spark, data_dir)))


def hour_based_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone train/test row counts and time bounds for five yearly folds shared by all zones."""
    return TimeFolds().layout(clean(read_readings(spark, data_dir)))
