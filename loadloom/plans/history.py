"""Clean, deduplicate, sort and upsert the stored load history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.defaults import OUTLIER_FLOOR_MW
from loadloom.operators.cleaning import (
    filter_below_floor,
    clean,
    is_clean,
    latest_per_instant,
    timed,
)
from loadloom.operators.ordering import with_group_position, with_global_position
from loadloom.series import LOAD
from loadloom.sources.folders import Folder, get_published_folder, publishing
from loadloom.sources.scratch import scratch_path
from loadloom.sources.tables import read_readings, read_table
from loadloom.stores import LagStore, RevisedHistory

logger = logging.getLogger(__name__)


def publish_clean_history(
    readings: DataFrame, output_path: str, floor: float = OUTLIER_FLOOR_MW
) -> DataFrame:
    """Publish and return the clean readings above ``floor``. Also publish ``counts`` of kept and dropped rows."""
    n_kept = F.count_if(is_clean(floor))
    counts = readings.agg(
        n_kept.alias("n_kept"), (F.count("*") - n_kept).alias("n_dropped")
    )
    with publishing(readings.sparkSession, output_path) as staging:
        (staging / "readings").write(clean(readings, floor))
        logger.info(
            "kept %d readings and dropped %d",
            *(staging / "counts").write(counts).first()
        )
    return (get_published_folder(readings.sparkSession, output_path) / "readings").read(
        readings.schema
    )


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a non-null timestamp and a finite load above the outlier floor."""
    return publish_clean_history(
        read_readings(spark, data_dir), scratch_path(spark, "clean-history")
    )


def list_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings below the outlier floor for inspection."""
    return filter_below_floor(read_readings(spark, data_dir))


def last_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest reading per zone and timestamp, with counts of readings and distinct values."""
    counts = (
        F.count("*").alias("n_readings"),
        F.count_distinct("mw").alias("n_values"),
    )
    return latest_per_instant(timed(read_readings(spark, data_dir)), also=counts)


def publish_sorted_history(readings: DataFrame, output_path: str) -> DataFrame:
    """Publish and return ``readings`` sorted by timestamp, numbered globally (``pos``) and per zone (``zone_pos``).

    Null timestamps sort last. Reading the output files in filename order preserves the sort order.
    """
    sort_keys = [F.asc_nulls_last("ts"), "reading_id"]
    numbered = with_global_position(
        with_group_position(readings, LOAD.keys, sort_keys, "zone_pos"), sort_keys
    )
    numbered = numbered.select(*readings.columns, "pos", "zone_pos")
    with publishing(readings.sparkSession, output_path) as staging:
        (staging / "readings").write(numbered)
    return (get_published_folder(readings.sparkSession, output_path) / "readings").read(
        numbered.schema
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's position in timestamp order, globally and within its zone."""
    return publish_sorted_history(
        read_readings(spark, data_dir), scratch_path(spark, "sorted-history")
    ).drop("mw")


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections, delete withdrawn readings and return the history with each value's ``origin``."""
    history = RevisedHistory(Folder(spark, scratch_path(spark, "history")))
    history.start_from(read_readings(spark, data_dir))
    history.merge(read_table(spark, data_dir, "load_revisions"), "revisions")
    return history.with_origin()


def lag_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the stored yearly-lag table and return the changed rows.

    A revision can affect rows up to three years after its timestamp.
    """
    store = LagStore(Folder(spark, scratch_path(spark, "yearly-lags")))
    store.start_from(read_readings(spark, data_dir))
    return store.refresh(read_table(spark, data_dir, "load_revisions"), "revisions")
