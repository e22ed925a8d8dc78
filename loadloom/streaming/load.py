"""Streaming aggregations over load readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.defaults import FRAME_SIZES
from loadloom.functions.clock import date_of
from loadloom.operators.cleaning import (
    filter_below_floor,
    clean,
    latest_per_instant,
    usable,
)
from loadloom.operators.episodes import merge_spans, hourly_spans
from loadloom.operators.ordering import first_rows
from loadloom.operators.rolling import MODEL_STATISTICS, rolling_columns
from loadloom.series import LOAD
from loadloom.sources.dated_tables import DatedTable, days_of
from loadloom.sources.folders import Folder
from loadloom.sources.growing_tables import KeyedTable, touched_by
from loadloom.streaming.job import StreamJob


class DailyLoad(StreamJob):
    """Maintains daily mean, minimum and peak load per zone, using the latest reading for each timestamp.

    A correction cannot be retracted from a running minimum, so affected days are recomputed from their readings.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.readings = DatedTable(
            folder / "readings",
            "zone_id bigint, load_date date, ts timestamp_ntz, reading_id bigint, mw double",
        )
        self.days = KeyedTable(
            folder / "days",
            "zone_id bigint, load_date date, n_instants bigint, mean_mw double, low_mw double, "
            "peak_mw double, peak_ts timestamp_ntz",
            keys=["zone_id", "load_date"],
        )

    def process(self, batch: DataFrame, delivery_id: str) -> None:
        self.readings.append(
            clean(batch).withColumn("load_date", date_of("ts")), delivery_id
        )
        new_readings = self.readings.read_delivery(delivery_id)
        candidate_readings = self.readings.read_days(days_of(new_readings))
        latest_readings = latest_per_instant(
            candidate_readings.transform(touched_by(new_readings, self.days.keys))
        )
        grouped = latest_readings.groupBy("zone_id", date_of("ts").alias("load_date"))
        daily_stats = grouped.agg(
            F.count("*").alias("n_instants"),
            F.avg("mw").alias("mean_mw"),
            F.min("mw").alias("low_mw"),
            F.max("mw").alias("peak_mw"),
            F.min_by("ts", F.struct(-F.col("mw"), "ts")).alias("peak_ts"),
        )
        self.days.merge(daily_stats, delivery_id, unique=True)

    def result(self) -> DataFrame:
        return self.days.read()


class RollingState(StreamJob):
    """Maintains each zone's latest reading with its lag and rolling features for the next prediction.

    The ``tail`` column holds the per-zone state: the most recent readings needed to compute those features.
    """

    _TAIL_ROWS = max(FRAME_SIZES) + 1

    def __init__(self, folder: Folder):
        super().__init__(folder)
        reading_schema = "reading_id bigint, ts timestamp_ntz, mw double"
        feature_schema = ", ".join(
            f"{stat}_{size} double" for stat in MODEL_STATISTICS for size in FRAME_SIZES
        )
        schema = f"zone_id bigint, {reading_schema}, {feature_schema}, tail array<struct<{reading_schema}>>"
        self.features = KeyedTable(folder / "features", schema, LOAD.keys)

    def process(self, batch: DataFrame, delivery_id: str) -> None:
        new_readings = clean(batch).select(*LOAD.columns)
        old_readings = self.features.read_part(
            touched_by(new_readings, LOAD.keys)
        ).select("zone_id", F.inline("tail"))
        newest_first = [F.desc(name) for name in LOAD.order]
        recent_readings = first_rows(
            new_readings.unionByName(old_readings),
            LOAD.keys,
            newest_first,
            self._TAIL_ROWS,
        )

        window = Window.partitionBy(*LOAD.keys).orderBy(*LOAD.order)
        tail = F.collect_list(F.struct("reading_id", "ts", "mw")).over(window)
        features = recent_readings.withColumns(
            rolling_columns(F.col("mw"), window) | {"tail": tail}
        )
        self.features.merge(
            features.filter(F.col("rank_no") == 1), delivery_id, unique=True
        )

    def result(self) -> DataFrame:
        return self.features.read().drop("tail")


class OutlierEpisodes(StreamJob):
    """Sessionizes readings below the outlier floor into episodes. A late reading can merge two episodes."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.episodes = KeyedTable(
            folder / "episodes",
            "zone_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint, min_mw double",
            keys=["zone_id", "first_ts"],
        )

    def process(self, batch: DataFrame, delivery_id: str) -> None:
        outliers = filter_below_floor(usable(batch))
        old_episodes = self.episodes.read_part(touched_by(outliers, LOAD.keys))
        merged_episodes = merge_spans(old_episodes.unionByName(hourly_spans(outliers)))
        old_counts = old_episodes.select(
            *self.episodes.keys, F.col("n_readings").alias("n_before")
        )
        joined = merged_episodes.join(old_counts, list(self.episodes.keys), "full")
        changes = joined.filter(~F.col("n_readings").eqNullSafe(F.col("n_before")))
        self.episodes.merge(
            changes, delivery_id, removed=F.col("n_readings").isNull(), unique=True
        )

    def result(self) -> DataFrame:
        return self.episodes.read()
