"""Incremental provider accuracy metrics over streaming forecasts and readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import date_of
from loadloom.operators.cleaning import usable
from loadloom.operators.pair_errors import pair_error_terms
from loadloom.operators.providers import deduplicate_forecasts
from loadloom.series import LOAD
from loadloom.sources.dated_tables import DatedTable, around_days, days_of
from loadloom.sources.folders import Folder
from loadloom.sources.growing_tables import KeyedTable, touched_by
from loadloom.streaming.job import StreamJob

_SUM_COLUMNS = ("n_scored", "absolute", "squared")


def union_readings_and_forecasts(
    readings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Union readings and forecasts, batch or streaming, into a single input for :class:`DailyError`."""
    return readings.select(*LOAD.columns).unionByName(
        forecasts, allowMissingColumns=True
    )


class DailyError(StreamJob):
    """Maintains daily error metrics per provider. Readings and forecasts may arrive in any order, with any delay.

    Each micro-batch adds the errors of newly matched pairs to running sums. It joins new readings to all forecasts
    received so far, and new forecasts to existing readings.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        base_schema = "zone_id bigint, load_date date, ts timestamp_ntz"
        self.readings = DatedTable(folder / "readings", f"{base_schema}, mw double")
        self.forecasts = DatedTable(
            folder / "forecasts",
            f"{base_schema}, forecast_id bigint, provider string, predicted_mw double",
        )
        self.sums = KeyedTable(
            folder / "errors",
            "provider string, load_date date, n_scored bigint, absolute double, squared double",
            keys=["provider", "load_date"],
        )

    def process(self, batch: DataFrame, delivery_id: str) -> None:
        batch = batch.withColumn("load_date", date_of("ts"))
        affected_days = days_of(batch)
        old_readings = self.readings.read_days(affected_days, without=delivery_id).drop(
            "load_date"
        )
        old_forecasts = self.forecasts.read_days(affected_days, without=delivery_id)
        unseen_forecasts = deduplicate_forecasts(batch, "load_date").join(
            old_forecasts, "forecast_id", "left_anti"
        )
        self.readings.append(usable(batch), delivery_id)
        self.forecasts.append(unseen_forecasts, delivery_id)

        new_readings = self.readings.read_delivery(delivery_id).drop("load_date")
        new_forecasts = self.forecasts.read_delivery(delivery_id)
        new_errors = pair_error_terms(
            new_readings, old_forecasts.unionByName(new_forecasts)
        )
        new_errors = new_errors.unionByName(
            pair_error_terms(old_readings, new_forecasts)
        )
        old_sums = self.sums.read_part(touched_by(batch, ["load_date"])).filter(
            around_days(affected_days)
        )
        grouped = old_sums.unionByName(new_errors.select(*old_sums.columns)).groupBy(
            *self.sums.keys
        )
        self.sums.merge(
            grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)),
            delivery_id,
            unique=True,
        )

    def result(self) -> DataFrame:
        n_pairs = F.col("n_scored")
        return self.sums.read().select(
            *self.sums.keys,
            n_pairs.alias("n_pairs"),
            (F.col("absolute") / n_pairs).alias("mae"),
            F.sqrt(F.col("squared") / n_pairs).alias("rmse"),
        )
