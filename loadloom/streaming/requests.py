"""Streaming job that serves forecast requests."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.boosting import predict
from loadloom.operators.ranges import range_grids, with_bounds
from loadloom.operators.skew import join_lookup
from loadloom.series import LOAD
from loadloom.sources.folders import Folder
from loadloom.sources.growing_tables import AppendTable
from loadloom.sources.scratch import checkpoint
from loadloom.stores import CleanHistory
from loadloom.streaming.job import StreamJob


class ForecastRequests(StreamJob):
    """Serves each hourly range request once, using stored readings and models.

    Requested hours are deduplicated within a batch before scoring. Zones without a model get null predictions.
    Readings are partitioned by month once, so a batch reads only the days needed for its lag features. Starting
    the job with different input files rebuilds the partitioned history.
    """

    def __init__(self, folder: Folder, readings: DataFrame, trees: DataFrame):
        super().__init__(folder)
        self.readings, self.trees = readings, trees
        input_fingerprint = sha256(
            "\n".join(sorted(readings.inputFiles())).encode()
        ).hexdigest()
        self.history = CleanHistory(folder / "history" / input_fingerprint)
        schema = (
            "request_id bigint, ts timestamp_ntz, zone_id bigint, prediction double"
        )
        self.answers = AppendTable(folder / "answers", schema)

    def process(self, batch: DataFrame, delivery_id: str) -> None:
        if self.answers.has(delivery_id):
            return
        self.history.add(self.readings, "all")
        hourly_requests = with_bounds(batch.filter(F.col("step") == "hour"))
        requested_hours = checkpoint(
            range_grids(hourly_requests).select("request_id", *LOAD.instant)
        )
        features = self.history.with_features(
            requested_hours.select(*LOAD.instant).distinct()
        )
        predictions = predict(features, self.trees, LOAD.keys).select(
            *LOAD.instant, "prediction"
        )
        self.answers.append(
            join_lookup(requested_hours, predictions, LOAD.instant, "left"), delivery_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()
