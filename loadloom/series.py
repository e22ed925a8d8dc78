"""Column role definitions for time series tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """Column roles of a table that holds one or more time series.

    Attributes:
        keys: Non-null columns that identify each series. A single-series table uses a constant key.
        time: Timestamp column without a time zone (``TIMESTAMP_NTZ``).
        value: Measurement column, of type double.
        arrival: Columns that uniquely identify a row and define arrival order.
    """

    keys: tuple[str, ...] = ("zone_id",)
    time: str = "ts"
    value: str = "mw"
    arrival: tuple[str, ...] = ("reading_id",)

    def __post_init__(self) -> None:
        if not self.keys or not self.arrival:
            raise ValueError(
                "a series needs at least one key column and one arrival column"
            )

    @property
    def instant(self) -> list[str]:
        """Key and timestamp columns that identify a point in a series."""
        return [*self.keys, self.time]

    @property
    def order(self) -> list[str]:
        """Sort columns that define a total order within a series."""
        return [self.time, *self.arrival]

    @property
    def columns(self) -> list[str]:
        """All arrival, key, timestamp and value columns."""
        return [*self.arrival, *self.keys, self.time, self.value]

    @property
    def recency(self) -> Column:
        """Sort expression that increases with arrival order."""
        return (
            F.col(self.arrival[0])
            if len(self.arrival) == 1
            else F.struct(*self.arrival)
        )

    def split_by(self, *keys: str) -> "Series":
        """Return a copy that further partitions each series by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))


LOAD = Series()
