"""Time series splits: holdouts, time range filters and walk-forward folds."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.defaults import HISTORY_END
from loadloom.functions.clock import at, duration_interval
from loadloom.functions.date_text import parse_moment
from loadloom.operators.ordering import with_group_position
from loadloom.series import LOAD, Series


def is_at_or_after_cutoff(cutoff: datetime | str, series: Series = LOAD) -> Column:
    """Return the test set predicate for a holdout that puts rows at the cutoff in the test set."""
    return F.col(series.time) >= at(parse_moment(cutoff))


def is_after_cutoff(cutoff: datetime | str, series: Series = LOAD) -> Column:
    """Return the test set predicate for a holdout that puts rows at the cutoff in the training set."""
    return F.col(series.time) > at(parse_moment(cutoff))


def is_strictly_between(
    start: datetime | str, end: datetime | str, series: Series = LOAD
) -> Column:
    """Return a predicate matching rows between ``start`` and ``end``, both exclusive."""
    return is_after_cutoff(start, series) & ~is_at_or_after_cutoff(end, series)


def split_label(is_test: Column) -> Column:
    """Label each row as ``'test'`` or ``'train'``."""
    return F.when(is_test, "test").otherwise("train")


def _validate_folds(
    n_folds: int, test_is_positive: bool, gap_is_negative: bool
) -> None:
    if n_folds < 2:
        raise ValueError(
            f"a walk-forward validation needs at least two folds, got {n_folds}"
        )
    if not test_is_positive or gap_is_negative:
        raise ValueError(
            "the test size must be positive and the gap must not be negative"
        )


def _explode_folds(df: DataFrame, n_folds: int) -> DataFrame:
    return df.withColumn("fold", F.explode(F.lit(list(range(n_folds)))))


@dataclass(frozen=True)
class RowFolds:
    """Walk-forward folds defined by row counts within each series.

    The last ``count`` blocks of ``test_size`` rows are consecutive test sets. Each fold trains on
    everything before its block except the last ``gap`` rows. A series too short for that is split into
    ``count + 1`` equal blocks instead, and is skipped if its first training set would still be empty.
    """

    count: int = 5
    test_size: int = 24 * 365
    gap: int = 24

    def __post_init__(self) -> None:
        _validate_folds(self.count, self.test_size > 0, self.gap < 0)

    def _block(self) -> Column:
        has_enough_rows = F.col("n_rows") > self.count * self.test_size + self.gap
        return F.when(has_enough_rows, self.test_size).otherwise(
            F.expr(f"n_rows div {self.count + 1}")
        )

    def _is_long_enough(self) -> Column:
        return (self._block() > 0) & (
            F.col("n_rows") - self.count * self._block() > self.gap
        )

    def too_short(self, df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Return the series that are too short to split into folds, with their ``n_rows``."""
        return (
            df.groupBy(*series.keys)
            .agg(F.count("*").alias("n_rows"))
            .filter(~self._is_long_enough())
        )

    def assign(self, df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Return each row once per fold that uses it, adding its series position ``pos``, ``fold`` and ``is_test``."""
        return self.expand(self.number(df, series))

    @staticmethod
    def number(df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Add ``pos`` and ``n_rows``.

        This is the expensive step of :meth:`assign`, so materialize the result if the folds are read more than once.
        """
        return with_group_position(df, series.keys, series.order, size="n_rows")

    def expand(self, numbered: DataFrame) -> DataFrame:
        """Replicate each numbered row for the folds that use it. This is the cheap step of :meth:`assign`."""
        folds = _explode_folds(numbered.filter(self._is_long_enough()), self.count)
        test_offset = F.col("pos") - (
            F.col("n_rows") - (self.count - F.col("fold")) * self._block()
        )
        is_in_fold = (test_offset < -self.gap) | (
            (test_offset >= 0) & (test_offset < self._block())
        )
        return (
            folds.filter(is_in_fold)
            .withColumn("is_test", test_offset >= 0)
            .drop("n_rows")
        )

    def layout(self, df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Summarize the row counts and time ranges of the training and test sets, per series and fold."""
        folds = self.assign(df.select(*series.keys, *series.order), series)
        aggregates = []
        for split, is_in_split in (
            ("train", ~F.col("is_test")),
            ("test", F.col("is_test")),
        ):
            ts = F.when(is_in_split, F.col(series.time))
            aggregates += [
                F.count(ts).alias(f"n_{split}"),
                F.min(ts).alias(f"first_{split}_ts"),
                F.max(ts).alias(f"last_{split}_ts"),
            ]
        return folds.groupBy(*series.keys, "fold").agg(*aggregates)


@dataclass(frozen=True)
class TimeFolds:
    """Walk-forward folds with shared time boundaries, so that no series trains on another's test period.

    The last ``count`` periods of length ``test`` up to ``end`` are consecutive test sets. Each period
    starts just after its ``boundary``; the fold trains on rows at least ``gap`` before that boundary.
    """

    end: datetime = HISTORY_END
    count: int = 5
    test: timedelta = timedelta(days=365)
    gap: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        _validate_folds(self.count, self.test > timedelta(0), self.gap < timedelta(0))

    def _sides(self, df: DataFrame, series: Series) -> DataFrame:
        """Replicate each row per fold and set ``side`` to train, gap or test, or to null after the test period."""
        boundaries = [
            at(self.end - (self.count - fold) * self.test) for fold in range(self.count)
        ]

        def shift_boundary(offset: timedelta) -> Column:
            return F.array(
                *(boundary + duration_interval(offset) for boundary in boundaries)
            )[F.col("fold")]

        ts = F.col(series.time)
        boundary = shift_boundary(timedelta(0))
        split = (
            F.when(ts <= shift_boundary(-self.gap), "train")
            .when(ts <= boundary, "gap")
            .when(ts <= shift_boundary(self.test), "test")
        )
        return _explode_folds(df, self.count).withColumns(
            {"boundary": boundary, "side": split}
        )

    def assign(self, df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Return each row once per fold that uses it, adding ``fold`` and ``is_test``."""
        folds = self._sides(df, series).filter(F.col("side").isin("train", "test"))
        return folds.withColumn("is_test", F.col("side") == "test").drop(
            "side", "boundary"
        )

    def layout(self, df: DataFrame, series: Series = LOAD) -> DataFrame:
        """Summarize the split row counts, last training timestamp and test time range, per series and fold."""
        train_ts, gap_ts, test_ts = (
            F.when(F.col("side") == split, F.col(series.time))
            for split in ("train", "gap", "test")
        )
        return (
            self._sides(df, series)
            .groupBy(*series.keys, "fold", "boundary")
            .agg(
                F.count(train_ts).alias("n_train"),
                F.count(gap_ts).alias("n_gap"),
                F.count(test_ts).alias("n_test"),
                F.max(train_ts).alias("last_train_ts"),
                F.min(test_ts).alias("first_test_ts"),
                F.max(test_ts).alias("last_test_ts"),
            )
        )
