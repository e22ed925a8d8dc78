"""Time series autocorrelation at lags of up to one week and of around one year."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import moments
from loadloom.functions.clock import epoch_hours, hour_start
from loadloom.operators.cleaning import latest_per_instant
from loadloom.operators.skew import repartition_without_coalescing
from loadloom.series import LOAD, Series

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEEK_HOURS = 168
# Hourly lags up to one week, and daily lags from 51 to 53 weeks.
LAG_HOURS = (
    *range(1, _WEEK_HOURS + 1),
    *range(51 * _WEEK_HOURS, 53 * _WEEK_HOURS + 1, 24),
)

_WEEKS_PER_BATCH = 128
_SUMMARY_FIELDS = ["n", "total", "m2", "low", "high"]
_SUMMARY_TYPE = "struct<n: long, total: double, m2: double, low: double, high: double>"
_PAIR_SUMS_SCHEMA = (
    f"lag_hours int, products double, earlier {_SUMMARY_TYPE}, later {_SUMMARY_TYPE}"
)


def autocorrelation(
    history: DataFrame, lag_hours: tuple[int, ...] = LAG_HOURS, series: Series = LOAD
) -> DataFrame:
    """Compute the Pearson ``correlation`` per series and lag, over the ``n_pairs`` of readings exactly that far apart.

    Duplicate timestamps use the latest reading. The correlation is null if either side is constant.

    Timestamps a whole number of hours apart have the same offset within the hour. Readings are collected into one row
    per offset and week, and each row is replicated to the few later weeks whose lags refer to it. Pairs are then built
    and aggregated as arrays within each task, so shuffle size does not grow with the number of lags.
    """
    weeks_back = sorted(
        {
            0,
            *(
                weeks
                for lag in lag_hours
                for weeks in (lag // _WEEK_HOURS, -(-lag // _WEEK_HOURS))
            ),
        }
    )
    hour = epoch_hours(series.time)
    keys = [*series.keys, "_place", "_week"]
    keyed = latest_per_instant(history, series).withColumns(
        {
            "_place": F.col(series.time) - hour_start(hour),
            "_week": F.floor(hour / _WEEK_HOURS),
        }
    )
    hour_of_week = F.pmod(hour, F.lit(_WEEK_HOURS)).cast("short")
    entry = F.struct(
        hour_of_week.alias("slot"), F.col(series.value).cast("double").alias("value")
    )
    weekly = (
        keyed.groupBy(*keys)
        .agg(F.collect_list(entry).alias("hours"))
        .select(*keys, "hours.slot", "hours.value")
    )
    weekly = weekly.withColumn("back", F.explode(F.lit(weeks_back))).withColumn(
        "_week", F.col("_week") + F.col("back")
    )
    grouped = repartition_without_coalescing(weekly, keys).groupBy(*keys)
    grouped = grouped.agg(
        F.collect_list(F.struct("back", "slot", "value")).alias("weeks")
    )
    grouped = grouped.filter(F.array_contains("weeks.back", 0)).select(
        *series.keys, "weeks"
    )

    schema = f"{grouped.drop('weeks').schema.toNullable().toDDL()}, {_PAIR_SUMS_SCHEMA}"
    partial_sums = grouped.mapInArrow(
        partial(_sum_pairs, list(series.keys), lag_hours, weeks_back), schema
    )
    later_mean = moments.mean("later")
    # As in `moments.pool`, combine the within-group and between-group cross products.
    between_sxy = F.regr_sxy("earlier.total", later_mean)
    between_sxy -= (
        F.sum("earlier.total")
        / F.sum("earlier.n")
        * F.regr_sxy("earlier.n", later_mean)
    )
    pooled = partial_sums.groupBy(*series.keys, "lag_hours").agg(
        *(moments.pool(col).alias(col) for col in ("earlier", "later")),
        (F.sum("products") + between_sxy).alias("sxy"),
    )
    both_vary = (F.col("earlier.low") < F.col("earlier.high")) & (
        F.col("later.low") < F.col("later.high")
    )
    pearson = F.try_divide("sxy", F.sqrt("earlier.m2") * F.sqrt("later.m2"))
    n_pairs = F.coalesce("earlier.n", F.lit(0)).alias("n_pairs")
    return pooled.select(
        *series.keys,
        "lag_hours",
        n_pairs,
        F.when(both_vary, pearson).alias("correlation"),
    )


def _sum_pairs(
    keys: list[str],
    lag_hours: Sequence[int],
    weeks_back: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates (``_PAIR_SUMS_SCHEMA``): one per lag for each run of rows from the same series."""
    for rows in (
        batch.slice(i, _WEEKS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _WEEKS_PER_BATCH)
    ):
        is_start = np.arange(len(rows)) == 0
        for key in keys:
            is_start[1:] |= (
                np.diff(rows[key].dictionary_encode("encode").indices.to_numpy()) != 0
            )
        group_keys = rows.select(keys).filter(pa.array(is_start))
        values, is_valid = _build_timelines(rows["weeks"], weeks_back)
        row, slot = np.nonzero(is_valid[:, -1])
        later_idx = (row + 1) * values[0].size - _WEEK_HOURS + slot
        starts = row.searchsorted(np.flatnonzero(is_start))
        lag_stats = []
        for lag in lag_hours:
            offset = (
                weeks_back.index(lag // _WEEK_HOURS) * _WEEK_HOURS + lag % _WEEK_HOURS
            )
            paired = np.flatnonzero(is_valid.take(later_idx - offset))
            indices, counts = later_idx.take(paired), np.diff(
                paired.searchsorted(starts), append=len(paired)
            )
            lag_stats.append(
                _summarize_pairs(
                    values.take(indices - offset), values.take(indices), counts
                )
            )
        counts, products, *side_stats = np.concatenate(lag_stats, axis=1)
        fields = (
            [counts.astype(np.int64), *side]
            for side in (side_stats[:4], side_stats[4:])
        )
        summaries = (
            pa.StructArray.from_arrays(
                side, _SUMMARY_FIELDS, mask=pa.array(counts == 0)
            )
            for side in fields
        )
        lags = np.repeat(np.array(lag_hours, np.int32), len(group_keys))
        columns = [
            *group_keys.take(np.arange(len(lags)) % len(group_keys)).columns,
            lags,
            products,
            *summaries,
        ]
        yield pa.record_batch(
            columns, names=[*keys, "lag_hours", "products", "earlier", "later"]
        )


def _build_timelines(
    weeks: pa.ListArray, weeks_back: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and a validity mask by (row, week, hour). The oldest week is first, so a lag is a fixed offset."""
    flat_weeks = weeks.flatten()
    slots = flat_weeks.field("slot")
    flat_values = flat_weeks.field("value").flatten()
    row = np.repeat(np.arange(len(weeks)), weeks.value_lengths().to_numpy())
    week = (
        (row + 1) * len(weeks_back)
        - 1
        - np.searchsorted(weeks_back, flat_weeks.field("back").to_numpy())
    )
    indices = (
        np.repeat(week * _WEEK_HOURS, slots.value_lengths().to_numpy())
        + slots.flatten().to_numpy()
    )
    values, is_valid = (
        np.zeros((len(weeks), len(weeks_back), _WEEK_HOURS), dtype)
        for dtype in (float, bool)
    )
    values.put(indices, flat_values.to_numpy(zero_copy_only=False))
    is_valid.put(indices, flat_values.is_valid().to_numpy(zero_copy_only=False))
    return values, is_valid


def _summarize_pairs(
    earlier: np.ndarray, later: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Aggregate each run of ``counts`` pairs: count, centred cross-product sum, and each side's sum, m2, min, max."""
    sizes = counts[counts > 0]
    stats = []
    deviations = []
    starts = sizes.cumsum() - sizes
    for values in (earlier, later):
        total, low, high = (
            ufunc.reduceat(values, starts) for ufunc in (np.add, np.minimum, np.maximum)
        )
        deviations.append(values - (total / sizes).repeat(sizes))
        stats += [total, np.add.reduceat(deviations[-1] ** 2, starts), low, high]
    summaries = np.zeros((len(stats) + 2, len(counts)))
    summaries[:, counts > 0] = [
        sizes,
        np.add.reduceat(deviations[0] * deviations[1], starts),
        *stats,
    ]
    return summaries
