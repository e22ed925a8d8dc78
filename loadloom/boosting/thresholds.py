"""Candidate split thresholds for a model's trees.

Thresholds come from exact cumulative counts over the sorted values and, unlike a quantile sketch, do not depend on
how the rows are partitioned. A model's ``cuts`` are a list of ``(feature, threshold)`` in ascending order.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.boosting.batches import iter_model_arrays, coalesce_batches
from loadloom.limits import GROUP_ROWS
from loadloom.operators.skew import repartition_without_coalescing, join_summary

# A sorted run: the distinct values of one feature within one range, and the row count of each value.
_RUNS_SCHEMA = (
    "_turn long, feature long, range long, weight long, values binary, weights binary"
)
# Packed values are much smaller than rows, so a range may hold this multiple of ``GROUP_ROWS``.
_VALUES_PER_ROW = 10


def compute_cuts_in_task(
    cells: pa.Table, features: Sequence[str], max_bins: int
) -> list[dict]:
    """Compute the cuts of a model whose cells are all in memory."""
    is_train = ~cells["_is_test"].to_numpy()
    weights = cells["_n"].to_numpy()[is_train]
    return [
        {"feature": feature, "threshold": threshold}
        for feature, name in enumerate(features)
        for threshold in _thresholds(
            *_sum_weights_by_value(cells[name].to_numpy()[is_train], weights), max_bins
        ).tolist()
    ]


def compute_cuts_distributed(
    cells: DataFrame, n_cells: int, features: Sequence[str], max_bins: int
) -> DataFrame:
    """Return a ``_turn, cuts`` DataFrame for models of any size, with about ``n_cells`` cells in total.

    Values are shuffled once, as packed sorted runs. Large inputs are range-partitioned per feature, and each range
    keeps only values that could be adjacent to a threshold. Range boundaries are sampled but do not affect the result.
    """
    train_df = cells.filter(~F.col("_is_test")).select("_turn", "_n", *features)
    n_rows = GROUP_ROWS.of(cells.sparkSession)
    n_ranges = math.ceil(n_cells / (_VALUES_PER_ROW * n_rows))
    range_edges = [[] for _ in features]
    if n_ranges > 1:
        sample_df = train_df.sample(min(1.0, 1000 * n_ranges / n_cells), seed=0)
        range_edges = sample_df.approxQuantile(
            list(features), [n / n_ranges for n in range(1, n_ranges)], 0.1 / n_ranges
        )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, n_rows):
            records = []
            for model_id, (counts, *columns) in iter_model_arrays(
                table, ["_n", *features]
            ):
                for feature, column in enumerate(columns):
                    values, weights = _sum_weights_by_value(
                        column, counts.astype(np.int64)
                    )
                    bounds = pairwise(
                        [0, *values.searchsorted(range_edges[feature]), len(values)]
                    )
                    records += [
                        {"_turn": model_id, "feature": feature, "range": n}
                        | _run(values[start:end], weights[start:end])
                        for n, (start, end) in enumerate(bounds)
                        if start < end
                    ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    def compress_runs(runs: pa.Table) -> pa.Table:
        (range_info,) = (
            runs.select(["_turn", "feature", "range", "below", "total"])
            .slice(0, 1)
            .to_pylist()
        )
        compressed = _compress_range(
            *_merge_runs(runs),
            range_info.pop("below"),
            range_info.pop("total"),
            max_bins
        )
        return pa.Table.from_pylist([range_info | _run(*compressed)])

    def compute_feature_cuts(runs: pa.Table) -> pa.Table:
        thresholds = _thresholds(*_merge_runs(runs), max_bins)
        return (
            runs.select(["_turn", "feature"])
            .take(np.zeros(len(thresholds), int))
            .append_column("threshold", [thresholds])
        )

    feature_keys = ["_turn", "feature"]
    range_keys = ["_turn", "feature", "range"]
    runs = train_df.mapInArrow(build_sorted_runs, _RUNS_SCHEMA)
    if n_ranges > 1:
        feature_window = Window.partitionBy(*feature_keys)
        weight_below = F.sum("weight").over(feature_window.orderBy("range")) - F.col(
            "weight"
        )
        range_stats = runs.groupBy(*range_keys).agg(F.sum("weight").alias("weight"))
        range_stats = range_stats.select(
            *range_keys,
            weight_below.alias("below"),
            F.sum("weight").over(feature_window).alias("total")
        )
        runs = (
            repartition_without_coalescing(
                join_summary(runs, range_stats, range_keys), range_keys
            )
            .groupBy(*range_keys)
            .applyInArrow(compress_runs, _RUNS_SCHEMA)
        )
    cuts = repartition_without_coalescing(runs, feature_keys).groupBy(*feature_keys)
    cuts = cuts.applyInArrow(
        compute_feature_cuts, "_turn long, feature long, threshold double"
    )
    cut_struct = F.struct(F.col("feature").cast("int").alias("feature"), "threshold")
    return cuts.groupBy("_turn").agg(
        F.sort_array(F.collect_list(cut_struct)).alias("cuts")
    )


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct non-NaN values in ascending order, and the total weight of each."""
    is_valid = ~np.isnan(values)
    distinct, sums = np.unique(values[is_valid] + 0.0, return_counts=True)
    multi_row_indices = np.flatnonzero(is_valid & (weights > 1))
    np.add.at(
        sums,
        distinct.searchsorted(values[multi_row_indices]),
        weights[multi_row_indices] - 1,
    )
    return distinct, sums


def _run(values: np.ndarray, weights: np.ndarray) -> dict:
    return {
        "weight": int(weights.sum()),
        "values": values.tobytes(),
        "weights": weights.tobytes(),
    }


def _merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, weights = (
        b"".join(runs[name].to_pylist()) for name in ("values", "weights")
    )
    return _sum_weights_by_value(
        np.frombuffer(values), np.frombuffer(weights, np.int64)
    )


def _quantiles(
    weights: np.ndarray, weight_below: int, total_weight: int, n_bins: int
) -> np.ndarray:
    return np.floor((weight_below + weights.cumsum() - weights) * n_bins / total_weight)


def _bin_start_indices(quantiles: np.ndarray, max_merges: int) -> np.ndarray:
    """Return the start index of every bin except the first."""
    # Number of merges into a neighbouring bin needed up to each value for it to land in its quantile's bin.
    merges = np.minimum(np.arange(len(quantiles)) - quantiles, max_merges)
    return np.flatnonzero(merges[1:] <= np.maximum.accumulate(merges)[:-1]) + 1


def _thresholds(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    n_bins = min(len(values), max_bins)
    bin_starts = _bin_start_indices(
        _quantiles(weights, 0, weights.sum(), n_bins), len(values) - n_bins
    )
    lower = values[bin_starts - 1]
    upper = values[bin_starts]
    midpoints = lower / 2 + upper / 2
    return np.where(midpoints > lower, midpoints, upper)


def _compress_range(
    values: np.ndarray,
    weights: np.ndarray,
    weight_below: int,
    total_weight: int,
    max_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop values that cannot be adjacent to a threshold, adding their weights to the preceding retained value.

    Assumes the worst case, in which no bins start in earlier ranges. Trailing values are kept to start any unused bins.
    """
    quantiles = _quantiles(weights, weight_below, total_weight, max_bins)
    quantiles[0] = 0
    bin_starts = _bin_start_indices(quantiles, len(values))
    keep_indices = np.unique(
        np.r_[
            0, bin_starts - 1, bin_starts, max(len(values) - max_bins, 0) : len(values)
        ]
    )
    return values[keep_indices], np.add.reduceat(weights, keep_indices)
