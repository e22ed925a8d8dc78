"""Tests that optimizations for long, low-learning-rate fits avoid repeated work without changing the trees."""

import numpy as np
import pyarrow as pa
import pytest

from loadloom.boosting import Settings, recurring
from loadloom.boosting.cells import merge_weighted_cells
from loadloom.boosting.growth import boost, run_boosters
from loadloom.boosting.histograms import Bins, Block
from loadloom.boosting.thresholds import compute_cuts_in_task

FEATURES = ["day", "hour", "weekday", "week", "lag", "rare", "absent", "constant"]


def make_hourly_block(n_cells, features=FEATURES, seed=0, max_bins=366):
    """Build a weighted hourly block and its bins, with tied splits and initially, mostly or fully missing features."""
    rng = np.random.default_rng(seed)
    hours = np.arange(n_cells)
    days, hour = np.divmod(hours, 24.0)
    load = (
        30_000
        + 900 * np.sin(hour / 4)
        + 700 * np.cos(days / 58)
        + rng.normal(0, 200, n_cells)
    )
    lag = np.where(
        (hours < n_cells / 4) | (hours % 11 == 3),
        np.nan,
        load + rng.normal(0, 300, n_cells),
    )
    rare = np.where(rng.random(n_cells) < 0.7, np.nan, hours % 3)
    values = days, hour, days % 7, days // 7, lag, rare, hour * np.nan, hour * 0
    labels = {
        "_n": hours % 3 + 1,
        "_mean": load.round(-2) + 500 * np.isnan(rare),
        "_m2": hours % 3 * 9.0,
    }
    cells = pa.table(
        dict(zip(FEATURES, values, strict=True))
        | labels
        | {"_is_test": hours > 0.8 * n_cells}
    )
    bins = Bins(features, compute_cuts_in_task(cells, features, max_bins))
    return Block.of(cells, bins), bins


def grown(block, bins, settings, use_cache):
    sizes = [int(counts.sum()) for counts in np.split(block.counts, [block.first_test])]
    cells = recurring.RecurringNodes(block, settings) if use_cache else block
    booster = boost(bins, *sizes, settings, grow=cells.grow if use_cache else None)
    return run_boosters({0: booster}, lambda requests: {0: cells.measure(requests[0])})[
        0
    ]


@pytest.mark.parametrize("n_cells", [1, 2, 7, 60, 4000])
def test_node_caching_produces_same_trees_for_any_cache_size(n_cells, monkeypatch):
    for seed in range(40):
        features = (
            np.random.default_rng(seed).permutation(FEATURES)[: 1 + seed // 5].tolist()
        )
        block, bins = make_hourly_block(
            n_cells, features, seed, max_bins=(2, 9, 366, 366, 3000)[seed % 5]
        )
        settings = Settings(
            25,
            1 + seed % 4,
            0.1,
            patience=9,
            l2=0.3 + seed % 2,
            start_at_mean=seed % 7 > 1,
        )
        monkeypatch.setattr(recurring, "_REMEMBERED_BYTES", (0, 2**17, 2**25)[seed % 3])
        results = grown(block, bins, settings, True), grown(
            block, bins, settings, False
        )
        for actual, expected in zip(*results, strict=True):
            assert actual.pop("nodes") == expected.pop("nodes")
            if expected["test_rmse"] is None:
                assert actual.pop("test_rmse") is expected.pop("test_rmse")
            assert actual == pytest.approx(expected, rel=1e-12)


def test_cached_node_cells_are_looked_up_once(monkeypatch):
    find_cells = recurring.RecurringNodes._cells
    paths = []
    monkeypatch.setattr(
        recurring.RecurringNodes,
        "_cells",
        lambda grower, path: paths.append(path) or find_cells(grower, path),
    )
    trees = grown(
        *make_hourly_block(4000),
        Settings(max_trees=200, max_depth=3, learning_rate=0.01),
        True,
    )
    assert 0 < len(paths) == len(set(paths)) < len(trees)


def test_merging_weighted_cells_preserves_count_mean_and_variance(spark):
    groups = [
        np.array(values) + 1e6
        for values in ([1.0], [2.0], [4.0, 8.0], [0.0, 1.0], [3.0, 5.0, 9.0])
    ]
    cells = [
        (np.nan, len(values), float(values.mean()), float(values.var() * len(values)))
        for values in groups
    ]
    (merged,) = merge_weighted_cells(
        spark.createDataFrame(cells, ["lag", "_n", "_mean", "_m2"])
    ).collect()
    values = np.concatenate(groups)
    assert merged[1:] == pytest.approx((9, values.mean(), 9 * values.var()), rel=1e-9)
