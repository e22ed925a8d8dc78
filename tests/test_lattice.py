"""Tests for fitting on a lattice, the matrix representation of nearly dense cells."""

import numpy as np
import pyarrow as pa
import pytest

from loadloom.boosting import Settings
from loadloom.boosting.growth import boost, run_boosters
from loadloom.boosting.histograms import Bins, Block
from loadloom.boosting.lattice import Lattice, to_lattice_if_dense
from loadloom.boosting.thresholds import compute_cuts_in_task

CALENDAR = ["day", "hour", "weekday", "year"]


def make_calendar_block(features, max_bins=366):
    """Build a block and its bins from two years of hourly data with gaps, duplicates and missing feature values."""
    rng = np.random.default_rng(5)
    hours = np.flatnonzero(rng.random(17_000) < 0.9)
    days, hour = np.divmod(hours, 24.0)
    columns = {
        "day": days % 365,
        "hour": np.where(hour == 3, np.nan, hour),
        "year": days // 365,
    }
    columns |= {
        "weekday": np.where(days % 7 == 2, np.nan, days % 7),
        "lag": rng.normal(size=len(hours)),
    }
    load = (
        900 * np.sin(hour / 4)
        + 700 * np.cos(days / 58)
        + 400 * (days % 7 == 2)
        + rng.normal(0, 99, len(hours))
    )
    cells = pa.table(
        columns
        | {
            "_is_test": hours > 12_010,
            "_n": hours % 3 + 1,
            "_mean": load,
            "_m2": hours % 3 * 9.0,
        }
    )
    bins = Bins(features, compute_cuts_in_task(cells, features, max_bins))
    return Block.of(cells, bins), bins


def test_date_by_hour_lattice_produces_same_trees_as_block():
    block, bins = make_calendar_block(CALENDAR)
    lattice = to_lattice_if_dense(block)
    sizes = [int(counts.sum()) for counts in np.split(block.counts, [block.first_test])]
    assert isinstance(lattice, Lattice)

    def fit_trees(cells):
        booster = boost(
            bins,
            *sizes,
            Settings(max_trees=30, max_depth=5, learning_rate=0.3, start_at_mean=True),
        )
        return run_boosters(
            {0: booster}, lambda requests: {0: cells.measure(requests[0])}
        )[0]

    for actual, expected in zip(fit_trees(lattice), fit_trees(block), strict=True):
        assert actual.pop("nodes") == expected.pop("nodes")
        assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("features", "max_bins"),
    [([*CALENDAR, "lag"], 366), (CALENDAR, 12), (["hour"], 366)],
)
def test_block_with_sparse_cells_or_bin_collisions_is_not_converted(features, max_bins):
    block, _ = make_calendar_block(features, max_bins)
    assert to_lattice_if_dense(block) is block


def test_all_missing_feature_does_not_produce_single_column_lattice():
    days, hour = np.divmod(np.arange(4000), 24.0)
    columns = {
        "day": days,
        "hour": hour,
        "lag": np.sin(days * hour),
        "absent": hour * np.nan,
    }
    cells = pa.table(
        columns
        | {
            "_is_test": days < 0,
            "_n": np.ones(4000, int),
            "_mean": hour,
            "_m2": hour * 0,
        }
    )
    block = Block.of(
        cells, Bins(list(columns), compute_cuts_in_task(cells, list(columns), 366))
    )
    assert to_lattice_if_dense(block) is block
