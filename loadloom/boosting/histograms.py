"""The map side of training: computing residual histograms over one block of cells.

Each histogram slot is a complex number, ``residual_sum + row_count * 1j``, so that both values
are accumulated in a single pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.boosting.settings import BASE_SCORE

# Feature bundling limits: the maximum number of bin combinations and the minimum average cells per combination.
_MOST_COMBINATIONS = 8192
_CELLS_PER_COMBINATION = 4


class Question(NamedTuple):
    """A split on binned values: bins 1 to ``last_bin`` go left. Bin 0 holds the missing values."""

    feature: int
    last_bin: int
    missing_left: bool


# A node is identified by its path from the root, a sequence of (split condition, is_left) pairs.
Path = tuple[tuple[Question, bool], ...]
Leaves = Sequence[tuple[Path, float]]


class Request(NamedTuple):
    """A request to add ``new_trees`` to the predictions, then build histograms for the nodes at ``paths``.

    Residual sums are rounded to multiples of ``quantum``, a quantization step chosen to make addition exact.
    The histograms and resulting trees are therefore independent of row order and partitioning into blocks.
    """

    new_trees: Sequence[Leaves] = ()
    paths: Sequence[Path] = ()
    quantum: float = 1.0


class Totals(NamedTuple):
    """The result of a :class:`Request`. Totals from multiple blocks are merged by summing each field.

    The sums of squared errors are computed only between trees, when no node below the root is requested.
    """

    histograms: np.ndarray
    train_error: float
    test_error: float


class Bins:
    """One model's bin thresholds and the offset of each feature's bins within a histogram."""

    def __init__(self, features: Sequence[str], cuts: Sequence[dict] | None):
        self.features = features
        self.thresholds = [[] for _ in features]
        for cut in cuts or ():
            self.thresholds[cut["feature"]].append(cut["threshold"])
        self.widths = np.array([len(thresholds) + 2 for thresholds in self.thresholds])
        self.starts = self.widths.cumsum() - self.widths

    def assign(self, cells: pa.Table) -> Iterator[np.ndarray]:
        """Yield one array per feature containing the bin index of every cell."""
        for name, thresholds in zip(self.features, self.thresholds, strict=True):
            values = cells[name].to_numpy()
            yield _downcast_integers(
                np.where(
                    np.isnan(values),
                    0,
                    np.searchsorted(thresholds, values, side="right") + 1,
                )
            )


@dataclass
class Block:
    """Binned cells and current residuals for all or part of one model's data. Training cells precede test cells.

    ``bundle`` is the result of :func:`_bundle_features`. ``root_counts`` holds the training row count per slot,
    which is constant across trees.
    """

    binned: list[np.ndarray]
    counts: np.ndarray
    residuals: np.ndarray
    first_test: int
    spread: np.ndarray
    widths: np.ndarray
    bundle: tuple | None
    root_counts: np.ndarray

    def __post_init__(self) -> None:
        self._forget()

    @classmethod
    def of(cls, cells: pa.Table, bins: Bins) -> "Block":
        """Build a block by binning the cells and initializing their residuals from the base score."""
        order = pc.sort_indices(
            cells, [(name, "ascending") for name in ("_is_test", *bins.features)]
        ).to_numpy()
        counts, means, m2 = (
            cells[name].to_numpy()[order] for name in ("_n", "_mean", "_m2")
        )
        first_test = len(cells) - np.count_nonzero(cells["_is_test"].to_numpy())
        binned = [bin_indices[order] for bin_indices in bins.assign(cells)]
        m2_totals = _sum_train_test(m2, first_test)
        train_binned = [bin_indices[:first_test] for bin_indices in binned]
        bin_counts = (
            np.bincount(bin_indices, counts[:first_test], width)
            for bin_indices, width in zip(train_binned, bins.widths)
        )
        precomputed = _bundle_features(train_binned, bins), np.concatenate(
            list(bin_counts)
        )
        return cls(
            binned,
            _downcast_integers(counts),
            means - BASE_SCORE,
            first_test,
            m2_totals,
            bins.widths,
            *precomputed,
        )

    def arrays(self) -> tuple:
        """Return the field values needed to reconstruct this block with ``Block(*arrays)``."""
        return tuple(getattr(self, field.name) for field in fields(self))

    def add(self, leaves: Leaves) -> None:
        """Subtract one tree's predictions from the residuals. ``leaves`` must include every leaf of the tree."""
        leaf_indices = np.zeros(len(self.counts), np.min_scalar_type(len(leaves)))
        for leaf_index, (path, _) in enumerate(leaves):
            leaf_indices += self._inside(path).view(np.uint8) * leaf_indices.dtype.type(
                leaf_index
            )
        self.residuals = self.residuals - np.array([value for _, value in leaves]).take(
            leaf_indices
        )
        self._forget()

    def measure(self, request: Request) -> Totals:
        """Apply the request's new trees and return this block's partial totals."""
        for leaves in request.new_trees:
            self.add(leaves)
        errors = np.zeros(2)
        if not any(request.paths):
            errors = self.spread + _sum_train_test(
                self.counts * self.residuals**2, self.first_test
            )
        return Totals(self._histograms(request.paths, request.quantum), *errors)

    def _forget(self) -> None:
        self._masks = {(): np.ones(len(self.counts), bool)}
        self._root_steps = {}

    def _inside(self, path: Path) -> np.ndarray:
        """Return a cached boolean mask of the cells that reach the node at ``path``."""
        if path not in self._masks:
            parent, (split, _) = path[:-1], path[-1]
            bin_indices = self.binned[split.feature]
            left_mask = self._inside(parent) & (bin_indices <= split.last_bin)
            if not split.missing_left:
                left_mask &= bin_indices > 0
            self._masks[(*parent, (split, True))] = left_mask
            self._masks[(*parent, (split, False))] = self._inside(parent) ^ left_mask
        return self._masks[path]

    def _steps(self, cell_indices: np.ndarray | slice, quantum: float) -> np.ndarray:
        """Return the residual sums of the selected training cells, rounded to whole units of ``quantum``."""
        if quantum in self._root_steps:
            return self._root_steps[quantum][cell_indices]
        scaled_sums = self.residuals[cell_indices] * (1 / quantum)
        scaled_sums *= self.counts[cell_indices]
        return np.rint(scaled_sums, out=scaled_sums)

    def _histograms(self, paths: Sequence[Path], quantum: float) -> np.ndarray:
        histograms = np.zeros((len(paths), len(self.root_counts)), complex)
        train_slice = slice(self.first_test)
        if not paths or not self.first_test:
            return histograms
        if any(paths):
            indices_by_node = [
                np.flatnonzero(self._inside(path)[train_slice]) for path in paths
            ]
            cell_indices = np.concatenate(indices_by_node)
            node_ids = np.repeat(
                np.arange(len(paths)), [len(indices) for indices in indices_by_node]
            )
            sums, gradients = histograms, np.empty(len(cell_indices), complex)
            gradients.real, gradients.imag = self._steps(
                cell_indices, quantum
            ), self.counts.take(cell_indices)
        else:
            cell_indices, node_ids, sums, histograms.imag = (
                train_slice,
                0,
                histograms.real,
                self.root_counts,
            )
            gradients = self._root_steps[quantum] = self._steps(cell_indices, quantum)

        @cache
        def get_node_offsets(width: int) -> np.ndarray:
            return node_ids * width

        def sum_gradients(keys: np.ndarray, width: int) -> np.ndarray:
            if cell_indices is train_slice:
                return np.bincount(keys[cell_indices], gradients, width)[None]
            totals = np.zeros((len(paths), width), complex)
            slots = keys.take(cell_indices)
            np.add.at(
                totals.ravel(),
                get_node_offsets(width) + slots if len(paths) > 1 else slots,
                gradients,
            )
            return totals

        bundled_features = ()
        if self.bundle and len(gradients) > len(paths) * self.bundle[0]:
            (
                n_combinations,
                bundled_features,
                combination_ids,
                order,
                segment_starts,
                slots,
            ) = self.bundle
            sums[:, slots] = np.add.reduceat(
                sum_gradients(combination_ids, n_combinations).take(order, axis=1),
                segment_starts,
                axis=1,
            )
        for feature, (start, end) in enumerate(
            pairwise([0, *self.widths.cumsum().tolist()])
        ):
            if feature not in bundled_features:
                sums[:, start:end] = sum_gradients(self.binned[feature], end - start)
        histograms.real *= quantum
        return histograms


def _bundle_features(binned: Sequence[np.ndarray], bins: Bins) -> tuple | None:
    """Bundle features with few bin combinations, such as date parts, so their histograms need only one pass.

    Returns the number of combinations, the bundled features, each cell's combination ID, the combination IDs
    ordered by histogram slot, the start of each segment in that order, and the slot each segment sums into.
    Returns ``None`` if fewer than two features can be bundled.
    """
    max_combinations = min(_MOST_COMBINATIONS, len(binned[0]) // _CELLS_PER_COMBINATION)
    features, combination_ids, n_combinations = [], np.zeros(len(binned[0]), np.intp), 1
    for feature in bins.widths.argsort(stable=True).tolist():
        if bins.widths[feature] > max_combinations:
            break
        composite_keys = combination_ids * bins.widths[feature] + binned[feature]
        is_present = np.zeros(n_combinations * bins.widths[feature], bool)
        is_present[composite_keys] = True
        if (n_distinct := np.count_nonzero(is_present)) <= max_combinations:
            dense_ids = np.zeros(len(is_present), np.uint16)
            dense_ids[is_present] = np.arange(n_distinct)
            features, combination_ids, n_combinations = (
                [*features, feature],
                dense_ids.take(composite_keys).astype(np.intp),
                int(n_distinct),
            )
    if len(features) < 2:
        return None
    representatives = np.empty(n_combinations, np.intp)
    representatives[combination_ids] = np.arange(len(combination_ids))
    slots = np.concatenate(
        [
            bins.starts[feature] + binned[feature][representatives]
            for feature in features
        ]
    )
    order = slots.argsort(stable=True)
    unique_slots, segment_starts = np.unique(slots[order], return_index=True)
    return (
        n_combinations,
        features,
        _downcast_integers(combination_ids),
        order % n_combinations,
        segment_starts,
        unique_slots,
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _sum_train_test(values: np.ndarray, first_test: int) -> np.ndarray:
    return np.array([values[:first_test].sum(), values[first_test:].sum()])
