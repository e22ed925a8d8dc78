"""Histogram computation for cells that form a nearly dense matrix, such as date by hour of day.

One feature determines a cell's column and the remaining features determine its row. Each tree node is then a
submatrix, so its sums can be computed as matrix products without per-cell lookups or bin assignment.
"""

import math
from functools import lru_cache, partial

import numpy as np

from loadloom.boosting.histograms import Block, Leaves, Path, Request, Totals

# A dense matrix is only worthwhile with at most this many entries per cell and at least this many columns.
_PLACES_PER_CELL, _FEWEST_COLUMNS = 2, 4
# Node cache size in bytes. Nodes are cached because successive trees share most of them.
_REMEMBERED_BYTES = 16 * 2**20


def to_lattice_if_dense(block: Block) -> "Block | Lattice":
    """Convert a block to a :class:`Lattice` if dense enough, else return it as is. Both give the same histograms."""
    widths = block.widths.tolist()
    n_cells = len(block.counts)
    if (
        len(widths) < 2
        or not block.first_test
        or 2 * math.prod(widths) > np.iinfo(np.int64).max
    ):
        return block
    strides = [math.prod(widths[:feature]) for feature in range(len(widths))]
    key_parts = [
        bin_indices.astype(np.int64) * stride
        for bin_indices, stride in zip(block.binned, strides, strict=True)
    ]
    cell_keys = sum(key_parts) + (np.arange(n_cells) >= block.first_test) * math.prod(
        widths
    )
    if _count_distinct(cell_keys) < n_cells:
        return block
    matrix_sizes = [
        _count_distinct(cell_keys - key_part) * width
        for key_part, width in zip(key_parts, widths, strict=True)
    ]
    column_feature = matrix_sizes.index(min(matrix_sizes))
    if (
        matrix_sizes[column_feature] > _PLACES_PER_CELL * n_cells
        or widths[column_feature] < _FEWEST_COLUMNS
    ):
        return block
    _, representatives, row_indices = np.unique(
        cell_keys - key_parts[column_feature], return_index=True, return_inverse=True
    )
    return Lattice(block, column_feature, row_indices, representatives)


def _count_distinct(values: np.ndarray) -> int:
    return 1 + np.count_nonzero(np.diff(np.sort(values)))


class Lattice:
    """A dense matrix representation of a block that serves the same histogram requests.

    Args:
        column_feature: The index of the feature whose bins form the matrix columns.
        row_indices: The matrix row of each cell. Training rows precede test rows.
        representatives: The index of one representative cell per row.
    """

    def __init__(
        self,
        block: Block,
        column_feature: int,
        row_indices: np.ndarray,
        representatives: np.ndarray,
    ):
        column_bins, column_indices = np.unique(
            block.binned[column_feature], return_inverse=True
        )
        self._n_rows = len(representatives)
        self._first_test = np.count_nonzero(representatives < block.first_test)
        self._counts, self._residuals, self._sums = np.zeros(
            (3, len(representatives), len(column_bins))
        )
        (
            self._counts[row_indices, column_indices],
            self._residuals[row_indices, column_indices],
        ) = (block.counts, block.residuals)
        np.multiply(self._counts, self._residuals, out=self._sums)
        self._steps = np.empty_like(self._sums[: self._first_test])
        self._quantum = None
        self._spread = block.spread.tolist()
        self._n_slots = len(block.root_counts)

        feature_starts = block.widths.cumsum() - block.widths
        row_features = set(range(len(block.widths))) - {column_feature}
        self._binned = {
            feature: (
                slice(len(representatives)),
                block.binned[feature][representatives],
            )
            for feature in row_features
        }
        slots = np.concatenate(
            [
                feature_starts[feature] + self._binned[feature][1][: self._first_test]
                for feature in row_features
            ]
        )
        order = slots.argsort(stable=True)
        self._row_slots, self._firsts = np.unique(slots[order], return_index=True)
        self._order = order % self._first_test
        self._column_slots = feature_starts[column_feature] + column_bins
        self._binned[column_feature] = slice(len(representatives), None), column_bins
        self._root = np.ones(sum(self._counts.shape))
        memoize = lru_cache(
            max(_REMEMBERED_BYTES // (self._root.nbytes + block.root_counts.nbytes), 1)
        )
        self._inside = memoize(self._find_inside)
        self._row_counts = memoize(
            partial(self._per_slot, self._counts[: self._first_test])
        )

    def measure(self, request: Request) -> Totals:
        """Apply the request's new trees and return the requested totals."""
        for leaves in request.new_trees:
            self._add(leaves)
        errors = 0.0, 0.0
        if not any(request.paths):
            subsets = zip(
                self._spread,
                (slice(self._first_test), slice(self._first_test, None)),
                strict=True,
            )
            errors = [
                m2 + np.vdot(self._sums[row_slice], self._residuals[row_slice])
                for m2, row_slice in subsets
            ]
        return Totals(self._histograms(request), *errors)

    def _find_inside(self, path: Path) -> np.ndarray:
        """Return the concatenated 0/1 row and column masks for the node at ``path``."""
        if not path:
            return self._root
        (feature, last_bin, missing_left), is_left = path[-1]
        mask, (axis_slice, bin_indices) = (
            self._inside(path[:-1]).copy(),
            self._binned[feature],
        )
        left_mask = (
            bin_indices <= last_bin
            if missing_left
            else (bin_indices <= last_bin) & (bin_indices > 0)
        )
        mask[axis_slice] *= left_mask if is_left else ~left_mask
        return mask

    def _add(self, leaves: Leaves) -> None:
        masks = np.array([self._inside(path) for path, _ in leaves])
        leaf_values = [[value] for _, value in leaves]
        # Each matrix entry belongs to exactly one leaf, so all other leaves contribute zero to the product.
        self._residuals -= np.matmul(
            masks[:, : self._n_rows].T,
            masks[:, self._n_rows :] * leaf_values,
            out=self._sums,
        )
        np.multiply(self._counts, self._residuals, out=self._sums)
        self._quantum = None

    def _histograms(self, request: Request) -> np.ndarray:
        histograms = np.zeros((len(request.paths), self._n_slots), complex)
        train_slice = slice(self._first_test)
        if request.paths and self._quantum != request.quantum:
            np.rint(
                np.multiply(
                    self._sums[train_slice], 1 / request.quantum, out=self._steps
                ),
                out=self._steps,
            )
            self._quantum = request.quantum
        for histogram, path in zip(histograms, request.paths, strict=True):
            histogram.real, histogram.imag = self._per_slot(
                self._steps, path
            ) * request.quantum, self._row_counts(path)
        return histograms

    def _per_slot(self, values: np.ndarray, path: Path) -> np.ndarray:
        """Sum ``values``, a matrix covering the training rows, into histogram slots for the node at ``path``."""
        mask = self._inside(path)
        sums = np.zeros(self._n_slots)
        row_mask = mask[: self._first_test]
        column_mask = mask[self._n_rows :]
        sums[self._row_slots] = np.add.reduceat(
            (values.dot(column_mask) * row_mask).take(self._order), self._firsts
        )
        sums[self._column_slots] = row_mask.dot(values) * column_mask
        return sums
