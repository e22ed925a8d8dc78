"""Tree growth with node caching, for shallow, low-learning-rate models whose cells fit in one task.

At a low learning rate, successive trees often contain the same nodes. Each node's cell membership, candidate splits
and row counts are cached, so a new tree only needs to aggregate residuals. Every candidate split of every node is
still scored, using the same exact sums as :mod:`~loadloom.boosting.growth`.
"""

from collections import OrderedDict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from loadloom.boosting.growth import Node
from loadloom.boosting.histograms import Block, Leaves, Path, Question, Request, Totals
from loadloom.boosting.settings import Settings

# Above this depth or learning rate, nodes rarely repeat across trees.
_DEEPEST, _FASTEST = 4, 0.1
_REMEMBERED_BYTES = 48 * 2**20
# Maximum number of bin combinations in a feature bundle. Bundled features share one pass over the cells.
_MAX_COMBINATIONS = 2048

# Feature indices, and the bin combination ID of each training cell.
_Bundle = tuple[list[int], np.ndarray]


def should_cache_nodes(settings: Settings) -> bool:
    """Return whether nodes repeat often enough with these settings to benefit from :class:`RecurringNodes`."""
    return settings.max_depth <= _DEEPEST and settings.learning_rate <= _FASTEST


class _Splits(NamedTuple):
    """All candidate splits of a node, in tie-breaking order.

    One side of a split is a contiguous bin range that excludes missing values; the other is the rest of the node.

    Attributes:
        running_counts: The cumulative row count at each slot of the node's histogram.
        bounds: The exclusive start slots and inclusive end slots of the bin ranges.
        divisors: The row counts inside and outside each range, each plus the L2 penalty.
    """

    running_counts: np.ndarray
    bounds: np.ndarray
    divisors: np.ndarray


class RecurringNodes:
    """Grows complete trees on a block holding all of a model's cells, and serves histogram requests between trees."""

    def __init__(self, block: Block, settings: Settings):
        self._settings = settings
        self._first_test = block.first_test
        self._spread = block.spread.tolist()
        train_bins = [bins[: block.first_test] for bins in block.binned]
        bundles = _build_feature_bundles(train_bins, block.widths)
        order = np.r_[
            np.lexsort((bundles[0][1], _rank_by_completeness(train_bins))),
            block.first_test : len(block.counts),
        ]
        self._binned = [bins[order] for bins in block.binned]
        self._counts = block.counts[order].astype(float)
        self._residuals = block.residuals[order]
        self._steps = np.empty(len(order))
        self._reached = np.empty(len(order), np.intp)
        self._ends = block.widths.cumsum() - 1
        self._starts = self._ends - block.widths + 1
        self._features = np.arange(len(block.widths)).repeat(block.widths)
        self._remembered = OrderedDict()
        self._remembered_bytes = 0
        self._plan_passes(
            [
                (features, combinations[order[: block.first_test]])
                for features, combinations in bundles
            ]
        )
        self._root_cells = [
            indices.astype(np.intp)
            for indices in self._places(np.arange(block.first_test))
        ]
        self._root_splits = self._splits(block.root_counts.cumsum(dtype=np.int64))

    def measure(self, request: Request) -> Totals:
        """Apply new trees and compute the train and test errors. The root histogram is returned as a single slot."""
        for leaves in request.new_trees:
            self._add(leaves)
        train = slice(self._first_test)
        test = slice(self._first_test, None)
        residual_sums = np.multiply(
            self._counts[train], self._residuals[train], out=self._steps[train]
        )
        train_error = self._spread[0] + residual_sums.dot(self._residuals[train])
        # Sum exactly as Block does, because even a last-digit difference can change the best iteration.
        test_error = (
            self._spread[1] + (self._counts[test] * self._residuals[test] ** 2).sum()
        )
        np.rint(
            np.multiply(residual_sums, 1 / request.quantum, out=residual_sums),
            out=residual_sums,
        )
        total = complex(
            residual_sums.sum() * request.quantum,
            self._root_splits.running_counts[self._ends[0]],
        )
        return Totals(np.array([[total]]), train_error, test_error)

    def grow(self, total: complex, quantum: float) -> list[Node]:
        """Grow the next tree from the residuals of the last :meth:`measure` call."""
        nodes = [Node((), total)]
        level = [(nodes[0], self._running(self._steps, ()), self._root_splits)]
        for depth in range(1, self._settings.max_depth + 1):
            smaller, larger = [], []
            for parent, cum_sums, splits in level:
                if not (
                    best := self._best_split(parent.total, cum_sums, splits, quantum)
                ):
                    continue
                parent.question, parent.left_child = best[0], len(nodes)
                left = Node((*parent.path, (parent.question, True)), best[1])
                right = Node(
                    (*parent.path, (parent.question, False)), parent.total - left.total
                )
                nodes += left, right
                if depth < self._settings.max_depth:
                    small, large = (
                        (left, right)
                        if left.total.imag <= right.total.imag
                        else (right, left)
                    )
                    small_cum_sums = self._running(self._steps, small.path)
                    small_splits = self._recall(
                        self._counted_splits, small.path, small.path
                    )
                    large_splits = self._recall(
                        self._remaining_splits, large.path, splits, small_splits
                    )
                    smaller.append((small, small_cum_sums, small_splits))
                    larger.append((large, cum_sums - small_cum_sums, large_splits))
            level = smaller + larger
        return nodes

    def _recall(self, compute: Callable[..., tuple], path: Path, *arguments) -> tuple:
        """Return the arrays that ``compute`` produces for a node, memoized in a size-bounded LRU cache."""
        key = compute.__name__, path
        if arrays := self._remembered.get(key):
            self._remembered.move_to_end(key)
            return arrays
        arrays = self._remembered[key] = compute(*arguments)
        self._remembered_bytes += sum(array.nbytes for array in arrays)
        while self._remembered_bytes > _REMEMBERED_BYTES:
            self._remembered_bytes -= sum(
                array.nbytes for array in self._remembered.popitem(last=False)[1]
            )
        return arrays

    def _plan_passes(self, bundles: Sequence[_Bundle]) -> None:
        """Assign each training cell a bucket per pass: a histogram slot, or a bin combination mapped to several."""
        self._n_places, self._passes, sources, slots = len(self._features), [], [], []
        binned = [bins[: self._first_test] for bins in self._binned]
        for features, combinations in bundles:
            if len(features) == 1:
                offset = self._starts[features[0]]
                buckets = binned[features[0]]
            else:
                offset, buckets = self._n_places, combinations
                representatives = np.empty(combinations.max() + 1, np.intp)
                representatives[combinations] = np.arange(len(combinations))
                sources += [offset + np.arange(len(representatives))] * len(features)
                slots += [
                    self._starts[feature] + binned[feature][representatives]
                    for feature in features
                ]
                self._n_places += len(representatives)
            first_valid = int(
                np.any([binned[feature] for feature in features], axis=0).argmax()
            )
            buckets = offset + buckets.astype(np.intp)
            self._passes.append(
                (first_valid, buckets.astype(np.min_scalar_type(self._n_places)))
            )
        sources, slots = (
            np.concatenate([np.empty(0, np.intp), *parts]) for parts in (sources, slots)
        )
        order = slots.argsort(stable=True)
        self._sources, (self._fed_slots, self._firsts) = sources[order], np.unique(
            slots[order], return_index=True
        )

    def _inside(self, path: Path) -> tuple[np.ndarray]:
        """Return a 0/1 mask of the cells that belong to a non-root node."""
        (feature, last_bin, missing_left), is_left = path[-1]
        bins = self._binned[feature]
        mask = (bins <= last_bin if is_left else bins > last_bin).view(np.uint8)
        if not missing_left:
            mask ^= (bins == 0).view(np.uint8)
        if parent := path[:-1]:
            mask &= self._recall(self._inside, parent, parent)[0]
        return (mask,)

    def _cells(self, path: Path) -> tuple[np.ndarray, ...]:
        return self._places(
            np.flatnonzero(
                self._recall(self._inside, path, path)[0][: self._first_test].view(bool)
            )
        )

    def _places(self, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the given training cells, their segment start offsets, and the bucket indices for each pass.

        The first pass sums segments of consecutive cells that share a bucket. Later passes skip the leading cells
        in which all of their features are missing.
        """
        (_, first_buckets), *other_passes = self._passes
        first_buckets = first_buckets.take(cells, mode="wrap")
        offsets = np.concatenate(
            ([True], first_buckets[1:] != first_buckets[:-1])
        ).nonzero()[0]
        other_buckets = (
            buckets.take(cells[cells.searchsorted(start) :], mode="wrap")
            for start, buckets in other_passes
        )
        return cells, offsets, first_buckets.take(offsets), *other_buckets

    def _running(self, int_values: np.ndarray, path: Path) -> np.ndarray:
        """Return a node's cumulative histogram. Missing-value slots are incomplete, but no bin range includes them."""
        cells, offsets, first_buckets, *other_buckets = (
            self._recall(self._cells, path, path) if path else self._root_cells
        )
        node_values = (
            int_values.take(cells, mode="wrap")
            if path
            else int_values[: self._first_test]
        )
        sums = np.bincount(
            first_buckets, np.add.reduceat(node_values, offsets), self._n_places
        )
        for buckets in other_buckets:
            np.add.at(sums, buckets, node_values[len(node_values) - len(buckets) :])
        sums[self._fed_slots] = np.add.reduceat(
            sums.take(self._sources, mode="wrap"), self._firsts
        )
        cum_sums = sums[: len(self._features)].astype(np.int64)
        return np.add.accumulate(cum_sums, out=cum_sums)

    def _counted_splits(self, path: Path) -> _Splits:
        cum_counts = self._running(self._counts, path)
        n_rows = int(
            self._counts.take(
                self._recall(self._cells, path, path)[0], mode="wrap"
            ).sum()
        )
        skipped_counts = (
            n_rows * np.arange(1, len(self._ends) + 1) - cum_counts[self._ends]
        )
        return self._splits(cum_counts + skipped_counts.take(self._features))

    def _remaining_splits(self, parent: _Splits, sibling: _Splits) -> _Splits:
        return self._splits(parent.running_counts - sibling.running_counts)

    def _splits(self, cum_counts: np.ndarray) -> _Splits:
        """Enumerate splits after each non-empty slot except a feature's last, sending missing values left, then right."""
        is_nonempty = np.empty(len(cum_counts), bool)
        is_nonempty[0], is_nonempty[1:] = (
            cum_counts[0],
            cum_counts[1:] > cum_counts[:-1],
        )
        (slots,) = is_nonempty.nonzero()
        features = self._features.take(slots)
        is_valid = np.zeros((len(slots), 2), bool)
        bounds = np.empty((2, len(slots), 2), np.intp)
        is_valid[:-1, 0] = features[:-1] == features[1:]
        is_valid[:, 1] = is_valid[:, 0] & is_nonempty[self._starts].take(features)
        bounds[0, :, 0], bounds[1, :, 0] = slots, self._ends.take(features)
        bounds[0, :, 1], bounds[1, :, 1] = self._starts.take(features), slots
        bounds = bounds.reshape(2, -1).compress(is_valid.ravel(), axis=1)
        lower_counts, upper_counts = cum_counts.take(bounds, mode="wrap")
        divisors = np.empty(bounds.shape)
        divisors[0] = upper_counts - lower_counts
        np.subtract(cum_counts.item(self._ends[0]), divisors[0], out=divisors[1])
        return _Splits(
            cum_counts, bounds, np.add(divisors, self._settings.l2, out=divisors)
        )

    def _best_split(
        self, total: complex, cum_sums: np.ndarray, splits: _Splits, quantum: float
    ) -> tuple[Question, complex] | None:
        """Return the highest-gain split and its left child's total, or ``None`` if no split has positive gain."""
        counts, bounds, divisors = splits
        if not bounds.size:
            return None
        node_sum = total.real / quantum
        bound_sums = cum_sums.take(bounds, mode="wrap")
        child_scores = np.empty(bounds.shape)
        scores = child_scores[0]
        complement_scores = child_scores[1]
        scores[:] = bound_sums[1] - bound_sums[0]
        np.subtract(node_sum, scores, out=complement_scores)
        child_scores *= child_scores
        child_scores /= divisors
        scores += complement_scores
        best_index = int(scores.argmax())
        if not scores.item(best_index) > node_sum * node_sum / (
            total.imag + self._settings.l2
        ):
            return None

        lower = bounds.item(0, best_index)
        upper = bounds.item(1, best_index)
        feature = self._features.item(upper)
        start = self._starts.item(feature)
        range_is_right = upper == self._ends.item(feature)
        range_total = complex(
            (cum_sums.item(upper) - cum_sums.item(lower)) * quantum,
            counts.item(upper) - counts.item(lower),
        )
        slot, left = (
            (lower, total - range_total) if range_is_right else (upper, range_total)
        )
        # Place the threshold at the midpoint of the empty bins between the two children.
        last_bin = (
            0
            if slot == start
            else (slot + int(counts.searchsorted(counts[slot], "right")) - 1) // 2
            - start
        )
        has_missing = counts.item(start) > feature * total.imag
        return (
            Question(
                feature,
                last_bin,
                range_is_right if has_missing else 2 * left.imag >= total.imag,
            ),
            left,
        )

    def _add(self, leaves: Leaves) -> None:
        """Subtract a tree's predictions from the residuals. Leaf IDs use one bit per level, set for a right branch."""
        values = np.zeros(2**self._settings.max_depth)
        right_paths = [set() for _ in range(self._settings.max_depth)]
        for path, value in leaves:
            leaf_id = 0
            for level, (_, is_left) in enumerate(path):
                if not is_left:
                    leaf_id += 1 << level
                    right_paths[level].add(path[: level + 1])
            values[leaf_id] = value
        leaf_ids = np.zeros(len(self._reached), np.uint8)
        for paths in reversed(right_paths):
            leaf_ids += leaf_ids
            for path in paths:
                leaf_ids += self._recall(self._inside, path, path)[0]
        self._reached[:] = leaf_ids
        self._residuals -= values.take(self._reached, mode="wrap", out=self._steps)


def _rank_by_completeness(binned: Sequence[np.ndarray]) -> np.ndarray:
    """Rank cells so that those missing a feature tend to sort before all those that have it."""
    n_missing = [len(bins) - np.count_nonzero(bins) for bins in binned]
    ranks = np.zeros(len(binned[0]), np.intp)
    for feature in np.argsort(n_missing):
        ranks[binned[feature] > 0] = n_missing[feature]
    return ranks


def _build_feature_bundles(
    binned: Sequence[np.ndarray], widths: np.ndarray
) -> list[_Bundle]:
    """Group features into bundles, sorted by non-missing values per bin combination in descending order.

    Features with the most bins are assigned first, each to the bundle where it adds the fewest combinations.
    """
    bundles = []
    for feature in (-widths).argsort(stable=True).tolist():
        candidates = []
        for bundle_index, (_, combinations) in enumerate(bundles):
            n_combinations = int(combinations.max()) + 1
            if max(n_combinations, widths[feature]) <= _MAX_COMBINATIONS:
                pairs = combinations * widths[feature] + binned[feature]
                is_present = np.zeros(n_combinations * widths[feature], bool)
                is_present[pairs] = True
                if (n_distinct := np.count_nonzero(is_present)) <= _MAX_COMBINATIONS:
                    candidates.append(
                        (
                            n_distinct - n_combinations,
                            bundle_index,
                            (is_present.cumsum() - 1).take(pairs),
                        )
                    )
        if candidates:
            _, bundle_index, combinations = min(candidates)
            bundles[bundle_index] = [*bundles[bundle_index][0], feature], combinations
        else:
            bundles.append(([feature], binned[feature].astype(np.intp)))
    return sorted(
        bundles,
        key=lambda bundle: -np.count_nonzero(binned[bundle[0][0]])
        / (bundle[1].max() + 1),
    )
