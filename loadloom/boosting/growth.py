"""The reduce side of training: selecting splits from aggregated histograms.

Tree growth never reads rows. It uses generators that yield a ``Request`` and receive the
``Totals`` over all of the model's cells, so the same code handles single-task and distributed training.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Callable, Generator, Hashable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loadloom.boosting.histograms import Bins, Path, Question, Request, Totals
from loadloom.boosting.settings import Settings

Booster = Generator[Request, Totals, list[dict]]


@dataclass
class Node:
    """A node in a tree under construction. ``total`` is encoded as ``residual_sum + row_count * 1j``."""

    path: Path
    total: complex
    question: Question | None = None
    left_child: int | None = None


# Grows a full tree in the task that holds the cells, given the root total and the quantum used to compute it.
Grower = Callable[[complex, float], list[Node]]


def boost(
    bins: Bins,
    n_train: int,
    n_test: int,
    settings: Settings,
    on_tree: Callable[[dict], None] | None = None,
    grow: Grower | None = None,
) -> Booster:
    """Train one model and return a row per tree with the RMSE at that round, calling ``on_tree`` for each tree.

    If ``grow`` is provided, histogram requests are yielded only between trees.
    """
    totals = yield Request()
    quantum = _quantum(totals, n_train)
    totals = yield Request(paths=[()], quantum=quantum)
    base_offset = 0.0
    if settings.start_at_mean:
        base_offset = _node_totals(totals.histograms, bins)[0].real / n_train
        totals = yield Request([[((), base_offset)]], [()], quantum)

    use_early_stopping = settings.patience is not None and n_test > 0
    trees, best_tree_id = [], 0
    while len(trees) < settings.max_trees and not (
        use_early_stopping and len(trees) > best_tree_id + settings.patience
    ):
        if grow:
            nodes = grow(_node_totals(totals.histograms, bins).item(), quantum)
        else:
            nodes = yield from _grow_tree(totals.histograms, bins, settings, quantum)
        leaves = [
            (node.path, _leaf_value(node, settings))
            for node in nodes
            if node.question is None
        ]
        quantum = _quantum(totals, n_train)
        totals = yield Request([leaves], [()], quantum)
        trees.append(
            {
                "tree_id": len(trees),
                "nodes": [
                    _node_to_dict(
                        node, nodes, bins, settings, 0.0 if trees else base_offset
                    )
                    for node in nodes
                ],
                "train_rmse": math.sqrt(totals.train_error / n_train),
                "test_rmse": math.sqrt(totals.test_error / n_test) if n_test else None,
            }
        )
        if on_tree:
            on_tree(trees[-1])
        if (
            not use_early_stopping
            or trees[-1]["test_rmse"] < trees[best_tree_id]["test_rmse"]
        ):
            best_tree_id = len(trees) - 1
    return [
        tree | {"n_train": n_train, "n_test": n_test, "best_tree_id": best_tree_id}
        for tree in trees
    ]


def run_boosters(
    boosters: Mapping[Hashable, Booster],
    compute_totals: Callable[[dict[Hashable, Request]], Mapping[Hashable, Totals]],
) -> dict[Hashable, list[dict]]:
    """Run all boosters to completion, batching their pending requests into one ``compute_totals`` call per step."""
    trees_by_model = {}
    requests = {model: next(booster) for model, booster in boosters.items()}
    while requests:
        responses, requests = compute_totals(requests), {}
        for model, totals in responses.items():
            try:
                requests[model] = boosters[model].send(totals)
            except StopIteration as stop:
                trees_by_model[model] = stop.value
    return trees_by_model


def _quantum(totals: Totals, n_train: int) -> float:
    """Return a power-of-two quantization step just large enough for any quantized residual sum to be exact in float64."""
    sum_upper_bound = math.sqrt(n_train * totals.train_error)
    return math.ldexp(1.0, math.frexp(sum_upper_bound)[1] - 51)


def _grow_tree(
    histograms: np.ndarray, bins: Bins, settings: Settings, quantum: float
) -> Generator[Request, Totals, list[Node]]:
    """Grow a tree level by level, computing each smaller child's histogram and deriving its sibling's by subtraction."""
    nodes = [Node((), _node_totals(histograms, bins)[0])]
    level_nodes = tuple(nodes)
    for depth in range(1, settings.max_depth + 1):
        parent_indices, siblings = [], []
        for index, split, left_total in _best_splits(histograms, bins, settings.l2):
            parent = level_nodes[index]
            parent.question, parent.left_child = split, len(nodes)
            nodes.append(Node((*parent.path, (split, True)), left_total))
            nodes.append(
                Node((*parent.path, (split, False)), parent.total - left_total)
            )
            parent_indices.append(index)
            siblings.append(sorted(nodes[-2:], key=lambda node: node.total.imag))
        if not parent_indices or depth == settings.max_depth:
            break
        smaller_nodes, larger_nodes = zip(*siblings, strict=True)
        smaller_histograms = (
            yield Request(paths=[node.path for node in smaller_nodes], quantum=quantum)
        ).histograms
        child_histograms = np.empty((2, *smaller_histograms.shape), complex)
        child_histograms[0] = smaller_histograms
        for index, smaller_histogram, larger_histogram in zip(
            parent_indices, *child_histograms, strict=True
        ):
            np.subtract(histograms[index], smaller_histogram, out=larger_histogram)
        level_nodes = smaller_nodes + larger_nodes
        histograms = child_histograms.reshape(2 * len(parent_indices), -1)
    return nodes


def _node_totals(histograms: np.ndarray, bins: Bins) -> np.ndarray:
    return histograms[:, : bins.widths[0]].sum(axis=1)


def _best_splits(
    histograms: np.ndarray, bins: Bins, l2: float
) -> Iterator[tuple[int, Question, complex]]:
    """Yield the node index, best split and left child total for each node that has a split with positive gain.

    Ties are broken by feature order, then by lowest threshold. Missing values go to the child that gives
    the higher gain, or default to the larger child if the node has no missing values.
    """

    def score(total: np.ndarray) -> np.ndarray:
        return total.real * total.real / (total.imag + l2)

    # Flatten the non-empty slots of all nodes and compute a cumulative sum that resets at each feature boundary.
    totals = _node_totals(histograms, bins)
    n_features = len(bins.starts)
    flat_histograms = histograms.ravel()
    feature_starts = (
        np.arange(0, len(flat_histograms), histograms.shape[1])[:, None] + bins.starts
    ).ravel()
    slots = np.flatnonzero(flat_histograms.imag > 0)
    segment_starts = np.append(slots.searchsorted(feature_starts), len(slots))
    segment_lengths = segment_starts[1:] - segment_starts[:-1]
    segment_totals = totals.repeat(n_features)
    increments = flat_histograms.take(slots)
    increments[segment_starts[1:-1]] -= segment_totals[:-1]
    left_totals = increments.cumsum(out=increments)
    right_totals = segment_totals.repeat(segment_lengths)
    missing_totals = flat_histograms.take(feature_starts)
    right_totals -= left_totals
    missing_left_scores = score(left_totals) + score(right_totals)

    segment_starts = segment_starts.tolist()
    has_missing = missing_totals.reshape(-1, n_features).any(axis=1).tolist()
    for index, (total, (start, end)) in enumerate(
        zip(totals.tolist(), pairwise(segment_starts[::n_features]), strict=True)
    ):
        scores = missing_left_scores[start:end]
        if has_missing[index]:
            node_segments = slice(index * n_features, (index + 1) * n_features)
            missing_per_slot = missing_totals[node_segments].repeat(
                segment_lengths[node_segments]
            )
            scores = np.maximum(
                scores,
                score(left_totals[start:end] - missing_per_slot)
                + score(right_totals[start:end] + missing_per_slot),
            )
        best_index = start + int(scores.argmax())
        if (best_score := scores[best_index - start]) > score(total):
            segment = bisect_right(segment_starts, best_index) - 1
            left_total = left_totals.item(best_index)
            # Place the threshold at the midpoint of the empty bins between the two children.
            last_bin = (
                slots.item(best_index) + slots.item(best_index + 1) - 1
            ) // 2 - feature_starts.item(segment)
            if missing_total := missing_totals.item(segment):
                missing_left = best_score == missing_left_scores[best_index]
                left_total = left_total if missing_left else left_total - missing_total
                last_bin = 0 if best_index == segment_starts[segment] else last_bin
            else:
                missing_left = 2 * left_total.imag >= total.imag
            yield index, Question(
                segment % n_features, last_bin, bool(missing_left)
            ), left_total


def _leaf_value(node: Node, settings: Settings) -> float:
    return settings.learning_rate * node.total.real / (node.total.imag + settings.l2)


def _node_to_dict(
    node: Node, nodes: list[Node], bins: Bins, settings: Settings, base_offset: float
) -> dict:
    """Serialize a node for storage. ``gain`` is the split's reduction in the sum of squared errors."""
    if node.question is None:
        return {"leaf_value": base_offset + _leaf_value(node, settings)}
    feature, last_bin, missing_left = node.question
    left = nodes[node.left_child].total
    right = nodes[node.left_child + 1].total
    mean_diff = left.real / left.imag - right.real / right.imag
    return {
        "feature": bins.features[feature],
        "threshold": (
            bins.thresholds[feature][last_bin - 1] if last_bin else -sys.float_info.max
        ),
        "left_child": node.left_child,
        "right_child": node.left_child + 1,
        "missing_left": missing_left,
        "gain": mean_diff * mean_diff * left.imag * right.imag / node.total.imag,
    }
