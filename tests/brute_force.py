"""Brute-force reference implementations of boosting and scoring, used as test oracles."""

import math

import numpy as np


def _leaves(features, residuals, rows, depth):
    """Return each leaf's row indices, splitting greedily over all features, thresholds and missing-value directions."""

    def score(indices):
        return residuals[indices].sum() ** 2 / (len(indices) + 1)

    best, best_score = None, score(rows)
    for column in features.T[:, rows] if depth else ():
        missing = np.isnan(column)
        for threshold in np.unique(column[~missing]):
            for left_mask in (column < threshold) | missing, column < threshold:
                children = rows[left_mask], rows[~left_mask]
                if (split_score := sum(map(score, children))) > best_score * (
                    1 + 1e-12
                ):
                    best, best_score = children, split_score
    return (
        [rows]
        if best is None
        else [
            leaf
            for node in best
            for leaf in _leaves(features, residuals, node, depth - 1)
        ]
    )


def training_curve(features, labels, trees, depth, rate):
    """Return the training RMSE after each boosting round."""
    residuals = np.asarray(labels, float) - 0.5
    curve = []
    for _ in range(trees):
        for leaf in _leaves(
            np.asarray(features, float), residuals, np.arange(len(residuals)), depth
        ):
            residuals[leaf] -= rate * residuals[leaf].sum() / (len(leaf) + 1)
        curve.append(math.sqrt(np.mean(residuals**2)))
    return curve


def prediction(trees, row):
    """Predict one row by traversing each tree and adding its leaf value to the base score."""
    total = 0.5
    for nodes in trees:
        node = nodes[0]
        while node.get("feature") is not None:
            value = row[node["feature"]]
            goes_left = (
                node["missing_left"] if value is None else value < node["threshold"]
            )
            node = nodes[node["left_child" if goes_left else "right_child"]]
        total += node["leaf_value"]
    return total
