"""FTRL-Proximal logistic regression on hashed word n-grams, based on McMahan et al., "Ad click prediction" (2013)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    bounds_to_row_indices,
    run_bounds,
)
from loadloom.llm.words import find_runs, hash_spans

# Feature ID of the intercept, which is present in every text and exempt from the L1 penalty.
INTERCEPT = 0


@dataclass(frozen=True)
class GramConfig:
    """N-gram feature configuration. Each shape lists offsets from the first word; ``(0, 2)`` skips one word.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Each shape is hashed into its own
    ``2**bits`` buckets, so that the far more numerous word pairs do not collide with unigrams.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    bits: int = 21

    @property
    def size(self) -> int:
        """The number of features, including the intercept."""
        return 1 + (len(self.shapes) << self.bits)

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and feature IDs of all n-gram occurrences, one pair of arrays per shape."""
        data, offsets = from_binary(pc.utf8_lower(texts))
        word_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        starts, ends, bounds = find_runs(word_mask, offsets)
        word_hashes = hash_spans(data, starts, ends)
        rows = bounds_to_row_indices(bounds)
        for shape_index, shape in enumerate(self.shapes):
            count = max(len(word_hashes) - shape[-1], 0)
            hashes = word_hashes[:count]
            for distance in shape[1:]:
                hashes = mix64(
                    hashes * GOLDEN_GAMMA + word_hashes[distance : distance + count]
                )
            feature_ids = (
                (hashes >> np.uint64(64 - self.bits)).view(np.int64)
                + 1
                + (shape_index << self.bits)
            )
            within_text = rows[:count] == rows[shape[-1] :]
            yield rows[:count][within_text], feature_ids[within_text]

    def features(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature IDs of each text, including the intercept, and their row bounds."""
        keys = [np.arange(len(texts)) << 32 | INTERCEPT]
        for rows, feature_ids in self.occurrences(texts):
            selected = (
                slice(None)
                if feature_mask is None
                else np.flatnonzero(feature_mask[feature_ids])
            )
            keys.append(rows[selected] << 32 | feature_ids[selected])
        keys = np.sort(np.concatenate(keys))
        keys = keys[run_bounds(keys)[:-1]]
        return (keys & 0xFFFFFFFF).astype(np.int32), run_bounds(keys >> 32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(n))``.

    ``n`` sums the squared gradients. A weight is exactly 0 until the absolute adjusted gradient sum ``|z|`` exceeds
    ``l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1

    def weights(
        self, feature_ids: np.ndarray, z: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Compute the weights of the given features from their ``z`` and ``n`` accumulators."""
        excess = np.maximum(np.abs(z) - self.l1 * (feature_ids != INTERCEPT), 0)
        return -np.sign(z) * excess / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, feature_ids: np.ndarray, label: float) -> None:
        """Update ``state``, which has one ``z, n`` row per feature, in place with a single training example."""
        z, n = state.take(feature_ids, axis=0).T
        weights = self.weights(feature_ids, z, n)
        gradient = sigmoid(weights.sum()) - label
        new_n = n + gradient**2
        state[feature_ids] = np.stack(
            [
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
                new_n,
            ],
            1,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
