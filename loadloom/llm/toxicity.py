"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import row_sums
from loadloom.llm.blocks import map_blocks, cache_per_worker, with_results
from loadloom.llm.documents import doc_id, broadcast_if_small, text_or_empty
from loadloom.llm.ftrl import INTERCEPT, Ftrl, GramConfig, sigmoid
from loadloom.llm.workspace import Workspace

_TEXT_BATCH_SIZE = 500
# Raising the minimum tier by this much halves the expected sample size.
_TIERS_PER_HALVING = 32


@dataclass(frozen=True)
class ToxicityModel:
    """The feature indices and weights that remain after L1 regularisation, at most ``grams.size`` of each."""

    grams: GramConfig
    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes_per_class: int = 32 * 2**20,
    epochs: int = 3,
    grams: GramConfig = GramConfig(),
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from document text, joining on ``doc_id``.

    FTRL is sequential, so it runs on the driver, on a random sample of whole texts with at most
    ``sample_bytes_per_class`` bytes per class. The intercept is then corrected for the two sampling rates.

    Null labels and ids are dropped, and an id with conflicting labels is treated as toxic. Without training data,
    all weights are zero and every text scores 0.5.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labels = (
            labels.groupBy(doc_id())
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
            .dropna()
        )
        labelled_df = docs.select(doc_id(), text_or_empty()).join(
            broadcast_if_small(workspace.store(labels)), "doc_id"
        )
        sample, rates = _stratified_sample(labelled_df, sample_bytes_per_class)

    features = []
    for batch in sample.to_batches(_TEXT_BATCH_SIZE):
        coordinates, bounds = grams.features(batch["text"])
        features += np.split(coordinates, bounds[1:])[:-1]
    state = np.zeros((grams.size, 2), np.float32)
    for _ in range(epochs):
        for coordinates, label in zip(
            features, sample["toxic"].to_pylist(), strict=True
        ):
            learner.learn(state, coordinates, label)

    coordinates = np.union1d(
        np.flatnonzero(np.abs(state[:, 0]) > learner.l1), [INTERCEPT]
    )
    weights = learner.weights(coordinates, *state[coordinates].T)
    weights[coordinates == INTERCEPT] += math.log(
        rates.get(False, 1) / rates.get(True, 1)
    )
    return ToxicityModel(grams, coordinates, weights.astype(np.float32))


def _stratified_sample(
    labelled_df: DataFrame, max_bytes_per_class: int
) -> tuple[pa.Table, dict[bool, float]]:
    """Return sampled ``text, toxic`` rows in random order, and the sampling rate of each class.

    Rows are hashed into tiers of geometrically decreasing size. The highest tiers within the byte limit are selected.
    """
    row_hash = F.xxhash64("doc_id", "text")
    tier = F.floor(
        _TIERS_PER_HALVING * (63 - F.log2(F.shiftrightunsigned(row_hash, 1) + 1.0))
    )
    labelled_df = labelled_df.withColumns({"tier": tier, "order": F.xxhash64(row_hash)})
    tier_sizes = (
        labelled_df.groupBy("toxic", "tier")
        .agg(F.count("*"), F.sum(F.octet_length("text") + 32))
        .collect()
    )

    is_sampled, rates = F.lit(False), {}
    for label in (False, True):
        tiers = np.array(
            sorted((row[1:] for row in tier_sizes if row.toxic == label), reverse=True)
        ).reshape(-1, 3)
        selected_tiers = tiers[tiers[:, 2].cumsum() <= max_bytes_per_class]
        if len(selected_tiers):
            is_sampled |= (F.col("toxic") == label) & (
                F.col("tier") >= int(selected_tiers[-1, 0])
            )
            rates[label] = selected_tiers[:, 1].sum() / tiers[:, 1].sum()
    return (
        labelled_df.filter(is_sampled)
        .select("order", "text", "toxic")
        .toArrow()
        .sort_by("order"),
        rates,
    )


def _dense_weights(
    size: int, coordinates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    dense = np.zeros(size, np.float32)
    dense[coordinates] = weights
    return dense, dense != 0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row: the probability that the document is toxic, based only on ``text``.

    Null or empty text is scored by the intercept alone. Null and duplicate ids are preserved. No shuffle is needed.
    """
    grams = model.grams
    get_weights = cache_per_worker(
        docs.sparkSession, _dense_weights, grams.size, model.coordinates, model.weights
    )

    def score_block(block: pa.Table) -> pa.Table:
        weights, has_weight = get_weights()
        coordinates, bounds = grams.features(block["text"], has_weight)
        return with_results(
            block, score=sigmoid(row_sums(weights[coordinates], bounds))
        )

    return map_blocks(
        docs.select(doc_id(), text_or_empty()), score_block, "doc_id long, score double"
    )
