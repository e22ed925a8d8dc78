"""Language identification with a byte-level bidirectional GRU."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm import gru
from loadloom.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
)
from loadloom.llm.blocks import map_blocks, with_results
from loadloom.llm.documents import doc_id, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
# Small enough for the hidden states of one time step to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language for each class label, and the input window size in bytes."""

    languages: tuple[str, ...]
    network: gru.Network | None
    window: int


def fit_language_model(
    docs: DataFrame,
    excerpts_per_language: int = 4000,
    window: int = 96,
    units: int = 8,
    steps: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``excerpts_per_language`` windows per language.

    Each distinct text yields one candidate window at a hash-derived offset, so the model is independent of ids and
    row order. Rows with a null language or no letters are dropped. If no rows remain, the model has no languages.
    To bound the sample size, more than ``MAX_LANGUAGES`` languages raise a ``ValueError``.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty())
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sample = _sample_excerpts(labelled, excerpts_per_language, window)
    if len(sample) == 0:
        return LanguageModel((), None, window)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = from_binary(sample["excerpt"])
    windows = _extract_windows(data, offsets[:-1], offsets[1:], window)
    return LanguageModel(
        tuple(languages), gru.train(windows, labels, units, steps), window
    )


def _sample_excerpts(labelled: DataFrame, n_slots: int, window: int) -> pa.Table:
    """Sample excerpts by hashing texts into ``n_slots`` slots per language and keeping the smallest hash in each."""
    text_hash = F.xxhash64("text")
    start = F.pmod(
        F.xxhash64(text_hash), F.greatest(F.octet_length("text") - window + 1, F.lit(1))
    )
    excerpt = F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), window)
    sampled_df = (
        labelled.select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", F.pmod("draw", F.lit(n_slots)).alias("slot"))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
    )
    sample = sampled_df.limit(n_slots * MAX_LANGUAGES + 1).toArrow()
    if len(sample["lang"].unique()) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return sample.sort_by([("lang", "ascending"), ("slot", "ascending")])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(width)
    return np.where(
        positions < ends[:, None],
        data.take(positions, mode="clip"),
        np.int16(gru.PADDING),
    )


def pooled_probabilities(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's language probabilities, averaged over all its bytes using non-overlapping windows."""
    lengths = np.diff(offsets)
    sums = np.zeros((len(lengths), len(model.languages)))
    if model.network is None:
        return sums
    window_counts = -(-lengths // model.window)
    text_indices = bounds_to_row_indices(lengths_to_bounds(window_counts))
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * model.window
    for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], model.window
        )
        probabilities = gru.position_probabilities(model.network, windows)
        probabilities *= np.ascontiguousarray(windows.T != gru.PADDING, np.float32)
        np.add.at(sums, text_indices[batch], probabilities.sum(axis=1).T)
    return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from ``text`` alone, returning ``doc_id, lang_pred, score, probabilities``.

    The network classifies every byte. ``probabilities`` maps each language to its mean per-byte probability, which
    also gives the language proportions of a mixed text. ``lang_pred`` is the most likely language (the first on a
    tie) and ``score`` is its probability. If the text has no letters or the model has no languages, the prediction
    is ``und`` with score 0. Null and duplicate ids are preserved. No shuffle is required.
    """

    def predict_block(block: pa.Table) -> pa.Table:
        pooled = pooled_probabilities(model, *from_binary(block["text"]))
        bounds = np.arange(len(block) + 1, dtype=np.int32) * len(model.languages)
        return with_results(
            block, pooled=pa.ListArray.from_arrays(bounds, pooled.ravel())
        )

    input_df = docs.select(
        doc_id(), text_or_empty().rlike(_LETTER).alias("has_letter"), text_or_empty()
    )
    scored = map_blocks(
        input_df, predict_block, "doc_id long, has_letter boolean, pooled array<double>"
    )
    languages = F.array(*map(F.lit, model.languages)).cast("array<string>")
    score = F.when(F.col("has_letter"), F.array_max("pooled"))
    predicted_lang = F.get(
        languages, (F.array_position("pooled", score) - 1).cast("int")
    )
    return scored.select(
        "doc_id",
        F.coalesce(predicted_lang, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        F.map_from_arrays(languages, "pooled").alias("probabilities"),
    )
