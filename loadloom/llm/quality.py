"""Quality filtering by tokeniser fertility: low-quality texts are outliers among the texts of their language."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import from_binary
from loadloom.llm.blocks import map_blocks, with_results
from loadloom.llm.documents import identity, broadcast_if_small, text_or_empty
from loadloom.llm.fertility import (
    TOKEN_MEASURES,
    WORD_MEASURES,
    dominant_scripts,
    token_measures,
    word_measures,
)
from loadloom.llm.vocabulary import broadcast_vocabulary
from loadloom.llm.workspace import Workspace

# Grouping levels for the baseline statistics, most specific first.
_LEVELS = ("language", "script")


@dataclass(frozen=True)
class ToleranceBand:
    """The accepted range of a metric: the group median plus or minus ``spread`` interquartile ranges.

    The margin is at least ``least_margin + least_share * median``, so that a low-variance corpus does not make the
    band too narrow.
    """

    measure: str
    rejects_low: bool
    rejects_high: bool
    spread: float = 2.0
    least_margin: float = 0.0
    least_share: float = 0.0

    def rejects(self, value: Column, quartiles: Column, margin_scale: Column) -> Column:
        """Return whether the value is outside the band, after multiplying the margin by ``margin_scale``."""
        q1, median, q3 = (quartiles[i] for i in range(3))
        margin = margin_scale * F.greatest(
            self.spread * (q3 - q1), self.least_margin + self.least_share * median
        )
        return ((value < median - margin) & self.rejects_low) | (
            (value > median + margin) & self.rejects_high
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and the tolerance bands applied for each tokenizer.

    A text is compared with texts of the same script and language, falling back to script alone if that group has
    fewer than ``least_peers`` texts. If both groups are too small, only the base rules apply. Metrics are noisy on
    texts under ``steady_words`` words, so their margins are scaled by ``sqrt(steady_words / n_words)``.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    least_peers: int = 30
    steady_words: int = 100
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand(
            "chars_per_token", rejects_low=True, rejects_high=True, least_share=0.25
        ),
        ToleranceBand(
            "fallback_share", rejects_low=False, rejects_high=True, least_margin=0.1
        ),
        ToleranceBand(
            "token_entropy", rejects_low=True, rejects_high=False, least_margin=0.04
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    tokenizer_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Check each ``doc_id, text, lang`` row against the base rules and tolerance bands computed over the corpus.

    The result has ``doc_id``, the join key ``identity`` and:

    - ``n_words, word_chars, n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in 5-grams that occur more than once in the text;
    - ``base_failed``: too few words, or too many repeated words. These texts are excluded from the band statistics;
    - ``script``, and ``chars_per_token_N, fallback_share_N, token_entropy_N`` for the tokenizer at 0-based index ``N``;
    - ``out_of_band``: the names of the metrics that reject the text;
    - ``kept``: whether the text passes both the base rules and the bands.

    A null or empty text has no words and fails the base rules. A null ``lang`` is treated as a separate language.
    Duplicate rows are each counted, and null ids pass through.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        metrics_df = workspace.keep(
            workspace.store(_compute_measures(docs, tokenizer_paths))
        )
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > rules.most_repeated_percent * F.col("n_words")
        metrics_df = metrics_df.withColumn(
            "base_failed", (F.col("n_words") < rules.least_words) | is_repetitive
        )
        bands = {
            f"{band.measure}_{i}": band
            for i in range(len(tokenizer_paths))
            for band in rules.bands
        }
        baselines_df = _compute_group_quartiles(
            metrics_df.filter(~F.col("base_failed")), bands
        ).filter(F.col("peers") >= rules.least_peers)
        baselines_df = workspace.keep(workspace.store(baselines_df))

    def join_baseline(df: DataFrame, level: str) -> DataFrame:
        level_df = broadcast_if_small(
            baselines_df.select(
                F.col("group").alias(f"{level}_group"),
                F.struct(*bands).alias(f"{level}_norm"),
            )
        )
        return df.join(level_df, _group(level) == F.col(f"{level}_group"), "left")

    baseline = F.coalesce(*(f"{level}_norm" for level in _LEVELS))
    margin_scale = F.sqrt(
        F.greatest(rules.steady_words / F.greatest("n_words", F.lit(1)), F.lit(1.0))
    )
    violations = [
        F.when(band.rejects(F.col(name), baseline[name], margin_scale), name)
        for name, band in bands.items()
    ]
    evaluated_df = reduce(join_baseline, _LEVELS, metrics_df).withColumn(
        "out_of_band", F.array_compact(F.array(*violations))
    )
    passes_checks = ~F.col("base_failed") & (F.size("out_of_band") == 0)
    return evaluated_df.select(
        "identity.doc_id",
        *metrics_df.drop("lang").columns,
        "out_of_band",
        passes_checks.alias("kept"),
    )


def _compute_measures(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    vocabularies = [
        broadcast_vocabulary(docs.sparkSession, path) for path in tokenizer_paths
    ]

    def compute_block_metrics(block: pa.Table) -> pa.Table:
        data, offsets = from_binary(block["text"])
        metrics = word_measures(data, offsets) | {
            "script": dominant_scripts(data, offsets)
        }
        for i, vocabulary in enumerate(vocabularies):
            metrics |= {
                f"{name}_{i}": v
                for name, v in token_measures(vocabulary(), data, offsets).items()
            }
        return with_results(block, **metrics)

    input_df = docs.select(identity(), F.col("lang").cast("string"), text_or_empty())
    fields = [
        input_df.drop("text").schema.toDDL(),
        *(f"{name} long" for name in WORD_MEASURES),
        "script string",
    ]
    fields += [
        f"{name}_{i} double"
        for i in range(len(vocabularies))
        for name in TOKEN_MEASURES
    ]
    return map_blocks(input_df, compute_block_metrics, ", ".join(fields), shrink=2)


def _group(level: str) -> Column:
    language = F.when(F.lit(level == "language"), F.col("lang")).alias("lang")
    return F.struct(F.lit(level).alias("level"), "script", language)


def _compute_group_quartiles(
    metrics_df: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Compute the quartiles of each metric per group. Rounding limits the distinct values the aggregate tracks."""
    quartiles = (
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in metric_names
    )
    exploded_df = metrics_df.withColumn(
        "group", F.explode(F.array(*map(_group, _LEVELS)))
    )
    return exploded_df.groupBy("group").agg(F.count("*").alias("peers"), *quartiles)
