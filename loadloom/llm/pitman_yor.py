"""Score documents with a hierarchical Pitman-Yor bigram language model trained on the whole corpus.

In Chinese restaurant process terms, each context word is a restaurant whose dishes are the words that follow it. Each
table adds a customer to the shared root restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word.

The model is never collected to the driver. Each bigram is *owned* by one of the blocks that contain it. In a Gibbs
sweep, each block resamples the table counts of its bigrams. A lookup keyed by word then aggregates those counts,
resamples the root and returns the new totals. This spreads even very frequent contexts across tasks, avoiding skew.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import GOLDEN_GAMMA, distinct, mix64, pack, row_sums, unpack
from loadloom.llm.blocks import map_stored_blocks, single_row_table, build_word_blocks
from loadloom.llm.documents import doc_id, total, text_or_empty
from loadloom.llm.exchange import (
    Columns,
    LookupSpec,
    hash_shards,
    shard_count,
    sum_by_rank,
)
from loadloom.llm.seating import LevelParams, draw_gamma, reseed
from loadloom.llm.workspace import Workspace

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN = 0
# Ids of the random number streams used in each sweep.
_STREAMS = _APPEAL, _PARENT, _PAIR_TABLES, _ROOT_APPEAL, _ROOT_TABLES = range(5)
# Scoring shuffles all stored data, so blocks are processed in this many batches to limit disk usage.
_WAVES = 2

_OWNED_PAIRS_SCHEMA = "block long, pair_counts binary, owned binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both levels, the number of burn-in sweeps, and the number of samples to average over."""

    contexts: LevelParams = LevelParams(discount=0.85, strength=10.0)
    root: LevelParams = LevelParams(discount=0.65, strength=10.0)
    burn_in: int = 2
    samples: int = 3

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("need no negative burn-in and at least one sample")


class _Totals(NamedTuple):
    tokens: int
    words: int
    all_root_customers: int
    all_root_tables: int


class _Seating(NamedTuple):
    """The sampler state for one block's vocabulary after a sweep."""

    sweep: int
    totals: _Totals
    context_tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray

    def root_probabilities(self, model: PitmanYor) -> np.ndarray:
        _, n_words, total_customers, total_tables = self.totals
        return model.root.predict(
            self.root_customers,
            self.root_tables,
            total_customers,
            total_tables,
            1 / (n_words + 1),
        )


_PAIR_LOOKUP = LookupSpec(
    {"key": np.uint64, "count": np.uint32}, {"count": np.int64, "is_owned": np.bool_}
)
_WORD_LOOKUP = LookupSpec(
    {
        "key": np.uint64,
        "count": np.uint32,
        "context_tables": np.int64,
        "root_customers": np.int64,
    },
    {
        "count": np.int64,
        "context_tables": np.int64,
        "root_customers": np.int64,
        "root_tables": np.int64,
    },
    totals=_Totals._fields,
)


def score_documents(
    docs: DataFrame, is_training: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Texts are tokenised into words, with ASCII letters lowercased, plus an end token. The result has ``doc_id`` and:

    - ``n_tokens``: the token count, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    - ``score``: the text's log10 probability, with each token's probability averaged over the Gibbs samples;
    - ``perplexity``: the per-token perplexity, ``10 ** (-score / n_tokens)``;
    - ``base_score``: the baseline log10 probability under a unigram model with additive smoothing of 0.1.

    A null or empty text yields only the end token. Duplicate rows count once per occurrence in training, and null
    ids are preserved. With no training rows, every token maps to the unknown word and both scores are 0. Results are
    independent of row order and partitioning.
    """
    with Workspace(docs.sparkSession, "language-model") as workspace:
        input_df = docs.select(
            doc_id(),
            F.coalesce(is_training, F.lit(False)).alias("is_training"),
            text_or_empty(),
        )
        blocks = workspace.store(build_word_blocks(input_df))
        shards = shard_count(docs.sparkSession, total(blocks, "n_words"))
        pairs = _assign_pair_owners(blocks, shards, workspace)

        states, totals = {}, {}
        for sweep in range(model.burn_in + model.samples + 1):
            owner_blocks = pairs.select("block", "owned").join(
                blocks.select("block", "vocabulary"), "block"
            )
            owner_blocks = (
                owner_blocks.join(states[sweep - 1].select("block", "seating"), "block")
                if sweep
                else owner_blocks
            )
            state = _run_gibbs_sweep(
                owner_blocks, model, sweep, totals.get(sweep - 1), shards
            )
            states[sweep] = workspace.store(
                state if sweep == model.burn_in else state.drop("counts")
            )
            totals[sweep] = _Totals(
                *(
                    n or 0
                    for n in states[sweep].agg(*map(F.sum, _Totals._fields)).first()
                )
            )
            if 0 < sweep <= model.burn_in:
                workspace.release(states.pop(sweep - 1))

        blocks = blocks.join(pairs.drop("owned"), "block").join(
            states[model.burn_in]["block", "counts"], "block"
        )
        for sweep, state in states.items():
            blocks = blocks.join(
                state.select("block", F.col("seating").alias(f"seating_{sweep}")),
                "block",
            )
        score_block = partial(_score_block, model=model, totals=totals)
        waves = (
            map_stored_blocks(
                blocks.filter(F.col("block") % _WAVES == n), score_block, _SCORES_SCHEMA
            )
            for n in range(_WAVES)
        )
        scores = reduce(
            DataFrame.union, (workspace.keep(workspace.store(wave)) for wave in waves)
        )
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(totals[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _unpack_vocabulary(row: dict) -> np.ndarray:
    return np.insert(*unpack(row["vocabulary"]), 0, _END_TOKEN)


class _Pairs:
    """A block's distinct ``(context, word)`` bigrams, sorted by hash, and the bigram index of each token."""

    def __init__(self, row: dict):
        self.vocabulary, (tokens, bounds) = _unpack_vocabulary(row), unpack(
            row["words"]
        )
        self.tokens = np.insert(tokens + 1, bounds[1:], 0)
        self.bounds = bounds + np.arange(len(bounds))
        prev_tokens = np.roll(self.tokens, 1)
        keys = _pair_keys(self.vocabulary, prev_tokens, self.tokens)
        unique_indices, self.of_token = distinct(keys)
        self.keys, self.contexts, self.words = (
            keys[unique_indices],
            prev_tokens[unique_indices],
            self.tokens[unique_indices],
        )
        is_training = np.repeat(
            [doc["is_training"] for doc in row["docs"]], np.diff(self.bounds)
        )
        self.counts = np.bincount(
            self.of_token[is_training], minlength=len(unique_indices)
        )


def _pair_keys(
    vocabulary: np.ndarray, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    return mix64(vocabulary[contexts] * GOLDEN_GAMMA + vocabulary[words])


def _assign_pair_owners(
    blocks: DataFrame, shards: int, workspace: Workspace
) -> DataFrame:
    """Assign each bigram to one block. Return each block's corpus-wide ``pair_counts`` and its ``owned`` bigrams."""

    def request_counts(row: dict) -> Columns:
        pairs = _Pairs(row)
        return hash_shards(pairs.keys, shards), pairs.keys, pairs.counts

    def resolve_counts_and_owners(
        shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        owner_indices, ranks = distinct(keys)
        return sum_by_rank(ranks, counts)[ranks], owner_indices[ranks] == np.arange(
            len(keys)
        )

    responses = workspace.store(
        _PAIR_LOOKUP.resolve(
            _PAIR_LOOKUP.ask(blocks, request_counts), resolve_counts_and_owners
        )
    )
    owned_pairs = workspace.store(
        _PAIR_LOOKUP.deliver(blocks, responses, _pack_owned_pairs, _OWNED_PAIRS_SCHEMA)
    )
    workspace.release(responses)
    return owned_pairs


def _pack_owned_pairs(
    row: dict, customers: np.ndarray, is_owned: np.ndarray
) -> pa.Table:
    """Pack a block's sweep inputs. Bigrams that occur once always have one table, so they are pre-aggregated."""
    pairs = _Pairs(row)
    vocab_size = len(pairs.vocabulary)
    is_singleton = is_owned & (customers == 1)
    is_repeated = is_owned & (customers > 1)
    owned = pack(
        sum_by_rank(pairs.words, pairs.counts, vocab_size),
        np.bincount(pairs.contexts[is_singleton], minlength=vocab_size),
        np.bincount(pairs.words[is_singleton], minlength=vocab_size),
        pairs.contexts[is_repeated],
        pairs.words[is_repeated],
        customers[is_repeated],
    )
    return single_row_table(
        block=row["block"], pair_counts=pack(customers), owned=owned
    )


def _seeds(keys: np.ndarray, sweep: int, stream: int) -> np.ndarray:
    return reseed(keys, sweep * len(_STREAMS) + stream)


def _resample_pair_tables(
    model: PitmanYor,
    prev_state: _Seating,
    vocabulary: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    customers: np.ndarray,
) -> np.ndarray:
    """Sample each bigram's table count for the sweep that follows ``prev_state``."""
    sweep = prev_state.sweep + 1
    tables = np.minimum(customers, 1)
    repeated = np.flatnonzero(customers > 1)
    contexts = contexts[repeated]
    words = words[repeated]
    context_weights, parent_weights = np.zeros((2, len(vocabulary)))
    active = np.flatnonzero(np.bincount(contexts))
    context_weights[active] = model.contexts.draw_appeal(
        _seeds(vocabulary[active], sweep, _APPEAL), prev_state.context_tables[active]
    )
    active = np.flatnonzero(np.bincount(words))
    mass = model.root.strength + prev_state.totals.all_root_customers
    parent_weights[active] = draw_gamma(
        _seeds(vocabulary[active], sweep, _PARENT),
        prev_state.root_probabilities(model)[active] * mass,
    )
    seeds = _seeds(_pair_keys(vocabulary, contexts, words), sweep, _PAIR_TABLES)
    tables[repeated] = model.contexts.draw_tables(
        seeds,
        customers[repeated],
        context_weights[contexts] * parent_weights[words] / mass,
    )
    return tables


def _run_gibbs_sweep(
    owner_blocks: DataFrame,
    model: PitmanYor,
    sweep: int,
    prev_totals: _Totals | None,
    shards: int,
) -> DataFrame:
    """Run one Gibbs sweep and return each block's state. Sweep 0 initialises one table per observed bigram and word."""

    def resample_contexts(row: dict) -> Columns:
        counts, context_tables, root_customers, contexts, words, customers = unpack(
            row["owned"]
        )
        vocabulary = _unpack_vocabulary(row)
        tables = np.ones_like(customers)
        if sweep:
            prev_state = _Seating(sweep - 1, prev_totals, *unpack(row["seating"]))
            tables = _resample_pair_tables(
                model, prev_state, vocabulary, contexts, words, customers
            )
        context_tables += sum_by_rank(contexts, tables, len(vocabulary))
        root_customers += sum_by_rank(words, tables, len(vocabulary))
        return (
            hash_shards(vocabulary, shards),
            vocabulary,
            counts,
            context_tables,
            root_customers,
        )

    def resample_root(
        shard: int, keys: np.ndarray, *partial_counts: np.ndarray
    ) -> Columns:
        unique_indices, ranks = distinct(keys)
        counts, context_tables, customers = (
            sum_by_rank(ranks, values) for values in partial_counts
        )
        tables = np.minimum(customers, 1)
        if sweep:
            seed = _seeds(np.zeros(1, np.uint64), sweep, _ROOT_APPEAL)
            weight = model.root.draw_appeal(
                seed, np.array([prev_totals.all_root_tables])
            ) / (prev_totals.words + 1)
            seeds = _seeds(keys[unique_indices], sweep, _ROOT_TABLES)
            tables = model.root.draw_tables(
                seeds, customers, np.repeat(weight, len(seeds))
            )
        counts, context_tables, customers, tables = (
            n[ranks] for n in (counts, context_tables, customers, tables)
        )
        dedup_mask = unique_indices[ranks] == np.arange(len(keys))
        return (
            counts,
            context_tables,
            customers,
            tables,
            *(dedup_mask * n for n in (counts, counts > 0, customers, tables)),
        )

    def build_block_state(responses):
        counts, *seating = _WORD_LOOKUP.read(responses)
        sums = {name: responses[name].to_numpy().sum() for name in _WORD_LOOKUP.totals}
        return single_row_table(
            block=responses["block"][0].as_py(),
            counts=pack(counts),
            seating=pack(*seating),
            **sums,
        )

    schema = "block long, counts binary, seating binary" + "".join(
        f", {name} long" for name in _WORD_LOOKUP.totals
    )
    return (
        _WORD_LOOKUP.resolve(
            _WORD_LOOKUP.ask(owner_blocks, resample_contexts), resample_root
        )
        .groupBy("block")
        .applyInArrow(build_block_state, schema)
    )


def _score_block(row: dict, model: PitmanYor, totals: dict[int, _Totals]) -> pa.Table:
    pairs, (customers,), (counts,) = (
        _Pairs(row),
        unpack(row["pair_counts"]),
        unpack(row["counts"]),
    )
    sweeps = range(model.burn_in, model.burn_in + model.samples + 1)
    states = [
        _Seating(sweep, totals[sweep], *unpack(row[f"seating_{sweep}"]))
        for sweep in sweeps
    ]
    probabilities = np.zeros(len(customers))
    for prev_state, state in zip(states, states[1:]):
        tables = _resample_pair_tables(
            model, prev_state, pairs.vocabulary, pairs.contexts, pairs.words, customers
        )
        # Every training token has exactly one successor, so a word's count equals its customer count as a context.
        context_totals = counts[pairs.contexts], state.context_tables[pairs.contexts]
        parent_probabilities = state.root_probabilities(model)[pairs.words]
        probabilities += model.contexts.predict(
            customers, tables, *context_totals, parent_probabilities
        )
    smoothed = (counts + 0.1) / (totals[0].tokens + 0.1 * (totals[0].words + 1))
    return pa.table(
        {
            "doc_id": pa.array([doc["doc_id"] for doc in row["docs"]], pa.int64()),
            "n_tokens": np.diff(pairs.bounds),
            "n_known": row_sums((counts > 0)[pairs.tokens], pairs.bounds),
            "base_score": row_sums(np.log10(smoothed)[pairs.tokens], pairs.bounds),
            "score": row_sums(
                np.log10(probabilities / model.samples)[pairs.of_token], pairs.bounds
            ),
        }
    )
