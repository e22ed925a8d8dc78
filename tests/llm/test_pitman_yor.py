"""Tests for the Gibbs updates and the Pitman-Yor language model built on them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.pitman_yor import PitmanYor, score_documents
from loadloom.llm.seating import LevelParams, draw_gamma
from tests.llm import brute_force
from tests.llm.conftest import TINY_LIMITS
from tests.llm.made_up import Doc, make_docs_df
from tests.support import assert_same_rows, with_limits

SEEDS = np.arange(20_000, dtype=np.uint64)
FAST_SAMPLER = PitmanYor(burn_in=1, samples=2)


@pytest.mark.parametrize("shape", [0.2, 1.0, 30.0])
def test_gamma_draws_have_expected_mean_and_variance(shape):
    draws = draw_gamma(SEEDS, np.full(len(SEEDS), shape))
    assert (draws.mean(), draws.var()) == pytest.approx((shape, shape), rel=0.1)


@pytest.mark.parametrize(
    "customers, weight",
    [(1, 5), (2, 0.3), (9, 2), (64, 0.5), (65, 0.01), (80, 300), (900, 12)],
)
def test_table_counts_match_chinese_restaurant_process(customers, weight):
    pmf = brute_force.table_distribution(customers, 0.75, weight)
    counts = np.arange(customers + 1)
    mean = counts @ pmf
    draws = LevelParams(0.75, 1).draw_tables(
        SEEDS, np.full(len(SEEDS), customers), np.full(len(SEEDS), float(weight))
    )
    assert draws.mean() == pytest.approx(mean, rel=0.02 if customers <= 64 else 0.1)
    assert draws.std() == pytest.approx(
        math.sqrt((counts - mean) ** 2 @ pmf), rel=0.05 if customers <= 64 else 0.2
    )


def test_unigram_stats_match_brute_force_and_scores_are_partition_invariant(
    spark, odd_table, odd_docs
):
    is_training = F.col("doc_id") % 3 != 0
    scores_df = score_documents(odd_table, is_training, FAST_SAMPLER)
    train_texts = [
        doc.text for doc in odd_docs if doc.doc_id is not None and doc.doc_id % 3
    ]
    expected = brute_force.unigram_scores([doc.text for doc in odd_docs], train_texts)
    unigram_df = scores_df.drop("score", "perplexity")
    expected_rows = [
        (doc.doc_id, *values) for doc, values in zip(odd_docs, expected, strict=True)
    ]
    assert_same_rows(
        unigram_df, spark.createDataFrame(expected_rows, unigram_df.schema)
    )
    with with_limits(spark, TINY_LIMITS):
        assert_same_rows(
            score_documents(odd_table.repartition(4), is_training, FAST_SAMPLER),
            scores_df,
        )


def test_word_order_is_learned(spark):
    df = make_docs_df(
        spark, [Doc(0, "a b c a b c")] * 40 + [Doc(1, "A b c"), Doc(2, "c b a")]
    )
    forward, backward = (
        score_documents(df, F.col("doc_id") == 0, FAST_SAMPLER)
        .filter("doc_id > 0")
        .sort("doc_id")
        .collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.perplexity < 2 < 10 < backward.perplexity


def test_text_probabilities_sum_to_one(spark):
    """With one known word, the sum over all lengths follows from the four known/unknown word transitions."""
    probes = ["", "a", "?", "a a", "? ?", "a ?", "? a", "a ? a"]
    train_docs = [Doc(0, "a a a"), Doc(0, ""), Doc(0, "a")] * 30
    df = make_docs_df(
        spark,
        train_docs + [Doc(doc_id, text) for doc_id, text in enumerate(probes, start=1)],
    )
    rows = (
        score_documents(df, F.col("doc_id") == 0, FAST_SAMPLER)
        .filter("doc_id > 0")
        .collect()
    )
    p = {probes[row.doc_id - 1]: 10**row.score for row in rows}
    known_sum = 1 / (1 - p["a a"] / p["a"])
    unknown_sum = 1 / (1 - p["? ?"] / p["?"])
    run_mass = (
        p["a"] * known_sum
        + p["?"] * unknown_sum
        + (p["a ?"] + p["? a"]) * known_sum * unknown_sum
    )
    assert p[""] + run_mass / (
        1 - p["a ? a"] / p["a"] * known_sum * unknown_sum
    ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(odd_table):
    df = score_documents(odd_table, F.lit(False), PitmanYor(burn_in=0, samples=1))
    assert set(
        map(
            tuple, df.select("n_known", "train_tokens", "base_score", "score").collect()
        )
    ) == {(0, 0, 0, 0)}


def test_held_out_likelihood_exceeds_unigram_baseline(spark, small_data):
    held_out_df = queries.language_model_scores(spark, small_data).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
