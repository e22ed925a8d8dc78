"""Tests for the GRU network and language identification."""

import numpy as np
import pytest

from loadloom.llm import gru, queries
from loadloom.llm.language_id import fit_language_model, identify_languages
from tests.llm.made_up import SYLLABLES, Doc, make_prose, make_docs_df


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, 2, gru.PADDING, gru.PADDING]])
    labels = np.array([0, 1])
    _, gradients = gru.loss_and_gradient(network, windows, labels)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-6
        perturbed = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(net, windows, labels)[0] for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = gru.init_network(4, 2, np.random.default_rng(2))
    baseline, changed_suffix = gru.position_probabilities(
        network, np.array([[5, 6, 7], [5, 6, 8]])
    )[0].T
    padded = gru.position_probabilities(
        network, np.array([[5, 6, 7, gru.PADDING, gru.PADDING]])
    )[0, :3, 0]
    assert baseline[0] != changed_suffix[0]
    np.testing.assert_allclose(padded, baseline, rtol=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        Doc(seed, make_prose(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return fit_language_model(
        make_docs_df(spark, [*docs, Doc(1, "text", None), Doc(2, "123", "xx")]),
        steps=40,
    )


def test_predicts_language_of_unseen_texts_and_proportions_of_mixed_text(spark, model):
    docs = [
        Doc(doc_id, make_prose(1000 + doc_id, 15, lang), "wrong")
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    mixed = Doc(
        9,
        make_prose(1, 5000, "de")[:9000].encode()[:9000].decode(errors="ignore")
        + make_prose(2, 9000)[:27000],
    )
    *rows, mixed_row = (
        identify_languages(make_docs_df(spark, [*docs, mixed]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in rows] == list(SYLLABLES)
    assert mixed_row.probabilities == pytest.approx(
        {"de": 0.25, "en": 0.75, "ru": 0}, abs=0.08
    )


def test_texts_without_letters_are_undetermined(
    odd_table, odd_docs, model, tiny_limits
):
    rows = identify_languages(odd_table, model).collect()
    expected = [
        doc.doc_id for doc in odd_docs if not any(map(str.isalpha, doc.text or ""))
    ]
    assert len(rows) == len(odd_docs)
    assert sorted(
        (row.doc_id for row in rows if row.lang_pred == "und"), key=str
    ) == sorted(expected, key=str)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )


def test_model_without_labeled_examples_predicts_undetermined(odd_table):
    predictions = identify_languages(
        odd_table, fit_language_model(odd_table.filter("lang is null"))
    )
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {("und", 0)}


def test_held_out_accuracy_exceeds_threshold(spark, small_data, small_docs):
    labels = {doc.doc_id: doc.lang for doc in small_docs}
    rows = queries.document_languages(spark, small_data).filter("held_out").collect()
    assert len(rows) > 40
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.93
