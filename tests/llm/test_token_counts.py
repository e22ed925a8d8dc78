"""Tests that the compiled transducer's token counts match SentencePiece exactly."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries, transducer
from loadloom.llm.state_maps import prefix_scan, section_maps
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.vocabulary import PIECE_BPE, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))


@pytest.fixture(scope="module")
def machine():
    return transducer.compile_model(Path(tokenizer_path(PIECE_BPE)).read_bytes())


def count(machine, text, chunk_length):
    exit_states, counts = section_maps(
        machine, [" " + text], np.array([0]), np.array([True]), 200, chunk_length
    )
    assert exit_states[0, 0] == transducer.START_STATE
    return counts[0, 0]


runs = st.builds(str.__mul__, st.sampled_from(" -=a.\r"), st.integers(1, 40))
fragments = st.integers(259, 31_999) | st.text(max_size=3) | runs


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(fragments, min_size=1, max_size=12), st.integers(1, 30))
def test_counts_match_sentencepiece_for_any_text_and_chunk_length(
    machine, library, parts, chunk_length
):
    text = (
        "".join(
            part if isinstance(part, str) else library.id_to_piece(part).lstrip("▁")
            for part in parts
        )
        or "x"
    )
    assert count(machine, text, chunk_length) == len(library.encode(text))


def test_state_cache_eviction_does_not_change_counts(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_TRANSITIONS", 0)
    for text in ("internationalisation", "nationalisations"):
        assert count(machine, text, 4) == len(library.encode(text))


def test_prefix_scan_composes_state_maps_in_order_per_text():
    exit_states = np.array([[1, 0], [1, 1], [0, 0], [1, 0]])
    counts = np.array([[1, 2], [10, 20], [100, 200], [5, 6]])
    prefix_scan(exit_states, counts, ordinals=np.array([0, 1, 2, 0]))
    assert exit_states.tolist() == [[1, 0], [1, 1], [0, 0], [1, 0]]
    assert counts.tolist() == [[1, 2], [21, 12], [221, 212], [5, 6]]


def test_edge_case_counts_are_exact_across_sections_with_insufficient_reach(
    odd_table, odd_docs, library, tiny_limits
):
    rows = count_tokens(odd_table, tokenizer_path(PIECE_BPE), reach=4).collect()
    texts = [(doc.doc_id, doc.text or "") for doc in odd_docs]
    assert Counter(map(tuple, rows)) == Counter(
        (i, len(text.encode()), len(library.encode(text))) for i, text in texts
    )


def test_token_counts_query_matches_sentencepiece(
    spark, small_data, small_docs, library
):
    expected_counts = {doc.doc_id: len(library.encode(doc.text)) for doc in small_docs}
    rows = (
        queries.token_counts(spark, small_data)
        .select("doc_id", "n_tokens", "over_limit")
        .collect()
    )
    assert sorted(rows) == sorted(
        (doc_id, n_tokens, n_tokens > 4096)
        for doc_id, n_tokens in expected_counts.items()
    )
