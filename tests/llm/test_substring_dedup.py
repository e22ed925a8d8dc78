"""Tests comparing prefix-doubling substring deduplication with a brute-force reference."""

import hashlib
import random
from collections import Counter

import pytest

from loadloom.llm import prefix_doubling, queries
from loadloom.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.made_up import Doc, make_prose, make_docs_df


def run_dedup(df, length=50):
    rows = remove_repeated_passages(df, length).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    )


def test_dedup_matches_brute_force_on_edge_cases(odd_table, odd_docs, any_limits):
    assert run_dedup(odd_table) == Counter(
        brute_force.remove_duplicate_substrings(odd_docs)
    )


def test_matches_require_50_bytes_and_do_not_span_document_boundaries(spark):
    text = make_prose(1, 100)
    docs = [
        Doc(1, text[:100]),
        Doc(2, text[100:200]),
        Doc(3, f"#{text[:49]}#{text[20:70]}#{text[70:130]}"),
    ]
    docs += [Doc(4, text[300:400] * 2)]
    removed_spans = {
        doc_id: spans for doc_id, spans, _ in run_dedup(make_docs_df(spark, docs))
    }
    assert removed_spans == {1: (), 2: (), 3: ((51, 101),), 4: ()}


@pytest.mark.parametrize("length", [11, 32])
def test_dedup_matches_brute_force_on_repetitive_two_symbol_texts(
    spark, length, tiny_limits, monkeypatch
):
    monkeypatch.setattr(prefix_doubling, "_LEAST_BLOCKS_PER_WAVE", 1)
    rng = random.Random(length)
    docs = [
        Doc(index // 2, "".join(rng.choices("\0b", [length / 6, 1], k=25 * index)))
        for index in range(30)
    ]
    assert run_dedup(make_docs_df(spark, docs), length) == Counter(
        brute_force.remove_duplicate_substrings(docs, length)
    )


def test_repeated_passages_query_hashes_retained_bytes(spark, small_data, small_docs):
    expected = []
    for doc_id, spans, retained in brute_force.remove_duplicate_substrings(small_docs):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == sorted(
        expected
    )
