"""Tests for DivideSkip, connected components and the Jaccard join against brute-force results."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries
from loadloom.llm.arrays import lengths_to_bounds
from loadloom.llm.components import connected_components
from loadloom.llm.divide_skip import InvertedIndex
from loadloom.llm.jaccard_join import near_duplicate_groups
from loadloom.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.made_up import Doc, replace_random_words, make_prose, make_docs_df

token_sets = st.sets(st.integers(0, 11))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(token_sets, max_size=30),
    token_sets,
    st.integers(1, 8),
    st.sampled_from([0.0085, 0.5, 100]),
)
def test_divide_skip_finds_records_meeting_min_overlap(
    records, query, min_overlap, probe_cost
):
    tokens = np.array([token for record in records for token in record], np.int64)
    sizes = np.array(list(map(len, records)), np.int64)
    index = InvertedIndex(tokens, lengths_to_bounds(sizes), sizes, probe_cost)
    expected = [
        match
        for match in enumerate(len(record & query) for record in records)
        if match[1] >= min_overlap
    ]
    query = index.lists_of(np.array(sorted(query), np.int64))
    assert list(index.search(query, min_overlap)) == expected
    assert all(
        sizes[record_id] >= index.least_size(query, min_overlap)
        for record_id, _ in expected
    )
    filtered_matches = index.search(
        query, min_overlap, lambda record_id: record_id + record_id % 2, before=20
    )
    assert list(filtered_matches) == [
        match for match in expected if match[0] % 2 == 0 and match[0] < 20
    ]


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = spark.createDataFrame(
        [*pairwise(chain), (1, 2), (2, 1), (3, 3)], "node long, root long"
    )
    with Workspace(spark, "chain") as workspace:
        assert dict(connected_components(edges, workspace).collect()) == dict.fromkeys(
            range(101, 140), 100
        ) | {2: 1}


def test_edge_cases_match_brute_force(odd_table, odd_docs, any_limits):
    actual = near_duplicate_groups(odd_table).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force.jaccard_components(odd_docs)
    )


def test_finds_pairs_across_tiles_and_at_threshold(spark, tiny_limits):
    """With small sets and a small vocabulary, many pairs have similarity exactly 3/4 or start in different tiles."""
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstu", rng.randint(3, 9)))
        for _ in range(500)
    ]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)] + [Doc(7, texts[8])]
    expected = brute_force.jaccard_components(docs, width=1)
    assert 100 < len({component_id for _, _, component_id in expected}) < 470
    assert sorted(
        near_duplicate_groups(make_docs_df(spark, docs), shingle_words=1).collect()
    ) == sorted(expected)


def test_near_duplicate_group_spanning_many_tiles_is_not_split(spark, tiny_limits):
    docs = [
        Doc(doc_id, replace_random_words(make_prose(1, 100), doc_id, 1 + doc_id % 4))
        for doc_id in range(120)
    ]
    assert sorted(
        near_duplicate_groups(make_docs_df(spark, docs)).collect()
    ) == brute_force.jaccard_components(docs)


def test_near_duplicates_query_matches_brute_force(spark, small_data, small_docs):
    expected = brute_force.jaccard_components(small_docs)
    assert sorted(queries.near_duplicates(spark, small_data).collect()) == sorted(
        expected
    )


def test_rejects_zero_threshold(odd_table):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(odd_table, threshold=0)
