"""Tests that spaced seeds detect every overlap found by brute-force window comparison."""

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from loadloom.llm import queries
from loadloom.llm.decontamination import SpacedSeeds, flag_contamination
from tests.llm import brute_force
from tests.llm.made_up import Doc, replace_random_words, make_docs_df

ITEM = [f"word{number}" for number in range(13)]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_tolerates_two_substitutions_but_not_three(spark):
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ", ".join(
            "other" if i in indices else word.upper() for i, word in enumerate(ITEM)
        )
        for indices in edits
    ]
    docs = [
        Doc(doc_id, text) for doc_id, text in enumerate([*texts, " ".join(ITEM[1:])])
    ]
    flagged = flag_contamination(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, [(8, " ".join(ITEM)), (7, " ".join(ITEM))]),
    )
    actual = {
        row.doc_id: (row.n_overlap_tokens, row.item_ids)
        for row in flagged.filter("contaminated").collect()
    }
    assert actual == dict.fromkeys(range(78), (13, [7]))


def test_edge_cases_match_brute_force(spark, odd_table, odd_docs, any_limits):
    texts = [doc.text for doc in odd_docs]
    short = " ".join(texts[4].split()[3:12])
    too_short = " ".join(texts[1].split()[:7])
    items = [
        (1, replace_random_words(texts[6], 3, 6)),
        (None, texts[2]),
        (3, short),
        (4, too_short),
        (5, None),
        (6, ""),
        (3, short),
    ]
    flagged = flag_contamination(odd_table, make_benchmark_df(spark, items))
    counts = [
        (doc.doc_id, brute_force.overlap_tokens(doc.text, [text for _, text in items]))
        for doc in odd_docs
    ]
    actual = flagged.select(
        "doc_id", "n_overlap_tokens", "contaminated", "identity"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, count, count > 0, "mine") for doc_id, count in counts
    )


def test_benchmark_overlaps_query_matches_brute_force(spark, small_data, small_docs):
    items = pq.read_table(f"{small_data}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc.doc_id: brute_force.overlap_tokens(doc.text, items) for doc in small_docs
    }
    assert any(expected.values())
    actual = queries.benchmark_overlaps(spark, small_data)
    assert dict(actual.select("doc_id", "n_overlap_tokens").collect()) == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))
