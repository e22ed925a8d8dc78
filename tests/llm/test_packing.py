"""Tests for word-level tokenisation, Hilbert curve keys and sequence packing."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadloom.limits import BROADCAST_ROWS
from loadloom.llm import queries
from loadloom.llm.arrays import from_binary
from loadloom.llm.hilbert import hilbert_keys
from loadloom.llm.packing import assemble_sequences, pack_documents
from loadloom.llm.vocabulary import BYTE_BPE, PIECE_BPE, load_vocabulary, tokenizer_path
from loadloom.llm.word_table import WordCache
from tests.llm.made_up import SYLLABLES, Doc, make_prose, make_docs_df
from tests.support import get_physical_plan, with_limits

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "▁",
    "'s",
    "'",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from([*FRAGMENTS, "the", "1", "é"]) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def libraries():
    byte_bpe = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    piece_bpe = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_BPE)
    )
    return {
        BYTE_BPE: lambda text: byte_bpe.encode(text, add_special_tokens=False).ids,
        PIECE_BPE: piece_bpe.encode,
    }


@pytest.fixture(scope="module")
def vocabularies(libraries):
    return {
        name: load_vocabulary(
            Path(name).suffix, Path(tokenizer_path(name)).read_bytes()
        )
        for name in libraries
    }


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_texts, max_size=4))
def test_word_level_encoding_matches_reference_tokenizers(
    libraries, vocabularies, texts
):
    for name, vocabulary in vocabularies.items():
        ids, offsets = vocabulary.encode(*from_binary(pa.array(texts, pa.string())))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(libraries[name], texts)
        )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_each_document_once_in_hilbert_order(
    odd_table, odd_docs, libraries, any_limits
):
    pieces_df = pack_documents(
        odd_table, tokenizer_path(BYTE_BPE), sequence_length=64, separator=70_000
    )
    rows = pieces_df.sort("sequence_id", "offset").collect()
    offsets = list(accumulate((row.length for row in rows), initial=0))
    assert [(row.sequence_id, row.offset) for row in rows] == [
        divmod(offset, 64) for offset in offsets[:-1]
    ]
    assert all(0 < row.length <= 64 - row.offset for row in rows)
    assert [row.curve_key for row in rows] == sorted(row.curve_key for row in rows)

    sequences = (
        assemble_sequences(pieces_df, 64, padding=7).sort("sequence_id").collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert ids[offsets[-1] :] == [7] * (-offsets[-1] % 64)
    unpacked = [
        (row.doc_id, *ids[pos : pos + row.doc_tokens])
        for row, pos in zip(rows, offsets)
        if row.start == 0
    ]
    assert Counter(unpacked) == Counter(
        (doc.doc_id, *libraries[BYTE_BPE](doc.text or ""), 70_000) for doc in odd_docs
    )


def test_packing_clusters_similar_documents(spark):
    docs = [
        Doc(doc_id, make_prose(doc_id, 300, list(SYLLABLES)[doc_id % 3]))
        for doc_id in range(90)
    ]
    pieces_df = pack_documents(
        make_docs_df(spark, docs), tokenizer_path(BYTE_BPE)
    ).filter("start = 0")
    languages = [
        row.doc_id % 3 for row in pieces_df.sort("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(languages)) < 10


def test_packed_pieces_query_checksums_token_ids(
    spark, small_data, small_docs, libraries
):
    ids = {
        doc.doc_id: np.array([*libraries[BYTE_BPE](doc.text), 0], "<u4")
        for doc in small_docs
    }
    rows = queries.packed_pieces(spark, small_data).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )


@pytest.fixture(scope="module")
def bulk_vocabularies():
    """Return two vocabularies: one whose cache fits every word, and one whose cache fills up quickly."""
    default, limited = (
        load_vocabulary(".json", Path(tokenizer_path(BYTE_BPE)).read_bytes(), True)
        for _ in range(2)
    )
    limited._table = WordCache(np.uint16, 32)
    return default, limited


MARKED = [
    *FRAGMENTS,
    *",.;:!?\0×éя1",
    "the",
    " internationali",
    " internationalis",
    "ation",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKED) | st.text(max_size=2)).map("".join), max_size=4
    )
)
def test_bulk_encoding_matches_reference_tokenizer(libraries, bulk_vocabularies, texts):
    for vocabulary in bulk_vocabularies * 2:
        ids, offsets = vocabulary.encode(*from_binary(pa.array(texts, pa.string())))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(libraries[BYTE_BPE], texts)
        )


def test_cached_word_is_reused_with_different_trailing_punctuation(
    libraries, bulk_vocabularies, monkeypatch
):
    vocabulary = bulk_vocabularies[0]
    cache_misses = []
    vocabulary.encode(*from_binary(pa.array(["One café, two teas."])))
    monkeypatch.setattr(
        vocabulary, "_encode_texts", lambda texts: cache_misses.extend(texts) or []
    )
    ids, _ = vocabulary.encode(*from_binary(pa.array(["One teas, two café."])))
    assert (ids.tolist(), cache_misses) == (
        libraries[BYTE_BPE]("One teas, two café."),
        [],
    )


def test_packing_avoids_sort_merge_join_above_broadcast_limit(spark):
    docs_df = spark.range(0, 2000, 1, 2).selectExpr(
        "id as doc_id", "concat('text ', id) as text"
    )
    with with_limits(spark, {BROADCAST_ROWS: 300}):
        pieces_df = pack_documents(
            docs_df, tokenizer_path(BYTE_BPE), sequence_length=64
        )
    assert "SortMergeJoin" not in get_physical_plan(pieces_df)
    rows = pieces_df.sort("sequence_id", "offset").collect()
    assert [64 * row.sequence_id + row.offset for row in rows] == [
        0,
        *accumulate(row.length for row in rows[:-1]),
    ]
