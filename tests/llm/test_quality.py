"""Tests for word statistics, tokenizer fertility metrics and their acceptance bands."""

import math
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from loadloom.llm import queries
from loadloom.llm.arrays import from_binary
from loadloom.llm.fertility import WORD_MEASURES, dominant_scripts
from loadloom.llm.quality import evaluate_quality
from loadloom.llm.vocabulary import PIECE_BPE, tokenizer_path
from tests.llm import brute_force
from tests.llm.made_up import Doc, make_prose, make_docs_df


def test_metrics_match_reference_on_edge_cases(odd_table, odd_docs, tiny_limits):
    rows = evaluate_quality(odd_table, [tokenizer_path(PIECE_BPE)]).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in WORD_MEASURES)) for row in rows
    )
    assert actual == Counter(
        (doc.doc_id, *brute_force.word_metrics(doc.text)) for doc in odd_docs
    )
    assert not any(row.kept for row in rows if row.n_words < 10)

    doc = next(doc for doc in odd_docs if "😀" in (doc.text or ""))
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_BPE)
    )
    ids = tokenizer.encode(doc.text)
    row = next(row for row in rows if row.doc_id == doc.doc_id)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    assert row.chars_per_token_0 == len(doc.text) / len(ids)
    assert row.fallback_share_0 == sum(map(tokenizer.is_byte, ids)) / len(ids) > 0
    assert row.token_entropy_0 == pytest.approx(entropy / math.log2(len(ids)))


def test_dominant_script_is_chosen_by_letter_count():
    texts = pa.array(
        ["Ça va", "да no нет", "日本語 ab", "12 + 3 😀", "", "שלום", "한국어"]
    )
    assert list(dominant_scripts(*from_binary(texts))) == [
        "latin",
        "cyrillic",
        "cjk",
        "none",
        "none",
        "hebrew",
        "hangul",
    ]


def test_bands_reject_low_quality_text_and_keep_high_fertility_languages(spark):
    clean = [
        Doc(0, make_prose(seed, 150, lang), lang)
        for lang in ("en", "ru")
        for seed in range(40)
    ]
    clean += [Doc(0, make_prose(77, 150), None), Doc(0, make_prose(78, 12))]
    noisy = [
        Doc(1, make_prose(50, 150).replace(" ", " | ")),
        Doc(
            2,
            make_prose(51, 150) + " " + "".join(map(chr, range(0x13000, 0x13100, 3))),
            "rare",
        ),
        Doc(3, "buy it now for less " * 9),
    ]
    rejected_df = evaluate_quality(
        make_docs_df(spark, clean + noisy), [tokenizer_path(PIECE_BPE)]
    ).where("not kept")
    pipe_delimited, rare_script, repetitive = rejected_df.sort("doc_id").collect()
    assert (
        "token_entropy_0" in pipe_delimited.out_of_band
        and not pipe_delimited.base_failed
    )
    assert {"fallback_share_0", "chars_per_token_0"} <= set(rare_script.out_of_band)
    assert repetitive.base_failed


def test_quality_verdicts_agree_with_unseen_labels(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    verdicts_pdf = (
        queries.quality_verdicts(spark, medium_data)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert verdicts_pdf.query("quality == 1 and not base_failed")["kept"].mean() > 0.99
    assert verdicts_pdf.query("quality == 0")["kept"].mean() < 0.25
