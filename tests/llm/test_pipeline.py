"""Tests for individual pipeline stages, the end-to-end pipeline and all queries on empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadloom.llm import queries
from loadloom.llm.vocabulary import BYTE_BPE, tokenizer_path
from tests.llm.made_up import (
    SCHEMA,
    Doc,
    replace_random_words,
    make_prose,
    make_docs_df,
)
from tests.support import get_physical_plan, run_queries

# Fake credential, used only for testing.
SECRET = "token=9c1f0b7a44e2d85a63"
CLEAN_DOCS = [Doc(doc_id, make_prose(doc_id, 150)) for doc_id in range(40)]
INJECTED_DOCS = [
    Doc(50, None, None, None),
    Doc(51, ""),
    Doc(52, make_prose(52, 150).replace(" ", " | ")),
    Doc(53, CLEAN_DOCS[1].text),
    Doc(54, replace_random_words(CLEAN_DOCS[2].text, 0, 1)),
    CLEAN_DOCS[3],
    Doc(55, f"{make_prose(55, 130)} {make_prose(999, 20)}"),
    Doc(56, f"{make_prose(56, 150)} {SECRET}", source=None),
    Doc(None, make_prose(57, 150), None),
    Doc(58, make_prose(58, 15_000)),
]


def write_corpus(spark, data_dir, docs_df, benchmark_rows):
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    docs_df = make_docs_df(spark, CLEAN_DOCS + INJECTED_DOCS)
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs_df, [(1, make_prose(999, 20))]
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs_df = queries.read_corpus_table(spark, corpus)
    expected_dtypes = docs_df.dtypes
    remaining_ids = [doc.doc_id for doc in CLEAN_DOCS + INJECTED_DOCS]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[50, 51, 52], [53, 54, 3], [55], []]
    ):
        docs_df = stage(spark, docs_df, corpus).checkpoint()
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
    assert docs_df.where(
        "n_chars != length(text) or identity != 'mine' or secrets != 'mine'"
    ).isEmpty()
    assert (
        docs_df.where("doc_id = 56").first().text
        == f"{make_prose(56, 150)} [live secret]"
    )


def test_packed_ids_decode_to_retained_texts(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).sort("sequence_id", "offset").collect()
    ids = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    *texts, _ = tokenizer.decode(ids).split(tokenizer.decode([0]))
    assert sorted(texts) == sorted(
        doc.text.replace(SECRET, "[live secret]")
        for doc in CLEAN_DOCS + INJECTED_DOCS[-3:]
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.hide_secrets]
)
def test_decontamination_and_redaction_avoid_python_udfs_and_cross_joins(
    spark, corpus, stage, monkeypatch
):
    plans = []
    original_store = corpus_pipeline.Workspace.store

    def record_plan_and_store(workspace, df):
        plans.append(get_physical_plan(df))
        return original_store(workspace, df)

    monkeypatch.setattr(corpus_pipeline.Workspace, "store", record_plan_and_store)
    plans.append(
        get_physical_plan(
            stage(spark, queries.read_corpus_table(spark, corpus), corpus)
        )
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, spark.createDataFrame([], SCHEMA), [])
    query_fns = [
        value
        for value in vars(queries).values()
        if getattr(value, "__module__", "") == queries.__name__
    ]
    results = run_queries(
        spark, data_dir, {corpus_pipeline.run, *query_fns} - {queries.read_corpus_table}
    )
    assert len(results) == 11
    assert {
        query.__name__: len(future.result())
        for query, future in results.items()
        if len(future.result())
    } == {}
