"""Shared corpus and size limit fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from loadloom.limits import BROADCAST_ROWS
from loadloom.llm import limits
from tests.llm import made_up
from tests.support import with_limits

# Low enough to split a few dozen rows into many blocks, sections, shards and tiles, and to prevent broadcasts.
TINY_LIMITS = {
    limits.BLOCK_BYTES: 8000,
    limits.SECTION_LENGTH: 300,
    limits.SHARD_KEYS: 2000,
    limits.TILE_ENTRIES: 300,
    BROADCAST_ROWS: 1,
}


@pytest.fixture(params=[{}, TINY_LIMITS], ids=["usual limits", "tiny limits"])
def any_limits(spark, request):
    with with_limits(spark, request.param):
        yield


@pytest.fixture
def tiny_limits(spark):
    with with_limits(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def odd_docs():
    return made_up.make_edge_case_corpus()


@pytest.fixture(scope="session")
def odd_table(spark, odd_docs):
    return made_up.make_docs_df(spark, odd_docs)


@pytest.fixture(scope="session")
def small_docs(small_data):
    table = pq.read_table(
        f"{small_data}/documents.parquet", columns=list(made_up.Doc._fields)
    )
    return [made_up.Doc(**row) for row in table.to_pylist()]
