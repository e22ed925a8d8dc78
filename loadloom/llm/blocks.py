"""Block utilities. A block is a few megabytes of documents, processed as flat arrays and stored as a single row."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.arrays import distinct, from_binary, pack
from loadloom.llm.limits import BLOCK_BYTES
from loadloom.llm.words import lower_ascii, word_hashes

# Fixed per-row overhead, so that rows with empty text still count toward the block size.
_ROW_BYTES = 32


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    column: str = "text",
    shrink: int = 1,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows, each with about ``BLOCK_BYTES / shrink`` bytes in ``column``."""
    target_bytes = max(BLOCK_BYTES.of(df.sparkSession) // shrink, 1)

    def process_partition(batches):
        for block in _rebatch_by_size(batches, column, target_bytes):
            yield from func(block).to_batches()

    return df.mapInArrow(process_partition, schema)


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    buffer, remaining = [], target_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        first = consumed = 0
        while first < len(batch):
            last = min(np.searchsorted(ends, consumed + remaining), len(batch) - 1)
            buffer.append(batch.slice(first, last + 1 - first))
            first, consumed, remaining = (
                last + 1,
                ends[last],
                remaining - (ends[last] - consumed),
            )
            if remaining <= 0:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, remaining = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def map_stored_blocks(
    blocks: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of a DataFrame that stores one block per row."""

    def process_partition(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                (row,) = batch.slice(row_index, 1).to_pylist()
                yield from func(row).to_batches()

    return blocks.mapInArrow(process_partition, schema)


def with_results(block: pa.Table, column: str = "text", /, **results) -> pa.Table:
    """Return the block with ``column`` dropped and ``results`` added as columns."""
    return pa.table(
        {name: block[name] for name in block.column_names if name != column} | results
    )


def single_row_table(**values) -> pa.Table:
    """Build a single-row Arrow table from the given column values."""
    return pa.table({name: [value] for name, value in values.items()})


def numbered(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` ID to each row. The IDs are stable only after the DataFrame is materialized."""
    return blocks.withColumn("block", F.monotonically_increasing_id())


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode the lowercased words of the documents as ``block, n_words, vocabulary, words, docs``.

    ``vocabulary`` packs the block's sorted word hashes. ``words`` packs each word's vocabulary index and each
    document's bounds. ``docs`` holds the remaining columns of the block's rows.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        data, offsets = from_binary(block["text"])
        hashes, bounds = word_hashes(lower_ascii(data), offsets)
        unique_indices, tokens = distinct(hashes)
        metadata = block.drop_columns("text").to_struct_array().combine_chunks()
        vocabulary = pack(hashes[unique_indices])
        words = pack(tokens.astype(np.int32), bounds)
        packed = single_row_table(
            n_words=len(tokens), vocabulary=vocabulary, words=words
        )
        return packed.append_column(
            "docs", pa.ListArray.from_arrays([0, len(metadata)], metadata)
        )

    doc_schema = docs.drop("text").schema.simpleString()
    return numbered(
        map_blocks(
            docs,
            encode_block,
            f"n_words long, vocabulary binary, words binary, docs array<{doc_schema}>",
        )
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that lazily computes ``factory(*args)`` once per Python worker rather than once per task."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create
