"""Batched corpus-wide lookups for keys too numerous to shuffle as one Spark row each.

Each block pre-aggregates and sorts its keys, then sends one request row per key range to the shard that owns that
range. The shard responds in request order, so a block's responses, sorted by shard, align with its keys and do not
need to include them. Even a hot key is sent to its shard only once per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.arrays import (
    distinct,
    from_byte_planes,
    row_sums,
    run_bounds,
    to_byte_planes,
)
from loadloom.llm.blocks import map_stored_blocks
from loadloom.llm.limits import SHARD_KEYS

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class LookupSpec:
    """Field names and NumPy dtypes of a lookup request (``question``) and its response (``answer``).

    ``totals`` names additional per-record integers, which are returned only as sums in regular response columns.
    """

    question: Mapping[str, type]
    answer: Mapping[str, type]
    totals: Sequence[str] = ()

    def _parcels(
        self, block_id: int, shards: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        bounds = run_bounds(shards)
        routing_keys = {
            "block": np.full(len(bounds) - 1, block_id),
            "shard": shards[bounds[:-1]].astype(np.int64),
        }
        return pa.table(routing_keys | _encode_columns(self.question, columns, bounds))

    def ask(
        self, blocks: DataFrame, build_requests: Callable[[dict], Columns]
    ) -> DataFrame:
        """Build the requests for all blocks. ``build_requests`` maps a block row to sorted shard IDs and the fields."""
        schema = _schema(self.question)
        return map_stored_blocks(
            blocks,
            lambda row: self._parcels(row["block"], *build_requests(row)),
            schema,
        )

    def resolve(
        self, requests: DataFrame, handler: Callable[..., Columns]
    ) -> DataFrame:
        """Process requests by shard. ``handler(shard, *fields)`` returns the response fields, then the totals."""

        def process_shard(table):
            fields, bounds = zip(
                *(
                    from_byte_planes(table[name], dtype)
                    for name, dtype in self.question.items()
                )
            )
            columns = handler(table["shard"][0].as_py(), *fields)
            response = columns[: len(self.answer)]
            totals = columns[len(self.answer) :]
            sums = {
                name: row_sums(values, bounds[0])
                for name, values in zip(self.totals, totals, strict=True)
            }
            routing_keys = {
                name: table[name].combine_chunks() for name in ("block", "shard")
            }
            return pa.table(
                routing_keys | _encode_columns(self.answer, response, bounds[0]) | sums
            )

        schema = _schema(self.answer) + "".join(
            f", {name} long" for name in self.totals
        )
        return requests.groupBy("shard").applyInArrow(process_shard, schema)

    def read(self, responses: pa.Table) -> Columns:
        """Decode the response fields for one block, in request order."""
        responses = responses.sort_by("shard")
        return [
            from_byte_planes(responses[name], dtype)[0]
            for name, dtype in self.answer.items()
        ]

    def deliver(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their responses and call ``func(row, *fields)`` for each block."""

        def process_block(block, block_responses):
            (row,) = block.to_pylist()
            return func(row, *self.read(block_responses))

        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _schema(fields: Mapping[str, type]) -> str:
    return "block long, shard long" + "".join(f", `{name}` binary" for name in fields)


def _encode_columns(
    fields: Mapping[str, type], columns: Columns, bounds: np.ndarray
) -> dict[str, pa.Array]:
    field_values = zip(fields.items(), columns, strict=True)
    return {
        name: to_byte_planes(values.astype(dtype, copy=False), bounds)
        for (name, dtype), values in field_values
    }


def shard_count(spark: SparkSession, keys: int) -> int:
    """Return the number of shards needed for the given key count, and at least the default parallelism."""
    return max(-(-keys // SHARD_KEYS.of(spark)), spark.sparkContext.defaultParallelism)


def hash_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Partition 64-bit hashes into equal-width ranges, so that sorted hashes map to ascending shard IDs."""
    return (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def sum_by_rank(
    ranks: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum the integer ``values`` grouped by rank."""
    return np.bincount(ranks, values, min_length).astype(np.int64)


# Lookup of each key's total count across all blocks; handled by :func:`add_counts`.
COUNTS = LookupSpec({"key": np.uint64, "count": np.uint32}, {"count": np.int64})


def add_counts(shard: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
    """Handle :data:`COUNTS` requests by returning the total count for each record's key."""
    _, ranks = distinct(keys)
    return [sum_by_rank(ranks, counts)[ranks]]
