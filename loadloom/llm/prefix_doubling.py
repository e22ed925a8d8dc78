"""Rank the suffixes of a corpus by distributed prefix doubling, up to a given prefix length.

A position's initial rank is its next eight bytes, read as an integer. Each round pairs a position's rank with the
rank at an increasing offset. The pairs are range-partitioned and sorted within each shard, and a pair's index in that
order becomes the position's new rank, covering a longer prefix. Positions with a unique prefix are dropped from later
rounds. Each block deduplicates its pairs before the shuffle, so very frequent prefixes do not cause skew.

Ranks are several times the size of the text, so large inputs are shuffled in a few batches (*waves*). Each wave's
files are released before the next wave starts.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    distinct,
    from_binary,
    pack,
    bounds_to_row_indices,
    unpack,
)
from loadloom.llm.blocks import map_blocks, numbered, single_row_table
from loadloom.llm.documents import total
from loadloom.llm.exchange import Columns, LookupSpec
from loadloom.llm.limits import BLOCK_BYTES, SHARD_KEYS
from loadloom.llm.words import read_uint64_windows, find_runs
from loadloom.llm.workspace import Workspace

INITIAL_PREFIX_LENGTH = 8

_UNIQUE_RANK = 0
_SAMPLES_PER_SHARD = 64
_MOST_WAVES, _LEAST_BLOCKS_PER_WAVE = 4, 16
_PAIR_FIELDS = {"left": np.uint64, "right": np.uint64}
_RANK_LOOKUP = LookupSpec(_PAIR_FIELDS | {"is_repeated": np.bool_}, {"rank": np.uint64})
_MIN_DOC_ID_LOOKUP = LookupSpec(
    _PAIR_FIELDS | {"doc_id": np.int64}, {"doc_id": np.int64}
)
_STATE_SCHEMA = "regions binary, classes binary, pairs binary, sample array<binary>"
_REPEATS_SCHEMA = "doc_id long, text_hash long, start long, end long"


def find_repeated_spans(
    regions: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Find the spans covered by substrings of ``length`` bytes that also start in a region with a smaller ``doc_id``.

    ``regions`` is a materialised table of ``doc_id, text_hash, start, bytes`` and an ``anchor`` key shared by similar
    regions. The returned spans, ``doc_id, text_hash, start, end``, may overlap and are backed by workspace tables.
    """
    spark = regions.sparkSession
    build_pairs = partial(
        _build_rank_pairs,
        length=length,
        stride=max(SHARD_KEYS.of(spark) // _SAMPLES_PER_SHARD, 1),
    )
    n_waves = min(
        1
        + total(regions, F.length("bytes"))
        // (_LEAST_BLOCKS_PER_WAVE * BLOCK_BYTES.of(spark)),
        _MOST_WAVES,
    )

    def build_initial_state(block: pa.Table) -> pa.Table:
        data, offsets = from_binary(block["bytes"])
        ranks = read_uint64_windows(data).byteswap()
        unique_indices, classes = distinct(ranks)
        packed_regions = pack(
            *(block[name].to_numpy() for name in ("doc_id", "text_hash", "start")),
            offsets
        )
        return build_pairs(
            packed_regions, classes, ranks[unique_indices], INITIAL_PREFIX_LENGTH
        )

    def build_next_state(row: dict, ranks: np.ndarray, known: int) -> pa.Table:
        return build_pairs(row["regions"], *unpack(row["classes"]), ranks, known)

    def store_wave(blocks: DataFrame, wave: int) -> DataFrame:
        return workspace.store(
            numbered(blocks).withColumn("block", F.col("block") * n_waves + wave)
        )

    def apply_responses(
        lookup: LookupSpec,
        responses: list[DataFrame],
        wave: int,
        transform: Callable,
        schema: str,
    ) -> DataFrame:
        wave_responses = reduce(DataFrame.union, responses).filter(
            F.col("block") % n_waves == wave
        )
        return lookup.deliver(
            states[wave].drop("pairs", "sample"), wave_responses, transform, schema
        )

    states = []
    for wave in range(n_waves):
        wave_regions = regions.filter(F.pmod("anchor", F.lit(n_waves)) == wave).orderBy(
            "anchor", "doc_id", "start"
        )
        states.append(
            store_wave(
                map_blocks(
                    wave_regions,
                    build_initial_state,
                    _STATE_SCHEMA,
                    column="bytes",
                    shrink=4,
                ),
                wave,
            )
        )
    prefix_length = 2 * INITIAL_PREFIX_LENGTH
    while prefix_length < length:
        ranks = _sort_pairs(states, _RANK_LOOKUP, _rerank, workspace)
        for wave, prev_state in enumerate(states):
            states[wave] = store_wave(
                apply_responses(
                    _RANK_LOOKUP,
                    ranks,
                    wave,
                    partial(build_next_state, known=prefix_length),
                    _STATE_SCHEMA,
                ),
                wave,
            )
            workspace.release(prev_state)
        workspace.release(*ranks)
        prefix_length *= 2
    min_doc_ids = _sort_pairs(states, _MIN_DOC_ID_LOOKUP, _min_doc_ids, workspace)
    spans = (
        apply_responses(
            _MIN_DOC_ID_LOOKUP,
            min_doc_ids,
            wave,
            partial(_extract_spans, length=length),
            _REPEATS_SCHEMA,
        )
        for wave in range(n_waves)
    )
    return reduce(DataFrame.union, map(workspace.store, spans))


def _sort_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode rank pairs as order-preserving 16-byte keys."""
    return np.stack([left, right], axis=1).astype(">u8").view("S16").ravel()


def _build_rank_pairs(
    regions: bytes,
    classes: np.ndarray,
    ranks: np.ndarray,
    known: int,
    length: int,
    stride: int,
) -> pa.Table:
    """Build a block's next-round state, given that ``ranks[classes]`` orders positions by their first ``known`` bytes.

    ``pairs`` holds the block's sorted distinct rank pairs. ``classes`` maps each position to its pair, or -1 if none.
    """
    doc_ids, _, _, offsets = unpack(regions)
    offset = min(known, length - known)
    is_active = np.append(
        (
            ranks != _UNIQUE_RANK
            if known > INITIAL_PREFIX_LENGTH
            else np.ones(len(ranks), bool)
        ),
        False,
    )[classes]
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(classes))
        >= known + offset
    )
    positions = np.flatnonzero(
        in_bounds[:-offset] & is_active[:-offset] & is_active[offset:]
    )
    left_classes = classes[positions]
    right_classes = classes[positions + offset]
    unique_indices, pair_ranks = distinct(
        left_classes.astype(np.int64) << 32 | right_classes
    )
    left = ranks[left_classes[unique_indices]]
    right = ranks[right_classes[unique_indices]]
    if known + offset < length:
        payload = np.bincount(pair_ranks) > 1
    else:
        payload = _min_by_group(
            pair_ranks,
            doc_ids[bounds_to_row_indices(offsets)[positions]],
            len(unique_indices),
        )

    classes = np.full(len(classes), -1, np.int32)
    classes[positions] = pair_ranks
    sample_slice = slice(int(right.sum()) % stride, None, stride)
    sample = _sort_keys(left[sample_slice], right[sample_slice]).view("V16").tolist()
    state = single_row_table(
        regions=regions, classes=pack(classes), pairs=pack(left, right, payload)
    )
    return state.append_column("sample", pa.array([sample], pa.list_(pa.binary())))


def _min_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    min_values = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _sort_pairs(
    states: list[DataFrame],
    lookup: LookupSpec,
    resolve_shard: Callable,
    workspace: Workspace,
) -> list[DataFrame]:
    """Range-partition pairs into balanced shards and store the responses. Only one splitter per range is collected."""
    state = reduce(DataFrame.union, states)
    sample = state.select(F.explode("sample").alias("key")).orderBy("key")
    sample = sample.withColumn("place", F.monotonically_increasing_id())
    splitters = (
        sample.filter(F.col("place") % _SAMPLES_PER_SHARD == 0)
        .select("key")
        .toArrow()["key"]
    )
    splitters = np.unique(from_binary(splitters, "S16")[0])

    def partition_by_range(row: dict, shards: np.ndarray) -> Columns:
        left, right, payload = unpack(row["pairs"])
        bounds = np.concatenate(
            [[0], _sort_keys(left, right).searchsorted(splitters), [len(left)]]
        )
        wave_slice = slice(bounds[shards[0]], bounds[shards[-1] + 1])
        return (
            np.repeat(shards, np.diff(bounds)[shards]),
            left[wave_slice],
            right[wave_slice],
            payload[wave_slice],
        )

    pairs = state.select("block", "pairs")
    shards_by_wave = np.array_split(np.arange(len(splitters) + 1), len(states))
    requests_by_wave = (
        lookup.ask(pairs, partial(partition_by_range, shards=shards))
        for shards in shards_by_wave
        if len(shards)
    )
    return [
        workspace.store(lookup.resolve(requests, resolve_shard))
        for requests in requests_by_wave
    ]


def _rerank(
    shard: int, left: np.ndarray, right: np.ndarray, is_repeated: np.ndarray
) -> Columns:
    _, pair_ranks = distinct(_sort_keys(left, right))
    is_repeated = is_repeated | (np.bincount(pair_ranks) > 1)[pair_ranks]
    return [np.where(is_repeated, (shard << 32) + pair_ranks + 1, _UNIQUE_RANK)]


def _min_doc_ids(
    shard: int, left: np.ndarray, right: np.ndarray, doc_ids: np.ndarray
) -> Columns:
    unique_indices, pair_ranks = distinct(_sort_keys(left, right))
    return [_min_by_group(pair_ranks, doc_ids, len(unique_indices))[pair_ranks]]


def _extract_spans(row: dict, first_holders: np.ndarray, length: int) -> pa.Table:
    (doc_ids, text_hashes, starts, offsets), (classes,) = unpack(
        row["regions"]
    ), unpack(row["classes"])
    first_holders = np.append(first_holders, np.iinfo(np.int64).max)
    run_starts, run_ends, bounds = find_runs(
        first_holders[classes] < np.repeat(doc_ids, np.diff(offsets)), offsets
    )
    region_indices = bounds_to_row_indices(bounds)
    shifts = (starts - offsets[:-1])[region_indices]
    return pa.table(
        {
            "doc_id": doc_ids[region_indices],
            "text_hash": text_hashes[region_indices],
            "start": run_starts + shifts,
            "end": run_ends + shifts + length - 1,
        }
    )
