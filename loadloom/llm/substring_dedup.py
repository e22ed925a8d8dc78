"""Substring deduplication: remove passages found in an earlier document by ranking suffixes with prefix doubling.

Ranking shuffles many bytes per position, and most text is unique, so a lossless prefilter first excludes suffixes
that are provably unique. Equal substrings have the same *minimiser* (the minimum hash of their k-mers), so a substring
whose minimiser occurs in no other text cannot be a duplicate. The prefilter itself never removes text.
Exact duplicates have identical suffixes, so only the first copy is ranked and later copies are removed entirely.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    distinct,
    from_binary,
    mix64,
    pack,
    build_postings,
    concat_ranges,
    to_binary,
    unpack,
)
from loadloom.llm.blocks import map_blocks, numbered, single_row_table
from loadloom.llm.documents import (
    join_findings,
    byte_range,
    identity,
    broadcast_if_small,
    total,
    temp_column_name,
    text_or_empty,
    exclude_documents,
)
from loadloom.llm.exchange import COUNTS, Columns, add_counts, hash_shards, shard_count
from loadloom.llm.limits import SECTION_LENGTH
from loadloom.llm.prefix_doubling import INITIAL_PREFIX_LENGTH, find_repeated_spans
from loadloom.llm.words import read_uint64_windows
from loadloom.llm.workspace import Workspace

_SECTION_KEYS = ["doc_id", "text_hash", "start"]
_REGIONS_SCHEMA = "doc_id long, text_hash long, start long, anchor long, bytes binary"
# Number of positions hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 2**14


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate passages across documents, adding the ``removed`` and ``kept_bytes`` columns.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document with a
    smaller ``doc_id``. Substrings are matched against the original input and never cross document boundaries. Repeats
    within a document are kept. ``removed`` lists the maximal removed spans as ``start, end`` byte offsets.
    ``kept_bytes`` concatenates the remaining bytes; it is binary because a span may end inside a character.

    A null text is treated as empty. Rows with a null id are excluded from matching, and rows that share an id are
    not deduplicated against each other. Existing columns with either name are replaced.
    """
    if min_bytes <= INITIAL_PREFIX_LENGTH:
        raise ValueError(f"min_bytes must be above {INITIAL_PREFIX_LENGTH}")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        duplicates_df = workspace.store(
            _find_exact_duplicates(docs, min_bytes, workspace)
        )
        regions_df = _find_candidate_regions(
            exclude_documents(docs, broadcast_if_small(duplicates_df)),
            min_bytes,
            workspace,
        )
        spans_df = find_repeated_spans(regions_df, min_bytes, workspace).union(
            duplicates_df.select("identity.*", F.lit(0), "n_bytes")
        )
        removed_df = workspace.keep(workspace.store(_merge_spans(spans_df)))
    annotated_df = join_findings(
        docs, broadcast_if_small(removed_df, F.size("removed"))
    ).withColumn("removed", F.coalesce("removed", F.array()))
    bytes_col = temp_column_name()
    gaps = F.zip_with(
        F.array_prepend("removed.end", 0),
        "removed.start",
        partial(byte_range, bytes_col),
    )
    kept_bytes = F.array_join(gaps, "").cast("binary")
    return (
        annotated_df.withColumn(bytes_col, text_or_empty().cast("binary"))
        .withColumn("kept_bytes", kept_bytes)
        .drop(bytes_col)
    )


def _find_exact_duplicates(
    docs: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return ``identity, n_bytes`` for texts of at least ``length`` bytes that also occur under a smaller id."""
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    digests_df = docs.select(
        identity(), F.octet_length(text_or_empty()).alias("n_bytes"), digest
    )
    digests_df = workspace.store(digests_df.filter(F.col("n_bytes") >= length))
    groups_df = digests_df.groupBy("digest").agg(
        F.min("identity.doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        broadcast_if_small(workspace.store(groups_df.filter(F.col("copies") > 1))),
        "digest",
    )
    return duplicates_df.filter(F.col("identity.doc_id") > F.col("first")).select(
        "identity", "n_bytes"
    )


def _split_into_sections(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping sections so that each ``length``-byte substring is contained in exactly one."""
    section_length = SECTION_LENGTH.of(docs.sparkSession)
    texts_df = docs.select(
        identity(), text_or_empty().cast("binary").alias("bytes")
    ).select("identity.*", "bytes")
    texts_df = texts_df.filter(
        F.col("doc_id").isNotNull() & (F.length("bytes") >= length)
    )
    texts_df = texts_df.withColumn(
        "start",
        F.explode(
            F.sequence(F.lit(0), F.length("bytes") - length, F.lit(section_length))
        ),
    )
    section = F.substring("bytes", F.col("start") + 1, section_length + length - 1)
    return texts_df.withColumns(
        {"start": F.col("start").cast("long"), "bytes": section}
    )


def _find_candidate_regions(
    docs: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return the text regions that cover every substring that may also occur in another section."""

    def serialize_block(block: pa.Table) -> pa.Table:
        data, offsets = from_binary(block["bytes"])
        return single_row_table(
            n_bytes=len(data),
            sections=pack(
                data, offsets, *(block[name].to_numpy() for name in _SECTION_KEYS)
            ),
        )

    blocks_df = map_blocks(
        _split_into_sections(docs, length),
        serialize_block,
        "n_bytes long, sections binary",
        column="bytes",
    )
    blocks_df = workspace.store(numbered(blocks_df))
    n_shards = shard_count(
        docs.sparkSession,
        2 * total(blocks_df, "n_bytes") // (length - _kmer_length(length) + 2),
    )

    def build_count_requests(row: dict) -> Columns:
        minimisers, section_ids, _, _ = _minimiser_runs(
            *unpack(row["sections"])[:2], length
        )
        minimisers, bounds, _ = build_postings(minimisers, section_ids)
        return hash_shards(minimisers, n_shards), minimisers, np.diff(bounds)

    section_counts_df = workspace.store(
        COUNTS.resolve(COUNTS.ask(blocks_df, build_count_requests), add_counts)
    )
    regions_df = workspace.store(
        COUNTS.deliver(
            blocks_df,
            section_counts_df,
            partial(_merge_shared_runs, length=length),
            _REGIONS_SCHEMA,
        )
    )
    workspace.release(blocks_df, section_counts_df)
    return regions_df


def _kmer_length(length: int) -> int:
    """Return the k-mer length: a positive multiple of eight bytes, up to about two thirds of ``length``.

    This is long enough to make chance matches rare, yet short enough for many adjacent substrings to share a k-mer.
    """
    return 8 * max(length // 12, 1)


def _minimisers(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the minimiser of the substring at each position. Values are undefined where it extends past the data."""
    kmer_length = _kmer_length(length)
    windows = read_uint64_windows(np.append(data, np.zeros(length, np.uint8)))
    minimisers = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, len(data) - start)
        words = windows[start : start + count + length - 8] * GOLDEN_GAMMA
        words ^= words >> np.uint64(29)
        hashes = np.zeros(count + length - kmer_length, np.uint64)
        for step in range(0, kmer_length, 8):
            hashes += words[step : step + len(hashes)]
            hashes *= GOLDEN_GAMMA
        covered = 1
        while (step := min(covered, length - kmer_length + 1 - covered)) > 0:
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimisers[start : start + count] = hashes
    return minimisers


def _minimiser_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Columns:
    """Return the minimiser, section, start byte and end byte of each run of adjacent substrings sharing a minimiser."""
    minimisers = _minimisers(data, length)
    limits = offsets[1:] - length + 1
    is_boundary = np.append(True, minimisers[1:] != minimisers[:-1])
    is_boundary[offsets[:-1]] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, offsets[:-1])
    run_counts = np.searchsorted(boundaries, limits) - first_runs
    runs = concat_ranges(first_runs, run_counts)
    section_ids = np.repeat(np.arange(len(run_counts)), run_counts)
    return (
        mix64(minimisers[boundaries[runs]]),
        section_ids,
        boundaries[runs],
        boundaries[runs + 1] + length - 1,
    )


def _merge_shared_runs(row: dict, holders: np.ndarray, length: int) -> pa.Table:
    """Merge overlapping runs whose minimiser occurs in multiple sections into candidate regions.

    ``holders`` is the section count per distinct minimiser. A region's smallest minimiser becomes its ``anchor``,
    which is used to co-locate similar regions.
    """
    data, offsets, doc_ids, text_hashes, section_starts = unpack(row["sections"])
    runs = _minimiser_runs(data, offsets, length)
    is_shared = holders[distinct(runs[0])[1]] > 1
    minimisers, section_ids, starts, ends = (values[is_shared] for values in runs)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    first_runs = np.flatnonzero(is_gap[:-1])
    last_runs = np.flatnonzero(is_gap[1:])
    section_ids, starts, lengths = (
        section_ids[first_runs],
        starts[first_runs],
        ends[last_runs] - starts[first_runs],
    )
    return pa.table(
        {
            "doc_id": doc_ids[section_ids],
            "text_hash": text_hashes[section_ids],
            "start": starts - offsets[section_ids] + section_starts[section_ids],
            "anchor": np.minimum.reduceat(minimisers, first_runs).view(np.int64),
            "bytes": to_binary(
                data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
            ),
        }
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document and return ``identity, removed``."""
    window = Window.partitionBy("identity").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.select(
            F.struct("doc_id", "text_hash").alias("identity"), "start", "end"
        )
        .distinct()
        .withColumn("is_new", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("run", F.sum("is_new").over(window))
        .groupBy("identity", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("identity")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )
