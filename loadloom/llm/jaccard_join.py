"""Group near-duplicate documents with an exact Jaccard self-join on word shingles, using T-occurrence search.

1. A distributed lookup computes shingle document frequencies. Documents with too few shared shingles are pruned.
2. Documents with identical shingle sets are linked directly and deduplicated to one representative.
3. The sets are partitioned into *tiles* of bounded size, co-locating likely matches. Each tile builds an inverted
   index and queries it with its own sets, which finds most links.
4. Matching sets always share one of their rarest shingles. When such a shingle spans several components, the sets
   outside its largest component also probe the other tiles that contain it. This finds all remaining links.

A query skips sets that are already in its component, so the cost of a group of near-duplicates is linear in its
size rather than quadratic.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    lengths_to_bounds,
    mix64,
    build_postings,
    row_sums,
    bounds_to_row_indices,
    to_binary,
    unpack,
)
from loadloom.llm.blocks import build_word_blocks
from loadloom.llm.components import connected_components
from loadloom.llm.divide_skip import InvertedIndex
from loadloom.llm.documents import doc_id, total, text_or_empty
from loadloom.llm.exchange import COUNTS, Columns, add_counts, hash_shards, shard_count
from loadloom.llm.limits import TILE_ENTRIES
from loadloom.llm.words import ngram_hashes
from loadloom.llm.workspace import Workspace

_SETS_SCHEMA = "doc_id long, size long, n_shared long, n_rarest int, digest binary, shingles array<long>"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, where ``component_id`` is the smallest connected id.

    Each document is represented by its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased.
    A shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. The result is exact, barring collisions of the 64-bit shingle hashes.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id are never linked
    either, and get a null ``component_id``. Rows that share an id form one node with the links of all their texts.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "need a positive shingle length and a threshold above 0, up to 1"
        )
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sets = _build_shingle_sets(docs, shingle_words, ratio, workspace)
        candidates = sets.filter(F.col("doc_id").isNotNull() & (F.col("n_rarest") > 0))
        assignments = workspace.store(_assign_tiles(candidates))
        agg_exprs = [
            F.first(name).alias(name) for name in ("size", "n_rarest", "shingles")
        ]
        tiled_sets = workspace.store(
            candidates.groupBy("digest").agg(*agg_exprs).join(assignments, "digest")
        )

        duplicate_links = candidates.join(assignments, "digest").select(
            F.col("doc_id").alias("node"), F.col("label").alias("root")
        )
        local_links = workspace.store(
            _find_links(
                tiled_sets, "bucket", _probes_within_buckets(assignments), ratio
            )
        )
        components = connected_components(duplicate_links.union(local_links), workspace)

        tiled_sets = tiled_sets.join(
            components, F.col("label") == F.col("node"), "left"
        )
        tiled_sets = workspace.store(
            tiled_sets.withColumn("label", F.coalesce("root", "label")).drop(
                "node", "root"
            )
        )
        cross_tile_links = _find_links(
            tiled_sets,
            "label",
            workspace.store(_probes_between_groups(tiled_sets)),
            ratio,
        )
        components = workspace.keep(
            connected_components(components.union(cross_tile_links), workspace)
        )
        sizes = workspace.keep(
            workspace.store(sets.select("doc_id", F.col("size").alias("n_shingles")))
        )
    joined = sizes.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    blocks = workspace.store(build_word_blocks(docs.select(doc_id(), text_or_empty())))
    n_shards = shard_count(docs.sparkSession, total(blocks, "n_words"))

    def request_frequencies(row: dict) -> Columns:
        shingles, bounds, _ = _shingle_postings(row, width)
        return hash_shards(shingles, n_shards), shingles, np.diff(bounds)

    frequencies = workspace.store(
        COUNTS.resolve(COUNTS.ask(blocks.drop("docs"), request_frequencies), add_counts)
    )
    sets = workspace.store(
        COUNTS.deliver(
            blocks,
            frequencies,
            partial(_build_block_sets, width=width, ratio=ratio),
            _SETS_SCHEMA,
        )
    )
    workspace.release(blocks, frequencies)
    return sets


def _shingle_postings(
    row: dict, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (vocabulary,), (tokens, bounds) = unpack(row["vocabulary"]), unpack(row["words"])
    hashes, bounds = ngram_hashes(vocabulary[tokens], bounds, width)
    return build_postings(hashes, bounds_to_row_indices(bounds))


def _build_block_sets(
    row: dict, frequencies: np.ndarray, width: int, ratio: Fraction
) -> pa.Table:
    """Return each document's shared ``shingles``, rarest first, or an empty list if there are too few to match.

    Any match must contain one of the first ``n_rarest`` (prefix filter). ``digest`` is a 128-bit hash of the full set.
    """
    shingles, bounds, doc_indices = _shingle_postings(row, width)
    n_docs = len(row["docs"])
    ranks = bounds_to_row_indices(bounds)
    by_doc = np.sort(doc_indices << 32 | ranks)
    doc_indices = by_doc >> 32
    hashes = shingles[by_doc & 0xFFFFFFFF]
    frequencies = frequencies[by_doc & 0xFFFFFFFF]
    sizes = np.bincount(doc_indices, minlength=n_docs)
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=n_docs)
    digests = np.stack(
        [
            row_sums(values, lengths_to_bounds(sizes))
            for values in (hashes, mix64(hashes))
        ],
        axis=1,
    )
    n_rarest = np.where(sizes > 0, n_shared - _min_overlap(sizes, ratio) + 1, 0)
    shared_indices = np.flatnonzero((frequencies > 1) & (n_rarest > 0)[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], doc_indices[shared_indices]))
    ]
    shared_bounds = pa.array(lengths_to_bounds(n_shared * (n_rarest > 0)), pa.int32())
    return pa.table(
        {
            "doc_id": pa.array([doc["doc_id"] for doc in row["docs"]], pa.int64()),
            "size": sizes,
            "n_shared": n_shared,
            "n_rarest": n_rarest.astype(np.int32),
            "digest": to_binary(digests.ravel(), 2 * np.arange(n_docs + 1)),
            "shingles": pa.ListArray.from_arrays(
                shared_bounds, hashes[shared_indices].view(np.int64)
            ),
        }
    )


def _min_overlap(size: np.ndarray | int, ratio: Fraction) -> np.ndarray | int:
    return -(-size * ratio.numerator // ratio.denominator)


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each distinct set a ``label`` (its smallest document id), a ``bucket`` and a ``tile``.

    The bucket key is the set's smallest shared shingle. Small buckets share tiles; large ones are split across several.
    """
    spark = candidates.sparkSession
    capacity = TILE_ENTRIES.of(spark)
    n_tiles = max(
        -(-total(candidates, "n_shared") // capacity),
        spark.sparkContext.defaultParallelism,
    )
    sets = candidates.groupBy(
        "digest", "n_shared", F.array_min("shingles").alias("bucket")
    )
    sets = sets.agg(F.min("doc_id").alias("label"))
    part_counts = sets.groupBy("bucket").agg(
        F.ceil(F.sum("n_shared") / capacity).alias("parts")
    )
    part = F.pmod(F.xxhash64("digest"), F.col("parts"))
    tile = (F.pmod(F.xxhash64("bucket"), F.lit(n_tiles)) + part) % n_tiles
    return sets.join(part_counts, "bucket").select(
        "digest", "label", "bucket", part.alias("part"), tile.alias("tile")
    )


def _probes_within_buckets(assignments: DataFrame) -> DataFrame:
    """Return ``digest, tile`` probes: one set per part of a split bucket probes its parent part in a binary tree."""
    parts = assignments.groupBy("bucket", "part", "tile").agg(
        F.min_by("digest", "label").alias("digest")
    )
    probes = parts.filter(F.col("part") > 0).select(
        "bucket", F.shiftright("part", 1).alias("part"), "digest"
    )
    return probes.join(parts.drop("digest"), ["bucket", "part"]).select(
        "digest", "tile"
    )


def _probes_between_groups(tiled_sets: DataFrame) -> DataFrame:
    """Return ``digest, tile`` probes for the other tiles where a set may match a set from another component."""
    prefix_shingle = F.explode(F.slice("shingles", 1, F.col("n_rarest"))).alias(
        "shingle"
    )
    postings = tiled_sets.select("digest", "label", "tile", prefix_shingle)
    multi_component_shingles = (
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    postings = postings.join(multi_component_shingles.hint("merge"), "shingle")
    minority_postings = postings.filter(F.col("label") != F.col("largest"))
    minority_postings = minority_postings.select(
        "shingle", "digest", F.col("tile").alias("home")
    )
    probes = minority_postings.join(
        postings.select("shingle", "tile").distinct().hint("merge"), "shingle"
    )
    return (
        probes.filter(F.col("tile") != F.col("home"))
        .select("digest", "tile")
        .distinct()
    )


def _find_links(
    tiled_sets: DataFrame, sort_col: str, probes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``node, root`` links between labels. If ``sort_col`` is ``bucket``, also self-join each tile."""

    def search_tile(build_side, probe_side):
        links = {}
        if len(build_side) and (len(probe_side) or sort_col == "bucket"):
            build_side = build_side.sort_by(
                [(name, "ascending") for name in ("together", "n_private", "label")]
            )
            tile_index = _TileIndex(build_side, ratio)
            for position, query in enumerate(
                _iter_queries(build_side) if sort_col == "bucket" else []
            ):
                tile_index.link(*query, before=position)
            for query in _iter_queries(probe_side):
                tile_index.link(*query, before=len(build_side))
            links = tile_index.links()
        return pa.table(
            {
                "node": pa.array(links.keys(), pa.int64()),
                "root": pa.array(links.values(), pa.int64()),
            }
        )

    columns = ["tile", "label", "size", "shingles"]
    n_private = (F.col("size") - F.size("shingles")).alias("n_private")
    build_df = tiled_sets.select(*columns, F.col(sort_col).alias("together"), n_private)
    # Spark rejects a cogroup whose sides share attribute ids, so toDF assigns new ones to the probe side.
    probe_df = (
        tiled_sets.drop("tile")
        .join(probes.toDF(*probes.columns), "digest")
        .select(columns)
        .toDF(*columns)
    )
    return (
        build_df.groupBy("tile")
        .cogroup(probe_df.groupBy("tile"))
        .applyInArrow(search_tile, "node long, root long")
    )


def _iter_queries(sets: pa.Table):
    shingles = (row.values.to_numpy() for row in sets["shingles"])
    return zip(sets["label"].to_pylist(), sets["size"].to_pylist(), shingles)


class _TileIndex:
    """An inverted index over a tile's sets, with a union-find structure that tracks linked labels."""

    def __init__(self, sets: pa.Table, ratio: Fraction):
        shingles = sets["shingles"].combine_chunks()
        bounds = lengths_to_bounds(shingles.value_lengths().to_numpy())
        self._index = InvertedIndex(
            shingles.flatten().to_numpy(), bounds, sets["size"].to_numpy()
        )
        self._labels = sets["label"].to_pylist()
        self._sizes = sets["size"].to_pylist()
        self._ratio = ratio
        self._parents: dict[int, int] = {}
        # Records in the range [i, _run_ends[i]) are known to be in the same component.
        self._run_ends = list(range(1, len(sets) + 1))

    def _root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = label = self._parents.get(parent, parent)
        return label

    def _next_outside(self, label: int, record: int) -> int:
        root, skipped_records = self._root(label), []
        while record < len(self._labels) and self._root(self._labels[record]) == root:
            skipped_records.append(record)
            record = self._run_ends[record]
        for skipped in skipped_records:
            self._run_ends[skipped] = record
        return record

    def link(self, label: int, size: int, shingles: np.ndarray, before: int) -> None:
        """Link the query set to every matching set among the tile's first ``before`` records."""
        posting_lists = self._index.lists_of(shingles)
        min_overlap = _min_overlap(size, self._ratio)
        # Larger candidate sets require a larger overlap, which leaves fewer posting lists to merge.
        combined_size = size + self._index.least_size(posting_lists, min_overlap)
        min_overlap = max(
            min_overlap, _min_overlap(combined_size, self._ratio / (1 + self._ratio))
        )
        for record, overlap in self._index.search(
            posting_lists, min_overlap, partial(self._next_outside, label), before
        ):
            if overlap >= _min_overlap(
                size + self._sizes[record] - overlap, self._ratio
            ):
                low, high = sorted(
                    [self._root(label), self._root(self._labels[record])]
                )
                self._parents[high] = low

    def links(self) -> dict[int, int]:
        """Map each merged label to the smallest label in its component."""
        return {label: self._root(label) for label in list(self._parents)}
