"""Benchmark decontamination with spaced-seed hashing, using only built-in DataFrame functions."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.documents import (
    join_findings,
    identity,
    broadcast_if_small,
    text_or_empty,
)
from loadloom.llm.workspace import Workspace

_TOKEN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    An overlap is ``window`` consecutive tokens of a benchmark item that appear in a document with at most
    ``substitutions`` tokens replaced. Shorter items must match exactly and in full, and items with fewer than
    ``shortest_item`` tokens are ignored. A mask hashes the tokens at its ``1`` positions and skips those at its ``0``
    positions. Mask sets that could miss an overlap are rejected, so the search is exact.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.shortest_item <= self.window:
            raise ValueError(
                "shortest_item must lie between the length of the shortest mask and the window"
            )
        hashed_positions = [
            {shift + offset for offset in self.steps(mask)}
            for mask, shift in self.placements()
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in hashed_positions
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @staticmethod
    def steps(mask: str) -> list[int]:
        """Return the offsets of the ``1`` bits in a mask."""
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    def placements(self) -> list[tuple[str, int]]:
        """Return every ``(mask, shift)`` pair that fits within a window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]

    def hash(self, mask: str, tokens: str, start: Column | int) -> Column:
        """Return the seed hash of the array column ``tokens`` with ``mask`` applied at ``start``."""
        return F.xxhash64(
            F.lit(self.masks.index(mask)),
            *(F.get(tokens, start + offset) for offset in self.steps(mask)),
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated, n_overlap_tokens, item_ids`` to every row, given a ``benchmark`` of ``item_id, text``.

    Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
    ``n_overlap_tokens`` counts the document tokens covered by an overlap. ``item_ids`` lists the matching benchmark
    items; a passage shared by several items is attributed to the smallest ID.

    Null and empty texts on either side never match. Items with a null ID count as matches but are not listed. Rows
    with null or duplicate IDs are evaluated on their own text. Existing columns with the output names are replaced.
    """
    flagged = join_findings(
        docs,
        broadcast_if_small(
            find_overlaps(docs, benchmark, seeds), F.size("item_ids") + 1
        ),
    )
    return flagged.withColumns(
        {
            "contaminated": F.col("contaminated").isNotNull(),
            "n_overlap_tokens": F.coalesce("n_overlap_tokens", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the :func:`flag_contamination` columns for contaminated documents only, keyed by ``identity``."""
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        index = broadcast_if_small(workspace.store(_build_seed_index(benchmark, seeds)))
        hits = workspace.store(_find_seed_hits(docs, index, seeds))
        verified = _verify_hits(
            docs, broadcast_if_small(hits, F.size("hits")), index, seeds
        )
        return workspace.keep(workspace.store(_aggregate_overlaps(verified)))


def _tokens() -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("tokens")


def _explode_tokens(tokenized: DataFrame) -> DataFrame:
    # Use an outer explode: for an inner one, Spark adds a filter that would tokenize every text a second time.
    return tokenized.select(
        "*", F.posexplode_outer("tokens").alias("position", "token")
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return ``seed, shift, window, item_id`` for every mask placement in every distinct benchmark window."""
    n_tokens = F.size("tokens")
    windows = (
        _explode_tokens(benchmark.select("item_id", _tokens()))
        .filter(
            (n_tokens >= seeds.shortest_item)
            & (F.col("position") <= F.greatest(n_tokens - seeds.window, F.lit(0)))
        )
        .groupBy(F.slice("tokens", F.col("position") + 1, seeds.window).alias("window"))
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_structs = [
        F.struct(
            seeds.hash(mask, "window", shift).alias("seed"),
            F.lit(shift).alias("shift"),
            (F.size("window") >= shift + len(mask)).alias("fits"),
        )
        for mask, shift in seeds.placements()
    ]
    return (
        windows.select(F.inline(F.array(*seed_structs)), "window", "item_id")
        .filter("fits")
        .drop("fits")
    )


def _find_seed_hits(docs: DataFrame, index: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Collect each document's ``hits``: the ``position, seed`` pairs whose seed occurs in the benchmark."""
    hashes = F.array(
        *(seeds.hash(mask, "tokens", F.col("position")) for mask in seeds.masks)
    )
    return (
        _explode_tokens(docs.select(identity(), _tokens()))
        .select("identity", "position", F.explode(hashes).alias("seed"))
        .join(index.select("seed"), "seed", "left_semi")
        .groupBy("identity")
        .agg(F.collect_set(F.struct("position", "seed")).alias("hits"))
    )


def _verify_hits(
    docs: DataFrame, hits: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Verify each hit against the windows that share its seed. Return matches as ``identity, start, end, item_id``."""
    radius = seeds.window - 1
    context = F.array(
        *(
            F.get("tokens", F.col("position") + offset)
            for offset in range(-radius, radius + 1)
        )
    )
    candidates = (
        docs.select(identity(), "text")
        .join(hits, "identity")
        .select("identity", "hits", _tokens())
        .select("identity", "tokens", F.inline("hits"))
        .select(
            "identity",
            "position",
            "seed",
            context.alias("around"),
            F.size("tokens").alias("n_tokens"),
        )
        .join(index, "seed")
    )
    start = F.col("position") - F.col("shift")
    end = start + F.size("window")
    mismatches = [
        F.get("window", i) != F.get("around", radius + i - F.col("shift"))
        for i in range(seeds.window)
    ]
    n_mismatches = reduce(
        operator.add,
        (F.when(is_mismatch, 1).otherwise(0) for is_mismatch in mismatches),
    )
    max_mismatches = F.when(
        F.size("window") == seeds.window, seeds.substitutions
    ).otherwise(0)
    matches = candidates.filter(
        (start >= 0) & (end <= F.col("n_tokens")) & (n_mismatches <= max_mismatches)
    )
    return matches.select(
        "identity", start.alias("start"), end.alias("end"), "item_id"
    ).distinct()


def _aggregate_overlaps(verified: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("identity")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_tokens = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    return (
        verified.withColumn("added", n_new_tokens)
        .groupBy("identity")
        .agg(
            F.lit(True).alias("contaminated"),
            F.sum("added").alias("n_overlap_tokens"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
