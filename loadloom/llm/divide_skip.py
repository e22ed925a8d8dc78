"""T-occurrence search, based on Li, Lu and Lu, "Efficient merging and filtering algorithms" (2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from loadloom.llm.arrays import build_postings, bounds_to_row_indices


class InvertedIndex:
    """An index from each token to its sorted posting list of zero-based record IDs.

    ``sizes`` holds each record's token count, including tokens omitted because they occur in no other record.
    ``probe_cost`` is the cost of a binary search probe relative to a heap operation. Lower values cause more posting
    lists to be treated as long.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        probe_cost: float = 0.0085,
    ):
        self._probe_cost = probe_cost
        self._tokens, self._bounds, self._records = build_postings(
            tokens, bounds_to_row_indices(bounds)
        )
        self._entries = bounds_to_row_indices(self._bounds) << 32 | self._records
        self._smallest_sizes = np.minimum.reduceat(
            sizes[self._records], self._bounds[:-1]
        )

    def lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the posting list IDs for the distinct ``query`` tokens, skipping tokens that are not indexed."""
        list_ids = self._tokens.searchsorted(query)
        return (
            list_ids[self._tokens.take(list_ids, mode="clip") == query]
            if len(self._tokens)
            else list_ids[:0]
        )

    def least_size(self, list_ids: np.ndarray, min_overlap: int) -> int:
        """Return a lower bound on the token count of any record in at least ``min_overlap`` of the posting lists."""
        return int(np.sort(self._smallest_sizes[list_ids])[:min_overlap].max(initial=0))

    def search(
        self,
        list_ids: np.ndarray,
        min_overlap: int,
        next_candidate: Callable[[int], int] = int,
        before: int = 2**32,
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(record, overlap)`` for each record below ``before`` in at least ``min_overlap`` of the lists.

        DivideSkip splits the posting lists by length, heap-merges the short ones, and probes the long ones only for
        records that can still reach the threshold. ``next_candidate(record)`` returns the first record at or after
        ``record`` that the caller still needs; records in between are skipped.
        """
        starts = self._bounds[list_ids]
        ends = self._entries.searchsorted((list_ids << 32) + before)
        by_length = np.argsort(starts - ends)[: np.count_nonzero(ends - starts)]
        if len(by_length) < min_overlap:
            return
        max_length = (ends - starts).max()
        n_long = min(
            int(min_overlap / (self._probe_cost * math.log2(max_length) + 1)),
            min_overlap - 1,
        )
        long_prefixes = list_ids[by_length[:n_long]] << 32
        short = by_length[n_long:]
        for record, overlap in self._merge_skip(
            starts[short], ends[short], min_overlap - n_long, next_candidate
        ):
            probes = long_prefixes | record
            overlap += np.count_nonzero(
                self._entries.take(self._entries.searchsorted(probes), mode="clip")
                == probes
            )
            if overlap >= min_overlap:
                yield record, overlap

    def _merge_skip(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        min_overlap: int,
        next_candidate: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        records = memoryview(self._records)
        heap = list(zip(self._records[starts].tolist(), starts.tolist(), ends.tolist()))
        heapify(heap)
        max_record = int(self._records[ends - 1].max())
        while (
            len(heap) >= min_overlap
            and (target := next_candidate(heap[0][0])) <= max_record
        ):
            popped = []
            if target == heap[0][0]:
                while heap and heap[0][0] == target:
                    popped.append(heappop(heap))
                if len(popped) >= min_overlap:
                    yield target, len(popped)
                    target += 1
                else:
                    # After these pops, no record below the top of the heap can appear in enough lists.
                    popped += [
                        heappop(heap) for _ in range(min_overlap - 1 - len(popped))
                    ]
                    target = heap[0][0]
                if (
                    target > max_record
                    or (target := next_candidate(target)) > max_record
                ):
                    return
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, position, end in popped:
                if (position := bisect_left(records, target, position, end)) < end:
                    heappush(heap, (records[position], position, end))
