"""A cache of token ids for short words, with vectorised lookups over a block of texts."""

import numpy as np

from loadloom.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, mix64
from loadloom.llm.words import read_uint64_windows

MAX_WORD_BYTES = 15

_IDS_PER_WORD = 6
_LOW_BYTE_MASKS = np.array(
    [256 ** min(length, 8) - 1 for length in range(MAX_WORD_BYTES + 2)], np.uint64
)
_HIGH_BYTE_MASKS = np.array(
    [256 ** min(max(length - 8, 0), 7) - 1 for length in range(MAX_WORD_BYTES + 2)],
    np.uint64,
)


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's bytes and length into two integers. Only words longer than ``MAX_WORD_BYTES`` can collide."""
    windows = read_uint64_windows(data)
    lengths = np.minimum(np.diff(offsets), MAX_WORD_BYTES + 1)
    low = windows[offsets[:-1]] & _LOW_BYTE_MASKS.take(lengths)
    high = lengths.astype(np.uint64) << np.uint64(56)
    long_words = np.flatnonzero(lengths > 8)
    high[long_words] |= windows[offsets[long_words] + 8] & _HIGH_BYTE_MASKS.take(
        lengths[long_words]
    )
    return low, high


class WordCache:
    """Caches the first ``capacity`` words. The token ids of entry ``n`` are ``ids[bounds[n] : bounds[n + 1]]``.

    Entry 0 has no ids and is the sentinel for a cache miss.
    """

    def __init__(self, id_dtype: np.dtype, capacity: int = 2**20):
        self.ids = np.zeros(_IDS_PER_WORD * capacity, id_dtype)
        self.bounds = np.zeros(capacity + 2, np.int32)
        self._low, self._high = np.zeros((2, capacity + 1), np.uint64)
        self._slots = np.zeros(1 << (2 * capacity - 1).bit_length(), np.int32)
        self._size = 1

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the entry index for each key from :func:`word_keys`, or 0 on a cache miss."""
        slots = self._first_slots(low, high)
        entries = self._slots.take(slots).astype(np.intp)
        collisions = np.flatnonzero(self._is_other(entries, low, high))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._slots) - 1
            )
            entries[collisions] = next_entries = self._slots.take(next_slots)
            collisions = collisions[
                self._is_other(next_entries, low[collisions], high[collisions])
            ]
        return entries

    def add(
        self, low: np.ndarray, high: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Cache a batch of distinct new words if all of them fit. ``lengths`` is the number of ``ids`` per word."""
        start = self._size
        end = self._size + len(low)
        n_ids = self.bounds[self._size]
        if end > len(self._low) or n_ids + len(ids) > len(self.ids):
            return
        self._size, self._low[start:end], self._high[start:end] = end, low, high
        self.ids[n_ids : n_ids + len(ids)], self.bounds[start : end + 1] = (
            ids,
            n_ids + lengths_to_bounds(lengths),
        )
        entries = np.arange(start, end)
        slots = self._first_slots(low, high)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) & (len(self._slots) - 1)

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64(low * GOLDEN_GAMMA + high).view(np.int64) & (len(self._slots) - 1)

    def _is_other(
        self, entries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (entries > 0) & (
            (self._low.take(entries) != low) | (self._high.take(entries) != high)
        )
