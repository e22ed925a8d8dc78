"""Vectorised 64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

import numpy as np
import xxhash

from loadloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_LENGTH = 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of True within each text, and the bounds of each text's runs."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    return (
        starts,
        np.flatnonzero(mask & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span."""
    lengths = ends - starts
    windows = read_uint64_windows(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    active = np.flatnonzero(lengths > 8)
    for pos in range(8, _MAX_VECTORISED_LENGTH, 8):
        n_left = lengths[active] - pos
        hashes[active] = mix64(
            hashes[active]
            ^ windows[starts[active] + pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)]
        )
        active = active[n_left > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and the bounds of each text's words."""
    starts, ends, bounds = find_runs(is_word_byte(data), offsets)
    return hash_spans(data, starts, ends), bounds


def ngram_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``width`` words, and the bounds of each text's n-grams.

    A text with fewer than ``width`` words yields one n-gram containing all of them. A text without words yields none.
    """
    n_words = np.diff(bounds)
    padded = np.zeros(len(words) + len(bounds) * width, np.uint64)
    padded[np.arange(len(words)) + bounds_to_row_indices(bounds) * width] = words
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(
        hashes[concat_ranges(bounds[:-1] + np.arange(len(n_words)) * width, counts)]
    ), lengths_to_bounds(counts)
