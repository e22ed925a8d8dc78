"""Text metrics used by the quality rules, computed over a block of texts."""

import numpy as np

from loadloom.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    row_sums,
    bounds_to_row_indices,
    run_bounds,
)
from loadloom.llm.vocabulary import Vocabulary
from loadloom.llm.words import find_runs, hash_spans, is_word_byte, ngram_hashes

WORD_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TOKEN_MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
REPEAT_WINDOW = 5
ENTROPY_WINDOW = 256

_SYMBOLS = b"#*$%&|<>"
# The first code point of each Unicode range and the script it maps to.
_SCRIPT_RANGES = (
    (0x0080, None),
    (0x00C0, "latin"),
    (0x0250, None),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "other"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0780, "other"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, None),
    (0x3040, "cjk"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, None),
)
_SCRIPTS = ("none", *dict.fromkeys(script for _, script in _SCRIPT_RANGES if script))


def _count_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(bounds))


def count_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the Unicode code points in each UTF-8 text."""
    return np.diff(offsets) - _count_per_row(data & 0xC0 == 0x80, offsets)


def _repeats(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of values duplicated within their row, and a combined row/value key for each."""
    keys = hashes + np.repeat(
        mix64(np.arange(len(bounds) - 1, dtype=np.uint64)), np.diff(bounds)
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    positions = order[np.union1d(duplicates, duplicates + 1)]
    return positions, keys[positions]


def word_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` for each text."""
    starts, ends, bounds = find_runs(is_word_byte(data), offsets)
    ngrams, ngram_bounds = ngram_hashes(
        hash_spans(data, starts, ends), bounds, REPEAT_WINDOW
    )
    repeat_starts = concat_ranges(bounds[:-1], np.diff(ngram_bounds))[
        _repeats(ngrams, ngram_bounds)[0]
    ]
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    line_starts, line_ends, _ = find_runs(data != ord("\n"), offsets)
    has_word = starts.searchsorted(line_ends) > starts.searchsorted(line_starts)
    line_starts = line_starts[has_word]
    line_ends = line_ends[has_word]
    line_bounds = line_starts.searchsorted(offsets)
    repeated_lines, keys = _repeats(
        hash_spans(data, line_starts, line_ends), line_bounds
    )
    redundant_lines = np.delete(repeated_lines, run_bounds(keys)[:-1])
    return {
        "n_words": np.diff(bounds),
        "word_chars": row_sums(ends - starts, bounds)
        - np.diff(offsets)
        + count_code_points(data, offsets),
        "n_symbols": _count_per_row(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        "n_dup_lines": np.bincount(
            bounds_to_row_indices(line_bounds)[redundant_lines],
            minlength=len(offsets) - 1,
        ),
        "n_repeat_words": _count_per_row(is_repeat, bounds),
    }


def dominant_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's most frequent script, or ``none`` if it contains only digits, symbols and whitespace."""
    lead_positions = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    byte1, byte2, byte3 = (
        data.take(lead_positions + i, mode="clip").astype(np.int32) for i in range(3)
    )
    code_points = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(byte1 < 0xE0, code_points, code_points << 6 | byte3 & 0x3F)
    range_starts, script_ids = zip(
        *((start, _SCRIPTS.index(script or "none")) for start, script in _SCRIPT_RANGES)
    )
    counts = np.zeros((len(offsets) - 1, len(_SCRIPTS)), np.int64)
    row_indices = bounds_to_row_indices(lead_positions.searchsorted(offsets))
    np.add.at(
        counts,
        (
            row_indices,
            np.take(
                script_ids, np.searchsorted(range_starts, code_points, "right") - 1
            ),
        ),
        1,
    )
    counts[:, _SCRIPTS.index("none")] = 0
    counts[:, _SCRIPTS.index("latin")] += np.diff(offsets) - _count_per_row(
        (data | 32) - np.uint8(ord("a")) >= 26, offsets
    )
    return np.take(_SCRIPTS, counts.argmax(axis=1))


def token_measures(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute ``chars_per_token, fallback_share, token_entropy`` for each text. All are 0 for an empty text.

    Entropy grows with text length, so it is computed over evenly sized chunks of up to ``ENTROPY_WINDOW`` tokens,
    normalized by the maximum entropy for each chunk's size, and averaged.
    """
    token_ids, bounds = vocabulary.encode(data, offsets)
    n_tokens = np.diff(bounds)
    n_chunks = -(-n_tokens // ENTROPY_WINDOW)
    row_indices = bounds_to_row_indices(lengths_to_bounds(n_chunks))
    sizes = (n_tokens[row_indices] + concat_ranges(0, n_chunks)) // n_chunks[
        row_indices
    ]
    runs = run_bounds(
        np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | token_ids)
    )
    counts = np.arange(ENTROPY_WINDOW + 1)
    bits = counts * np.log2(np.maximum(counts, 1))
    redundancy = row_sums(
        bits[np.diff(runs)], runs.searchsorted(lengths_to_bounds(sizes))
    ) / np.maximum(bits[sizes], 1)
    return {
        "chars_per_token": count_code_points(data, offsets) / np.maximum(n_tokens, 1),
        "fallback_share": _count_per_row(vocabulary.is_byte_fallback(token_ids), bounds)
        / np.maximum(n_tokens, 1),
        "token_entropy": row_sums(1 - redundancy, lengths_to_bounds(n_chunks))
        / np.maximum(n_chunks, 1),
    }
