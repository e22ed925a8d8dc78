"""A SentencePiece BPE model as a deterministic transducer that reads characters and emits token counts.

A state is the *pending* text: the input since the last token boundary that later characters cannot change. A
transition appends a character and emits the number of tokens that have become final. The full transducer would
have many millions of states, so, as in a lazy regular-expression engine, each transition is compiled on first use.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import sentencepiece

from loadloom.llm.arrays import GOLDEN_GAMMA

START_STATE = 0
# Symbols 1 to 4 represent out-of-vocabulary characters, which fall back to that many byte tokens.
END_OF_TEXT, _FIRST_CHARACTER = 0, 5

_SPACE_MARK = "▁"
_MAX_CODE_POINT = 0x10FFFF
_PROBE_TEXT = " ﬁ  A\t Ａ "
_MOST_TRANSITIONS = 1_500_000


class _Derivation(NamedTuple):
    """A piece's merge history: its successive first and last parts, each with the merge rank that consumes it."""

    firsts: list[tuple[str, float]]
    lasts: list[tuple[str, float]]
    is_rising: bool


class MergeRules:
    """BPE merge rules. Adjacent parts merge if their concatenation is a piece: lowest rank first, then leftmost."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        derivations = {piece: self._derive(piece) for piece in sorted(ranks)}
        self._derivations = {
            piece: derivation for piece, derivation in derivations.items() if derivation
        }
        self._pieces = list(self._derivations)
        self._beginnings = {
            piece[:length] for piece in self._pieces for length in range(1, len(piece))
        }
        self._partners = defaultdict(list)
        for piece, rank in ranks.items():
            for pos in range(1, len(piece)):
                if piece[:pos] in ranks and piece[pos:] in ranks:
                    self._partners[piece[:pos]].append((piece[pos:], rank))
        pieces_by_first = defaultdict(list)
        for piece_idx, derivation in enumerate(self._derivations.values()):
            for first, end_rank in derivation.firsts if derivation.is_rising else []:
                pieces_by_first[first].append((end_rank, piece_idx))
        self._led = {
            first: tuple(map(np.array, zip(*sorted(pieces))))
            for first, pieces in pieces_by_first.items()
        }
        self._ruled_out: dict[tuple[str, float], int] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def _merges(self, parts: list[str]):
        """Merge ``parts`` in place, yielding the rank and position of each merge before it is applied."""
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (rank := min(ranks)) == math.inf:
                return
            position = ranks.index(rank)
            yield rank, position
            parts[position] += parts.pop(position + 1)

    def _derive(self, piece: str) -> _Derivation | None:
        parts = list(piece)
        first_parts = []
        last_parts = []
        ranks = []
        for rank, position in self._merges(parts):
            ranks.append(rank)
            if position == 0:
                first_parts.append((parts[0], rank))
            if position == len(parts) - 2:
                last_parts.append((parts[-1], rank))
        root = [(piece, math.inf)]
        return (
            _Derivation(first_parts + root, last_parts + root, ranks == sorted(ranks))
            if len(parts) == 1
            else None
        )

    def may_follow(self, previous: str, piece: str) -> bool:
        """Return whether ``piece`` can be the token after ``previous``, which is empty at the start of a text.

        A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself.
        """
        if piece not in self._derivations or not previous:
            return piece in self._derivations
        if (previous, piece) not in self._pairs:
            parts = list(previous + piece)
            list(self._merges(parts))
            self._pairs[previous, piece] = parts == [previous, piece]
        return self._pairs[previous, piece]

    def may_grow(self, previous: str, prefix: str) -> bool:
        """Return False only if no piece that strictly extends ``prefix`` can follow ``previous``."""
        if prefix not in self._beginnings or not previous:
            return prefix in self._beginnings
        low = bisect_left(self._pieces, prefix + "\0")
        high = bisect_left(self._pieces, prefix + chr(_MAX_CODE_POINT), low)
        candidate_mask = (1 << high - low) - 1
        derivation = self._derivations[previous]
        for last in derivation.lasts if derivation.is_rising else []:
            candidate_mask &= ~(self._rules_out(*last) >> low & candidate_mask)
        return candidate_mask != 0

    def _rules_out(self, last: str, end_rank: float) -> int:
        """Return a bitmask of the pieces whose first part would merge with ``last`` before either is consumed."""
        if (last, end_rank) not in self._ruled_out:
            bits = np.zeros(len(self._pieces), bool)
            for first, rank in self._partners.get(last, []):
                if rank < end_rank and first in self._led:
                    first_end_ranks, piece_indices = self._led[first]
                    bits[piece_indices[first_end_ranks.searchsorted(rank) :]] = True
            self._ruled_out[last, end_rank] = int.from_bytes(
                np.packbits(bits, bitorder="little"), "little"
            )
        return self._ruled_out[last, end_rank]

    def forget_pairs(self) -> None:
        """Clear the cached results of :meth:`may_follow`."""
        self._pairs.clear()


class _IntHashTable:
    """A hash table of non-negative integers with linear probing and vectorised lookups."""

    def __init__(self, bits: int = 16):
        self.size, self._bits = 0, bits
        self._entries = np.full((1 << bits, 2), -1, np.int64)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        entries = self._entries.take(slots, axis=0)
        unmatched = np.flatnonzero(entries[:, 0] != keys)
        while len(unmatched := unmatched[entries[unmatched, 0] >= 0]):
            slots[unmatched] = (slots[unmatched] + 1) % len(self._entries)
            entries[unmatched] = self._entries[slots[unmatched]]
            unmatched = unmatched[entries[unmatched, 0] != keys[unmatched]]
        return slots, entries

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._probe(keys)[1][:, 1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct and not already present."""
        self.size += len(keys)
        entries = np.stack([keys, values], axis=1)
        if self.size * 3 > len(self._entries):
            entries = np.concatenate([self._entries[self._entries[:, 0] >= 0], entries])
            self._bits = (self.size * 3).bit_length()
            self._entries = np.full((1 << self._bits, 2), -1, np.int64)
        while len(entries):
            slots, insert_indices = np.unique(
                self._probe(entries[:, 0].copy())[0], return_index=True
            )
            self._entries[slots] = entries[insert_indices]
            entries = np.delete(entries, insert_indices, axis=0)


class Transducer:
    """A token-counting transducer for a set of ranked pieces. Each step advances many independent input streams."""

    def __init__(self, ranks: dict[str, float]):
        characters = [piece for piece in ranks if len(piece) == 1]
        if not set("".join(ranks)) <= set(characters):
            raise ValueError("every character of a piece must be a piece")
        self._rules = MergeRules(ranks)
        self._characters = [""] * _FIRST_CHARACTER + characters
        self._symbols = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(_MAX_CODE_POINT + 1), "right"
        )
        self._symbols[list(map(ord, characters))] = _FIRST_CHARACTER + np.arange(
            len(characters)
        )
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARK)]
        self._symbols = self._symbols.astype(np.min_scalar_type(len(self._characters)))
        self._clear()

    def _clear(self) -> None:
        self._table, self._numbers = _IntHashTable(), {"": START_STATE}
        # Per state: the pending text, and the length of the last token of each of its prefixes.
        self._pending, self._last_lengths = [""], [b"\0"]
        self._rules.forget_pairs()

    def trim(self) -> None:
        """Clear all cached states if they use too much memory. Clearing invalidates existing state ids."""
        if self._table.size > _MOST_TRANSITIONS:
            self._clear()

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its input symbol."""
        return self._symbols.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def pending_lengths(self, states: np.ndarray) -> np.ndarray:
        """Return each state's pending character count, which identifies the state at a given position in a text."""
        return np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int64
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << 32 | symbols
        transitions = self._table.get(keys)
        if transitions.min(initial=0) < 0:
            misses = np.unique(keys[transitions < 0])
            self._table.add(
                misses,
                np.array(
                    [
                        self._compile(key >> 32, key & 0xFFFFFFFF)
                        for key in misses.tolist()
                    ]
                ),
            )
            transitions[transitions < 0] = self._table.get(keys[transitions < 0])
        return transitions >> 32, transitions & 0xFFFFFFFF

    def _compile(self, state: int, symbol: int) -> int:
        text, lengths = (
            self._pending[state] + self._characters[symbol],
            self._last_lengths[state],
        )
        if symbol < _FIRST_CHARACTER:
            return START_STATE << 32 | _count_tokens_before(len(text), lengths) + symbol

        prev_tokens = [text[pos - length : pos] for pos, length in enumerate(lengths)]
        last_start = next(
            pos
            for pos, token in enumerate(prev_tokens)
            if self._rules.may_follow(token, text[pos:])
        )
        lengths += bytes([len(text) - last_start])
        # Any continuation has a token boundary at one of these positions. Their latest common ancestor is final.
        bounds = {
            len(text),
            *(
                pos
                for pos, token in enumerate(prev_tokens)
                if self._rules.may_grow(token, text[pos:])
            ),
        }
        while len(bounds) > 1:
            bounds.remove(pos := max(bounds))
            bounds.add(pos - lengths[pos])
        (final,) = bounds
        return self._state(
            text[final:], lengths if final == 0 else None
        ) << 32 | _count_tokens_before(final, lengths)

    def _state(self, text: str, lengths: bytes | None) -> int:
        if text not in self._numbers:
            self._last_lengths.append(lengths or self._find_last_lengths(text))
            self._numbers[text] = len(self._pending)
            self._pending.append(text)
        return self._numbers[text]

    def _find_last_lengths(self, text: str) -> bytes:
        lengths = self._last_lengths[self._state(text[:-1], None)]
        last_start = next(
            i
            for i, size in enumerate(lengths)
            if self._rules.may_follow(text[i - size : i], text[i:])
        )
        return lengths + bytes([len(text) - last_start])


def _count_tokens_before(pos: int, last_token_lengths: bytes) -> int:
    count = 0
    while pos:
        pos = pos - last_token_lengths[pos]
        count = count + 1
    return count


def compile_model(content: bytes) -> Transducer:
    """Compile a SentencePiece BPE model. It must use byte fallback, a leading space and no other normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = range(model.vocab_size())
    if not any(map(model.is_byte, ids)) or model.normalize(
        _PROBE_TEXT
    ) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "only models with byte fallback that leave the text as it is can be compiled"
        )
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        token
        for token in ids
        if not any(is_reserved(token) for is_reserved in reserved_checks)
    )
    return Transducer(
        {model.id_to_piece(token): -model.get_score(token) for token in normal_ids}
    )
