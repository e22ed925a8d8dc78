"""Wrappers for public tokenizers that encode each distinct word in a block of texts only once."""

import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from loadloom.llm.arrays import lengths_to_bounds, from_binary, concat_ranges, to_binary
from loadloom.llm.blocks import cache_per_worker
from loadloom.llm.word_table import MAX_WORD_BYTES, WordCache, word_keys

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Size limit of a tokenizer's word cache. It holds the first words seen, which include the frequent ones.
_REMEMBERED_BYTES = 4 * 2**20
_WORD_BATCH_SIZE = 4096
# UTF-8 lead bytes of non-ASCII whitespace, and the last byte of SentencePiece's space marker.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MARK_LAST_BYTE = 0x81
_CAN_START_WORD = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), _SPACE_LEAD_BYTES
)
# The standard byte-level regex always splits these characters from a preceding letter.
_PUNCTUATION = ",.;:!?\n"
# Latin and Cyrillic letters, whose classification is the same in every Unicode version.
_LETTERS = [
    letter
    for letter in map(chr, (*range(0x250), *range(0x400, 0x480)))
    if letter.isalpha()
]
_PROBE_TEXTS = [" One  day, in the café:\n it's   12.5 ▁ \t 日本 語 ", "of the"]


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer whose tokens never span a single space between two words. Other tokenizers are rejected."""

    size: int

    def __init__(self):
        self._known_words = pa.array([], pa.string())
        self._known_ids = _id_lists([])
        self._partial: np.ndarray | None = None
        ids, _ = self.encode(*from_binary(pa.array(_PROBE_TEXTS)))
        if ids.tolist() != [
            token for text_ids in self._encode_texts(_PROBE_TEXTS) for token in text_ids
        ]:
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words from the middle of a text, each including its leading space."""
        raise NotImplementedError

    def _find_partial_tokens(self) -> list[bool]:
        raise NotImplementedError

    def is_byte_fallback(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each token represents raw bytes of an out-of-vocabulary character."""
        if self._partial is None:
            self._partial = np.array(self._find_partial_tokens())
        return self._partial[ids]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids as the library, without added special tokens, and each text's token bounds."""
        word_bounds = _word_boundaries(data, offsets)
        words = to_binary(data, word_bounds).view(pa.string())
        text_bounds = np.searchsorted(word_bounds, offsets)
        is_first_word = np.zeros(len(words), bool)
        is_first_word[text_bounds[:-1][np.diff(offsets) > 0]] = True

        entries = np.empty(len(words), np.int64)
        encoded, entries[~is_first_word] = self._recall(words.filter(~is_first_word))
        entries[is_first_word] = len(encoded) + np.arange(is_first_word.sum())
        encoded = pa.concat_arrays(
            [
                encoded,
                _id_lists(self._encode_texts(words.filter(is_first_word).to_pylist())),
            ]
        )

        bounds = encoded.offsets.to_numpy()
        lengths = np.diff(bounds)[entries]
        return (
            encoded.values.to_numpy()[concat_ranges(bounds[entries], lengths)],
            lengths_to_bounds(lengths)[text_bounds],
        )

    def _recall(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the encodings of the cached words followed by the new ones, and each input word's index into them."""
        n_cached = len(self._known_words)
        words = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        starts = range(n_cached, len(words.dictionary), _WORD_BATCH_SIZE)
        batches = (
            words.dictionary.slice(start, _WORD_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            for start in starts
        )
        encoded = pa.concat_arrays(
            [
                self._known_ids,
                *(_id_lists(self._encode_words(b.tolist())) for b in batches),
            ]
        )
        if words.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._known_words, self._known_ids = words.dictionary, encoded
        pa.default_memory_pool().release_unused()
        return encoded, words.indices[n_cached:].to_numpy()


def _id_lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.uint32()))


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of all text boundaries and of every space guaranteed to have no adjacent whitespace."""
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    preceding = data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        (preceding > ord(" "))
        & (preceding != _MARK_LAST_BYTE)
        & _CAN_START_WORD[data[spaces + 1]]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _ByteVocabulary(Vocabulary):
    def __init__(self, content: bytes):
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token)) for token in range(self.size)]
        )
        super().__init__()

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # The library is much faster on a few long texts than on many individual words.
        joined = [
            "".join(words[start : start + 128]) for start in range(0, len(words), 128)
        ]
        ids = list(chain.from_iterable(self._encode_texts(joined)))
        _, word_offsets = from_binary(pa.array(words))
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), word_offsets
        ).tolist()
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _find_partial_tokens(self) -> list[bool]:
        return [
            "\ufffd" in text
            for text in self._tokenizer.decode_batch(
                [[token] for token in range(self.size)]
            )
        ]


class _BulkByteVocabulary(_ByteVocabulary):
    """Reduces tokenizer calls with a 40 MB cache of a million words, split from their trailing punctuation."""

    def __init__(self, content: bytes):
        self._table: WordCache | None = None
        super().__init__(content)
        self._is_mark = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, _LETTERS):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        if self._splits_at_marks():
            self._table = WordCache(np.min_scalar_type(self.size - 1))

    def _splits_at_marks(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or set(token.content) & {" ", *_PUNCTUATION}
                for token in added
            )
            and all(token.content.isascii() for token in added)
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._table is None or not len(data):
            return super().encode(data, offsets)
        word_bounds = self._cuts(data, offsets)
        low, high = word_keys(data, word_bounds)
        entries = self._table.find(low, high)
        starts = self._table.bounds.take(entries)
        lengths = self._table.bounds.take(entries + 1) - starts

        misses = np.flatnonzero(entries == 0)
        new_words = to_binary(data, word_bounds).take(misses).dictionary_encode()
        new_ids, new_bounds = self._encode_parts(*from_binary(new_words.dictionary))
        dict_idx = new_words.indices.to_numpy()
        new_lengths = np.diff(new_bounds)
        lengths[misses] = new_lengths[dict_idx]
        bounds = lengths_to_bounds(lengths)
        ids = self._table.ids.take(concat_ranges(starts, lengths), mode="clip")
        ids[concat_ranges(bounds[misses], lengths[misses])] = new_ids[
            concat_ranges(new_bounds[dict_idx], lengths[misses])
        ]

        word_idx = np.empty(len(new_lengths), np.intp)
        word_idx[dict_idx] = misses
        fits = word_bounds[word_idx + 1] - word_bounds[word_idx] <= MAX_WORD_BYTES
        self._table.add(
            low[word_idx[fits]],
            high[word_idx[fits]],
            new_ids[fits.repeat(new_lengths)],
            new_lengths[fits],
        )
        return ids, bounds[np.searchsorted(word_bounds, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        indices = (
            np.flatnonzero(
                (data[2:] <= ord(max(_PUNCTUATION))) & (data[2:] != ord(" "))
            )
            + 2
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[indices] = (
            self._is_mark[data[indices]]
            & self._ends_letter[data[indices - 2], data[indices - 1]]
        )
        is_boundary[_word_boundaries(data, offsets)] = True
        return np.flatnonzero(is_boundary)

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and bounds. A word with a single leading space is batched with the one before."""
        starts = offsets[:-1]
        joins_previous = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & (data[starts - 1] > ord(" "))
        )
        joins_previous[joins_previous] = _CAN_START_WORD[
            data[starts[joins_previous] + 1]
        ]
        joins_previous[::128] = False
        texts = (
            to_binary(data, np.append(starts[~joins_previous], len(data)))
            .view(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(self._encode_texts(texts)), np.uint32)
        return ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), offsets)


class _PieceVocabulary(Vocabulary):
    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._processor.vocab_size()
        super().__init__()

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1) if texts else []

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # Strip the leading space because SentencePiece prepends its own.
        return self._encode_texts([word[1:] for word in words])

    def _find_partial_tokens(self) -> list[bool]:
        whitespace_ids = {
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in b"\t\n\r"
        }
        return [
            self._processor.is_byte(token) and token not in whitespace_ids
            for token in range(self.size)
        ]


def load_vocabulary(suffix: str, content: bytes, in_bulk: bool = False) -> Vocabulary:
    """Load a tokenizer from a byte-level Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    With ``in_bulk``, a byte-level tokenizer returns the same ids faster but uses more memory.
    """
    if suffix not in (".json", ".model"):
        raise ValueError(
            f"a tokenizer file must end in .json or .model, not in {suffix!r}"
        )
    if suffix == ".model":
        return _PieceVocabulary(content)
    return _BulkByteVocabulary(content) if in_bulk else _ByteVocabulary(content)


def broadcast_vocabulary(
    spark: SparkSession, path: str, in_bulk: bool = False
) -> Callable[[], Vocabulary]:
    """Read a tokenizer file on the driver and return a loader for tasks to call. Executors do not need the file."""
    return cache_per_worker(
        spark, load_vocabulary, Path(path).suffix, Path(path).read_bytes(), in_bulk
    )
