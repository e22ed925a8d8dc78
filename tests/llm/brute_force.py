"""Pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

_LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER_ASCII))


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def word_metrics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 5))
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams(tokens, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def jaccard_components(docs, width=5, threshold_pct=75):
    """Return ``(doc_id, n_shingles, component_id)`` per document, using all-pairs Jaccard similarity."""
    tokenized = [lower_words(doc.text) for doc in docs]
    shingle_sets = [
        set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    components = {doc.doc_id: doc.doc_id for doc in docs}
    nodes = [
        (doc.doc_id, shingles)
        for doc, shingles in zip(docs, shingle_sets)
        if shingles and doc.doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(nodes, 2):
        overlap = len(left & right)
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return [
        (doc.doc_id, len(shingles), components[doc.doc_id])
        for doc, shingles in zip(docs, shingle_sets)
    ]


def remove_duplicate_substrings(docs, length=50):
    """Yield the ``doc_id``, removed byte spans and remaining bytes of each document."""
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (text for text in texts if text[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[start : start + length], doc_id)
            for start in range(len(data) - length + 1)
        )
    for doc_id, data in texts:
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + length]] < doc_id
            ):
                is_removed[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", is_removed))
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )


def base_secrets(text):
    """Return ``(kind, start, end)`` for each detected secret, ordered by start offset, then by pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def overlap_tokens(text, items, width=13, max_substitutions=2, min_tokens=8):
    """Count the tokens in ``text`` that overlap any benchmark item."""
    tokens, *items = (
        re.findall(r"[^\W_]+", (raw_text or "").lower()) for raw_text in (text, *items)
    )
    covered = set()
    for item in (item for item in items if len(item) >= min_tokens):
        size, max_mismatches = (
            (width, max_substitutions) if len(item) >= width else (len(item), 0)
        )
        vocabulary = set(item)
        for start, ngram in enumerate(ngrams(tokens, size)):
            if sum(token not in vocabulary for token in ngram) <= max_mismatches:
                if any(
                    sum(map(str.__ne__, ngram, window)) <= max_mismatches
                    for window in ngrams(item, size)
                ):
                    covered.update(range(start, start + size))
    return len(covered)


def unigram_scores(texts, training_texts):
    """Yield ``(n_tokens, n_known, train_tokens, base_score)`` for each text."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*lower_words(text), None]]
        yield len(freqs), sum(map(bool, freqs)), counts.total(), sum(
            math.log10((n + 0.1) / total) for n in freqs
        )


def table_distribution(n_customers, discount, weight):
    """Return Chinese restaurant process probabilities indexed by table count, adding one customer at a time."""
    probs = [1.0]
    for n_seated in range(n_customers):
        existing_table_weights = [
            prob * (n_seated - discount * n_tables)
            for n_tables, prob in enumerate(probs)
        ]
        probs = [
            existing + weight * new
            for existing, new in zip([*existing_table_weights, 0], [0, *probs])
        ]
        total = sum(probs)
        probs = [prob / total for prob in probs]
    return probs
