"""Small test corpora covering edge cases. All texts, including any credentials, are synthetic."""

import random
from collections import namedtuple

Doc = namedtuple("Doc", "doc_id text lang source", defaults=("en", "web"))
SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "identity block start end size label tokens row ids score digest rule position section seed window "
    "n_tokens script kept toxic bytes removed secrets contaminated node count tier"
).split()

SYLLABLES = {
    "en": "th he in er an re on at en nd st ing wh ly".split(),
    "de": "sch ein ung ich ver keit ä ö ü pf tz ge".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "one two",
    "12345 !!! 67",
    "naïve Café É 日本語のテキスト 😀😀 \x00 a b   c ▁ d▁ e",
    "<s> </s> <unk> <|endoftext|> a<|endoftext|> it's  they'll \n\n  x",
    "a" * 700,
    "-" * 300 + " " * 70 + "=" * 90,
    "same line\nsame line\n\n \n \nsame line \nsame line",
]


def make_prose(seed, n_words, lang="en"):
    """Generate words from random syllables, separated by spaces and occasional line breaks."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).strip()


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus with exact and near duplicates, shared passages, edge cases, a long text, nulls, repeated rows."""
    texts = (
        [make_prose(seed, 20 + 7 * seed) for seed in range(20)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    texts += [
        texts[9],
        texts[9].upper(),
        replace_random_words(texts[15], 1, 1),
        replace_random_words(texts[15], 2, 12),
    ]
    texts += [
        f"{make_prose(100 + seed, 30)} {texts[6][seed : 200 + 9 * seed]} {make_prose(200 + seed, 9)}"
        for seed in range(6)
    ]
    texts += [
        make_prose(300, 12_000) + " " + texts[3],
        make_prose(301, 50, "ru"),
        "x" + make_prose(301, 50, "ru")[1:],
    ]
    ids = random.Random(0).sample(range(-20, 500), len(texts))
    docs = [Doc(doc_id, text) for doc_id, text in zip(ids, texts, strict=True)]
    docs_with_nulls = [
        Doc(None, texts[4]),
        Doc(None, None, None, None),
        Doc(2**62, texts[5], None, None),
    ]
    return [*docs, docs[2], docs[21], *docs_with_nulls]


def make_docs_df(spark, docs, n_partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with those used by the operators."""
    df = spark.createDataFrame(docs, SCHEMA).repartition(n_partitions).checkpoint()
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS))
