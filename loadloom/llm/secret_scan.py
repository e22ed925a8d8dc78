"""Secret scanning that classifies candidates by how widely they occur in the corpus, using only DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.documents import (
    join_findings,
    byte_range,
    identity,
    broadcast_if_small,
    temp_column_name,
    text_or_empty,
)
from loadloom.llm.workspace import Workspace

LIVE = "live"
EXAMPLE = "example"
UNLIKELY = "unlikely"


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one kind of secret.

    Candidates are the leftmost, non-overlapping matches whose capture ``group`` has at least ``shortest`` characters.
    Candidates from a ``certain`` rule are always reported. Others are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    certain: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
        certain=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", certain=True),
    Rule("hex", r"[0-9a-f]{16,}", certain=True),
)
# Patterns prone to false positives: passwords in URLs, and long mixed-case strings with digits.
LOOSE_RULES = (
    Rule("url_password", r"://[^\s/:@]{1,128}:([^\s/@]{8,128})@", group=1),
    Rule(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+={0,2}",
    ),
)
RULES = BASE_RULES + LOOSE_RULES

_BYTE_OFFSET_COLUMNS = ("start_byte", "end_byte")
# Keywords that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The document provenance columns and the thresholds used to classify candidates.

    A value found across at least ``example_owners`` owners and ``example_repositories`` repositories is a widely
    copied *example*. Many copies under a single owner are not enough. Any other value is *live* if it has a letter,
    no placeholder keyword and at least ``live_entropy`` bits of entropy per character. Otherwise it is *unlikely*.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    live_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: Sequence[Rule] = RULES,
    into: str = "secrets",
) -> DataFrame:
    """Add an array column named by ``into`` with each row's findings, sorted by start offset and then by rule.

    A finding has ``start, rule, kind, end, verdict, n_owners, n_repositories`` and spans the full match. ``start``
    and ``end`` are 0-based, end-exclusive code point offsets; ``start_byte`` and ``end_byte`` are their UTF-8
    equivalents. Only the SHA-256 of a candidate value is stored.

    A null or empty text has no findings. Null owners count as one owner, and an owner's null repositories as one
    repository. Duplicate rows count once and get the same findings. An existing column of the same name is replaced.
    """
    with Workspace(docs.sparkSession, "secrets") as workspace:
        candidates_df = workspace.store(_find_candidates(docs, ownership, rules))
        prevalence_df = broadcast_if_small(workspace.store(_spread(candidates_df)))
        is_example = (F.col("n_owners") >= ownership.example_owners) & (
            F.col("n_repositories") >= ownership.example_repositories
        )
        verdict = (
            F.when(is_example, EXAMPLE)
            .when(F.col("looks_live"), LIVE)
            .otherwise(UNLIKELY)
        )
        finding = F.struct(
            "start",
            "rule",
            "kind",
            "end",
            "verdict",
            "n_owners",
            "n_repositories",
            *_BYTE_OFFSET_COLUMNS,
        )
        findings_df = (
            candidates_df.join(prevalence_df, "digest")
            .withColumns(
                {
                    "verdict": verdict,
                    "kind": _lookup_by_rule([rule.kind for rule in rules]),
                }
            )
            .filter(
                _lookup_by_rule([rule.certain for rule in rules])
                | (F.col("verdict") == LIVE)
            )
            .groupBy("identity")
            .agg(F.sort_array(F.collect_set(finding)).alias(into))
        )
        findings_df = workspace.keep(workspace.store(findings_df))
    return join_findings(
        docs, broadcast_if_small(findings_df, F.size(into))
    ).withColumn(into, F.coalesce(into, F.array()))


def mask_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: Sequence[Rule] = RULES,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each finding in ``text`` by its verdict, as in ``[live secret]``. Overlapping ones get one mark.

    Where the text changes, ``length_column`` is set to its new length. All other values stay as they are.
    """
    secrets_col = temp_column_name()
    bytes_col = temp_column_name()
    has_secrets = F.size(secrets_col) > 0
    masked_df = scan_secrets(docs, ownership, rules, into=secrets_col).withColumn(
        bytes_col, F.col("text").cast("binary")
    )
    masked_df = masked_df.withColumn(
        "text",
        F.when(has_secrets, _mask_text(bytes_col, F.col(secrets_col))).otherwise(
            F.col("text")
        ),
    )
    if length_column in docs.columns:
        masked_df = masked_df.withColumn(
            length_column,
            F.when(has_secrets, F.length("text")).otherwise(F.col(length_column)),
        )
    return masked_df.drop(secrets_col, bytes_col)


def _mask_text(bytes_col: str, secrets: Column) -> Column:
    """Rebuild the text with markers in place of the findings.

    Starts and ends are sorted separately to handle overlaps: unmasked text lies only between an end and the next start.
    """

    def build_segment(prev_end: Column, finding: Column) -> Column:
        marker = F.concat(F.lit("["), finding["verdict"], F.lit(" secret]"))
        gap = byte_range(bytes_col, prev_end, finding["start_byte"])
        return F.when(finding["start_byte"] < prev_end, "").otherwise(
            F.concat_ws("", gap, marker)
        )

    return F.array_join(
        F.zip_with(
            F.array_prepend(F.sort_array(secrets["end_byte"]), 0),
            secrets,
            build_segment,
        ),
        "",
    )


def _lookup_by_rule(values: list) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col("rule"))


def _find_candidates(
    docs: DataFrame, ownership: OwnershipConfig, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per match. End offsets are a per-rule running sum of match lengths and preceding gap lengths."""
    key_cols = ["identity", "owner", "repository"]
    texts_df = docs.select(
        identity(),
        F.col(ownership.owner).cast("string").alias("owner"),
        F.col(ownership.repository).cast("string").alias("repository"),
        text_or_empty(),
    )
    matches_df = (
        texts_df.select(
            *key_cols,
            F.posexplode(F.array(*map(_extract_matches, rules))).alias(
                "rule", "matches"
            ),
        )
        .select(*key_cols, "rule", F.posexplode("matches").alias("ordinal", "match"))
        .select(*key_cols, "rule", "ordinal", "match.*")
        .filter(F.col("value").isNotNull())
        .select(
            *key_cols,
            "rule",
            "ordinal",
            F.struct(
                F.length("gap").alias("gap"), F.length("whole").alias("whole")
            ).alias("characters"),
            F.struct(
                F.octet_length("gap").alias("gap"),
                F.octet_length("whole").alias("whole"),
            ).alias("bytes"),
            (
                F.length("value") >= _lookup_by_rule([rule.shortest for rule in rules])
            ).alias("is_long_enough"),
            F.unhex(F.sha2("value", 256)).alias("digest"),
            _looks_live(F.col("value"), ownership.live_entropy).alias("looks_live"),
        )
        .distinct()
    )
    window = Window.partitionBy(*key_cols, "rule").orderBy("ordinal")
    for (start_col, end_col), lengths in {
        ("start", "end"): F.col("characters"),
        _BYTE_OFFSET_COLUMNS: F.col("bytes"),
    }.items():
        end_offset = F.sum(lengths["gap"] + lengths["whole"]).over(window).cast("int")
        matches_df = matches_df.withColumns(
            {start_col: end_offset - lengths["whole"], end_col: end_offset}
        )
    return matches_df.filter("is_long_enough").select(
        *key_cols, "rule", "start", "end", *_BYTE_OFFSET_COLUMNS, "digest", "looks_live"
    )


def _extract_matches(rule: Rule) -> Column:
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return F.when(F.col("text").rlike(rule.pattern), parts)


def _looks_live(value: Column, min_entropy: float) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(value, character)), F.length(value)
        )
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return (
        value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= min_entropy)
    )


def _spread(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, aggregating in stages to avoid skew on very common values."""
    per_owner_df = (
        candidates_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner_df.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
