"""Queries that run each operator with its production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.decontamination import flag_contamination
from loadloom.llm.documents import fold, text_or_empty
from loadloom.llm.fertility import WORD_MEASURES
from loadloom.llm.jaccard_join import near_duplicate_groups
from loadloom.llm.language_id import fit_language_model, identify_languages
from loadloom.llm.packing import pack_documents
from loadloom.llm.pitman_yor import score_documents
from loadloom.llm.quality import evaluate_quality
from loadloom.llm.secret_scan import BASE_RULES, LIVE, scan_secrets
from loadloom.llm.substring_dedup import remove_repeated_passages
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.toxicity import fit_toxicity_model, score_toxicity
from loadloom.llm.vocabulary import BYTE_BPE, PIECE_BPE, tokenizer_path

CONTEXT_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = fold(3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with counts of overlapping tokens and matched benchmark items."""
    flagged_df = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return flagged_df.select("doc_id", "contaminated", "n_overlap_tokens", n_items)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus. A tenth are ``held_out`` from training."""
    is_held_out = fold(10).eqNullSafe(0)
    scores_df = score_documents(read_corpus_table(spark, data_dir), ~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans, with counts and a digest of the base-rule findings."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_findings("verdict", LIVE)).alias("live_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the base rules and the fertility bands."""
    quality_df = evaluate_quality(
        read_corpus_table(spark, data_dir),
        [tokenizer_path(PIECE_BPE), tokenizer_path(BYTE_BPE)],
    )
    violations = F.array_join("out_of_band", ",").alias("out_of_band")
    return quality_df.select(
        "doc_id", *WORD_MEASURES, "base_failed", "kept", violations
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the 4,096-token context window."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(PIECE_BPE)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path(BYTE_BPE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a fifth of them are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = fold(5).eqNullSafe(0)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 50-byte substring deduplication removes from each document, with a digest of the remainder."""
    deduplicated_df = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.aggregate(
            "removed",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
