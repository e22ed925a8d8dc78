"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.decontamination import find_overlaps
from loadloom.llm.documents import (
    deduplicate_by_id,
    broadcast_if_small,
    exclude_documents,
)
from loadloom.llm.jaccard_join import near_duplicate_groups
from loadloom.llm.packing import pack_documents
from loadloom.llm.quality import evaluate_quality
from loadloom.llm.queries import read_corpus_table
from loadloom.llm.secret_scan import mask_secrets
from loadloom.llm.vocabulary import BYTE_BPE, PIECE_BPE, tokenizer_path
from loadloom.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or tokenizer fertility bounds, including null and empty texts."""
    quality_df = evaluate_quality(
        docs, [tokenizer_path(PIECE_BPE), tokenizer_path(BYTE_BPE)]
    )
    return exclude_documents(
        docs, broadcast_if_small(quality_df.filter(~F.col("kept")).select("identity"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with a null ID are all retained."""
    groups = near_duplicate_groups(docs)
    non_canonical_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = (
        groups.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    return deduplicate_by_id(
        docs.join(broadcast_if_small(non_canonical_ids), "doc_id", "left_anti"),
        duplicate_ids,
    ).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    overlaps = find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, broadcast_if_small(overlaps.select("identity")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return mask_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the sequence segments with their IDs."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result before the next stage."""
    with Workspace(spark, "pipeline") as workspace:
        docs = raw_docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_docs is not raw_docs:
                workspace.release(previous_docs)
        return workspace.keep(docs)
