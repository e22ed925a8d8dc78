"""Column expressions and join helpers shared by the operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.limits import BROADCAST_ROWS


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def identity() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate IDs. Duplicate rows share a key."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def byte_range(content: str, start: Column, end: Column) -> Column:
    """Slice a binary column, to its end if ``end`` is null. Slices are cast to string so they can be concatenated."""
    length = F.coalesce(end, F.length(content)) - start
    return F.substring(content, (start + 1).cast("int"), length.cast("int")).cast(
        "string"
    )


def fold(n_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``n_folds - 1``: the CRC-32 of the decimal ID, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def broadcast_if_small(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Broadcast a materialized DataFrame if its row count, weighted by ``row_weight``, is within ``BROADCAST_ROWS``."""
    size = df.count() if row_weight is None else total(df, row_weight)
    return df.hint(
        "broadcast" if size <= BROADCAST_ROWS.of(df.sparkSession) else "merge"
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"helper_{uuid4().hex}"


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``identity`` is not in ``excluded``."""
    key = temp_column_name()
    return (
        docs.withColumn(key, identity())
        .join(excluded.select(F.col("identity").alias(key)), key, "anti")
        .drop(key)
    )


def deduplicate_by_id(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep one row for each ``doc_id`` in ``duplicate_ids``. The texts of all other rows bypass the window shuffle.

    The row whose text sorts first is kept, with nulls last. Ties are broken by the other columns, so the result does
    not depend on row order. Each input partition is reduced to one row per ID before the shuffle.
    """
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rank = temp_column_name()
    sort_keys = [F.asc_nulls_last("text"), F.to_json(F.struct("*"))]
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    deduped = (
        docs.join(duplicate_ids, "doc_id", "semi")
        .withColumn(rank, row_number)
        .filter(F.col(rank) == 1)
        .drop(rank)
    )
    return docs.join(duplicate_ids, "doc_id", "anti").union(deduped)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, which has at most one row per ``identity``, replacing columns of the same name."""
    key = temp_column_name()
    findings = findings.withColumnRenamed("identity", key)
    result_columns = [name for name in findings.columns if name != key]
    return (
        docs.withColumn(key, identity())
        .drop(*result_columns)
        .join(findings, key, "left")
        .drop(key)
    )
