"""Data skew handling that keeps an oversized group from being processed by a single task.

Most groups are small and are best served by a plain window or join. These helpers estimate group sizes
and route only the skewed groups through an alternative plan that produces the same rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from loadloom.limits import BROADCAST_ROWS, GROUP_ROWS, shuffle_partitions
from loadloom.sources.scratch import checkpoint

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a group at the skew threshold. Determines the sampling fraction.
_EXPECTED_SAMPLE_HITS = 400
# Maximum number of tasks per shuffle partition for a compute-heavy cogroup.
_TASKS_PER_PARTITION = 16
# Row budget for a task that aggregates narrow rows, as a multiple of ``GROUP_ROWS``.
_AGGREGATED_PER_TASK = 5
# Number of 64-bit words in each row of the Bloom filter bitmap.
_BITMAP_WORDS = 4


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the groups too large for one task, or ``None`` if there are none.

    A group is skewed if it exceeds both ``GROUP_ROWS`` and the average shuffle partition size, so there are
    never more skewed groups than shuffle partitions. Sizes are estimates used only to choose a plan; every row
    is processed either way.
    """
    return _estimate_skew(df, keys)[0]


def _estimate_skew(df: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Return the :func:`detect_skewed_groups` predicate and the estimated row count (0 unless above ``GROUP_ROWS``)."""
    spark = df.sparkSession
    threshold = GROUP_ROWS.of(spark)
    n_partitions = shuffle_partitions(spark)
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*keys)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("group"))
        .rollup("group")
        .count()
    )
    # The first row is the rollup total over all groups.
    largest = (
        sizes.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"), "group")
        .take(n_partitions + 1)
    )
    skewed_hashes = [
        row["group"]
        for row in largest[1:]
        if row["count"] > largest[0]["count"] / n_partitions
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None, (
        round(largest[0]["count"] / fraction) if largest else 0
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    regular_fn: Transform,
    skewed_fn: Transform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``skewed_fn`` to the rows of skewed groups and ``regular_fn`` to all others.

    ``sized_by`` is an optional DataFrame with about the same group sizes that is cheaper to sample than ``df``.
    """
    is_skewed = detect_skewed_groups(df if sized_by is None else sized_by, keys)
    if is_skewed is None:
        return regular_fn(df)
    return regular_fn(df.where(~is_skewed)).unionByName(skewed_fn(df.where(is_skewed)))


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` on a DataFrame with nearly as many groups as rows.

    Map-side aggregation saves nothing on such data, and spills once an input partition outgrows memory. Rows are
    therefore shuffled unaggregated into partitions of bounded size. Only skewed groups are aggregated map-side.
    """
    is_skewed, n_rows = _estimate_skew(df, keys)
    if not n_rows:
        return df.groupBy(*keys).agg(*aggregates)
    spark = df.sparkSession
    n_tasks = max(
        shuffle_partitions(spark),
        math.ceil(n_rows / (_AGGREGATED_PER_TASK * GROUP_ROWS.of(spark))),
    )
    if is_skewed is None:
        return df.repartition(n_tasks, *keys).groupBy(*keys).agg(*aggregates)
    regular_result = (
        df.where(~is_skewed).repartition(n_tasks, *keys).groupBy(*keys).agg(*aggregates)
    )
    return regular_result.unionByName(
        df.where(is_skewed).groupBy(*keys).agg(*aggregates)
    )


def _join_preserving_column_order(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``lookup``, preserving the column order of ``df``."""
    return df.join(lookup, list(keys), how).select(
        *df.columns, *lookup.drop(*keys).columns
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table of any size that has at most one row per key.

    Rows with a skewed key are not shuffled. Their lookup rows, at most one per shuffle partition,
    are broadcast instead.
    """
    is_skewed = detect_skewed_groups(df if sized_by is None else sized_by, keys)
    if is_skewed is None:
        return _join_preserving_column_order(df, lookup, keys, how)
    skewed_result = _join_preserving_column_order(
        df.where(is_skewed), F.broadcast(lookup.where(is_skewed)), keys, how
    )
    return _join_preserving_column_order(
        df.where(~is_skewed), lookup, keys, how
    ).unionByName(skewed_result)


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Inner or left join to a narrow, usually small summary table with one row per group.

    The summary is checkpointed and counted first, and is broadcast only if it has at most ``BROADCAST_ROWS`` rows.
    Pass ``n_rows`` if it has already been materialized and counted.
    """
    if n_rows is None:
        summary = checkpoint(summary)
        n_rows = summary.count()
    if n_rows <= BROADCAST_ROWS.of(df.sparkSession):
        return _join_preserving_column_order(df, F.broadcast(summary), keys, how)
    return join_lookup(df, summary, keys, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint a broadcast join up to ``BROADCAST_ROWS`` rows, or else a sort-merge join.

    Spark estimates an exploded DataFrame by its size before the explode, and would broadcast it however large it is.
    """
    df = checkpoint(df)
    return df.hint(
        "broadcast" if df.count() <= BROADCAST_ROWS.of(df.sparkSession) else "merge"
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may occur in ``lookup`` and definite non-matches.

    The lookup keys are hashed into a bitmap of at most ``BROADCAST_ROWS`` rows. The more bits they set, the
    more false positives the first DataFrame contains.
    """
    bit_index = F.pmod(
        F.xxhash64(*keys),
        F.lit(64 * _BITMAP_WORDS * BROADCAST_ROWS.of(df.sparkSession)),
    )
    position_cols = {
        "_line": F.expr(f"_spot div {64 * _BITMAP_WORDS}"),
        "_word": F.expr(f"int(_spot div 64 % {_BITMAP_WORDS})"),
        "_bit": F.expr("shiftleft(1L, int(_spot % 64))"),
    }
    cast_keys = lookup.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    words = (
        F.bit_or(F.when(F.col("_word") == word, F.col("_bit")).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    bitmap = (
        cast_keys.withColumn("_spot", bit_index)
        .withColumns(position_cols)
        .groupBy("_line")
        .agg(F.array(*words).alias("_words"))
    )
    probed = (
        df.withColumn("_spot", bit_index)
        .withColumns(position_cols)
        .join(F.broadcast(bitmap), "_line", "left")
    )
    may_match = (
        F.coalesce(F.get("_words", F.col("_word")), F.lit(0)).bitwiseAND(F.col("_bit"))
        != 0
    )
    return probed.where(may_match).select(*df.columns), probed.where(~may_match).select(
        *df.columns
    )


def anti_join_keys(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join against a much smaller table, using a Bloom filter to shuffle only the rows that may match."""
    candidates, unmatched = split_by_bloom_filter(df, exclusions, keys)
    return unmatched.unionByName(
        candidates.join(exclusions.select(*keys).distinct(), list(keys), "left_anti")
    )


def repartition_without_coalescing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work, preventing adaptive execution from coalescing partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def cogroup_round_robin(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket_id: Column,
    n_buckets: int,
) -> PandasCogroupedOps:
    """Cogroup two DataFrames for compute-heavy work, assigning groups to tasks round-robin by integer ``bucket_id``.

    Adaptive execution sizes partitions by bytes and would run such groups sequentially. Here each of the
    ``n_buckets`` buckets gets its own task, up to a multiple of the shuffle partition count. A ``_task`` column is
    added to both sides.
    """
    n_tasks = min(
        max(n_buckets, 1), _TASKS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    )
    # Spark rejects a cogroup whose sides share attribute IDs, so the right side gets new ones.
    sides = (
        side.withColumn("_task", bucket_id.cast("int"))
        for side in (left, right.toDF(*right.columns))
    )
    left_grouped, right_grouped = (
        side.repartitionById(n_tasks, "_task").groupBy("_task", *keys) for side in sides
    )
    return left_grouped.cogroup(right_grouped)
