"""Row positions, running aggregates and row-based windows over ordered groups of any size.

Regular groups use a single window. Skewed groups are range-partitioned on the full sort key, which
distributes them evenly even if most rows share one timestamp, and the partial results are then combined.
In every function, ``order_by`` must define a total order within a group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.limits import GROUP_ROWS, shuffle_partitions
from loadloom.operators.skew import (
    repartition_without_coalescing,
    dispatch_by_group_size,
)
from loadloom.sources.scratch import checkpoint

Order = Sequence[Column | str]
# Aggregates a column over a window, or over a group if the window is None.
AggregateFn = Callable[[str, WindowSpec | None], Column]

# monotonically_increasing_id() holds the row's number within its partition in this many low bits.
_ROW_BITS = 33


def _sort_and_tag_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally and tag each row with its partition ID (``_slice``) and index in that partition (``_row``).

    Spark resamples the partition bounds every time it runs a sort, so the tags are only stable once checkpointed.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_row": row_index}
        )
    )


def _repartition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Assign consecutive ``id_col`` values to partitions round-robin, avoiding hash collisions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), id_col)


def with_global_position(
    df: DataFrame, order_by: Order, position_col: str = "pos"
) -> DataFrame:
    """Sort globally and add each row's zero-based position. The result preserves the sort order."""
    sorted_df = _sort_and_tag_partitions(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[F.col("_slice")]
    return sorted_df.withColumn(position_col, offset + F.col("_row")).drop(
        "_slice", "_row"
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    position_col: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Add each row's zero-based position in its group and, optionally, the group's row count as the column ``size``."""

    def handle_regular(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return subset.withColumns(
            {
                position_col: F.row_number().over(window).cast("long") - 1,
                "_size": F.count("*").over(full_window),
            }
        )

    def handle_skewed(subset: DataFrame) -> DataFrame:
        numbered = with_global_position(subset, [*keys, *order_by], position_col)
        # Safe to broadcast: one row per skewed group, so no more rows than shuffle partitions.
        group_stats = numbered.groupBy(*keys).agg(
            F.min(position_col).alias("_first"), F.count("*").alias("_size")
        )
        numbered = numbered.join(F.broadcast(group_stats), list(keys))
        return numbered.withColumn(
            position_col, F.col(position_col) - F.col("_first")
        ).drop("_first")

    numbered = dispatch_by_group_size(df, keys, handle_regular, handle_skewed)
    return numbered.withColumnRenamed("_size", size) if size else numbered.drop("_size")


def make_aggregate_fn(agg_fn: Callable[[str], Column]) -> AggregateFn:
    """Wrap a Spark aggregate, such as ``F.sum``, for use with :func:`with_running_aggregates`."""
    return lambda name, window: (
        agg_fn(name) if window is None else agg_fn(name).over(window)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: AggregateFn,
    columns: Mapping[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each ``{name: column}``, add the aggregate of that column over all preceding rows in the group.

    ``agg_fn`` must be able to merge its own partial results, like a sum or maximum. For the first row of a group
    the window frame is empty, which usually gives null.
    """

    def build_running_cols(
        partition_cols: Sequence[str], sort_cols: Order
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_fn(source, window) for name, source in columns.items()}

    def handle_skewed(subset: DataFrame) -> DataFrame:
        sorted_df = _sort_and_tag_partitions(subset, [*keys, *order_by])
        totals = sorted_df.groupBy(*keys, "_slice").agg(
            *(agg_fn(name, None).alias(name) for name in columns.values())
        )
        seed_cols = (
            expr.alias(columns[name])
            for name, expr in build_running_cols(keys, ["_slice"]).items()
        )
        # Prepend a seed row to each partition that holds the aggregate of all preceding partitions.
        seed_rows = totals.select(*keys, "_slice", F.lit(-1).alias("_row"), *seed_cols)
        seeded_df = sorted_df.unionByName(seed_rows, allowMissingColumns=True)
        running_df = _repartition_round_robin(seeded_df, "_slice").withColumns(
            build_running_cols([*keys, "_slice"], ["_row"])
        )
        return running_df.filter(F.col("_row") >= 0).drop("_slice", "_row")

    return dispatch_by_group_size(
        df,
        keys,
        lambda subset: subset.withColumns(build_running_cols(keys, order_by)),
        handle_skewed,
        sized_by,
    )


def with_row_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    lookback: int,
    build_cols: Callable[[WindowSpec], Mapping[str, Column]],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the window columns returned by ``build_cols``, which may look back at most ``lookback`` rows.

    A skewed group is split into blocks, each prefixed with a copy of the preceding ``lookback`` rows.
    """

    def handle_regular(subset: DataFrame) -> DataFrame:
        return repartition_without_coalescing(subset, keys).withColumns(
            dict(build_cols(Window.partitionBy(*keys).orderBy(*order_by)))
        )

    def handle_skewed(subset: DataFrame) -> DataFrame:
        block_size = max(GROUP_ROWS.of(subset.sparkSession), lookback)
        primary_block = F.expr(f"_pos div {block_size}")
        last_block = F.expr(f"(_pos + {lookback}) div {block_size}")
        numbered = with_global_position(subset, [*keys, *order_by], "_pos")
        replicated = numbered.withColumn(
            "_block",
            F.explode(F.sequence(primary_block.cast("int"), last_block.cast("int"))),
        )
        blocks = _repartition_round_robin(replicated, "_block")
        windowed = blocks.withColumns(
            dict(build_cols(Window.partitionBy(*keys, "_block").orderBy("_pos")))
        )
        return windowed.filter(F.col("_block") == primary_block).drop("_pos", "_block")

    return dispatch_by_group_size(df, keys, handle_regular, handle_skewed, sized_by)


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, or overall if ``keys`` is empty, ranked from 1.

    Each input partition is reduced to ``limit`` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def last_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the last ``limit`` rows of each group, ranked from 1 in ascending order."""
    tail = first_rows(df, keys, [F.desc(name) for name in order_by], limit, rank_col)
    return first_rows(tail, keys, order_by, limit, rank_col)
