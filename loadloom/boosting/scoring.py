"""Batch scoring with stored models.

There may be one model per series, so keyed models are never broadcast. Instead, each model's rows are
hash-partitioned into shards of bounded size, and every shard is co-grouped with a copy of that model's trees.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.boosting.batches import coalesce_batches
from loadloom.boosting.settings import BASE_SCORE
from loadloom.limits import SHARD_ROWS, shuffle_partitions
from loadloom.operators.grids import explode_steps
from loadloom.operators.skew import cogroup_round_robin, join_summary
from loadloom.sources.scratch import checkpoint

# Split conditions repeat across a model's trees, so this many recently used split masks are cached per shard.
_SPLIT_CACHE_SIZE = 256
_SPLIT_FIELDS = ("feature", "threshold", "missing_left", "left_child", "right_child")


def _iter_tree_arrays(trees: pa.Table) -> Iterator[dict[str, np.ndarray]]:
    """Yield each tree in ``tree_id`` order, as one array per node field."""
    node_lists = trees.sort_by("tree_id")["nodes"].combine_chunks()
    nodes = node_lists.flatten()
    fields = {
        field.name: nodes.field(field.name).to_numpy(zero_copy_only=False)
        for field in nodes.type
    }
    for start, end in pairwise(node_lists.offsets.to_pylist()):
        yield {name: values[start:end] for name, values in fields.items()}


def predict_leaves(
    rows: pa.Table, trees: pa.Table
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield each tree in ``tree_id`` order, with the leaf index of every row.

    A row goes left if its feature is below the threshold; a missing feature follows ``missing_left``.
    """

    @cache
    def get_feature_values(feature: str) -> np.ndarray:
        return rows[feature].to_numpy().astype(float)

    @lru_cache(_SPLIT_CACHE_SIZE)
    def get_left_mask(feature: str, threshold: float, missing_left: bool) -> np.ndarray:
        return (
            ~(get_feature_values(feature) >= threshold)
            if missing_left
            else get_feature_values(feature) < threshold
        ).view(np.uint8)

    for tree in _iter_tree_arrays(trees):
        features, thresholds, missing_left, left_children, right_children = (
            tree[name].tolist() for name in _SPLIT_FIELDS
        )
        index_dtype = np.min_scalar_type(len(features))
        # In post-order, each split selects one child's leaf index per row. Unsigned wraparound cancels out on addition.
        leaves = np.arange(len(features), dtype=index_dtype)[:, None]
        stack = [(0, False)]
        results = []
        while stack:
            node, children_visited = stack.pop()
            if children_visited:
                left, right = results.pop(), results.pop()
                selected = get_left_mask(
                    features[node], thresholds[node], missing_left[node]
                ) * (left - right)
                results.append(np.add(selected, right, out=selected))
            elif features[node] is None:
                results.append(leaves[node])
            else:
                stack += [
                    (node, True),
                    (int(left_children[node]), False),
                    (int(right_children[node]), False),
                ]
        yield tree, (
            np.zeros(len(rows), index_dtype) if features[0] is None else results[0]
        )


def _staged_predictions(rows: pa.Table, trees: pa.Table) -> Iterator[np.ndarray]:
    """Yield the predictions after each tree. The same array is updated in place and yielded each time."""
    predictions = np.full(len(rows), BASE_SCORE)
    for tree, leaf_indices in predict_leaves(rows, trees):
        predictions += tree["leaf_value"].take(leaf_indices, mode="wrap")
        yield predictions


def cogroup_with_shards(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Callable[[DataFrame], PandasCogroupedOps]:
    """Return a function that co-groups trees with ``columns`` of their model's rows.

    Rows are sharded by a hash of all their columns. Within one query, calls to the function share a shuffle.
    """
    spark = df.sparkSession
    shard_keys = [*keys, "_shard"]
    fractional_shards = checkpoint(
        df.groupBy(*keys).agg((F.count("*") / SHARD_ROWS.of(spark)).alias("_shards"))
    )
    n_models, n_shards, n_full_shards = fractional_shards.agg(
        F.count("*"), F.sum(F.ceil("_shards")), F.ceil(F.sum("_shards"))
    ).first()
    shard_counts = fractional_shards.withColumn("_shards", F.ceil("_shards"))
    sharded_df = join_summary(df, shard_counts, keys, n_rows=n_models).select(
        *columns, F.pmod(F.xxhash64(*df.columns), F.col("_shards")).alias("_shard")
    )
    # Two partitions per shard limit skew from hash collisions when there are few shards. Many small shards share tasks.
    n_partitions = min(
        2 * (n_shards or 0),
        max(2 * shuffle_partitions(spark), (n_full_shards or 0) // 2),
    )

    def cogroup_trees(trees: DataFrame) -> PandasCogroupedOps:
        replicated_trees = explode_steps(
            join_summary(trees, shard_counts, keys, n_rows=n_models),
            F.col("_shards"),
            "_shard",
        )
        return cogroup_round_robin(
            sharded_df, replicated_trees, shard_keys, F.hash(*shard_keys), n_partitions
        )

    return cogroup_trees


def predict(
    df: DataFrame, trees: DataFrame, keys: Sequence[str], output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column using the model that matches each row's ``keys``, or null if no model matches.

    ``df`` must contain every feature used by the trees, and should include an ID or timestamp that distinguishes
    its rows. If ``keys`` is empty, the trees form a single model, which is broadcast to avoid a shuffle.
    """
    columns = df.columns

    def predict_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        stages = list(_staged_predictions(shard, model))
        predictions = (
            pa.array(stages[-1]) if stages else pa.nulls(len(shard), pa.float64())
        )
        return shard.select(columns).append_column(output_col, predictions)

    schema = StructType(list(df.schema.toNullable())).add(output_col, "double")
    if keys:
        return cogroup_with_shards(df, keys, columns)(trees).applyInArrow(
            predict_shard, schema
        )
    model = df.sparkSession.sparkContext.broadcast(trees.toArrow())
    n_rows = SHARD_ROWS.of(df.sparkSession)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_batches(batches, n_rows):
            yield from predict_shard(shard, model.value).to_batches()

    return df.mapInArrow(predict_partition, schema)


def error_curve(
    df: DataFrame,
    trees: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label_col: str,
    split_col: str,
) -> DataFrame:
    """Compute ``n_scored`` and the ``rmse`` after each tree, per model, ``split_col`` value and ``round_no``.

    All rounds are evaluated in one pass. Each shard returns squared error sums per tree, not predictions per row.
    """

    def compute_shard_errors(shard: pa.Table, model: pa.Table) -> pa.Table:
        results = []
        for value in shard[split_col].unique():
            subset = shard.filter(pc.equal(shard[split_col], value))
            actual = subset[label_col].to_numpy()
            sse_by_round = [
                np.square(actual - predicted).sum()
                for predicted in _staged_predictions(subset, model)
            ]
            results.append(
                subset.select([*keys, split_col])
                .slice(0, 1)
                .append_column("n_scored", pa.array([len(subset)]))
                .append_column(
                    "squared", pa.array([sse_by_round], pa.list_(pa.float64()))
                )
            )
        return pa.concat_tables(results)

    metrics_schema = StructType.fromDDL("n_scored bigint, squared array<double>")
    schema = StructType(
        [*df.select(*keys, split_col).schema.toNullable(), *metrics_schema]
    )
    shards = cogroup_with_shards(df, keys, [*keys, split_col, label_col, *features])(
        trees
    )
    # Sum in a deterministic order, so that a tree that changes no prediction leaves the error exactly unchanged.
    total_sse = F.aggregate(
        F.sort_array(F.collect_list("squared")), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        shards.applyInArrow(compute_shard_errors, schema)
        .select(
            *keys,
            split_col,
            "n_scored",
            F.posexplode("squared").alias("round_no", "squared")
        )
        .groupBy(*keys, split_col, "round_no")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sqrt(total_sse / F.sum("n_scored")).alias("rmse"),
        )
    )
