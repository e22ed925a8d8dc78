"""Cells of models too large for one task, cached as blocks across the cluster.

Each level of each tree is one Spark job that maps blocks to histograms and aggregates them. Only these
aggregates leave the executors, and their size depends on tree depth and bin count, not on data volume.

This is the only module that uses the RDD API. A fit runs thousands of tiny jobs over the same numpy arrays;
planning each as a query doubles its latency, and DataFrames have no ``treeReduce``. The jobs are built with
``mapPartitionsWithIndex``, because the other methods wrap a function in closures that are slow to pickle.
"""

import gc
import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.boosting.histograms import Bins, Block, Leaves, Request, Totals
from loadloom.sources.folders import Folder

# Identifies a training run: (model index, settings index).
RunKey = tuple[int, int]
# A cached block: (model index, block arrays, residuals of each run that has trees).
CachedBlock = tuple[int, tuple, dict[RunKey, np.ndarray]]

# The cost of reapplying a tree grows with its leaf count, so pending trees are sent with every job only until they
# total this many leaves, and a deep tree is applied just once. The cached residuals are then refreshed, and a
# periodic checkpoint truncates the lineage.
_LEAVES_PER_REFRESH = 48
_REFRESHES_PER_CHECKPOINT = 12
# Number of partial results merged in one reduce step.
_FAN_IN = 32
# Maximum number of blocks that one task processes sequentially.
_BLOCKS_PER_TASK = 16
_GC_FREEZE_THRESHOLD = 50_000
# The blocks are already bytes, so a serialized storage level would only add a copy on every read.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def _serialize_block(
    bins: Mapping[int, Bins], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        cells = pa.Table.from_batches(batches)
        (model_id,) = cells["_model"].unique().to_pylist()
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (model_id, Block.of(cells, bins[model_id]).arrays(), {})
                    )
                ]
            }
        )


def _cache_blocks(shards: DataFrame, n_shards: int, bins: Mapping[int, Bins]) -> RDD:
    """Cache one block per shard, partitioned into as few task waves as possible to limit each job's task overhead."""
    cores = shards.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * math.ceil(n_shards / (cores * _BLOCKS_PER_TASK))
    blocks = shards.mapInArrow(partial(_serialize_block, bins), "block binary")
    if n_shards > n_tasks:
        blocks = blocks.withColumn("_shard", F.spark_partition_id()).repartitionById(
            n_tasks, "_shard"
        )
    return blocks.rdd.map(lambda row: pickle.loads(row.block)).persist(_STORAGE_LEVEL)


def _iter_run_blocks(
    runs: Iterable[RunKey], cached_block: CachedBlock
) -> Iterator[tuple[RunKey, Block]]:
    """Return a ``(run, block)`` pair for each run of the cached block's model. The blocks share the binned features."""
    model_id, arrays, residuals = cached_block
    block = Block(*arrays)
    return (
        (run, replace(block, residuals=residuals.get(run, block.residuals)))
        for run in runs
        if run[0] == model_id
    )


def _freeze_gc() -> None:
    """Exclude existing objects from the worker's per-task GC. Scanning all loaded modules takes longer than a task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _update_residuals(
    new_trees: Mapping[RunKey, list[Leaves]], _: int, partition: Iterable[CachedBlock]
) -> Iterator[CachedBlock]:
    _freeze_gc()
    for cached_block in partition:
        residuals = {}
        for run, block in _iter_run_blocks(new_trees, cached_block):
            for leaves in new_trees[run]:
                block.add(leaves)
            residuals[run] = block.residuals
        if residuals:
            yield cached_block[0], block.arrays(), residuals


def _compute_totals(
    requests: Mapping[RunKey, Request], _: int, partition: Iterable[CachedBlock]
) -> Iterator[dict[RunKey, tuple]]:
    _freeze_gc()
    sums = {}
    for cached_block in partition:
        sums = _add(
            sums,
            {
                run: tuple(block.measure(requests[run]))
                for run, block in _iter_run_blocks(requests, cached_block)
            },
        )
    if sums:
        yield sums


def _compute_errors(
    requests: Mapping[RunKey, Request], _: int, partition: Iterable[CachedBlock]
) -> Iterator[dict[RunKey, tuple]]:
    for partial_sum in _compute_totals(requests, 0, partition):
        yield {run: (0, *totals[1:]) for run, totals in partial_sum.items()}


def _add(
    first: dict[RunKey, tuple], second: dict[RunKey, tuple]
) -> dict[RunKey, tuple]:
    common_runs = first.keys() & second.keys()
    return (
        first
        | second
        | {
            run: tuple(map(operator.add, first[run], second[run]))
            for run in common_runs
        }
    )


def _key_by_partition(
    index: int, shares: Iterable[dict[RunKey, tuple]]
) -> Iterator[tuple[int, dict[RunKey, tuple]]]:
    return ((index, partial_sum) for partial_sum in shares)


def _sum_keyed_totals(
    _: int, shares: Iterable[tuple[int, dict[RunKey, tuple]]]
) -> Iterator[dict[RunKey, tuple]]:
    _freeze_gc()
    yield reduce(_add, (partial_sum for _, partial_sum in shares), {})


def _added_up(shares: RDD, n_sums: int) -> RDD:
    return (
        shares.mapPartitionsWithIndex(_key_by_partition)
        .partitionBy(n_sums, int)
        .mapPartitionsWithIndex(_sum_keyed_totals)
    )


class ShardedCells:
    """Serves histogram requests for multiple training runs at once.

    Args:
        datasets: ``(DataFrame, partition count)`` pairs for the training cells and, optionally, the test cells,
            which are read only between trees. Cells have a ``_model`` index. Each partition holds a single model
            and fits in one task.
        bins: The bins of each model.
        reduce_on_executors: Merge all histograms on the executors, so that a job returns one aggregate regardless of
            the block count. This adds a stage to every job, so leave it off for a few small blocks.
    """

    def __init__(
        self,
        datasets: Sequence[tuple[DataFrame, int]],
        bins: Mapping[int, Bins],
        reduce_on_executors: bool,
    ):
        self._sides = [
            _cache_blocks(shards, n_shards, bins) for shards, n_shards in datasets
        ]
        # Until the lineage is truncated, every task reports all metrics of the upstream query to the driver.
        for blocks in self._sides:
            blocks.checkpoint()
        self._pending: dict[RunKey, list[Leaves]] = {}
        self._refreshes = 0
        self._most_shares = 1 if reduce_on_executors else _FAN_IN
        self._spark = datasets[0][0].sparkSession
        self._checkpoints = []

    def measure(self, requests: Mapping[RunKey, Request]) -> dict[RunKey, Totals]:
        """Compute the histogram totals of all requested runs in one Spark job."""
        self._pending = {
            run: [*self._pending.get(run, ()), *request.new_trees]
            for run, request in requests.items()
        }
        previous_rdds = self._sides
        if (
            max(sum(map(len, trees)) for trees in self._pending.values())
            >= _LEAVES_PER_REFRESH
        ):
            self._refresh()
        full_requests = {
            run: request._replace(new_trees=self._pending.get(run, ()))
            for run, request in requests.items()
        }
        train_rdd, *test_rdds = self._sides
        partial_sums = train_rdd.mapPartitionsWithIndex(
            partial(_compute_totals, full_requests)
        )
        while (n_partitions := partial_sums.getNumPartitions()) > self._most_shares:
            partial_sums = _added_up(partial_sums, math.ceil(n_partitions / _FAN_IN))
        eval_requests = {
            run: Request(request.new_trees)
            for run, request in full_requests.items()
            if not any(request.paths)
        }
        if test_rdds and eval_requests:
            partial_sums = partial_sums.union(
                test_rdds[0].mapPartitionsWithIndex(
                    partial(_compute_errors, eval_requests)
                )
            )
        sums = reduce(_add, partial_sums.collect())
        if previous_rdds is not self._sides:
            for blocks in previous_rdds:
                blocks.unpersist()
        if (
            previous_rdds is not self._sides or not self._checkpoints
        ) and train_rdd.isCheckpointed():
            self._replace_checkpoints(
                [
                    blocks.getCheckpointFile()
                    for blocks in self._sides
                    if blocks.isCheckpointed()
                ]
            )
        return {run: Totals(*fields) for run, fields in sums.items()}

    def _refresh(self) -> None:
        """Apply the pending trees to the cached residuals and drop finished runs."""
        apply_trees, self._pending = partial(_update_residuals, self._pending), {}
        self._sides = [
            blocks.mapPartitionsWithIndex(apply_trees).persist(_STORAGE_LEVEL)
            for blocks in self._sides
        ]
        self._refreshes += 1
        for blocks in self._sides:
            # The JVM tracks the lineage. Python's reference to the parent RDD would only keep old checkpoints alive.
            blocks.prev = None
            if self._refreshes % _REFRESHES_PER_CHECKPOINT == 0:
                blocks.checkpoint()

    def _replace_checkpoints(self, paths: list[str]) -> None:
        """Delete the old checkpoints and track ``paths``. Each is a full copy, and Spark would let them accumulate."""
        for path in self._checkpoints:
            Folder(self._spark, path).discard()
        self._checkpoints = paths

    def __enter__(self) -> "ShardedCells":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()
        self._replace_checkpoints([])

    def close(self) -> None:
        """Unpersist the cached blocks."""
        for blocks in self._sides:
            blocks.unpersist()
