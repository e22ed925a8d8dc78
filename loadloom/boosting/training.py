"""Train many models concurrently, choosing an execution strategy by model size.

Models whose cells fit within ``FIT_TASK_BYTES`` are trained in parallel, one per task. So are models that fit
once Spark has merged cells with identical bins. Larger models are sharded across the cluster and trained at the
same time. Every strategy runs the same split search over all rows and produces the same trees.
"""

import logging
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.boosting.analysis import LOG_EVERY
from loadloom.boosting.batches import PACKED_BATCH_SCHEMA, pack_parcels, unpack_batches
from loadloom.boosting.cells import (
    TrainingSet,
    quantize_features,
    merge_cells,
    merge_cells_in_task,
    merge_weighted_cells,
)
from loadloom.boosting.growth import Booster, Grower, boost, run_boosters
from loadloom.boosting.histograms import Bins, Block
from loadloom.boosting.lattice import to_lattice_if_dense
from loadloom.boosting.recurring import RecurringNodes, should_cache_nodes
from loadloom.boosting.settings import Settings
from loadloom.boosting.sharded import ShardedCells
from loadloom.boosting.thresholds import compute_cuts_in_task
from loadloom.limits import FIT_TASK_BYTES, GROUP_ROWS, SHARD_ROWS
from loadloom.operators.ordering import with_global_position
from loadloom.operators.skew import cogroup_round_robin
from loadloom.session import run_concurrently
from loadloom.sources.folders import Folder
from loadloom.sources.scratch import scratch_path
from loadloom.sources.tables import TREE_NODES_TYPE

logger = logging.getLogger(__name__)

_TREES_SCHEMA = (
    f"candidate int, tree_id bigint, nodes {TREE_NODES_TYPE}, train_rmse double, test_rmse double, "
    "n_train bigint, n_test bigint, best_tree_id bigint"
)
# Sharded models are batched into the same Spark jobs as long as their collected histograms stay within this size.
_HISTOGRAM_BYTES = 64 * 2**20
_SLOT_BYTES = 16
# Fraction of a task's capacity that an estimated cell count may use.
_ESTIMATE_SAFETY_FACTOR = 0.8


@dataclass(frozen=True)
class Fit:
    """Fitted models. ``grown`` has one row per tree, including trees after a model's best iteration."""

    keys: tuple[str, ...]
    grown: DataFrame

    @property
    def trees(self) -> DataFrame:
        """Each model's trees, up to and including its best iteration."""
        return self.grown.where(F.col("tree_id") <= F.col("best_tree_id")).select(
            *self.keys, "tree_id", "nodes"
        )

    @property
    def curve(self) -> DataFrame:
        """The learning curve: row counts, train and test RMSE, and ``is_best`` per model and ``round_no``."""
        return self.grown.select(
            *self.keys,
            F.col("tree_id").cast("int").alias("round_no"),
            "n_train",
            "n_test",
            "train_rmse",
            "test_rmse",
            (F.col("tree_id") == F.col("best_tree_id")).alias("is_best"),
        )

    @property
    def best(self) -> DataFrame:
        """The row of :attr:`curve` for each model's best iteration."""
        return self.curve.where("is_best").drop("is_best")


def fit(
    training: TrainingSet, settings: Settings, cells_per_task: int | None = None
) -> Fit:
    """Fit every model that has training rows. The result is materialized, so later actions never retrain.

    A model is sharded if it exceeds ``FIT_TASK_BYTES`` or ``cells_per_task``. At log level INFO the RMSE is logged
    every hundred trees during training; a model fitted in a single task writes it to its executor's log.
    """
    return Fit(
        training.keys,
        fit_candidates(training, [settings], cells_per_task).grown.drop("candidate"),
    )


def fit_candidates(
    training: TrainingSet,
    candidates: Sequence[Settings],
    cells_per_task: int | None = None,
) -> Fit:
    """Like :func:`fit` for several settings in the same Spark jobs. The ``candidate`` key holds each one's index."""
    spark = training.cells.sparkSession
    keys = training.keys
    most_cells = max(1, FIT_TASK_BYTES.of(spark) // (8 * len(training.cells.columns)))
    is_large = F.col("n_cells") > min(most_cells, cells_per_task or most_cells)
    trainable = training.sizes.where(F.col("n_train") > 0)
    n_small, n_large = trainable.agg(
        F.count_if(~is_large), F.count_if(is_large)
    ).first()

    jobs = []
    if n_small:
        queue = _schedule_models(trainable.where(~is_large), keys)
        jobs.append(
            partial(
                _fit_in_tasks,
                training,
                training.cells_of(queue, n_small),
                queue,
                n_small,
                candidates,
            )
        )
    if n_large:
        queue = _schedule_models(trainable.where(is_large), keys)
        n_nodes = sum(2 ** max(settings.max_depth - 2, 0) for settings in candidates)
        group_size = max(
            1,
            _HISTOGRAM_BYTES
            // (
                _SLOT_BYTES * n_nodes * (training.max_bins + 1) * len(training.features)
            ),
        )
        groups = (
            queue.where(F.col("_turn").between(start, start + group_size - 1))
            for start in range(0, n_large, group_size)
        )
        jobs += [
            partial(
                _fit_large, training, group, candidates, most_cells, not cells_per_task
            )
            for group in groups
        ]

    scratch_dir = Folder(spark, scratch_path(spark, "fit"))
    run_concurrently(
        spark,
        lambda i: (scratch_dir / str(i) / "grown").write(jobs[i]()),
        range(len(jobs)),
    )
    return Fit(
        (*keys, "candidate"),
        scratch_dir.read_parts(
            "grown", _schema_with_keys(training, _TREES_SCHEMA).toDDL()
        ),
    )


def _create_booster(
    bins: Bins,
    layout: dict,
    keys: Sequence[str],
    settings: Settings,
    log: Callable[[str], None] | None,
    grower: Grower | None = None,
) -> Booster:
    model_name = ", ".join(f"{key} {layout[key]}" for key in keys)
    settings = replace(settings, max_trees=layout.get("max_trees", settings.max_trees))

    def log_progress(tree: dict) -> None:
        if log and tree["tree_id"] % LOG_EVERY == 0:
            test_suffix = (
                ""
                if tree["test_rmse"] is None
                else f", test RMSE {tree['test_rmse']:.2f}"
            )
            params = f"depth {settings.max_depth}, rate {settings.learning_rate}"
            log(
                f"[{tree['tree_id']}] fitting {model_name} at {params}: train RMSE {tree['train_rmse']:.2f}{test_suffix}"
            )

    return boost(
        bins, layout["n_train"], layout["n_test"], settings, log_progress, grower
    )


def _schema_with_keys(training: TrainingSet, ddl: str) -> StructType:
    return StructType(
        [*training.sizes.select(*training.keys).schema, *StructType.fromDDL(ddl)]
    )


def _schedule_models(layouts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each model a queue position, ``_turn``. The largest start first to avoid stragglers."""
    return with_global_position(layouts, [F.desc("n_cells"), *keys], "_turn")


def _fit_in_tasks(
    training: TrainingSet,
    queued: DataFrame,
    queue: DataFrame,
    n_models: int,
    candidates: Sequence[Settings],
) -> DataFrame:
    """Fit each model in ``queue`` on its ``queued`` cells, using one task per model and candidate.

    Cells are shuffled as packed batches, which take far less space than rows in both the shuffle and its sort.
    If the queue has a ``cuts`` column, the cells are already merged.
    """
    keys = training.keys
    features = training.features
    max_bins = training.max_bins
    schema = _schema_with_keys(training, _TREES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    log_enabled = logger.isEnabledFor(logging.INFO)
    cell_schema = to_arrow_schema(queued.drop("_turn").schema)

    def fit_model(batches: pa.Table, layout_table: pa.Table) -> pa.Table:
        (layout,) = layout_table.to_pylist()
        cells = unpack_batches(batches, cell_schema)
        settings = candidates[layout["candidate"]]
        if "cuts" not in layout:
            cells = merge_cells_in_task(cells, features)
            layout["cuts"] = compute_cuts_in_task(cells, features, max_bins)
        bins = Bins(features, layout["cuts"])
        block, grower = to_lattice_if_dense(Block.of(cells, bins)), None
        del cells
        if isinstance(block, Block) and should_cache_nodes(settings):
            block = RecurringNodes(block, settings)
            grower = block.grow
        log = partial(print, file=sys.stderr, flush=True) if log_enabled else None
        booster = _create_booster(bins, layout, keys, settings, log, grower)
        (trees,) = run_boosters(
            {0: booster}, lambda requests: {0: block.measure(requests[0])}
        ).values()
        return pa.Table.from_pylist([layout | tree for tree in trees], arrow_schema)

    candidate_ids = F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
    packed = queued.mapInArrow(
        partial(pack_parcels, cell_schema.names, GROUP_ROWS.of(queue.sparkSession)),
        PACKED_BATCH_SCHEMA,
    )
    inputs = (df.withColumn("candidate", candidate_ids) for df in (packed, queue))
    task_index = F.col("_turn") * len(candidates) + F.col("candidate")
    grouped = cogroup_round_robin(
        *inputs, ["_turn", "candidate"], task_index, n_models * len(candidates)
    )
    return grouped.applyInArrow(fit_model, schema)


def _fit_large(
    training: TrainingSet,
    group: DataFrame,
    candidates: Sequence[Settings],
    most_cells: int,
    may_merge: bool,
) -> DataFrame:
    """Fit a group of large models: in single tasks if binning shrinks their cells enough, otherwise sharded."""
    layout_table = training.layouts_of(group).toArrow().sort_by("_turn")
    layouts = layout_table.to_pylist()
    bins = {
        layout["_turn"]: Bins(training.features, layout["cuts"]) for layout in layouts
    }
    small_models = (
        _find_small_binned_models(training, group, bins, most_cells)
        if may_merge
        else []
    )
    results = []
    if small_models:
        is_small = F.col("_turn").isin(small_models)
        cells = merge_weighted_cells(
            quantize_features(
                training.cells_of(group.where(is_small), len(small_models)), bins
            )
        )
        queue = group.sparkSession.createDataFrame(layout_table).where(is_small)
        results.append(_fit_in_tasks(training, cells, queue, len(layouts), candidates))
    if remaining := [
        layout for layout in layouts if layout["_turn"] not in small_models
    ]:
        results.append(_fit_sharded(training, remaining, candidates, most_cells))
    return reduce(DataFrame.unionByName, results)


def _find_small_binned_models(
    training: TrainingSet, group: DataFrame, bins: Mapping[int, Bins], most_cells: int
) -> list[int]:
    """Return the ``_turn`` of each model whose binned cells fit in one task. The estimate only affects the plan."""
    n_cells = F.approx_count_distinct(F.xxhash64("_is_test", *training.features))
    sizes = (
        quantize_features(training.cells_of(group, len(bins)), bins)
        .groupBy("_turn")
        .agg(n_cells)
    )
    return [
        position
        for position, size in sizes.collect()
        if size <= _ESTIMATE_SAFETY_FACTOR * most_cells
    ]


def _fit_sharded(
    training: TrainingSet,
    layouts: Sequence[dict],
    candidates: Sequence[Settings],
    most_cells: int,
) -> DataFrame:
    """Fit a group of large models with all candidates in lockstep, using one Spark job per tree level."""
    schema = _schema_with_keys(training, _TREES_SCHEMA)
    bins = {
        model: Bins(training.features, layout["cuts"])
        for model, layout in enumerate(layouts)
    }
    boosters = {
        (model, candidate): _create_booster(
            bins[model], layout, training.keys, settings, logger.info
        )
        for model, layout in enumerate(layouts)
        for candidate, settings in enumerate(candidates)
    }
    test_flags = (
        [False, True] if any(layout["n_test_cells"] for layout in layouts) else [False]
    )
    splits = [_shards(training, layouts, most_cells, is_test) for is_test in test_flags]
    single_sum = max(layout["n_cells"] for layout in layouts) > 2 * most_cells
    with ShardedCells(splits, bins, single_sum) as cells:
        fitted = run_boosters(boosters, cells.measure)
    rows = [
        layouts[model] | {"candidate": candidate} | tree
        for (model, candidate), trees in fitted.items()
        for tree in trees
    ]
    return training.cells.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _shards(
    training: TrainingSet, layouts: Sequence[dict], cells_per_task: int, is_test: bool
) -> tuple[DataFrame, int]:
    """Hash-partition each model's train or test split into dedicated partitions.

    Partition counts are chosen to bound partition size and fill whole waves of tasks.
    Returns the cells and the number of partitions.
    """
    spark = training.cells.sparkSession
    keys = list(training.keys)
    sizes = [
        (
            layout["n_test_cells"]
            if is_test
            else layout["n_cells"] - layout["n_test_cells"]
        )
        for layout in layouts
    ]
    n_cores = spark.sparkContext.defaultParallelism
    min_rows = SHARD_ROWS.of(spark)
    n_tasks = n_cores * math.ceil(sum(sizes) / (n_cores * cells_per_task))
    shard_counts = [
        max(
            math.ceil(n / cells_per_task),
            min(n * n_tasks // sum(sizes), math.ceil(n / min_rows)),
        )
        for n in sizes
    ]
    offsets = list(accumulate(shard_counts, initial=0))

    shard_ranges = spark.createDataFrame(
        [
            (*map(layout.get, keys), model, offsets[model], shard_counts[model])
            for model, layout in enumerate(layouts)
        ],
        _schema_with_keys(training, "_model int, _first int, _shards int"),
    )
    shard_id = F.col("_first") + F.pmod(
        F.xxhash64(*training.features), F.col("_shards")
    )
    cells = training.cells.where(F.col("_is_test") == is_test)
    # Safe to broadcast: `shard_ranges` has one row per model, and _HISTOGRAM_BYTES bounds the group size.
    sharded = cells.join(F.broadcast(shard_ranges), keys).withColumn(
        "_shard", shard_id.cast("int")
    )
    return (
        merge_cells(
            sharded.drop(*keys, "_first", "_shards").repartitionById(
                offsets[-1], "_shard"
            )
        ),
        offsets[-1],
    )
