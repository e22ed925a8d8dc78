"""Aggregation of input rows into weighted cells, the sufficient statistics for tree training."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadloom.boosting.batches import iter_model_arrays, coalesce_batches
from loadloom.boosting.histograms import Bins
from loadloom.boosting.thresholds import compute_cuts_distributed
from loadloom.functions.values import finite_or_null, is_finite
from loadloom.limits import SHARD_ROWS
from loadloom.operators.ordering import with_global_position
from loadloom.operators.skew import join_summary
from loadloom.sources.scratch import checkpoint, checkpoint_to_parquet

# One bin per day of a leap year, so by default every calendar feature can be split between any two of its values.
MAX_BINS = 366

# Pre-aggregate a large model's rows before training if the fraction of distinct rows is below this ratio.
_MAX_DISTINCT_RATIO = 0.8


@dataclass(frozen=True)
class TrainingSet:
    """The input to :func:`~loadloom.boosting.training.fit`, reusable across hyperparameter settings.

    Attributes:
        cells: Rows grouped by model, train/test split and feature vector, with row count ``_n``, mean label
            ``_mean`` and sum of squared deviations ``_m2``. These are sufficient statistics for squared error.
            With calendar features, a large model has one cell per hour regardless of the number of readings.
            Other models keep one cell per row until they are aggregated in the training task.
        sizes: Per-model counts: ``n_cells`` (which includes ``n_test_cells``), ``n_train`` and ``n_test``.
    """

    keys: tuple[str, ...]
    features: tuple[str, ...]
    cells: DataFrame
    sizes: DataFrame
    max_bins: int

    @property
    def layouts(self) -> DataFrame:
        """Each model's sizes and ``cuts``, a list of ``(feature, threshold)`` in ascending order."""
        return self.layouts_of(
            with_global_position(self.sizes, self.keys, "_turn")
        ).drop("_turn")

    def layouts_of(self, models: DataFrame) -> DataFrame:
        """Add ``cuts`` to rows of :attr:`sizes` that have a model index column, ``_turn``."""
        n_models, n_cells = models.agg(
            F.count("*"), F.sum(F.col("n_cells") - F.col("n_test_cells"))
        ).first()
        cuts = compute_cuts_distributed(
            self.cells_of(models, n_models), n_cells or 0, self.features, self.max_bins
        )
        return models.join(cuts, "_turn", "left")

    def cells_of(self, models: DataFrame, n_models: int) -> DataFrame:
        """Return the cells of the given models, replacing the key columns with the model index ``_turn``."""
        return join_summary(
            self.cells, models.select(*self.keys, "_turn"), self.keys, n_rows=n_models
        ).drop(*self.keys)

    def with_tree_counts(self, counts: DataFrame) -> "TrainingSet":
        """Return a copy in which each model's ``max_trees`` from ``counts`` overrides the value in the settings."""
        sizes_with_limits = self.sizes.join(
            counts.select(*self.keys, "max_trees"), list(self.keys)
        )
        return replace(self, sizes=checkpoint(sizes_with_limits))


def prepare(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    is_test: Column | None = None,
    max_bins: int = MAX_BINS,
) -> TrainingSet:
    """Build a training set with one model per key. Missing features are allowed; unlabelled rows are dropped.

    Trees split on bin boundaries. Each feature gets one bin per distinct training value, up to ``max_bins``,
    and the bins are as close to equal-frequency as those values allow. The split search is therefore exhaustive
    for features with at most ``max_bins`` distinct values.

    The input is scanned several times without being copied, so materialize it if it is expensive or nondeterministic.
    """
    if max_bins < 2:
        raise ValueError(f"a feature needs at least two bins, got {max_bins}")
    test_flag = F.lit(False) if is_test is None else is_test
    cells = df.where(is_finite(label) & test_flag.isNotNull()).select(
        *keys,
        test_flag.alias("_is_test"),
        *(
            (finite_or_null(F.col(name).cast("double")) + 0.0).alias(name)
            for name in features
        ),
        F.lit(1).cast("long").alias("_n"),
        F.col(label).cast("double").alias("_mean"),
        F.lit(0.0).alias("_m2"),
    )
    return _compact_training_set(
        TrainingSet(
            tuple(keys),
            tuple(features),
            cells,
            checkpoint(_sizes(cells, keys)),
            max_bins,
        )
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge cells that differ only in their label. Each cell must represent a single row or be alone in its group."""
    m2 = F.sum("_m2") + F.var_pop("_mean") * F.count("*")
    grouped = cells.groupBy(*cells.drop("_n", "_mean", "_m2").columns)
    return grouped.agg(
        F.sum("_n").alias("_n"), F.avg("_mean").alias("_mean"), m2.alias("_m2")
    )


def merge_cells_in_task(cells: pa.Table, features: Sequence[str]) -> pa.Table:
    """Merge one model's cells in memory, with the same semantics as :func:`merge_cells`."""
    cells = cells.sort_by(
        [(name, "ascending") for name in ("_is_test", *features, "_mean")]
    )
    is_group_start = np.arange(len(cells)) == 0
    for name in ("_is_test", *features):
        values = cells[name].to_numpy()
        is_group_start[1:] |= (values[1:] != values[:-1]) & ~(
            np.isnan(values[1:]) & np.isnan(values[:-1])
        )
    group_starts = np.flatnonzero(is_group_start)
    group_sizes = np.diff(group_starts, append=len(cells))
    labels = cells["_mean"].to_numpy()
    means = np.add.reduceat(labels, group_starts) / group_sizes
    m2 = np.add.reduceat(
        cells["_m2"].to_numpy() + (labels - means.repeat(group_sizes)) ** 2,
        group_starts,
    )
    aggregates = {
        "_n": np.add.reduceat(cells["_n"].to_numpy(), group_starts),
        "_mean": means,
        "_m2": m2,
    }
    return pa.table(
        {name: cells[name].take(group_starts) for name in ("_is_test", *features)}
        | aggregates
    )


def quantize_features(cells: DataFrame, bins: Mapping[int, Bins]) -> DataFrame:
    """Round each feature down to its bin's lower edge, which does not affect splits. ``bins`` is keyed by ``_turn``."""
    schema = to_arrow_schema(cells.schema)
    n_rows = SHARD_ROWS.of(cells.sparkSession)

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, n_rows):
            for model_index, values in iter_model_arrays(table, schema.names):
                model_bins = bins[model_index]
                columns = dict(zip(schema.names, values, strict=True))
                for name, cuts, bin_indices in zip(
                    model_bins.features,
                    model_bins.thresholds,
                    model_bins.assign(pa.table(columns)),
                    strict=True,
                ):
                    columns[name] = np.array([np.nan, -np.inf, *cuts]).take(bin_indices)
                yield from pa.table(columns).cast(schema).to_batches()

    return cells.mapInArrow(quantize_batches, cells.schema)


def merge_weighted_cells(cells: DataFrame) -> DataFrame:
    """Like :func:`merge_cells`, but for any weights. Cells of equal weight are pre-aggregated to reduce the data."""
    group_cols = cells.drop("_n", "_mean", "_m2").columns
    n = F.col("_n")
    mean = F.col("_mean")
    preaggregated_df = cells.groupBy(*group_cols, n.alias("_weight")).agg(
        F.sum(n).alias("_n"),
        F.avg(mean).alias("_mean"),
        (F.sum("_m2") + F.var_pop(mean) * F.sum(n)).alias("_m2"),
    )
    group_window = Window.partitionBy(*group_cols)
    with_group_mean = preaggregated_df.withColumn(
        "_centre", F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
    )
    m2 = F.sum(F.col("_m2") + n * (mean - F.col("_centre")) ** 2)
    return with_group_mean.groupBy(*group_cols).agg(
        F.sum(n).alias("_n"), F.max("_centre").alias("_mean"), m2.alias("_m2")
    )


def _sizes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.count("*").alias("n_cells"),
        F.count_if("_is_test").alias("n_test_cells"),
        F.sum(F.when(F.col("_is_test"), 0).otherwise(F.col("_n"))).alias("n_train"),
        F.sum(F.when(F.col("_is_test"), F.col("_n")).otherwise(0)).alias("n_test"),
    )


def _compact_training_set(training_set: TrainingSet) -> TrainingSet:
    """Merge and checkpoint the cells of large models with many duplicate feature vectors.

    The approximate distinct count only affects the execution plan.
    """
    keys = list(training_set.keys)
    is_large = F.col("n_cells") > SHARD_ROWS.of(training_set.cells.sparkSession)
    n_models, n_large = training_set.sizes.agg(
        F.count("*"), F.count_if(is_large)
    ).first()
    if not n_large:
        return training_set
    large_model_cells = join_summary(
        training_set.cells,
        training_set.sizes.where(is_large).select(*keys),
        keys,
        n_rows=n_large,
    )
    n_distinct = F.approx_count_distinct(F.xxhash64("_is_test", *training_set.features))
    model_flags = large_model_cells.groupBy(*keys).agg(
        (n_distinct < _MAX_DISTINCT_RATIO * F.count("*")).alias("_repeats")
    )
    compactable_models = checkpoint(model_flags.where("_repeats"))
    if not (n_compactable := compactable_models.count()):
        return training_set
    flagged_cells = join_summary(
        training_set.cells, compactable_models, keys, "left", n_compactable
    )
    cells = merged_cells = checkpoint_to_parquet(
        merge_cells(flagged_cells.where("_repeats").drop("_repeats"))
    )
    if n_compactable < n_models:
        cells = (
            flagged_cells.where(F.col("_repeats").isNull())
            .drop("_repeats")
            .unionByName(merged_cells)
        )
    sizes = training_set.sizes.join(compactable_models, keys, "left_anti").unionByName(
        _sizes(merged_cells, keys)
    )
    return replace(training_set, cells=cells, sizes=checkpoint(sizes))
