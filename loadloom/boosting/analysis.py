"""Feature importance, learning curve and early-stopping analysis for trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_EVERY = 100


def importance(
    trees: DataFrame, keys: Sequence[str], features: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_splits``, ``mean_gain`` and ``importance`` (normalized mean gain) per model and feature.

    ``gain_rank`` and ``split_rank`` start at 1 for the largest value, with ties broken by feature name.
    Features with no splits are included only if listed in ``features``.
    """
    placeholders = (
        F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("gain"))
        for name in features
    )
    nodes = trees.select(*keys, F.inline(F.arrays_zip("nodes.feature", "nodes.gain")))
    if features:
        nodes = nodes.unionByName(
            trees.select(*keys)
            .distinct()
            .select(*keys, F.inline(F.array(*placeholders)))
        )
    feature_stats = (
        nodes.filter(F.col("feature").isNotNull())
        .groupBy(*keys, "feature")
        .agg(
            F.count("gain").alias("n_splits"),
            F.coalesce(F.avg("gain"), F.lit(0.0)).alias("mean_gain"),
        )
    )
    model_window = Window.partitionBy(*keys)
    return feature_stats.withColumns(
        {
            "importance": F.coalesce(
                F.try_divide("mean_gain", F.sum("mean_gain").over(model_window)),
                F.lit(0.0),
            ),
            "gain_rank": F.row_number().over(
                model_window.orderBy(F.desc("mean_gain"), "feature")
            ),
            "split_rank": F.row_number().over(
                model_window.orderBy(F.desc("n_splits"), "feature")
            ),
        }
    )


def top_features_by_split_count(
    trees: DataFrame, keys: Sequence[str], features: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each model's ``top_n`` features by split count, with ``total_splits`` across all features."""
    ranked_df = importance(trees, keys, features).select(
        *keys,
        F.col("split_rank").alias("rank_no"),
        "feature",
        "n_splits",
        F.sum("n_splits").over(Window.partitionBy(*keys)).alias("total_splits"),
    )
    return ranked_df.filter(F.col("rank_no") <= top_n)


def downsample_curve(
    curve: DataFrame, keys: Sequence[str], interval: int = LOG_EVERY
) -> DataFrame:
    """Sample each model's learning curve every ``interval`` rounds, always including its final round."""
    round_no = F.col("round_no")
    is_sampled = (round_no % interval == 0) | (
        round_no == F.max(round_no).over(Window.partitionBy(*keys))
    )
    return curve.withColumn("_shown", is_sampled).filter("_shown").drop("_shown")


def aggregate_learning_curves(curve: DataFrame, interval: int = LOG_EVERY) -> DataFrame:
    """Every ``interval`` rounds, count the models that reached that round and compute their pooled RMSE."""

    def pooled_rmse(subset: str) -> Column:
        squared_error = F.sum(F.col(f"n_{subset}") * F.col(f"{subset}_rmse") ** 2)
        return F.sqrt(F.try_divide(squared_error, F.sum(f"n_{subset}"))).alias(
            f"{subset}_rmse"
        )

    sampled_df = curve.filter(F.col("round_no") % interval == 0)
    return sampled_df.groupBy("round_no").agg(
        F.count("*").alias("n_models"), pooled_rmse("train"), pooled_rmse("test")
    )


def find_early_stopping_rounds(
    curve: DataFrame, keys: Sequence[str], patience: int = 50
) -> DataFrame:
    """Replay early stopping on each model's ``rmse`` curve to get ``stop_round``, ``best_round`` and ``best_rmse``."""
    round_window = Window.partitionBy(*keys).orderBy("round_no")
    previous_best_rmse = F.min("rmse").over(
        round_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_improvement = F.coalesce(F.col("rmse") < previous_best_rmse, F.lit(True))
    running_best_df = curve.withColumn(
        "best", F.when(is_improvement, F.struct("round_no", "rmse"))
    )
    running_best_df = running_best_df.withColumn(
        "best", F.max("best").over(round_window)
    )

    state = F.struct("round_no", "best")
    should_stop = F.col("round_no") - F.col("best.round_no") >= patience
    stopping_rounds = running_best_df.groupBy(*keys).agg(
        F.coalesce(F.min(F.when(should_stop, state)), F.max(state)).alias("stop")
    )
    return stopping_rounds.select(
        *keys,
        F.col("stop.round_no").alias("stop_round"),
        F.col("stop.best.round_no").alias("best_round"),
        F.col("stop.best.rmse").alias("best_rmse"),
    )


def truncate_to_best_round(
    trees: DataFrame, stopping_rounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the trees after each model's ``best_round``. Models without a stopping round keep all their trees."""
    round_no = F.row_number().over(Window.partitionBy(*keys).orderBy("tree_id")) - 1
    numbered_trees = trees.withColumn("round_no", round_no).join(
        stopping_rounds, list(keys), "left"
    )
    return numbered_trees.filter(
        F.col("round_no") <= F.coalesce("best_round", "round_no")
    ).select(*trees.columns)
