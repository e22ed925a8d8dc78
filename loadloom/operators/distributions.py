"""Histograms, quantiles and box plot statistics of finite values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.operators.ordering import make_aggregate_fn, with_running_aggregates
from loadloom.operators.skew import join_summary
from loadloom.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def histogram(df: DataFrame, value_col: str, bins: int = 500) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, which falls into the last bin.

    Empty bins are included. If all values are equal, the range is widened by 0.5 on each side.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    bin_no = F.col("bin_no")
    bin_expr = F.least(
        F.floor(F.try_divide((F.col(value_col) - low) * bins, F.lit(high - low))),
        F.lit(bins - 1),
    )
    binned = df.select(bin_expr.alias("bin_no"), F.lit(1).alias("hits"))
    all_bins = df.sparkSession.range(0, n_output_bins, 1, 1).select(
        F.col("id").alias("bin_no"), F.lit(0).alias("hits")
    )
    counts = (
        binned.unionByName(all_bins)
        .groupBy(bin_no)
        .agg(F.sum("hits").alias("n_values"))
    )
    return counts.select(
        bin_no.cast("int"),
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        "n_values",
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value's occurrences per group as ``times``, and checkpoint the result for reuse."""
    return checkpoint(df.groupBy(*keys, value_col).agg(F.count("*").alias("times")))


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and linearly interpolated quantiles for each group of :func:`value_counts`.

    ``probabilities`` maps output column names to quantile probabilities. Spark's ``percentile`` holds all values
    of a group in one task's memory. Ranking the distinct values with a running count avoids that.
    """
    ranked = with_running_aggregates(
        counts, keys, [value_col], make_aggregate_fn(F.sum), {"below": "times"}
    )
    ranked = join_summary(
        ranked, counts.groupBy(*keys).agg(F.sum("times").alias("n_values")), keys
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.coalesce("below", F.lit(0)) <= position, F.col(value_col))
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("n_values") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*keys, "n_values").agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def overall_quantiles(
    df: DataFrame, value_expr: Column, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles of an expression over all rows, or ``None`` for each if the DataFrame is empty."""
    counts = value_counts(
        df.select(F.lit(0).alias("table"), value_expr.alias("value")),
        ["table"],
        "value",
    )
    named_probabilities = {
        f"quantile_{index}": p for index, p in enumerate(probabilities)
    }
    row = exact_quantiles(counts, ["table"], "value", named_probabilities).first()
    return [row[name] if row else None for name in named_probabilities]


def box_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group.

    The whiskers are the most extreme observed values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    counts = value_counts(df, keys, value_col)
    counts_with_quartiles = join_summary(
        counts, exact_quantiles(counts, keys, value_col, QUARTILES), keys
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(F.col("q1") - margin, F.col("q3") + margin)
    return counts_with_quartiles.groupBy(*keys, "n_values", *QUARTILES).agg(
        F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("times"))).alias("n_outliers"),
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute approximate quantiles and exact ``n_values``, ``lowest`` and ``highest`` per group in one pass.

    The rank of each quantile is off by at most ``rank_error`` times the size of the group.
    """
    group_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"),
        F.min(value_col).alias("lowest"),
        F.percentile_approx(
            value_col, list(probabilities.values()), round(1 / rank_error)
        ).alias("quantiles"),
        F.max(value_col).alias("highest"),
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    )
    return group_stats.select(*keys, "n_values", "lowest", *quantile_cols, "highest")
