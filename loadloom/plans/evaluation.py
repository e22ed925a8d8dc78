"""Accuracy evaluation of provider forecasts and of a seasonal naive baseline that repeats last year's load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.defaults import HOLDOUT_CUTOFF
from loadloom.functions import errors
from loadloom.functions.calendar import calendar_parts
from loadloom.functions.values import finite_or_null
from loadloom.operators import accuracy
from loadloom.operators.cleaning import clean, usable
from loadloom.operators.lags import with_seasonal_lags
from loadloom.operators.pair_errors import baseline_comparison_terms, pair_error_terms
from loadloom.operators.pair_quantiles import pair_error_quantiles
from loadloom.operators.providers import (
    deduplicate_forecasts,
    classify_horizon,
    join_forecasts,
)
from loadloom.operators.splits import RowFolds, is_at_or_after_cutoff
from loadloom.sources.tables import read_readings, read_table

_PROVIDER_ZONE = ("provider", "zone_id")
_SEASONAL_PARTS = ("hour", "dayofweek", "month")


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outside_forecasts")


def _compute_error_terms(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    readings = usable(read_readings(spark, data_dir))
    return pair_error_terms(
        readings, deduplicate_forecasts(_read_forecasts(spark, data_dir), *extra_cols)
    )


def _with_naive_forecast(history: DataFrame) -> DataFrame:
    """Add ``naive``, a seasonal naive forecast equal to the load 364 days earlier."""
    return with_seasonal_lags(history, names=["naive"])


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the full load history to every provider's forecasts, adding absolute and relative errors."""
    readings = read_readings(spark, data_dir).withColumn("mw", finite_or_null("mw"))
    has_ts = F.col("ts").isNotNull()
    joined = join_forecasts(
        readings.filter(has_ts), _read_forecasts(spark, data_dir), how="left"
    )
    # Readings with a null timestamp bypass the join: they cannot match and would create one skewed join key per zone.
    return joined.unionByName(
        readings.filter(~has_ts), allowMissingColumns=True
    ).select(
        "reading_id",
        "forecast_id",
        "zone_id",
        "ts",
        "mw",
        "provider",
        "predicted_mw",
        errors.abs_error("mw", "predicted_mw").alias("abs_error"),
        errors.rel_error("mw", "predicted_mw").alias("rel_error"),
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and MAPE per provider and zone."""
    return accuracy.scores(
        _compute_error_terms(spark, data_dir), _PROVIDER_ZONE
    ).withColumnRenamed("n_scored", "n_pairs")


def daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error per provider, zone and calendar day."""
    daily = accuracy.daily_scores(_compute_error_terms(spark, data_dir), _PROVIDER_ZONE)
    return daily.withColumnRenamed("n_scored", "n_pairs")


def worst_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst and ten best days by MAE for each provider and zone."""
    ranked = accuracy.worst_and_best_days(daily_error(spark, data_dir), _PROVIDER_ZONE)
    return ranked.select(
        *_PROVIDER_ZONE, "side", "rank_no", "load_date", "n_pairs", "mae"
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE per provider and forecast horizon."""
    by_horizon = _compute_error_terms(spark, data_dir, "issued_at").groupBy(
        "provider", classify_horizon().alias("horizon")
    )
    return by_horizon.agg(
        *errors.scores_from_terms(n_pairs="n_scored", mae="mae", rmse="rmse")
    )


def error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual load, mean predicted load and MAE per provider by hour, weekday and month."""
    terms = _compute_error_terms(spark, data_dir)
    seasonal_terms = terms.withColumns(calendar_parts("ts", _SEASONAL_PARTS))
    seasonal_terms = seasonal_terms.unpivot(
        terms.columns, list(_SEASONAL_PARTS), "calendar_part", "part_value"
    )
    metrics = errors.scores_from_terms(
        n_pairs="n_scored",
        mean_mw="mean_actual",
        mean_predicted_mw="mean_predicted",
        mae="mae",
    )
    return seasonal_terms.groupBy("provider", "calendar_part", "part_value").agg(
        *metrics
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per provider and month."""
    readings = usable(read_readings(spark, data_dir))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    forecasts = deduplicate_forecasts(_read_forecasts(spark, data_dir)).withColumn(
        "month_start", F.trunc("ts", "month")
    )
    return pair_error_quantiles(
        readings, forecasts, ["provider", "month_start"], quantiles, rank_error=0.0016
    )


def provider_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider with the seasonal naive baseline, on the readings for which both have a forecast."""
    history = _with_naive_forecast(clean(read_readings(spark, data_dir))).filter(
        F.col("naive").isNotNull()
    )
    terms = baseline_comparison_terms(
        history, deduplicate_forecasts(_read_forecasts(spark, data_dir)), rival="naive"
    )
    n_pairs = F.sum("n_scored")
    provider_error = F.sum("absolute")
    naive_error = F.sum("rival_absolute")
    return terms.groupBy("provider").agg(
        n_pairs.alias("n_pairs"),
        F.sum("n_wins").alias("n_wins"),
        (provider_error / n_pairs).alias("mae"),
        (naive_error / n_pairs).alias("naive_mae"),
        F.try_divide(provider_error, naive_error).alias("mae_ratio"),
    )


def naive_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten holdout days on which the seasonal naive baseline has the highest MAE across all zones."""
    test_df = _with_naive_forecast(clean(read_readings(spark, data_dir))).filter(
        is_at_or_after_cutoff(HOLDOUT_CUTOFF)
    )
    worst = accuracy.worst_days(
        accuracy.daily_scores(accuracy.with_error_terms(test_df, "naive"), []), []
    )
    return worst.select("rank_no", "load_date", "n_scored", "mae")


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal naive RMSE on each zone's five walk-forward folds, as a baseline for models."""
    test_df = (
        RowFolds()
        .assign(_with_naive_forecast(clean(read_readings(spark, data_dir))))
        .filter("is_test")
    )
    return accuracy.fold_scores(test_df, "naive")
