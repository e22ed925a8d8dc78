"""Build the yearly lag table and compute incremental changes to it from revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.defaults import OUTLIER_FLOOR_MW, YEARLY_LAGS
from loadloom.operators.cleaning import is_clean, latest_per_instant
from loadloom.operators.lags import cycle_and_phase, with_seasonal_lags
from loadloom.operators.skew import split_by_bloom_filter
from loadloom.series import LOAD, Series
from loadloom.sources.scratch import checkpoint

LAG_VALUES = ("mw", *YEARLY_LAGS)

_REVISIONS = Series(arrival=("revision_id",))
_ONE_ROW_PER_INSTANT = Series(arrival=("ts",))


def build_lag_table(history: DataFrame) -> DataFrame:
    """Return one row per zone and timestamp of a cleaned history: ``zone_id, ts, mw, lag1, lag2, lag3``."""
    deduplicated = latest_per_instant(history).select(*LOAD.instant, "mw")
    return with_seasonal_lags(deduplicated, _ONE_ROW_PER_INSTANT, has_repeats=False)


def lag_changes(
    lag_table: DataFrame, revisions: DataFrame, floor: float = OUTLIER_FLOOR_MW
) -> DataFrame:
    """Compute the ``insert``, ``update`` and ``delete`` rows for a stored :func:`build_lag_table` result.

    The latest revision for each zone and timestamp takes precedence. It deletes the row if it is a withdrawal or its
    value is not clean. A revision only affects timestamps a whole number of years away, so only those are recomputed.
    """
    is_upsert = is_clean(floor) & ~F.coalesce("withdrawn", F.lit(False))
    timestamped = revisions.filter(F.col("ts").isNotNull()).withColumn(
        "mw", F.when(is_upsert, F.col("mw"))
    )
    latest_revisions = checkpoint(latest_per_instant(timestamped, _REVISIONS))

    _, phase = cycle_and_phase("ts")
    affected_keys = latest_revisions.select("zone_id", phase.alias("phase"))
    candidates, _ = split_by_bloom_filter(
        lag_table.withColumn("phase", phase), affected_keys, affected_keys.columns
    )
    affected = candidates.join(affected_keys, affected_keys.columns, "left_semi")
    before = affected.select(*LOAD.instant, F.struct(*LAG_VALUES).alias("old"))

    old, new = F.col("old"), F.col("new")
    revised = before.join(latest_revisions, LOAD.instant, "full").select(
        *LOAD.instant,
        old,
        F.when(F.col("revision_id").isNull(), old["mw"])
        .otherwise(F.col("mw"))
        .alias("mw")
    )
    after = with_seasonal_lags(revised, _ONE_ROW_PER_INSTANT, has_repeats=False)
    compared = after.withColumn(
        "new", F.when(F.col("mw").isNotNull(), F.struct(*LAG_VALUES))
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        *LOAD.instant, change_type.alias("change"), "new.*"
    )
