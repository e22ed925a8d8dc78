"""DuckDB reference SQL for the history queries."""

from loadloom.plans.shared_sql import (
    CLEAN_CTE,
    LATEST_REVISIONS_CTE,
    TIMED_CTE,
    yearly_lags,
)

DROP_OUTLIERS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

LIST_OUTLIERS = "SELECT reading_id, zone_id, ts, mw FROM load_readings WHERE isfinite(mw) AND mw < 19000"

LAST_PER_TIMESTAMP = f"""
WITH {TIMED_CTE}
SELECT zone_id, ts, max(reading_id) AS reading_id, last(mw ORDER BY reading_id) AS mw,
       count(*) AS n_readings, count(DISTINCT mw) AS n_values
FROM timed GROUP BY zone_id, ts
"""

SORT_BY_TIME = """
SELECT reading_id, zone_id, ts,
       row_number() OVER (ORDER BY ts NULLS LAST, reading_id) - 1 AS pos,
       row_number() OVER (PARTITION BY zone_id ORDER BY ts NULLS LAST, reading_id) - 1 AS zone_pos
FROM load_readings
"""

REVISED_CTE = f"""{TIMED_CTE}, {LATEST_REVISIONS_CTE},
metered AS (
    SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY reading_id DESC) = 1),
revised AS (
    SELECT zone_id, ts, reading_id, revision_id,
           CASE WHEN revision_id IS NULL THEN m.mw WHEN isfinite(n.mw) THEN n.mw END AS mw
    FROM metered m FULL JOIN newest n USING (zone_id, ts) WHERE withdrawn IS NOT TRUE)"""

HISTORY_UPSERT = f"""
WITH {REVISED_CTE}
SELECT zone_id, ts, mw,
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM revised
"""

LAG_FEATURE_REFRESH = f"""
WITH {CLEAN_CTE}, {LATEST_REVISIONS_CTE},
corrected AS (
    SELECT zone_id, ts, mw FROM latest ANTI JOIN newest USING (zone_id, ts)
    UNION ALL
    SELECT zone_id, ts, mw FROM newest WHERE withdrawn IS NOT TRUE AND isfinite(mw) AND mw > 19000),
stale AS ({yearly_lags("latest")}),
rebuilt AS ({yearly_lags("corrected", "corrected")})
SELECT zone_id, ts, CASE WHEN s.mw IS NULL THEN 'insert' WHEN r.mw IS NULL THEN 'delete' ELSE 'update' END AS change,
       r.mw, r.lag1, r.lag2, r.lag3
FROM stale s FULL JOIN rebuilt r USING (zone_id, ts)
WHERE [s.mw, s.lag1, s.lag2, s.lag3] IS DISTINCT FROM [r.mw, r.lag1, r.lag2, r.lag3]
"""
