"""DuckDB reference SQL for the feature queries."""

from loadloom.plans.shared_sql import (
    CALENDAR_COLUMNS,
    CLEAN_CTE,
    TIMED_CTE,
    USABLE_CTE,
    future_hours,
    rolling_columns,
    yearly_lags,
)

CALENDAR_FEATURES = f"SELECT reading_id, zone_id, ts, ts::DATE AS load_date, {CALENDAR_COLUMNS} FROM load_readings"

YEARLY_LAGS = f"WITH {CLEAN_CTE} {yearly_lags('clean')}"

MONTHLY_LAGS = f"""
WITH {CLEAN_CTE}
SELECT r.*, a.mw AS lag_1m, b.mw AS lag_12m
FROM clean r
LEFT JOIN latest a ON a.zone_id = r.zone_id AND a.ts = r.ts - INTERVAL 1 MONTH
LEFT JOIN latest b ON b.zone_id = r.zone_id AND b.ts = r.ts - INTERVAL 12 MONTH
"""

LAG_ROLLING_FEATURES = f"""
WITH {TIMED_CTE}, sided AS (SELECT *, ts > TIMESTAMP '2015-01-01' AS is_test FROM timed)
SELECT *, {CALENDAR_COLUMNS}, {rolling_columns("PARTITION BY zone_id, is_test ORDER BY ts, reading_id")}
FROM sided
"""

PAST_ONLY_FEATURES = f"""
WITH {CLEAN_CTE}
SELECT zone_id, ts, mw, {rolling_columns("PARTITION BY zone_id ORDER BY ts", rows_back=1)} FROM latest
"""

_FULL_WINDOWS_CTE = f"""{TIMED_CTE},
recent AS (
    SELECT reading_id, list(mw) OVER (PARTITION BY zone_id ORDER BY ts, reading_id ROWS 23 PRECEDING) AS last_24
    FROM timed),
frames AS (
    SELECT reading_id, size, list_sort(list_reverse(last_24)[:size]) AS sorted
    FROM (SELECT *, unnest([6, 12, 24]) AS size FROM recent)
    WHERE list_count(list_reverse(last_24)[:size]) = size)"""

ROLLING_MEDIAN = f"""
WITH {_FULL_WINDOWS_CTE},
medians AS (SELECT reading_id, size, (sorted[size // 2] + sorted[size // 2 + 1]) / 2 AS middle FROM frames)
SELECT reading_id, zone_id, ts,
       max(middle) FILTER (size = 6) AS median_6,
       max(middle) FILTER (size = 12) AS median_12,
       max(middle) FILTER (size = 24) AS median_24
FROM timed LEFT JOIN medians USING (reading_id) GROUP BY ALL
"""

ROLLING_MODE = f"""
WITH {_FULL_WINDOWS_CTE},
tallies AS (
    SELECT reading_id, size, item, count(*) AS times
    FROM (SELECT reading_id, size, unnest(sorted) AS item FROM frames) GROUP BY ALL),
modes AS (
    SELECT * FROM tallies QUALIFY row_number() OVER (PARTITION BY reading_id, size ORDER BY times DESC, item) = 1)
SELECT reading_id, zone_id, ts,
       max(item) FILTER (size = 6) AS mode_6,
       max(item) FILTER (size = 12) AS mode_12,
       max(item) FILTER (size = 24) AS mode_24,
       (max(times) FILTER (size = 24))::INT AS count_24
FROM timed LEFT JOIN modes USING (reading_id) GROUP BY ALL
"""

_TIME_WINDOW_COLUMNS = ",\n    ".join(
    f"list_aggregate(list(mw) OVER (PARTITION BY zone_id ORDER BY epoch_us(ts) "
    f"RANGE {hours * 3_600_000_000 - 1} PRECEDING), '{agg_func}') AS {name}_{hours}"
    for name, agg_func in (
        ("count", "count"),
        ("mean", "avg"),
        ("std", "stddev_samp"),
        ("max", "max"),
        ("min", "min"),
    )
    for hours in (6, 12, 24)
)

ROLLING_BY_HOURS = f"WITH {USABLE_CTE} SELECT reading_id, zone_id, ts, {_TIME_WINDOW_COLUMNS} FROM usable"

HOURLY_REGULAR_SERIES = f"""
WITH {CLEAN_CTE},
hourly AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS n, avg(mw) AS mw FROM latest GROUP BY ALL),
grid AS (
    SELECT zone_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY zone_id)
SELECT g.zone_id, g.hour_start, coalesce(h.n, 0) AS n_readings, h.mw,
       coalesce(h.mw, a.mw + (b.mw - a.mw) * date_diff('hour', a.hour_start, g.hour_start)
                                           / nullif(date_diff('hour', a.hour_start, b.hour_start), 0)) AS filled_mw
FROM grid g
LEFT JOIN hourly h ON h.zone_id = g.zone_id AND h.hour_start = g.hour_start
ASOF JOIN hourly a ON a.zone_id = g.zone_id AND a.hour_start <= g.hour_start
ASOF JOIN hourly b ON b.zone_id = g.zone_id AND b.hour_start >= g.hour_start
"""

FUTURE_FEATURES_CSV = f"""
WITH {CLEAN_CTE}, future AS ({future_hours(0, 363 * 24)})
SELECT zone_id, ts, {CALENDAR_COLUMNS}, lag1, lag2, lag3, true AS is_future FROM ({yearly_lags("future")})
"""

APPEND_FUTURE = f"""
WITH {CLEAN_CTE},
timeline AS (
    SELECT *, false AS is_future FROM clean
    UNION ALL
    SELECT NULL, zone_id, ts, NULL, true FROM ({future_hours(0, 363 * 24)}))
{yearly_lags("timeline")}
"""
