"""DuckDB reference SQL for the range queries."""

from loadloom.plans.shared_sql import BOUNDED_REQUESTS_CTE, TIMED_CTE

PARSE_RANGE_BOUNDS = f"""
WITH {BOUNDED_REQUESTS_CTE}
SELECT request_id, start_ts, end_ts,
       CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'unreadable'
            WHEN end_ts < start_ts THEN 'reversed' ELSE 'ok' END AS status
FROM bounded
"""

REQUESTED_GRIDS = f"""
WITH {BOUNDED_REQUESTS_CTE},
every_hour AS (SELECT *, unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS ts FROM bounded)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts) - 1 AS step_no, zone_id, ts
FROM every_hour
WHERE step = 'hour' OR (step = 'day' AND hour(ts) = 0) OR (step = 'month' AND ts = date_trunc('month', ts))
"""

FORECAST_VS_ACTUAL = f"""
WITH {BOUNDED_REQUESTS_CTE}, {TIMED_CTE},
last_issued AS (
    SELECT * FROM outside_forecasts WHERE isfinite(predicted_mw) AND issued_at < ts
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY issued_at DESC, forecast_id DESC) = 1)
SELECT request_id, r.*, forecast_id, predicted_mw
FROM bounded b
JOIN timed r ON r.zone_id = b.zone_id AND r.ts > start_ts AND r.ts < end_ts
LEFT JOIN last_issued f ON f.zone_id = r.zone_id AND f.ts = r.ts
"""
