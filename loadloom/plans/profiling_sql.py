"""DuckDB reference SQL for the exact profiling queries."""

from loadloom.plans.shared_sql import (
    CALENDAR_COLUMNS,
    CLEAN_CTE,
    TIMED_CTE,
    USABLE_CTE,
    yearly_lags,
)

SERIES_HEALTH = """
WITH arrived AS (
    SELECT *, max(ts) OVER (PARTITION BY zone_id ORDER BY reading_id) AS reached FROM load_readings)
SELECT zone_id, count(*) AS n_rows,
       count(*) FILTER (ts IS NULL) AS n_no_ts,
       count(*) FILTER (isfinite(mw) IS NOT TRUE) AS n_missing,
       count(*) FILTER (isfinite(mw) AND mw <= 19000) AS n_low,
       count(ts) - count(DISTINCT ts) AS n_repeats,
       count(*) FILTER (ts < reached) AS n_out_of_order,
       min(ts) AS first_ts, max(ts) AS last_ts,
       max(epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM arrived GROUP BY zone_id
"""

GAP_REPORT = f"""
WITH {CLEAN_CTE},
holes AS (
    SELECT zone_id, lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS before_ts, ts AS after_ts FROM latest
    QUALIFY after_ts > before_ts + INTERVAL 1 HOUR)
SELECT h.*, (epoch_us(after_ts) - epoch_us(before_ts)) / 3.6e9 AS gap_hours, count(r.ts) AS n_dropped
FROM holes h LEFT JOIN load_readings r ON r.zone_id = h.zone_id AND r.ts > before_ts AND r.ts < after_ts
GROUP BY ALL
"""

FEATURE_TARGET_CORRELATION = f"""
WITH {CLEAN_CTE},
wide AS (SELECT *, {CALENDAR_COLUMNS} FROM ({yearly_lags("clean")})),
narrow AS (
    SELECT zone_id, mw,
           unnest(['dayofyear', 'hour', 'dayofweek', 'quarter', 'month', 'year', 'lag1', 'lag2', 'lag3']) AS feature,
           unnest([dayofyear, hour, dayofweek, quarter, month, year, lag1, lag2, lag3]) AS x
    FROM wide)
SELECT zone_id, feature, count(x) AS n_present, count(*) - count(x) AS n_missing,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT mw) FILTER (x IS NOT NULL) > 1
            THEN corr(x, mw) END AS correlation
FROM narrow GROUP BY ALL
"""

VALUE_HISTOGRAM = """
WITH finite AS (SELECT mw FROM load_readings WHERE isfinite(mw)),
extent AS (
    SELECT min(mw) - if(min(mw) = max(mw), 0.5, 0) AS lo, max(mw) + if(min(mw) = max(mw), 0.5, 0) AS hi
    FROM finite HAVING count(*) > 0),
bins AS (SELECT *, unnest(range(500))::INT AS bin_no FROM extent),
placed AS (
    SELECT mw, least(floor((mw - (SELECT lo FROM extent)) * 500 / (SELECT hi - lo FROM extent)), 499)::INT AS bin_no
    FROM finite)
SELECT bin_no, lo + bin_no * (hi - lo) / 500 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 500 AS bin_high,
       count(mw) AS n_values
FROM bins LEFT JOIN placed USING (bin_no) GROUP BY ALL
"""

_BOX_STATS = """
WITH {usable},
grouped AS (SELECT zone_id, hour(ts)::INT AS hour, month(ts)::INT AS month, mw FROM usable),
boxes AS (
    SELECT {keys}, count(*) AS n_values,
           quantile_cont(mw, 0.25) AS q1, quantile_cont(mw, 0.5) AS q2, quantile_cont(mw, 0.75) AS q3
    FROM grouped GROUP BY ALL),
fenced AS (
    SELECT *, mw BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM grouped JOIN boxes USING ({keys}))
SELECT {keys}, n_values, q1, q2, q3, min(mw) FILTER (inside) AS whisker_low, max(mw) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""

BOX_STATS_BY_HOUR = _BOX_STATS.format(usable=USABLE_CTE, keys="hour")

BOX_STATS_BY_MONTH = _BOX_STATS.format(usable=USABLE_CTE, keys="zone_id, month")

ROLLING_ANOMALIES = f"""
WITH {USABLE_CTE},
framed AS (
    SELECT *, list(mw) OVER (
        PARTITION BY zone_id ORDER BY ts, reading_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS past
    FROM usable),
judged AS (
    SELECT * EXCLUDE (past), list_avg(past) AS past_mean, list_stddev_samp(past) AS past_std,
           (mw - past_mean) / nullif(past_std, 0) AS z_score
    FROM framed WHERE len(past) = 24 AND list_min(past) < list_max(past))
SELECT * FROM judged WHERE abs(z_score) > 3
"""

OUTLIER_CLIPPING = """
WITH RECURSIVE passes AS (
    SELECT zone_id, 0 AS n_rounds, count(*) AS n_values, list(mw) AS kept
    FROM load_readings WHERE isfinite(mw) GROUP BY zone_id
    UNION ALL
    SELECT zone_id, n_rounds + 1, n_values, list(mw) FILTER (abs(mw - centre) <= 3 * deviation)
    FROM (SELECT * EXCLUDE (kept), unnest(kept) AS mw
          FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS deviation
                FROM passes WHERE list_min(kept) < list_max(kept)))
    GROUP BY zone_id, n_rounds, n_values HAVING bool_or(abs(mw - centre) > 3 * deviation))
SELECT zone_id, n_rounds, len(kept) AS n_kept, n_values - len(kept) AS n_dropped,
       list_min(kept) AS low_mw, list_max(kept) AS high_mw, list_avg(kept) AS mean_mw
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY zone_id)
"""

HEAD_TAIL_ROWS = f"""
WITH {TIMED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts, reading_id) AS place,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM timed)
SELECT zone_id, 'head' AS side, place::INT AS row_no, reading_id, ts, mw FROM numbered WHERE place <= 5
UNION ALL
SELECT zone_id, 'tail', (place - greatest(n - 5, 0))::INT, reading_id, ts, mw FROM numbered WHERE place > n - 5
"""

CHART_DOWNSAMPLE = f"""
WITH {USABLE_CTE},
placed AS (
    SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER zone) AS elapsed,
           epoch_us(max(ts) OVER zone) - epoch_us(min(ts) OVER zone) AS span
    FROM usable WINDOW zone AS (PARTITION BY zone_id))
SELECT zone_id, least(1500::HUGEINT * elapsed // greatest(span, 1), 1499)::INT AS bucket_no, count(*) AS n_readings,
       first(mw ORDER BY ts, reading_id) AS first_mw, last(mw ORDER BY ts, reading_id) AS last_mw,
       min(mw) AS min_mw, first(ts ORDER BY mw, ts) AS min_ts,
       max(mw) AS max_mw, first(ts ORDER BY mw DESC, ts) AS max_ts
FROM placed GROUP BY ALL
"""

LOAD_AUTOCORRELATION = f"""
WITH {CLEAN_CTE}, wanted AS (
    SELECT *, unnest(range(1, 169) || range(357 * 24, 372 * 24, 24))::INT AS lag_hours FROM latest
), pairs AS (
    SELECT wanted.zone_id, lag_hours, latest.mw AS earlier, if(latest.mw IS NULL, NULL, wanted.mw) AS later
    FROM wanted LEFT JOIN latest ON latest.zone_id = wanted.zone_id AND latest.ts = wanted.ts - to_hours(lag_hours)
)
SELECT zone_id, lag_hours, count(earlier) AS n_pairs,
       if(min(earlier) < max(earlier) AND min(later) < max(later), corr(earlier, later), NULL) AS correlation
FROM pairs GROUP BY ALL
"""
