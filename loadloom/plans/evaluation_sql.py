"""DuckDB SQL reference implementations of the exact (non-approximate) evaluation queries."""

from loadloom.plans.shared_sql import CLEAN_CTE, ROW_FOLDS_CTE, USABLE_CTE, yearly_lags

_FORECASTS_CTE = "forecasts AS (SELECT DISTINCT * FROM outside_forecasts WHERE isfinite(predicted_mw))"

PAIRS_CTE = f"""{USABLE_CTE}, {_FORECASTS_CTE},
pairs AS (SELECT *, abs(mw - predicted_mw) AS miss FROM usable JOIN forecasts USING (zone_id, ts))"""

ATTACH_PREDICTIONS = f"""
WITH {_FORECASTS_CTE}, readings AS (SELECT * REPLACE (CASE WHEN isfinite(mw) THEN mw END AS mw) FROM load_readings)
SELECT reading_id, forecast_id, zone_id, ts, mw, provider, predicted_mw,
       abs(mw - predicted_mw) AS abs_error, abs_error / nullif(abs(mw), 0) AS rel_error
FROM readings LEFT JOIN forecasts USING (zone_id, ts)
"""

FORECAST_METRICS = f"""
WITH {PAIRS_CTE}
SELECT provider, zone_id, count(*) AS n_pairs, count(*) FILTER (mw = 0) AS n_zero,
       avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
       100 * avg(miss / nullif(abs(mw), 0)) AS mape
FROM pairs GROUP BY ALL
"""

DAILY_ERROR = f"""
WITH {PAIRS_CTE}
SELECT provider, zone_id, ts::DATE AS load_date, count(*) AS n_pairs, avg(miss) AS mae FROM pairs GROUP BY ALL
"""

WORST_BEST_DAYS = f"""
WITH daily AS ({DAILY_ERROR}),
ranked AS (
    SELECT *, 'worst' AS side, row_number() OVER (PARTITION BY provider, zone_id ORDER BY mae DESC, load_date) AS place
    FROM daily
    UNION ALL
    SELECT *, 'best', row_number() OVER (PARTITION BY provider, zone_id ORDER BY mae, load_date) FROM daily)
SELECT provider, zone_id, side, place::INT AS rank_no, load_date, n_pairs, mae FROM ranked WHERE place <= 10
"""

ERROR_BY_HORIZON = f"""
WITH {PAIRS_CTE}
SELECT provider,
       CASE WHEN issued_at IS NULL THEN 'unknown'
            WHEN issued_at >= ts THEN 'after_the_fact'
            WHEN ts < issued_at + INTERVAL 3 MONTH THEN 'short'
            WHEN ts > issued_at + INTERVAL 24 MONTH THEN 'long'
            ELSE 'medium' END AS horizon,
       count(*) AS n_pairs, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM pairs GROUP BY ALL
"""

ERROR_BY_SEASON = f"""
WITH {PAIRS_CTE},
seasons AS (
    SELECT *, unnest(['hour', 'dayofweek', 'month']) AS calendar_part,
           unnest([hour(ts), isodow(ts) - 1, month(ts)])::INT AS part_value
    FROM pairs)
SELECT provider, calendar_part, part_value, count(*) AS n_pairs,
       avg(mw) AS mean_mw, avg(predicted_mw) AS mean_predicted_mw, avg(miss) AS mae
FROM seasons GROUP BY ALL
"""

PROVIDER_SKILL = f"""
WITH {CLEAN_CTE}, {_FORECASTS_CTE},
misses AS (
    SELECT provider, abs(mw - predicted_mw) AS bought, abs(mw - lag1) AS naive
    FROM ({yearly_lags("clean")}) JOIN forecasts USING (zone_id, ts) WHERE lag1 IS NOT NULL)
SELECT provider, count(*) AS n_pairs, count(*) FILTER (bought < naive) AS n_wins,
       avg(bought) AS mae, avg(naive) AS naive_mae, avg(bought) / nullif(avg(naive), 0) AS mae_ratio
FROM misses GROUP BY provider
"""

NAIVE_WORST_DAYS = f"""
WITH {CLEAN_CTE},
daily AS (
    SELECT ts::DATE AS load_date, count(*) AS n_scored, avg(abs(mw - lag1)) AS mae
    FROM ({yearly_lags("clean")}) WHERE ts >= TIMESTAMP '2015-01-01' AND lag1 IS NOT NULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY mae DESC, load_date))::INT AS rank_no, * FROM daily QUALIFY rank_no <= 10
"""

NAIVE_BACKTEST = f"""
WITH {CLEAN_CTE}, {ROW_FOLDS_CTE},
scores AS (
    SELECT zone_id, fold, min(ts) AS first_test_ts, count(*) AS n_test, count(lag1) AS n_scored,
           sqrt(avg((mw - lag1) * (mw - lag1))) AS rmse
    FROM ({yearly_lags("folds")}) WHERE side = 'test' GROUP BY ALL)
SELECT *, avg(rmse) OVER (PARTITION BY zone_id) AS mean_rmse FROM scores
"""
