"""DuckDB reference SQL for the saved-model queries."""

from loadloom.plans.shared_sql import CLEAN_CTE, future_hours, yearly_lags

NODES_CTE = """node_table AS (
    SELECT zone_id, round_no, place, unnest(node) FROM (
        SELECT zone_id, round_no, (generate_subscripts(nodes, 1) - 1)::INT AS place, unnest(nodes) AS node FROM (
            SELECT *, (row_number() OVER (PARTITION BY zone_id ORDER BY tree_id) - 1)::INT AS round_no
            FROM saved_trees)))"""


def tree_traversal_ctes(table: str) -> str:
    """Build recursive CTEs that traverse each zone's trees for each of its timestamps in ``table``.

    ``<table>_leaves`` holds the leaf value from each tree, and ``<table>_predicted`` their sum plus the base score.
    """
    return f"""{table}_walk AS (
    SELECT zone_id, ts, lag1, lag2, lag3, round_no, place
    FROM (SELECT DISTINCT zone_id, ts, lag1, lag2, lag3 FROM {table}) JOIN node_table USING (zone_id) WHERE place = 0
    UNION ALL
    SELECT zone_id, ts, lag1, lag2, lag3, round_no,
           if(coalesce(CASE feature
               WHEN 'dayofyear' THEN dayofyear(ts) WHEN 'hour' THEN hour(ts) WHEN 'dayofweek' THEN isodow(ts) - 1
               WHEN 'quarter' THEN quarter(ts) WHEN 'month' THEN month(ts) WHEN 'year' THEN year(ts)
               WHEN 'lag1' THEN lag1 WHEN 'lag2' THEN lag2 WHEN 'lag3' THEN lag3
           END < threshold, missing_left), left_child, right_child)
    FROM {table}_walk JOIN node_table USING (zone_id, round_no, place) WHERE feature IS NOT NULL),
{table}_leaves AS (
    SELECT zone_id, ts, round_no, leaf_value
    FROM {table}_walk JOIN node_table USING (zone_id, round_no, place) WHERE feature IS NULL),
{table}_predicted AS (SELECT zone_id, ts, 0.5 + sum(leaf_value) AS prediction FROM {table}_leaves GROUP BY ALL)"""


_SCORED_HISTORY_CTE = f"RECURSIVE {CLEAN_CTE}, {NODES_CTE}, history AS ({yearly_lags('clean')}), {tree_traversal_ctes('history')}"

SAVED_MODEL_SCORING = f"""
WITH {_SCORED_HISTORY_CTE}
SELECT reading_id, zone_id, ts, mw, prediction, abs(mw - prediction) AS abs_error
FROM clean LEFT JOIN history_predicted USING (zone_id, ts)
"""

SAVED_MODEL_WORST_DAYS = f"""
WITH daily AS (
    SELECT zone_id, ts::DATE AS load_date, count(*) AS n_scored, avg(abs_error) AS mae
    FROM ({SAVED_MODEL_SCORING}) WHERE ts >= TIMESTAMP '2015-01-01' AND prediction IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, 'worst' AS side, row_number() OVER (PARTITION BY zone_id ORDER BY mae DESC, load_date) AS place
    FROM daily
    UNION ALL
    SELECT *, 'best', row_number() OVER (PARTITION BY zone_id ORDER BY mae, load_date) FROM daily)
SELECT zone_id, side, place::INT AS rank_no, load_date, n_scored, mae FROM ranked WHERE place <= 10
"""

SAVED_MODEL_FORECAST = f"""
WITH RECURSIVE {CLEAN_CTE}, {NODES_CTE},
grid AS ({future_hours(0, 363 * 24)}), future AS ({yearly_lags("grid")}), {tree_traversal_ctes("future")}
SELECT * FROM future_predicted
"""


def _forecast_year_ctes(year: int) -> str:
    return f"""grid_{year} AS ({future_hours((year - 1) * 8736 + 1, year * 8736)}),
year_{year} AS ({yearly_lags(f"grid_{year}", f"known_{year - 1}")}), {tree_traversal_ctes(f"year_{year}")},
known_{year} AS (
    SELECT * FROM known_{year - 1}
    UNION ALL
    SELECT zone_id, hours_ahead, ts, prediction FROM grid_{year} JOIN year_{year}_predicted USING (zone_id, ts))"""


RECURSIVE_FORECAST = f"""
WITH RECURSIVE {CLEAN_CTE}, {NODES_CTE},
known_0 AS (SELECT zone_id, 0 AS hours_ahead, ts, mw FROM latest),
{_forecast_year_ctes(1)}, {_forecast_year_ctes(2)}, {_forecast_year_ctes(3)}
SELECT zone_id, hours_ahead, ts, mw AS prediction FROM known_3 WHERE hours_ahead > 0
"""

SAVED_MODEL_IMPORTANCE = f"""
WITH {NODES_CTE},
used AS (
    SELECT zone_id, feature, count(*) AS n_splits, avg(gain) AS mean_gain
    FROM node_table WHERE feature IS NOT NULL GROUP BY ALL)
SELECT *, mean_gain / sum(mean_gain) OVER (PARTITION BY zone_id) AS importance,
       (row_number() OVER (PARTITION BY zone_id ORDER BY mean_gain DESC, feature))::INT AS gain_rank,
       (row_number() OVER (PARTITION BY zone_id ORDER BY n_splits DESC, feature))::INT AS split_rank
FROM used
"""

_CURVE_CTE = f"""{_SCORED_HISTORY_CTE},
staged AS (
    SELECT zone_id, ts, round_no, 0.5 + sum(leaf_value) OVER (PARTITION BY zone_id, ts ORDER BY round_no) AS so_far
    FROM history_leaves),
curve AS (
    SELECT zone_id, if(ts < TIMESTAMP '2015-01-01', 'train', 'test') AS side, round_no,
           count(*) AS n_scored, sqrt(favg((mw - so_far) * (mw - so_far))) AS rmse
    FROM clean JOIN staged USING (zone_id, ts) GROUP BY ALL)"""

SAVED_MODEL_CURVE = f"""
WITH {_CURVE_CTE}
SELECT * FROM curve QUALIFY round_no % 100 = 0 OR round_no = max(round_no) OVER (PARTITION BY zone_id)
"""

SAVED_MODEL_EARLY_STOP = f"""
WITH {_CURVE_CTE},
so_far AS (
    SELECT zone_id, round_no, max(round_no) OVER (PARTITION BY zone_id) AS last_round,
           min({{'rmse': rmse, 'round_no': round_no}}) OVER (PARTITION BY zone_id ORDER BY round_no) AS best
    FROM curve WHERE side = 'test')
SELECT zone_id, round_no AS stop_round, best.round_no AS best_round, best.rmse AS best_rmse
FROM so_far WHERE round_no - best.round_no >= 50 OR round_no = last_round
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY round_no) = 1
"""
