"""DuckDB reference SQL for the final output of the streaming jobs, computed as one batch over the full input."""

from loadloom.plans.evaluation_sql import PAIRS_CTE
from loadloom.plans.history_sql import REVISED_CTE
from loadloom.plans.ingest_sql import CHECKED_LINES_CTE
from loadloom.plans.saved_models_sql import NODES_CTE, tree_traversal_ctes
from loadloom.plans.shared_sql import (
    BOUNDED_REQUESTS_CTE,
    CLEAN_CTE,
    USABLE_CTE,
    rolling_columns,
    yearly_lags,
)

STREAM_CSV_INGEST = f"""
WITH {CHECKED_LINES_CTE}
SELECT zone_id, ts, file_id, mw FROM good
QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY file_id DESC, line_no DESC) = 1
"""

STREAM_HISTORY_UPSERT = (
    f"WITH {REVISED_CTE} SELECT zone_id, ts, mw, revision_id FROM revised"
)

STREAM_DAILY_LOAD = f"""
WITH {CLEAN_CTE}
SELECT zone_id, ts::DATE AS load_date, count(*) AS n_instants, avg(mw) AS mean_mw, min(mw) AS low_mw,
       max(mw) AS peak_mw, first(ts ORDER BY mw DESC, ts) AS peak_ts
FROM latest GROUP BY ALL
"""

STREAM_ROLLING_STATE = f"""
WITH {CLEAN_CTE}
SELECT zone_id, reading_id, ts, mw, {rolling_columns("PARTITION BY zone_id ORDER BY ts, reading_id")}
FROM clean QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC, reading_id DESC) = 1
"""

STREAM_OUTLIER_EPISODES = f"""
WITH {USABLE_CTE},
low AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY zone_id ORDER BY ts, reading_id) + INTERVAL 1 HOUR AS opens
    FROM usable WHERE mw < 19000),
chained AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY ts, reading_id) AS episode FROM low)
SELECT zone_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, min(mw) AS min_mw
FROM chained GROUP BY zone_id, episode
"""

STREAM_DAILY_ERROR = f"""
WITH {PAIRS_CTE}
SELECT provider, ts::DATE AS load_date, count(*) AS n_pairs, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM pairs GROUP BY ALL
"""

STREAM_FORECAST_REQUESTS = f"""
WITH RECURSIVE {BOUNDED_REQUESTS_CTE}, {CLEAN_CTE}, {NODES_CTE},
grid AS (
    SELECT request_id, unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS ts, zone_id
    FROM bounded WHERE step = 'hour'),
asked AS ({yearly_lags("grid")}), {tree_traversal_ctes("asked")}
SELECT request_id, ts, zone_id, prediction FROM grid LEFT JOIN asked_predicted USING (zone_id, ts)
"""
