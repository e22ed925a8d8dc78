"""Common table expressions and SQL builders shared by the DuckDB reference queries.

The queries favour straightforward SQL over speed, so they stay independent of the optimisations in the Spark plans.
"""

TIMED_CTE = """timed AS (
    SELECT reading_id, zone_id, ts, CASE WHEN isfinite(mw) THEN mw END AS mw
    FROM load_readings WHERE ts IS NOT NULL)"""

USABLE_CTE = """usable AS (
    SELECT reading_id, zone_id, ts, mw FROM load_readings WHERE ts IS NOT NULL AND isfinite(mw))"""

CLEAN_CTE = """clean AS (
    SELECT reading_id, zone_id, ts, mw FROM load_readings
    WHERE ts IS NOT NULL AND isfinite(mw) AND mw > 19000),
latest AS (
    SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY reading_id DESC) = 1)"""

CALENDAR_COLUMNS = """hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dayofweek, quarter(ts)::INT AS quarter,
    month(ts)::INT AS month, year(ts)::INT AS year, dayofyear(ts)::INT AS dayofyear,
    day(ts)::INT AS dayofmonth, week(ts)::INT AS weekofyear"""

ROW_FOLDS_CTE = """numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts, reading_id) - 1 AS pos,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM clean),
sized AS (SELECT *, CASE WHEN n > 43824 THEN 8760 ELSE n // 6 END AS t FROM numbered),
in_every_fold AS (SELECT *, unnest(range(5))::INT AS fold FROM sized WHERE n - 5 * t > 24),
folds AS (
    SELECT * EXCLUDE (n, t), CASE WHEN pos >= n - (5 - fold) * t THEN 'test' ELSE 'train' END AS side
    FROM in_every_fold
    WHERE pos < n - (5 - fold) * t - 24 OR (pos >= n - (5 - fold) * t AND pos < n - (4 - fold) * t))"""

LATEST_REVISIONS_CTE = """newest AS (
    SELECT * FROM load_revisions WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY revision_id DESC) = 1)"""


def yearly_lags(table: str, history_table: str = "latest") -> str:
    """Build a query that adds ``lag1``, ``lag2`` and ``lag3`` to ``table`` by joining ``history_table``."""
    joins = "\n    ".join(
        f"LEFT JOIN {history_table} h{k} ON h{k}.zone_id = r.zone_id AND h{k}.ts = r.ts - INTERVAL {364 * k} DAY"
        for k in (1, 2, 3)
    )
    return f"SELECT r.*, h1.mw AS lag1, h2.mw AS lag2, h3.mw AS lag3 FROM {table} r\n    {joins}"


def future_hours(first_hour: int, last_hour: int) -> str:
    """Build a query for hours ``first_hour`` to ``last_hour`` (inclusive) after each zone's latest clean reading."""
    return f"""SELECT zone_id, hours_ahead, last_ts + to_hours(hours_ahead) AS ts
    FROM (SELECT zone_id, max(ts) AS last_ts, unnest(range({first_hour}, {last_hour + 1}))::INT AS hours_ahead
          FROM clean GROUP BY zone_id)"""


def rolling_columns(window: str, rows_back: int = 0) -> str:
    """Build lag and rolling aggregate columns over ``window``. Frames end ``rows_back`` rows before the current row."""
    columns = [f"lag(mw, {size}) OVER ({window}) AS lag_{size}" for size in (6, 12, 24)]
    for name, agg_func in (
        ("mean", "avg"),
        ("std", "stddev_samp"),
        ("max", "max"),
        ("min", "min"),
    ):
        for size in (6, 12, 24):
            frame = f"OVER ({window} ROWS BETWEEN {size + rows_back - 1} PRECEDING AND {rows_back} PRECEDING)"
            agg_expr = f"list_aggregate(list(mw) {frame}, '{agg_func}')"
            columns.append(
                f"CASE WHEN count(mw) {frame} = {size} THEN {agg_expr} END AS {name}_{size}"
            )
    return ",\n    ".join(columns)


def _parse_date_sql(column: str) -> str:
    formats = (
        (r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
        (r"\d\d-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    )
    trimmed = f"trim({column}, ' ')"
    cases = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{regex}') THEN try_strptime({trimmed}, '{date_format}')"
        for regex, date_format in formats
    )
    return f"CASE WHEN contains({column}, '0000') THEN NULL {cases} END"


BOUNDED_REQUESTS_CTE = f"""bounded AS (
    SELECT request_id, zone_id, step,
           {_parse_date_sql("start_text")} AS start_ts,
           {_parse_date_sql("end_text")} AS end_ts
    FROM range_requests)"""
