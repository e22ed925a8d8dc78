"""DuckDB reference SQL for the ingest queries."""

CHECKED_LINES_CTE = r"""files AS (
    SELECT file_id, zone_id, count(*) AS n_copies, regexp_split_to_array(any_value(content), '\r?\n') AS parts
    FROM load_files GROUP BY ALL),
all_lines AS (
    SELECT file_id, zone_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM files),
data_lines AS (
    SELECT *, split_part(line, ',', 1) AS time_text,
           CASE WHEN contains(line, ',') THEN line[strpos(line, ',') + 1:] ELSE '' END AS value_text
    FROM all_lines WHERE line_no > 1 AND line <> ''),
checked AS (
    SELECT *, CASE
        WHEN len(string_split(line, ',')) <> 2 THEN 'field_count'
        WHEN NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             OR starts_with(time_text, '0000') OR try_cast(time_text AS TIMESTAMP) IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(value_text, '(-?\d+(\.\d+)?|NaN)?') THEN 'bad_value' END AS reason
    FROM data_lines),
good AS (
    SELECT file_id, line_no, zone_id, try_cast(time_text AS TIMESTAMP) AS ts,
           try_cast(nullif(value_text, 'NaN') AS DOUBLE) AS mw
    FROM checked WHERE reason IS NULL)"""

CSV_INGEST = f"WITH {CHECKED_LINES_CTE} SELECT file_id, zone_id, ts, mw FROM good"

CSV_QUARANTINE = f"""
WITH {CHECKED_LINES_CTE} SELECT file_id, line_no, zone_id, line, reason FROM checked WHERE reason IS NOT NULL
"""

CSV_FILE_AUDIT = rf"""
WITH {CHECKED_LINES_CTE},
headers AS (
    SELECT file_id, zone_id, n_copies,
           coalesce(regexp_full_match(parts[1], '\x{{FEFF}}?Datetime,[^,]*_MW'), false) AS header_ok
    FROM files)
SELECT file_id, zone_id, n_copies, header_ok, count(line) AS n_lines,
       count(*) FILTER (value_text IN ('', 'NaN')) AS n_missing,
       CASE WHEN count(line) = 0 THEN 'none'
            WHEN bool_and(regexp_full_match(value_text, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value_text, '(-?\d+(\.\d+)?|NaN)?')) THEN 'float'
            ELSE 'text' END AS value_type
FROM headers LEFT JOIN data_lines USING (file_id, zone_id) GROUP BY ALL
"""
