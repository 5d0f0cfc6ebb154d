"""Independent DuckDB SQL reference implementations of the ledger queries."""

from tillhouse.functions.expected_sql import count_where, union_all_by_name, utc_day
from tillhouse.registry import SOURCES

_RAW_FILES = union_all_by_name(
    [
        f"SELECT '{source.name}' AS source_name, source_file_name FROM {source.raw_table}"
        for source in SOURCES
    ]
)

PENDING_FILES = r"""
SELECT object_path, string_split(name, '_')[1] AS source_name, name[-12:-5] AS process_date,
    count(DISTINCT batch_id) AS earlier_attempts, max(processed_timestamp) AS last_attempt_at
FROM (SELECT object_path, lower(string_split(object_path, '/')[-1]) AS name FROM incoming_files)
LEFT JOIN processed_files ON gcs_uri = object_path
WHERE regexp_matches(name, '^(customers|products|stores|sales)_')
    AND regexp_matches(name, '_2026(0329|0330|0331|0401|0402)\.csv$')
GROUP BY object_path, name HAVING bool_or(status = 'SUCCESS') IS NOT TRUE
"""

LOAD_STATUS_SUMMARY = f"""
WITH outcomes AS (
    SELECT DISTINCT ON (source_name, source_file_name, load_start_time) * FROM load_audit_log
    WHERE status IN ('SUCCESS', 'FAILED', 'REJECTED') ORDER BY load_end_time DESC NULLS LAST, audit_id
)
SELECT {utc_day("load_start_time")} AS load_day, source_name, count(*) AS attempts,
    {count_where("status = 'SUCCESS'")} AS succeeded, {count_where("status = 'FAILED'")} AS failed,
    {count_where("status = 'REJECTED'")} AS rejected, {count_where("status IS NULL")} AS unfinished,
    coalesce(sum(rows_loaded) FILTER (WHERE status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
    max(epoch_us(load_end_time) - epoch_us(load_start_time)) FILTER (WHERE status = 'SUCCESS') / 1e6 AS max_seconds,
    failed > 0 OR rejected > 0 AS had_errors
FROM (SELECT DISTINCT source_name, source_file_name, load_start_time FROM load_audit_log)
LEFT JOIN outcomes USING (source_name, source_file_name, load_start_time)
GROUP BY load_day, source_name
"""

UNFINISHED_LOADS = f"""
WITH attempts AS (
    SELECT source_file_name, load_start_time FROM load_audit_log WHERE status = 'STARTED'
    EXCEPT
    SELECT source_file_name, load_start_time FROM load_audit_log WHERE status IN ('SUCCESS', 'FAILED', 'REJECTED')
)
SELECT *, CASE WHEN recovered_at IS NOT NULL THEN 'NONE' WHEN raw_rows = 0 THEN 'LOAD' ELSE 'REPLACE' END AS action
FROM (
    SELECT *,
        (SELECT min(processed_timestamp) FROM processed_files
            WHERE status = 'SUCCESS' AND gcs_uri = source_file_name AND processed_timestamp > load_start_time)
            AS recovered_at,
        (SELECT count(*) FROM ({_RAW_FILES}) raw WHERE raw.source_file_name = attempts.source_file_name) AS raw_rows
    FROM attempts
)
"""

LEDGER_RAW_RECONCILIATION = f"""
WITH booked AS (
    SELECT source_name, gcs_uri AS source_file_name,
        last(row_count ORDER BY processed_timestamp, row_count) AS ledger_rows
    FROM processed_files WHERE status = 'SUCCESS' GROUP BY ALL
),
held AS (SELECT source_name, source_file_name, count(*) AS held_rows FROM ({_RAW_FILES}) GROUP BY ALL)
SELECT source_name, source_file_name, ledger_rows, coalesce(held_rows, 0) AS raw_rows,
    CASE WHEN ledger_rows = held_rows THEN 'MATCH' WHEN ledger_rows <> held_rows THEN 'COUNT_DIFFERS'
        WHEN held_rows IS NULL THEN 'NOT_IN_RAW' ELSE 'NOT_IN_LEDGER' END AS verdict
FROM booked FULL JOIN held USING (source_name, source_file_name)
"""

MISSING_DELIVERIES = r"""
WITH loaded AS (
    SELECT DISTINCT regexp_extract(regexp_replace(gcs_uri, '^/*(incoming/)?', ''), '^([^/]*)/', 1) AS site, source_name,
        try_strptime(regexp_extract(lower(file_name), '_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS day
    FROM processed_files WHERE status = 'SUCCESS' AND year(day) > 0
),
owed AS (
    SELECT site, source_name, unnest(generate_series(min(day), (SELECT max(day) FROM loaded), INTERVAL 1 DAY)) AS day
    FROM loaded GROUP BY site, source_name
),
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY site, source_name ORDER BY day)::INT AS stretch
    FROM (SELECT site, source_name, day::DATE AS day FROM owed EXCEPT FROM loaded)
)
SELECT site, source_name, min(day) AS first_missing_day, max(day) AS last_missing_day,
    max(day) < (SELECT max(day) FROM loaded) AS resumed, count(*) AS missing_days
FROM missed GROUP BY site, source_name, stretch
"""

DUPLICATE_FILES = """
SELECT object_path, first_value(object_path) OVER (PARTITION BY content ORDER BY length(object_path), object_path)
    AS copy_of, count(*) OVER (PARTITION BY content) AS copies
FROM incoming_files WHERE content <> '' QUALIFY object_path <> copy_of
"""
