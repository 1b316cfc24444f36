"""DuckDB SQL for the results of `civicmill.queries.ingestion`."""

from civicmill.queries.common_sql import (
    WITH_MODELS,
    parse_json_expr,
    explode_json_array_sql,
)

_REQUIRED_KEYS = ("unique_key", "created_date", "complaint_type", "borough")
_COUNTERS = (
    *(f"missing_{key}" for key in _REQUIRED_KEYS),
    "empty_strings",
    "duplicate_keys",
)

IDENTIFYING_KEYS = ", ".join(
    f"{parse_json_expr('raw_data', 'OBJECT')} ->> '{key}' AS {key}"
    for key in ("unique_key", "created_date", "status")
)


def _is_missing_expr(key: str) -> str:
    return rf"""regexp_full_match(ifnull((j -> '{key}')::VARCHAR, 'null'), 'null|""|-?0(\.0)?|false|\[]|{{}}')"""


def _profile_sql(records: str, page_keys: str) -> str:
    return f"""(
        SELECT {page_keys}, count(*) AS records,
               {", ".join(f"count(*) FILTER ({_is_missing_expr(key)}) AS missing_{key}" for key in _REQUIRED_KEYS)},
               ifnull(sum(len(list_filter(json_extract(j, '$.*'), lambda v: v::VARCHAR = '""'))), 0)::BIGINT
                   AS empty_strings,
               count(DISTINCT id) FILTER (uses > 1 AND NOT {_is_missing_expr("unique_key")}) AS duplicate_keys
        FROM (SELECT *, (j -> 'unique_key')::VARCHAR AS id, count(*) OVER (PARTITION BY {page_keys}, id) AS uses
              FROM (SELECT *, {parse_json_expr("raw_data", "OBJECT")} AS j FROM {records}))
        GROUP BY {page_keys})"""


WITH_PAGES = f"""
WITH answers AS (
    SELECT DISTINCT ON (run_id, page_offset) *, json_array_length({parse_json_expr("body", "ARRAY")})::BIGINT AS length
    FROM api_responses WHERE outcome = 'response' AND attempt IN (1, 2, 3) ORDER BY run_id, page_offset, attempt),
fetched AS (
    SELECT run_id, page_offset, ifnull(attempt, 3) AS attempts,
           CASE WHEN attempt IS NULL THEN 'unreachable' WHEN ifnull(http_status, 400) >= 400 THEN 'http_error'
                WHEN length > 0 THEN 'ok' WHEN length = 0 THEN 'empty' ELSE 'invalid_json' END AS result,
           if(result IN ('ok', 'empty'), length, NULL) AS records, received_at, body
    FROM (SELECT DISTINCT run_id, page_offset FROM api_responses) LEFT JOIN answers USING (run_id, page_offset)),
reached AS (
    FROM fetched page WHERE (
        SELECT ifnull(sum(records), 0) < 10000 AND count(*) FILTER (result = 'empty') = 0 FROM fetched earlier
        WHERE earlier.run_id = page.run_id AND earlier.page_offset < page.page_offset)),
landed AS {explode_json_array_sql("(SELECT * EXCLUDE (records) FROM reached WHERE result = 'ok')", "body")}
"""

FETCH_PAGES = (
    f"{WITH_PAGES} SELECT run_id, page_offset, attempts, result, records FROM fetched"
)

SOURCE_RELIABILITY = f"""{WITH_PAGES}
SELECT page_offset, count(*) AS pages, count(*) FILTER (attempts > 1 AND result IN ('ok', 'empty')) AS saved_by_retry,
       count(*) FILTER (result = 'unreachable') AS unreachable, count(*) FILTER (result = 'http_error') AS http_error,
       count(*) FILTER (result = 'invalid_json') AS invalid_json, avg((records IS NULL)::INT) AS failed_share
FROM fetched GROUP BY page_offset
"""

EXTRACTION_OVERLAP = f"""{WITH_PAGES},
ids AS (SELECT DISTINCT run_id, trim({parse_json_expr("raw_data", "OBJECT")} ->> 'unique_key', ' ') AS id FROM landed)
SELECT run_id, count(*) AS complaints, count(*) FILTER (NOT known) AS new_complaints, avg(known::INT) AS overlap_share
FROM (SELECT *, EXISTS (FROM ids e WHERE e.id = ids.id AND e.run_id < ids.run_id) AS known FROM ids)
WHERE id IS NOT NULL GROUP BY run_id
"""

EXTRACT_AND_LAND = f"""{WITH_PAGES}
SELECT run_id, ifnull(sum(reached.records), 0)::BIGINT AS total_records,
       count(*) FILTER (result = 'ok') AS files_saved, count(*) FILTER (result NOT IN ('ok', 'empty')) AS failed_pages,
       {", ".join(f"ifnull(sum({counter}), 0)::BIGINT AS {counter}" for counter in _COUNTERS)}
FROM reached LEFT JOIN {_profile_sql("landed", "run_id, page_offset")} USING (run_id, page_offset)
GROUP BY run_id
"""

INGEST_API_TO_BRONZE = f"""{WITH_PAGES}
SELECT run_id, page_offset, record_index, received_at::DATE AS landed_day, {IDENTIFYING_KEYS} FROM landed
"""

LOAD_BRONZE = f"""
SELECT filename, CASE WHEN held > 0 THEN 'skipped' WHEN length IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', length, 0)::BIGINT AS rows_loaded, held + rows_loaded AS bronze_rows
FROM (SELECT filename, json_array_length({parse_json_expr("content", "ARRAY")}) AS length,
             (SELECT count(*) FROM complaints_raw r WHERE r.filename = f.filename) AS held
      FROM landed_files f)
"""

LIST_LANDED_FILES = r"""
SELECT filename, modified_at, strlen(content) AS size_bytes, md5(content) AS content_md5,
       TRY_CAST(regexp_extract(filename, '^source/(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS landed_day,
       filename IN (SELECT filename FROM complaints_raw) AS is_loaded
FROM landed_files
"""

PAGE_QUALITY_PROFILE = (
    f"FROM {_profile_sql('complaints_raw', 'filename, extracted_at')}"
)

LOAD_REPORT = """
SELECT extracted_at, count(*) AS rows_loaded, count(DISTINCT filename) AS files,
       count(DISTINCT filename) FILTER (extracted_at > first_load) AS reloaded_files,
       epoch_us(extracted_at - lag(extracted_at) OVER (ORDER BY extracted_at)) / 3600e6 AS hours_since_previous
FROM (SELECT *, min(extracted_at) OVER (PARTITION BY filename) AS first_load FROM complaints_raw)
GROUP BY extracted_at
"""

MOST_RECENT_PAGES = f"""{WITH_MODELS}
SELECT place // 1000 * 1000 AS page_offset, (place - page_offset)::INT AS record_index, complaint_id, created_at, status
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, complaint_id) - 1 AS place FROM staged)
WHERE place < 10000
"""

SOURCE_FRESHNESS = """
SELECT *, epoch_us(checked_at - last_loaded_at) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
           AS result
FROM (SELECT checked_at,
             (SELECT max(extracted_at) FROM complaints_raw WHERE extracted_at <= checked_at) AS last_loaded_at
      FROM generate_series(TIMESTAMP '2026-01-01 06:00', TIMESTAMP '2026-05-03 06:00', INTERVAL 1 DAY) t(checked_at))
"""

COMPACT_BRONZE = """
SELECT extracted_at::DATE AS load_day, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(DISTINCT filename) FILTER (kept) AS source_files
FROM (SELECT *, row_number() OVER (PARTITION BY filename, raw_data ORDER BY extracted_at DESC) = 1 AS kept
      FROM complaints_raw)
GROUP BY load_day
"""
