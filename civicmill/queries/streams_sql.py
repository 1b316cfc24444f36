"""DuckDB SQL for the final results of `civicmill.queries.streams`, which don't depend on batching."""

from civicmill.queries.common_sql import BRONZE, clean_sql, explode_json_array_sql
from civicmill.queries.ingestion_sql import IDENTIFYING_KEYS
from civicmill.queries.modelling_sql import (
    DAILY_SUMMARY,
    HISTORY_BACKFILL,
    STAGE_COMPLAINTS,
)

STREAM_LANDING_TO_BRONZE = f"SELECT filename, record_index, {IDENTIFYING_KEYS} FROM {explode_json_array_sql('landed_files', 'content')}"
STREAM_CURRENT_COMPLAINTS = STAGE_COMPLAINTS
STREAM_GOLD_REFRESH = DAILY_SUMMARY
STREAM_HISTORY = HISTORY_BACKFILL

STREAM_LOAD_MONITOR = f"""
SELECT extracted_at::DATE AS load_day, count(*) AS records,
       count(*) FILTER (complaint_id IS NULL OR created_at IS NULL) AS unusable,
       records - count(borough) AS without_borough, count(borough) - count(borough_name) AS unlisted_borough,
       records - count(latitude + longitude) AS without_position,
       unusable * 50 > records OR unlisted_borough > 0 AS is_alert
FROM {clean_sql(BRONZE)} LEFT JOIN borough_lookup ON borough = borough_name GROUP BY 1
"""

STREAM_EMERGENCY_WINDOWS = f"""
SELECT window_start, ifnull(borough, 'Unknown') AS borough_name, count(DISTINCT complaint_id) AS complaints
FROM (SELECT *, time_bucket(INTERVAL 2 HOUR, created_at) - to_hours(unnest([0, 2, 4])) AS window_start
      FROM {clean_sql(BRONZE)} JOIN complaint_type_lookup USING (complaint_type))
WHERE is_emergency AND complaint_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

STREAM_ADDRESS_SESSIONS = f"""
WITH reports AS (
    SELECT DISTINCT complaint_id, upper(incident_address) AS address, created_at FROM {clean_sql(BRONZE)}
    WHERE complaint_id IS NOT NULL AND incident_address IS NOT NULL AND created_at IS NOT NULL),
starts AS (
    SELECT address, created_at FROM reports
    WINDOW in_order AS (PARTITION BY address ORDER BY created_at)
    QUALIFY ifnull(created_at - INTERVAL 2 HOUR > lag(created_at) OVER in_order, true))
SELECT r.address, s.created_at AS first_created_at, max(r.created_at) AS last_created_at, count(*) AS reports
FROM reports r ASOF JOIN starts s ON r.address = s.address AND r.created_at >= s.created_at GROUP BY ALL
"""
