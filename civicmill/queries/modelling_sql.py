"""DuckDB SQL for the results of `civicmill.queries.modelling`."""

from civicmill.queries.common_sql import (
    BRONZE,
    BRONZE_BY_RUN,
    RUN_TIMESTAMP_LITERALS,
    TRACKED_COLUMNS,
    WITH_HISTORY,
    WITH_MODELS,
    WITH_RUNS,
    flatten_sql,
    history,
    latest,
)

FLATTEN_COMPLAINTS = (
    f"SELECT * EXCLUDE (raw_data, record_index) FROM {flatten_sql(BRONZE)}"
)
STAGE_COMPLAINTS = f"{WITH_MODELS} FROM staged"
ENRICH_COMPLAINTS = f"{WITH_MODELS} FROM enriched"
DIM_BOROUGH = f"{WITH_MODELS} FROM boroughs"
DIM_COMPLAINT_TYPE = f"{WITH_MODELS} FROM types"
FACT_FULL_REFRESH = f"{WITH_MODELS} FROM fact"
FACT_INCREMENTAL_MERGE = f"{WITH_RUNS} FROM merged_3"
DAILY_SUMMARY = f"{WITH_MODELS} FROM summary"
LATEST_RAW_STATE = (
    f"SELECT complaint_id, {TRACKED_COLUMNS} FROM {latest(flatten_sql(BRONZE))}"
)
HISTORY_BACKFILL = f"{WITH_HISTORY} FROM history"

FACT_SCHEMA_EVOLUTION = f"""{WITH_RUNS}
SELECT complaint_id, m.status, merged_2.incident_zip, m.extracted_at, m.fct_loaded_at,
       if(m.fct_loaded_at = {RUN_TIMESTAMP_LITERALS[0]}, NULL, m.submission_channel) AS submission_channel
FROM merged_3 m LEFT JOIN merged_2 USING (complaint_id)
"""

_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT *, {run_at} AS valid_from FROM {latest(flatten_sql(bronze))}"
    for bronze, run_at in zip(BRONZE_BY_RUN, RUN_TIMESTAMP_LITERALS, strict=True)
)
HISTORY_SNAPSHOT = f"FROM {history(f'({_SNAPSHOTS})')}"
