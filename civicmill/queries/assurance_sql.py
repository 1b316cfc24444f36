"""DuckDB SQL for the results of `civicmill.queries.assurance`."""

from civicmill.models.staging import PAYLOAD_KEYS
from civicmill.queries.common_sql import (
    BOROUGH_NAMES,
    BRONZE,
    RUN_TIMESTAMP_LITERALS,
    DOCUMENTED_STATUSES,
    NEWEST_FIRST,
    WITH_HISTORY,
    WITH_MODELS,
    WITH_RUNS,
    parse_json_expr,
    boroughs,
    clean_sql,
    fact,
    flatten_sql,
    summary,
    types,
)


class _CheckSqlBuilder:
    """Builds SQL that returns one result row per check on a model."""

    def __init__(self, model: str, relation: str):
        self.model = model
        self.relation = relation
        self.rows = []

    def add(
        self, rule: str, target: str, failure_count_sql: str, severity: str = "error"
    ) -> None:
        self.rows.append(
            f"SELECT '{self.model}' AS model, '{rule}' AS rule, '{target}' AS target, "
            f"'{severity}' AS severity, ({failure_count_sql})::BIGINT AS failures"
        )

    def rows_where(
        self, rule: str, target: str, failure_condition: str, severity: str = "error"
    ) -> None:
        self.add(
            rule,
            target,
            f"SELECT count(*) FROM {self.relation} WHERE {failure_condition}",
            severity,
        )

    def not_null(self, *columns: str) -> None:
        for column in columns:
            self.rows_where("not_null", column, f"{column} IS NULL")

    def key(self, *columns: str) -> None:
        self.not_null(*columns)
        for column in columns:
            duplicates_sql = f"SELECT 1 FROM {self.relation} GROUP BY {column} HAVING count({column}) > 1"
            self.add("unique", column, f"SELECT count(*) FROM ({duplicates_sql})")

    def accepted(self, column: str, values: str, severity: str = "error") -> None:
        failure_count_sql = f"SELECT count(DISTINCT {column}) FROM {self.relation} WHERE {column} NOT IN ({values})"
        self.add("accepted_values", column, failure_count_sql, severity)

    def __str__(self) -> str:
        return " UNION ALL ".join(self.rows)


def source_checks_sql() -> str:
    raw_checks, borough_checks, type_checks = (
        _CheckSqlBuilder(t, t)
        for t in ("complaints_raw", "borough_lookup", "complaint_type_lookup")
    )
    raw_checks.not_null("extracted_at", "filename")
    borough_checks.key("borough_name", "borough_code")
    borough_checks.not_null("county_name", "population_2020")
    borough_checks.accepted("borough_name", BOROUGH_NAMES)
    type_checks.key("complaint_type")
    type_checks.not_null("category", "is_quality_of_life", "is_emergency")
    return f"{raw_checks} UNION ALL {borough_checks} UNION ALL {type_checks}"


def staging_checks_sql(relation: str) -> str:
    checks = _CheckSqlBuilder("stage_complaints", relation)
    checks.key("complaint_id")
    checks.not_null("created_at", "extracted_at")
    checks.accepted("borough", BOROUGH_NAMES)
    checks.accepted("status", DOCUMENTED_STATUSES, "warn")
    return str(checks)


def enriched_checks_sql(relation: str) -> str:
    checks = _CheckSqlBuilder("enrich_complaints", relation)
    checks.key("complaint_id")
    checks.not_null(
        "created_at",
        "created_date",
        "created_month",
        "created_year",
        "complaint_age_bucket",
    )
    for flag in ("is_resolved", "is_open", "has_geolocation", "has_borough"):
        checks.not_null(flag)
        checks.accepted(flag, "true, false")
    checks.accepted(
        "complaint_age_bucket",
        "'Same Day', 'Same Week', 'Within Month', 'Within Quarter', 'Over Quarter'",
    )
    checks.accepted("status", f"{DOCUMENTED_STATUSES}, 'Resolved'")
    for column in ("response_time_hours", "response_time_days", "days_since_created"):
        checks.rows_where("non_negative", column, f"{column} < 0")
    checks.rows_where("closed_after_created", "*", "closed_at < created_at", "warn")
    checks.rows_where("not_open_and_resolved", "*", "is_open AND is_resolved", "warn")
    checks.rows_where(
        "resolved_iff_timed", "*", "is_resolved = (response_time_hours IS NULL)", "warn"
    )
    return str(checks)


def dimension_checks_sql(borough_dim: str, type_dim: str) -> str:
    borough_checks = _CheckSqlBuilder("dim_borough", borough_dim)
    type_checks = _CheckSqlBuilder("dim_complaint_type", type_dim)
    borough_checks.key("borough_sk", "borough_name")
    borough_checks.accepted("borough_name", f"{BOROUGH_NAMES}, 'Unknown'")
    type_checks.key("complaint_type_sk", "complaint_type")
    type_checks.not_null("category")
    return f"{borough_checks} UNION ALL {type_checks}"


def fact_checks_sql(
    relation: str, borough_dim: str, type_dim: str, complaints: str
) -> str:
    checks = _CheckSqlBuilder("fact", relation)
    checks.key("complaint_sk", "complaint_id")
    checks.not_null("borough_sk", "complaint_type_sk", "created_at")
    for key, dimension in (
        ("borough_sk", borough_dim),
        ("complaint_type_sk", type_dim),
    ):
        checks.rows_where(
            "relationships", key, f"{key} NOT IN (SELECT {key} FROM {dimension})"
        )
    row_count_diff = (
        f"abs((SELECT count(*) FROM {relation}) - (SELECT count(*) FROM {complaints}))"
    )
    checks.add("equal_rowcount", "*", row_count_diff, "warn")
    return str(checks)


def summary_checks_sql(relation: str) -> str:
    checks = _CheckSqlBuilder("daily_summary", relation)
    checks.not_null("created_date", "borough_name", "category", "total_complaints")
    checks.rows_where("positive", "total_complaints", "total_complaints <= 0")
    duplicates_sql = f"SELECT 1 FROM {relation} GROUP BY created_date, borough_name, category HAVING count(*) > 1"
    checks.add("unique_combination", "*", f"SELECT count(*) FROM ({duplicates_sql})")
    return str(checks)


def _encode_single_byte_expr(text: str) -> str:
    """Encode each character as its index in the string pair's alphabet, as DuckDB measures edit distance in bytes."""
    encoded_chars = f"list_transform(string_split({text}, ''), lambda c: chr(list_position(alphabet, c)::INT))"
    return f"array_to_string({encoded_chars}, '')"


def _report_sql(*check_queries: str) -> str:
    return f"SELECT *, if(failures > 0, severity, 'pass') AS result FROM ({' UNION ALL '.join(check_queries)})"


_WITH_GOLD = (
    f"{WITH_RUNS}, merged_summary AS {summary('merged_3', 'boroughs', 'types')}"
)
_STAGING_CHECKS = (source_checks_sql(), staging_checks_sql("staged"))
_GOLD_CHECKS = (
    dimension_checks_sql("boroughs", "types"),
    fact_checks_sql("merged_3", "boroughs", "types", "staged"),
    summary_checks_sql("merged_summary"),
)

CHECK_STAGING = f"{WITH_MODELS} {_report_sql(*_STAGING_CHECKS)}"
CHECK_ENRICHED = f"{WITH_MODELS} {_report_sql(enriched_checks_sql('enriched'))}"
CHECK_GOLD = f"{_WITH_GOLD} {_report_sql(*_GOLD_CHECKS)}"
QUALITY_REPORT = f"{_WITH_GOLD} {_report_sql(*_STAGING_CHECKS, enriched_checks_sql('enriched'), *_GOLD_CHECKS)}"

_NULLS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{candidate}' AS candidate, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {relation})
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""
    for candidate, relation in {
        "flatten_complaints": f"(SELECT * EXCLUDE (raw_data, record_index) FROM {flatten_sql(BRONZE)})",
        "enrich_complaints": "enriched",
        "fact_full_refresh": "fact",
    }.items()
)

# Columns with the same name share a type family across all three candidates, so there are no type mismatches.
ENFORCE_FACT_CONTRACT = f"""{WITH_MODELS},
actual AS ({_NULLS_PER_COLUMN}),
declared AS (
    SELECT unnest(['flatten_complaints', 'enrich_complaints', 'fact_full_refresh']) AS candidate, column_name,
           regexp_full_match(column_name, '.*_sk|is_.*|has_.*|complaint_id|(created|extracted|fct_loaded)_at')
               AS required
    FROM actual WHERE actual.candidate = 'fact_full_refresh'),
judged AS (
    SELECT candidate, column_name,
           CASE WHEN null_rows IS NULL THEN 'missing' WHEN required IS NULL THEN 'unexpected'
                WHEN required AND null_rows > 0 THEN 'has_nulls' ELSE 'ok' END AS verdict, null_rows
    FROM actual FULL JOIN declared USING (candidate, column_name))
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY candidate) AS is_published FROM judged
"""

REPEATED_IDS = f"""
SELECT complaint_id, count(*) AS records, count(DISTINCT source_filename) AS files,
       count(DISTINCT source_filename) FILTER (in_file > 1) AS files_with_repeats,
       count(DISTINCT raw_data) AS payloads, min(extracted_at) AS first_loaded_at, max(extracted_at) AS last_loaded_at
FROM (SELECT *, count(*) OVER (PARTITION BY complaint_id, source_filename) AS in_file FROM {clean_sql(BRONZE)})
WHERE complaint_id IS NOT NULL GROUP BY complaint_id HAVING records > 1
"""

UNTRACKED_CHANGES = f"WITH records AS {clean_sql(BRONZE)}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS redelivered, count(*) FILTER (forms > 1) AS disagreeing,
           count(*) FILTER (forms > 0 AND has_null) AS sometimes_missing
    FROM (SELECT count(DISTINCT {column}) AS forms, bool_or({column} IS NULL) AS has_null FROM records
          GROUP BY complaint_id HAVING count(complaint_id) > 1)
    HAVING redelivered > 0"""
    for column in (
        "created_at",
        "complaint_type",
        "borough",
        "incident_address",
        "submission_channel",
    )
)

ZIP_BOROUGH_CONFLICTS = f"""{WITH_MODELS},
pairs AS (
    SELECT incident_zip, borough, count(*) AS n, n / sum(n) OVER (PARTITION BY incident_zip) AS share
    FROM staged WHERE borough IS NOT NULL GROUP BY 1, 2)
SELECT incident_zip, stray.borough, stray.n AS complaints, usual.borough AS usual_borough, usual.share AS usual_share
FROM pairs stray JOIN pairs usual USING (incident_zip) WHERE usual.share > 0.5 AND stray.share < 0.5
"""

UNACCEPTED_VALUES = f"""{WITH_MODELS}
SELECT column_name, bad_value, count(*) AS complaints, min(created_at) AS first_created_at,
       min(complaint_id) AS example_id
FROM (UNPIVOT staged ON borough, complaint_type, status INTO NAME column_name VALUE bad_value)
WHERE CASE column_name WHEN 'borough' THEN bad_value NOT IN (SELECT borough_name FROM borough_lookup)
                       WHEN 'status' THEN bad_value NOT IN ({DOCUMENTED_STATUSES})
                       ELSE bad_value NOT IN (SELECT complaint_type FROM complaint_type_lookup) END
GROUP BY ALL
"""

SPELLING_SUGGESTIONS = f"""
SELECT DISTINCT ON (column_name, bad_value) column_name, bad_value, complaints, suggestion,
       levenshtein({_encode_single_byte_expr("bad_value")}, {_encode_single_byte_expr("suggestion")})::INT AS edits
FROM (
    SELECT *, list_distinct(string_split(bad_value || suggestion, '')) AS alphabet FROM ({UNACCEPTED_VALUES})
    JOIN (SELECT 'borough' AS column_name, borough_name AS suggestion FROM borough_lookup
          UNION ALL SELECT 'complaint_type', complaint_type FROM complaint_type_lookup) USING (column_name))
WHERE edits <= 2 ORDER BY column_name, bad_value, edits, suggestion
"""

DAYS_TO_REFETCH = f"""{WITH_MODELS}
SELECT created_date, count(*) AS open_complaints,
       count(*) FILTER (extracted_at < TIMESTAMP '2026-04-01') AS silent_complaints,
       DATE '2026-05-01' - min(extracted_at)::DATE AS longest_silence_days
FROM enriched WHERE is_open GROUP BY created_date HAVING silent_complaints > 0
"""

# Assign each bronze row a unique row number to use as the join key between its parsed and cleaned versions.
_WITH_NUMBERED = "WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS record_index FROM complaints_raw)"

CLEANING_LOSSES = (
    f"{_WITH_NUMBERED}, parsed AS {flatten_sql('numbered')}, cleaned AS {clean_sql('numbered')}"
    + " UNION ALL ".join(
        f"""
    SELECT '{column}' AS column_name, count(*) - count({parse_json_expr("p.raw_data", "OBJECT")} ->> '{key}') AS absent,
           count(*) - count(p.{column}) - absent AS unreadable, count(p.{column}) - count(c.{column}) AS discarded,
           count(*) FILTER (p.{column} <> c.{column}) AS rewritten,
           count(*) FILTER (p.{column} = c.{column}) AS untouched
    FROM parsed p JOIN cleaned c USING (record_index) HAVING count(*) > 0"""
        for column, key in PAYLOAD_KEYS.items()
    )
)

INVARIANT_VIOLATIONS = WITH_MODELS + " UNION ALL ".join(
    f"""SELECT complaint_id, '{rule}' AS rule, status, created_at, closed_at, source_filename
        FROM enriched WHERE {failure_condition}"""
    for rule, failure_condition in {
        "closed_after_created": "closed_at < created_at",
        "not_open_and_resolved": "is_open AND is_resolved",
        "resolved_iff_timed": "is_resolved = (response_time_hours IS NULL)",
        "not_in_future": "days_since_created < 0",
    }.items()
)

ORPHAN_FACTS = f"""{WITH_RUNS}
SELECT complaint_id, 'borough_sk' AS column_name, borough_sk AS missing_key, fct_loaded_at
FROM merged_3 ANTI JOIN boroughs USING (borough_sk)
UNION ALL
SELECT complaint_id, 'complaint_type_sk', complaint_type_sk, fct_loaded_at
FROM merged_3 ANTI JOIN types USING (complaint_type_sk)
"""

_SELECT_WITHOUT_AGE_COLUMNS = (
    "SELECT * EXCLUDE (days_since_created, complaint_age_bucket, fct_loaded_at)"
)

FACT_RECONCILIATION = f"""{WITH_RUNS},
alike AS ({_SELECT_WITHOUT_AGE_COLUMNS} FROM merged_3 INTERSECT {_SELECT_WITHOUT_AGE_COLUMNS} FROM fact),
findings AS (
    SELECT coalesce(f.created_month, m.created_month) AS created_month,
           CASE WHEN f.complaint_id IS NULL THEN 'only_incremental' WHEN m.complaint_id IS NULL THEN 'only_full'
                WHEN f.complaint_id NOT IN (SELECT complaint_id FROM alike) THEN 'values_differ'
                WHEN f.complaint_age_bucket <> m.complaint_age_bucket THEN 'bucket_stale'
                WHEN f.days_since_created <> m.days_since_created THEN 'age_stale' ELSE 'equal' END AS finding
    FROM merged_3 m FULL JOIN fact f ON m.complaint_id = f.complaint_id)
SELECT *, count(*) AS complaints FROM findings GROUP BY ALL
"""

STAGING_REJECTS = f"""
SELECT complaint_id,
       CASE WHEN complaint_id IS NULL THEN 'missing_id' WHEN place > 1 THEN 'superseded' ELSE 'bad_created_at' END
           AS reason,
       {parse_json_expr("raw_data", "OBJECT")} ->> 'created_date' AS created_text, source_filename, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY {NEWEST_FIRST}) AS place FROM {clean_sql(BRONZE)})
WHERE complaint_id IS NULL OR place > 1 OR created_at IS NULL
"""

PAYLOAD_KEY_DRIFT = f"""
WITH objects AS (SELECT extracted_at, {parse_json_expr("raw_data", "OBJECT")} AS j FROM complaints_raw WHERE j IS NOT NULL)
SELECT payload_key,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
       min(extracted_at) AS first_loaded_at, max(extracted_at) AS last_loaded_at,
       payload_key IN ('unique_key', 'created_date', 'closed_date', 'resolution_action_updated_date', 'agency',
                       'agency_name', 'complaint_type', 'descriptor', 'status', 'resolution_description',
                       'incident_zip', 'incident_address', 'street_name', 'city', 'borough', 'community_board',
                       'council_district', 'latitude', 'longitude', 'open_data_channel_type') AS is_modelled
FROM (SELECT extracted_at, unnest(json_keys(j)) AS payload_key, unnest(json_type(j, '$.*')) AS kind FROM objects)
GROUP BY 1, 2
"""

LOAD_CHANGE_COUNTS = f"""{WITH_HISTORY},
seen AS (SELECT complaint_id, extracted_at, max(source_filename) AS filename, count(*) AS n FROM records GROUP BY ALL),
judged AS (
    SELECT *, CASE
        WHEN complaint_id IS NULL THEN 'keyless'
        WHEN NOT EXISTS (FROM seen e WHERE e.complaint_id = s.complaint_id AND e.extracted_at < s.extracted_at)
            THEN 'new'
        WHEN EXISTS (FROM seen e WHERE e.complaint_id = s.complaint_id AND e.extracted_at < s.extracted_at
                                   AND e.filename > s.filename) THEN 'outdated'
        WHEN EXISTS (FROM history h WHERE h.complaint_id = s.complaint_id AND valid_from = s.extracted_at)
            THEN 'changed'
        ELSE 'unchanged' END AS kind
    FROM seen s)
SELECT extracted_at, count(*) FILTER (kind = 'new') AS new_ids, count(*) FILTER (kind = 'outdated') AS outdated_ids,
       count(*) FILTER (kind = 'changed') AS changed_ids, count(*) FILTER (kind = 'unchanged') AS unchanged_ids,
       sum(if(kind = 'keyless', n, 0))::BIGINT AS keyless_rows
FROM judged GROUP BY extracted_at
"""

ARRIVAL_DELAY = f"""{WITH_MODELS},
first_loads AS (SELECT complaint_id, min(extracted_at)::DATE AS first_load FROM {clean_sql(BRONZE)} GROUP BY ALL)
SELECT created_week, count(*) AS complaints, count(*) FILTER (delay > 2) AS late_complaints,
       quantile_cont(delay, 0.5) AS median_delay_days, quantile_cont(delay, 0.99) AS p99_delay_days,
       max(delay) AS max_delay_days
FROM (SELECT created_week, first_load - created_date AS delay FROM enriched JOIN first_loads USING (complaint_id))
GROUP BY created_week
"""

SUMMARY_RESTATEMENTS = f"""{WITH_RUNS}
SELECT created_date, borough_name, category,
       CASE WHEN a.total_complaints IS NULL THEN 'added' WHEN b.total_complaints IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.total_complaints AS old_total, b.total_complaints AS new_total,
       a.resolved_complaints AS old_resolved, b.resolved_complaints AS new_resolved,
       a.median_response_hours AS old_median_hours, b.median_response_hours AS new_median_hours
FROM {summary(fact("staged_2", RUN_TIMESTAMP_LITERALS[1]), boroughs("staged_2"), types("staged_2"))} a
FULL JOIN summary b USING (created_date, borough_name, category)
WHERE created_date < DATE '2026-04-01'
  AND (old_total, old_resolved, old_median_hours) IS DISTINCT FROM (new_total, new_resolved, new_median_hours)
"""
