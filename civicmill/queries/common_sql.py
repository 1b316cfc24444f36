"""DuckDB SQL for the models that other statements build on.

It favours readability over speed and shares no code with the Spark implementation. The model functions take
and return relations: a table name or a parenthesised query.
"""

RUN_TIMESTAMP_LITERALS = (
    "TIMESTAMP '2026-03-01 06:00:00'",
    "TIMESTAMP '2026-04-01 06:00:00'",
    "TIMESTAMP '2026-05-01 06:00:00'",
)
AS_OF_LITERAL = RUN_TIMESTAMP_LITERALS[-1]

BOROUGH_NAMES = "'Marlowick', 'Brennoch', 'Quillhaven', 'Dravenport', 'Sorrel Skerry'"
DONE_STATUSES = "'Closed', 'Resolved'"
ACTIVE_STATUSES = "'Open', 'Pending', 'Started', 'In Progress', 'Assigned'"
DOCUMENTED_STATUSES = (
    "'Open', 'Pending', 'Started', 'In Progress', 'Assigned', 'Closed', 'Unspecified'"
)
TRACKED_COLUMNS = (
    "status, closed_at, resolution_description, resolution_updated_at, agency_code"
)
NEWEST_FIRST = "source_filename DESC, extracted_at DESC, record_index DESC, raw_data DESC, source_relation DESC"

BRONZE = "(SELECT *, 0 AS record_index FROM complaints_raw)"
BRONZE_BY_RUN = (
    *(
        f"(FROM {BRONZE} WHERE extracted_at <= {run_at})"
        for run_at in RUN_TIMESTAMP_LITERALS[:-1]
    ),
    BRONZE,
)


def parse_json_expr(expr: str, json_type: str) -> str:
    """Return SQL that parses ``expr`` as JSON, yielding null if it is malformed or not of the given type."""
    return f"(CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = '{json_type}' THEN {expr}::JSON END)"


def explode_json_array_sql(relation: str, column: str) -> str:
    """Return SQL that explodes each well-formed JSON array into one row per element."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items)::VARCHAR AS raw_data,
               (generate_subscripts(items, 1) - 1)::INT AS record_index
        FROM (SELECT * EXCLUDE ({column}), json_extract({parse_json_expr(column, "ARRAY")}, '$[*]') AS items FROM {relation}))"""


def _parse_timestamp_expr(key: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?"
    return f"if(regexp_full_match(j ->> '{key}', '{pattern}'), TRY_CAST(j ->> '{key}' AS TIMESTAMP), NULL)"


def flatten_sql(bronze: str) -> str:
    return f"""(
        SELECT complaint_id: j ->> 'unique_key', created_at: {_parse_timestamp_expr("created_date")},
               closed_at: {_parse_timestamp_expr("closed_date")}, resolution_updated_at: {_parse_timestamp_expr("resolution_action_updated_date")},
               agency_code: j ->> 'agency', agency_name: j ->> 'agency_name', complaint_type: j ->> 'complaint_type',
               complaint_descriptor: j ->> 'descriptor', status: j ->> 'status',
               resolution_description: j ->> 'resolution_description', incident_zip: j ->> 'incident_zip',
               incident_address: j ->> 'incident_address', street_name: j ->> 'street_name', city: j ->> 'city',
               borough: j ->> 'borough', community_board: j ->> 'community_board',
               council_district: j ->> 'council_district', latitude: TRY_CAST(j ->> 'latitude' AS DECIMAL(18, 12)),
               longitude: TRY_CAST(j ->> 'longitude' AS DECIMAL(18, 12)),
               submission_channel: j ->> 'open_data_channel_type',
               extracted_at, source_filename: filename, source_relation, raw_data, record_index
        FROM (SELECT *, {parse_json_expr("raw_data", "OBJECT")} AS j FROM {bronze}))"""


def trim_to_null_expr(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def title_case_expr(expr: str) -> str:
    word_pattern = r"(?s)[^\t-\r -&(-/:-<>-@\[-_{-~]*.?"
    words = f"regexp_extract_all(lower({trim_to_null_expr(expr)}), '{word_pattern}')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), '')"
    )


def clean_sql(bronze: str) -> str:
    label_columns = (
        "complaint_type",
        "complaint_descriptor",
        "status",
        "submission_channel",
    )
    text_columns = (
        "agency_code agency_name resolution_description incident_zip incident_address street_name city "
        "community_board council_district"
    ).split()
    return f"""(
        SELECT * REPLACE (
            trim(complaint_id, ' ') AS complaint_id,
            {", ".join(f"{title_case_expr(column)} AS {column}" for column in label_columns)},
            {", ".join(f"{trim_to_null_expr(column)} AS {column}" for column in text_columns)},
            if(upper(trim(borough, ' ')) IN ('UNSPECIFIED', 'NA', 'N/A'), NULL, {title_case_expr("borough")}) AS borough,
            if(latitude BETWEEN 40.4 AND 41.0, latitude, NULL) AS latitude,
            if(longitude BETWEEN -74.3 AND -73.7, longitude, NULL) AS longitude)
        FROM {flatten_sql(bronze)})"""


def latest(records: str) -> str:
    return f"""(
        SELECT DISTINCT ON (complaint_id) * EXCLUDE (raw_data, record_index) FROM {records}
        WHERE complaint_id IS NOT NULL ORDER BY complaint_id, {NEWEST_FIRST})"""


def staged(bronze: str) -> str:
    return f"(FROM {latest(clean_sql(bronze))} WHERE created_at IS NOT NULL)"


def enriched(complaints: str, run_at: str = AS_OF_LITERAL) -> str:
    return f"""(
        SELECT * EXCLUDE (extracted_at, source_filename, source_relation),
               created_date: created_at::DATE, created_month: created_date - (day(created_at)::INT - 1),
               created_week: created_date - (isodow(created_at)::INT - 1), created_year: year(created_at)::INT,
               created_hour: hour(created_at)::INT, created_day_of_week: strftime(created_at, '%a'),
               response_time_hours: if(closed_at < created_at, NULL, date_diff('hour', created_at, closed_at)),
               response_time_days: if(closed_at < created_at, NULL, closed_at::DATE - created_date),
               is_resolved: ifnull(status IN ({DONE_STATUSES}) AND closed_at IS NOT NULL, false),
               is_open: ifnull(status IN ({ACTIVE_STATUSES}) OR closed_at IS NULL, false),
               days_since_created: {run_at}::DATE - created_date,
               complaint_age_bucket: CASE WHEN days_since_created = 0 THEN 'Same Day'
                                          WHEN days_since_created <= 7 THEN 'Same Week'
                                          WHEN days_since_created <= 30 THEN 'Within Month'
                                          WHEN days_since_created <= 90 THEN 'Within Quarter'
                                          ELSE 'Over Quarter' END,
               has_geolocation: latitude IS NOT NULL AND longitude IS NOT NULL, has_borough: borough IS NOT NULL,
               extracted_at, source_filename, source_relation
        FROM {complaints})"""


def boroughs(complaints: str, run_at: str = AS_OF_LITERAL) -> str:
    return f"""(
        SELECT md5(borough_name) AS borough_sk, *, {run_at} AS dim_loaded_at FROM (
            SELECT DISTINCT borough AS borough_name, borough_code, county_name, population_2020,
                   round(l.area_sq_mi)::BIGINT AS area_sq_mi,
                   if(l.area_sq_mi > 0, round(population_2020 / l.area_sq_mi), NULL)::BIGINT
                       AS population_density_per_sq_mi,
                   l.borough_name IS NULL AS is_missing_metadata
            FROM {complaints} LEFT JOIN borough_lookup l ON borough = l.borough_name WHERE borough <> 'Unknown'
            UNION ALL VALUES ('Unknown', 'UN', 'Unknown', NULL, NULL, NULL, false)))"""


def types(
    complaints: str, run_at: str = AS_OF_LITERAL, lookup: str = "complaint_type_lookup"
) -> str:
    return f"""(
        SELECT md5(complaint_type) AS complaint_type_sk, *, {run_at} AS dim_loaded_at FROM (
            SELECT DISTINCT complaint_type, ifnull(l.category, 'Other') AS category,
                   l.is_quality_of_life IS TRUE AS is_quality_of_life, l.is_emergency IS TRUE AS is_emergency,
                   l.category IS NULL AS is_missing_metadata
            FROM {complaints} LEFT JOIN {lookup} l USING (complaint_type) WHERE complaint_type <> 'Unknown'
            UNION ALL VALUES ('Unknown', 'Other', false, false, false)))"""


def fact(complaints: str, run_at: str = AS_OF_LITERAL) -> str:
    return f"""(
        SELECT complaint_sk: md5(complaint_id), borough_sk: md5(ifnull(borough, 'Unknown')),
               complaint_type_sk: md5(ifnull(complaint_type, 'Unknown')), fct_loaded_at: {run_at},
               * EXCLUDE (complaint_type, complaint_descriptor, street_name, city, borough,
                          source_filename, source_relation)
                 REPLACE (response_time_hours::DECIMAL(18, 2) AS response_time_hours,
                          response_time_days::DECIMAL(18, 2) AS response_time_days)
        FROM {enriched(complaints, run_at)})"""


def percent(numerator: str, denominator: str) -> str:
    return f"((2000 * {numerator} + {denominator}) // (2 * {denominator}) / 10)::DECIMAL(5, 1)"


def summary(
    facts: str, borough_dim: str, type_dim: str, run_at: str = AS_OF_LITERAL
) -> str:
    return f"""(
        SELECT created_date, borough_name, category, total_complaints: count(*),
               resolved_complaints: count(*) FILTER (is_resolved), open_complaints: count(*) FILTER (is_open),
               quality_of_life_complaints: count(*) FILTER (is_quality_of_life),
               emergency_complaints: count(*) FILTER (is_emergency),
               pct_resolved: {percent("resolved_complaints", "total_complaints")},
               median_response_hours: quantile_cont(response_time_hours::DOUBLE, 0.5)::DECIMAL(18, 1),
               p90_response_hours: quantile_cont(response_time_hours::DOUBLE, 0.9)::DECIMAL(18, 1),
               max_response_hours: max(response_time_hours), report_loaded_at: {run_at}
        FROM {facts} JOIN {borough_dim} USING (borough_sk) JOIN {type_dim} USING (complaint_type_sk)
        GROUP BY created_date, borough_name, category)"""


def history(states: str) -> str:
    """Return SQL that builds SCD Type 2 versions from each complaint's state at every ``valid_from`` snapshot."""
    return f"""(
        SELECT complaint_id, {TRACKED_COLUMNS}, md5(complaint_id || '|' || valid_from) AS scd_id, valid_from AS updated_at,
               valid_from, lead(valid_from) OVER (PARTITION BY complaint_id ORDER BY valid_from) AS valid_to
        FROM (FROM {states} QUALIFY json_array({TRACKED_COLUMNS})::VARCHAR IS DISTINCT FROM
                  lag(json_array({TRACKED_COLUMNS})::VARCHAR) OVER (PARTITION BY complaint_id ORDER BY valid_from)))"""


def _states_per_load_sql(records: str) -> str:
    """Return SQL for each complaint's latest state as of every load containing it, using all loads up to then."""
    return f"""(
        SELECT DISTINCT ON (complaint_id, valid_from) *
        FROM (SELECT DISTINCT complaint_id, extracted_at AS valid_from FROM {records})
        JOIN {records} USING (complaint_id)
        WHERE extracted_at <= valid_from ORDER BY complaint_id, valid_from, {NEWEST_FIRST})"""


def replay_history_sql(bronze: str) -> str:
    return history(_states_per_load_sql(flatten_sql(bronze)))


# CTEs for the models over all of bronze, used as a prefix by other statements.
WITH_MODELS = f"""
WITH staged AS {staged(BRONZE)},
enriched AS {enriched("staged")},
boroughs AS {boroughs("staged")},
types AS {types("staged")},
fact AS {fact("staged")},
summary AS {summary("fact", "boroughs", "types")},
described AS (
    SELECT e.*, category, is_emergency FROM enriched e
    JOIN types t ON t.complaint_type = ifnull(e.complaint_type, 'Unknown'))
"""

# WITH_MODELS plus staged_N, delta_N and merged_N for the three monthly runs.
WITH_RUNS = f"{WITH_MODELS}, merged_0 AS (FROM fact LIMIT 0)" + "".join(
    f""",
    staged_{run} AS {staged(bronze)},
    delta_{run} AS (
        FROM {fact(f"staged_{run}", run_at)}
        WHERE extracted_at > (SELECT ifnull(max(extracted_at), '-infinity') FROM merged_{run - 1})),
    merged_{run} AS (FROM merged_{run - 1} ANTI JOIN delta_{run} USING (complaint_id) UNION ALL FROM delta_{run})
    """
    for run, (bronze, run_at) in enumerate(
        zip(BRONZE_BY_RUN, RUN_TIMESTAMP_LITERALS, strict=True), start=1
    )
)

WITH_HISTORY = f"""
WITH records AS {flatten_sql(BRONZE)},
states AS {_states_per_load_sql("records")},
history AS {history("states")}
"""
