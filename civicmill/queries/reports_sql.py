"""DuckDB SQL for the results of `civicmill.queries.reports`."""

from civicmill.queries.common_sql import (
    ACTIVE_STATUSES,
    AS_OF_LITERAL,
    DONE_STATUSES,
    WITH_HISTORY,
    WITH_MODELS,
    percent,
    title_case_expr,
    trim_to_null_expr,
)

COMPLAINTS_PER_CAPITA = f"""{WITH_MODELS}
SELECT borough_name, population_2020, count(*) AS total_complaints,
       (round(total_complaints * 1e7 / nullif(population_2020, 0)) / 100)::DECIMAL(18, 2) AS complaints_per_100k
FROM fact JOIN boroughs USING (borough_sk) GROUP BY 1, 2 HAVING population_2020 IS NOT NULL
ORDER BY 4 DESC NULLS FIRST
"""

MEDIAN_RESPONSE_BY_CATEGORY = f"""{WITH_MODELS}
SELECT category, count(*) AS complaints, median(response_time_hours) AS median_hours
FROM described WHERE is_resolved GROUP BY 1 ORDER BY 3 DESC NULLS FIRST
"""

MONTHLY_TREND = f"""{WITH_MODELS}
SELECT created_month AS month, count(*) AS complaints,
       {percent("count(*) FILTER (is_resolved)", "complaints")} AS pct_resolved
FROM enriched GROUP BY 1 ORDER BY 1
"""

DASHBOARD_METRICS = f"""{WITH_MODELS},
members AS (
    SELECT is_resolved, is_open, unnest(['all', 'borough', 'category', 'day']) AS breakdown,
           unnest(['All', ifnull(borough, 'Unknown'), category, created_date::VARCHAR]) AS member
    FROM described)
SELECT breakdown, member, count(*) AS complaints, count(*) FILTER (is_resolved) AS resolved_complaints,
       count(*) FILTER (is_open) AS open_complaints, {percent("resolved_complaints", "complaints")} AS pct_resolved,
       {percent("complaints", "(SELECT count(*) FROM staged)")} AS pct_of_total
FROM members GROUP BY 1, 2
"""

DAILY_TREND_SPIKES = f"""{WITH_MODELS},
days AS (
    SELECT s.*, ifnull(p.total_complaints, 0) AS volume
    FROM (SELECT created_date, borough_name, category, total_complaints, unnest(range(29))::INT AS back FROM summary) s
    LEFT JOIN summary p
        ON p.created_date = s.created_date - back AND p.borough_name = s.borough_name AND p.category = s.category)
SELECT created_date, borough_name, category, total_complaints, avg(volume) FILTER (back < 7) AS mean_7d,
       avg(volume) FILTER (back > 0) AS baseline_mean, stddev_pop(volume) FILTER (back > 0) AS baseline_sd,
       total_complaints >= 5 AND total_complaints > round(baseline_mean + 3 * baseline_sd, 9) AS is_spike
FROM days GROUP BY 1, 2, 3, 4
"""

AGENCY_SCORECARD = f"""{WITH_MODELS},
cards AS (
    SELECT created_month, ifnull(agency_code, 'Unknown') AS agency_code, count(*) AS complaints,
           count(*) FILTER (is_resolved) AS resolved_complaints, count(*) FILTER (is_open) AS open_complaints,
           resolved_complaints / complaints AS resolved_share,
           quantile_cont(response_time_hours, 0.5) FILTER (is_resolved) AS median_hours,
           quantile_cont(response_time_hours, 0.9) FILTER (is_resolved) AS p90_hours
    FROM enriched GROUP BY 1, 2)
SELECT *, if(median_hours IS NULL, NULL, 1 + (
    SELECT count(*) FROM cards o WHERE o.created_month = c.created_month AND o.median_hours < c.median_hours))::INT
    AS speed_rank
FROM cards c
"""

BOROUGH_SERVICE_GAP = f"""{WITH_MODELS},
judged AS (
    SELECT *, if(is_resolved AND response_time_hours <= 72, 0, 1) AS late FROM enriched WHERE days_since_created > 7)
SELECT ifnull(borough, 'Unknown') AS borough_name, count(*) AS complaints, sum(late)::BIGINT AS late_complaints,
       sum(rate) AS expected_late, late_complaints / nullif(expected_late, 0) AS late_ratio
FROM (SELECT *, avg(late) OVER (PARTITION BY ifnull(complaint_type, 'Unknown')) AS rate FROM judged) GROUP BY 1
"""

HOUR_WEEKDAY_PROFILE = f"""{WITH_MODELS},
slots AS (
    SELECT *, unnest(range(24))::INT AS created_hour FROM (
        SELECT DISTINCT category, unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS created_day_of_week
        FROM described))
SELECT category, created_day_of_week, created_hour, count(complaint_id) AS complaints,
       complaints / sum(complaints) OVER (PARTITION BY category) AS share,
       complaints = max(complaints) OVER (PARTITION BY category) AS is_peak
FROM slots LEFT JOIN described USING (category, created_day_of_week, created_hour) GROUP BY 1, 2, 3
"""

CHANNEL_MIX = f"""{WITH_MODELS},
filed AS (SELECT * REPLACE (ifnull(submission_channel, 'Unknown') AS submission_channel) FROM enriched)
SELECT created_week, submission_channel, count(*) AS complaints,
       complaints / sum(complaints) OVER (PARTITION BY created_week) AS share,
       (SELECT avg((p.submission_channel = f.submission_channel)::INT) FROM filed p
        WHERE p.created_week = f.created_week - 7) AS previous_share,
       avg(has_geolocation::INT) AS geolocated_share, avg(has_borough::INT) AS borough_share
FROM filed f GROUP BY 1, 2
"""

TOP_TYPES_BY_BOARD = f"""{WITH_MODELS}
SELECT community_board,
       (row_number() OVER (PARTITION BY community_board ORDER BY count(*) DESC, complaint_type))::INT AS type_rank,
       complaint_type, count(*) AS complaints,
       complaints / sum(complaints) OVER (PARTITION BY community_board) AS share,
       share * sum(complaints) OVER () / sum(complaints) OVER (PARTITION BY complaint_type) AS lift
FROM staged WHERE community_board IS NOT NULL AND complaint_type IS NOT NULL
GROUP BY community_board, complaint_type QUALIFY type_rank <= 5
"""

BACKLOG_AGEING = f"""{WITH_MODELS}
SELECT ifnull(agency_code, 'Unknown') AS agency_code, complaint_age_bucket, count(*) AS open_complaints,
       count(*) FILTER (is_emergency) AS emergency_complaints, avg(days_since_created) AS mean_age_days,
       first(complaint_id ORDER BY created_at, complaint_id) AS oldest_id
FROM described WHERE is_open GROUP BY 1, 2
"""

BACKLOG_DAILY = f"""{WITH_MODELS},
spans AS (
    SELECT ifnull(borough, 'Unknown') AS borough_name, created_date AS opens,
           if(is_resolved, greatest(closed_at::DATE, created_date), 'infinity'::DATE) AS closes, count(*) AS n
    FROM enriched GROUP BY ALL)
SELECT borough_name, calendar_day, sum(if(opens = calendar_day, n, 0))::BIGINT AS opened,
       sum(if(closes = calendar_day, n, 0))::BIGINT AS closed,
       sum(if(opens <= calendar_day AND closes > calendar_day, n, 0))::BIGINT AS backlog
FROM (SELECT *, unnest(generate_series((SELECT min(opens) FROM spans), DATE '2026-05-01', INTERVAL 1 DAY))::DATE
                AS calendar_day FROM spans)
GROUP BY ALL
"""

SLOW_OUTLIERS = f"""{WITH_MODELS},
timed AS (
    SELECT complaint_id, ifnull(complaint_type, 'Unknown') AS complaint_type, agency_code, response_time_hours
    FROM enriched WHERE is_resolved AND response_time_hours IS NOT NULL),
limits AS (
    SELECT complaint_type,
           4 * quantile_cont(response_time_hours, 0.75) - 3 * quantile_cont(response_time_hours, 0.25) AS limit_hours
    FROM timed GROUP BY 1 HAVING count(*) >= 20)
FROM timed JOIN limits USING (complaint_type) WHERE response_time_hours > limit_hours
"""

RESOLUTION_CURVE = f"""{WITH_MODELS},
waits AS (
    SELECT category, response_time_days AS duration_days, true AS ended FROM described
    WHERE is_resolved AND response_time_days IS NOT NULL
    UNION ALL SELECT category, days_since_created, false FROM described WHERE is_open AND days_since_created >= 0),
steps AS (
    SELECT category, duration_days,
           (SELECT count(*) FROM waits o WHERE o.category = w.category AND o.duration_days >= w.duration_days)
               AS at_risk,
           count(*) AS resolved
    FROM waits w WHERE ended GROUP BY 1, 2)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY category ORDER BY duration_days) AS unresolved_share
FROM steps
"""

RESOLUTION_TEMPLATES = rf"""{WITH_MODELS},
answers AS (
    SELECT ifnull(agency_code, 'Unknown') AS agency_code, response_time_hours,
           trim(regexp_replace(regexp_replace(lower(resolution_description), '[0-9]+', '#', 'g'),
                               '[ \t-\r]+', ' ', 'g'), ' ') AS template
    FROM enriched WHERE is_resolved AND resolution_description IS NOT NULL)
SELECT agency_code, template, count(*) AS complaints,
       complaints / sum(complaints) OVER (PARTITION BY agency_code) AS share, avg(response_time_hours) AS mean_hours
FROM answers GROUP BY 1, 2 QUALIFY complaints >= 2
"""

_WITH_CLEAN_HISTORY = f"""{WITH_HISTORY},
versions AS (
    SELECT complaint_id, valid_from, valid_to, {title_case_expr("status")} AS status, {trim_to_null_expr("agency_code")} AS agency
    FROM history)
"""

STATUS_AT_WEEK_START = f"""{_WITH_CLEAN_HISTORY},
mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(extracted_at)), max(extracted_at), INTERVAL 7 DAY)) AS moment
    FROM complaints_raw)
SELECT moment::DATE AS week_start, ifnull(agency, 'Unknown') AS agency_code, ifnull(status, 'Unknown') AS status,
       count(*) AS complaints
FROM versions JOIN mondays ON valid_from <= moment AND moment < ifnull(valid_to, 'infinity') GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""{_WITH_CLEAN_HISTORY},
spells AS (
    SELECT complaint_id, valid_from, ifnull(status, 'Unknown') AS held FROM versions
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY complaint_id ORDER BY valid_from)),
moves AS (
    SELECT held AS from_status, lead(held) OVER w AS to_status,
           epoch_us(lead(valid_from) OVER w - valid_from) / 3600e6 AS duration
    FROM spells WINDOW w AS (PARTITION BY complaint_id ORDER BY valid_from))
SELECT from_status, to_status, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_status) AS share, median(duration) AS median_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

AGENCY_REASSIGNMENTS = f"""{_WITH_CLEAN_HISTORY}
SELECT earlier[-1] AS from_agency, agency AS to_agency, count(*) AS handovers,
       count(DISTINCT complaint_id) AS complaints, count(*) FILTER (list_contains(earlier, agency)) AS bounces
FROM (SELECT *, list(agency) OVER (PARTITION BY complaint_id ORDER BY valid_from
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM versions WHERE agency IS NOT NULL)
WHERE earlier[-1] <> agency GROUP BY 1, 2
"""

AGENCY_HOLDING_TIME = f"""{_WITH_CLEAN_HISTORY},
held AS (
    SELECT complaint_id, ifnull(v.agency, 'Unknown') AS holder, holder <> ifnull(now.agency, 'Unknown') AS passed,
           greatest(epoch_us(ifnull(v.valid_to, {AS_OF_LITERAL})) - epoch_us(v.valid_from), 0) / 3600e6 AS duration
    FROM versions v JOIN versions now USING (complaint_id) WHERE now.valid_to IS NULL AND v.status IN ({ACTIVE_STATUSES}))
SELECT holder AS agency_code, count(DISTINCT complaint_id) AS complaints, sum(duration) AS held_hours,
       count(DISTINCT complaint_id) FILTER (passed) AS passed_on_complaints,
       sum(duration * passed::INT) AS passed_on_hours
FROM held GROUP BY holder
"""

REOPENED_COMPLAINTS = f"""{_WITH_CLEAN_HISTORY},
reopenings AS (
    FROM versions WHERE status IN ({DONE_STATUSES}, {ACTIVE_STATUSES})
    QUALIFY status IN ({ACTIVE_STATUSES}) AND lag(status) OVER (PARTITION BY complaint_id ORDER BY valid_from) IN ({DONE_STATUSES}))
SELECT complaint_id, count(*) AS reopenings, min(r.valid_from) AS first_reopened_at,
       max(r.valid_from) AS last_reopened_at, v.status AS current_status
FROM reopenings r JOIN versions v USING (complaint_id) WHERE v.valid_to IS NULL GROUP BY ALL
"""

_WITH_ADDRESSES = f"""{WITH_MODELS},
located AS (SELECT *, upper(incident_address) AS address FROM enriched WHERE incident_address IS NOT NULL)
"""

REPEAT_ADDRESSES = f"""{_WITH_ADDRESSES},
spans AS (
    SELECT *, created_date - (dense_rank() OVER (PARTITION BY address ORDER BY created_date))::INT AS streak,
           count(*) OVER (PARTITION BY address ORDER BY epoch_us(created_at)
                          RANGE BETWEEN CURRENT ROW AND 168 * 3600000000 - 1 FOLLOWING) AS in_span
    FROM located)
SELECT address, count(*) AS complaints, count(DISTINCT complaint_type) AS distinct_types,
       count(DISTINCT created_date) AS active_days, max(streak_days) AS longest_streak_days, max(in_span) AS peak_7d
FROM (SELECT *, count(DISTINCT created_date) OVER (PARTITION BY address, streak) AS streak_days FROM spans)
GROUP BY address HAVING complaints >= 3
"""

RECURRENCE_AFTER_CLOSURE = f"""{_WITH_ADDRESSES},
filings AS (SELECT address, complaint_type, created_at, min(complaint_id) AS id FROM located GROUP BY ALL)
SELECT complaint_id, c.address, c.complaint_type, closed_at,
       if(f.created_at <= closed_at + INTERVAL 720 HOUR, id, NULL) AS next_id,
       if(next_id IS NULL, NULL, f.created_at) AS next_created_at
FROM located c ASOF LEFT JOIN filings f
    ON f.address = c.address AND f.complaint_type = c.complaint_type AND closed_at < f.created_at
WHERE c.complaint_type IS NOT NULL AND is_resolved AND response_time_hours IS NOT NULL
"""

_WITH_CELLS = f"""{WITH_MODELS},
counts AS (
    SELECT floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x, category,
           count(*) AS n, count(*) FILTER (is_open) AS still_open
    FROM described WHERE has_geolocation GROUP BY ALL)
"""
_ADJACENT_CELLS_CONDITION = "b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1"

# Find connected components by propagating the minimum node label along links(a, b) until convergence.
_COMPONENT_LABELS_CTE = """
labels AS (
    WITH RECURSIVE spread(node, label) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT links.b, min(spread.label)
        FROM spread JOIN links ON links.a = spread.node JOIN recurring.spread known ON known.node = links.b
        WHERE spread.label < known.label GROUP BY links.b)
    FROM spread)
"""

GRID_DENSITY = f"""{_WITH_CELLS}
SELECT cell_y, cell_x, sum(n)::BIGINT AS complaints, sum(still_open)::BIGINT AS open_complaints,
       first(category ORDER BY n DESC, category) AS top_category,
       (SELECT sum(n) FROM counts b WHERE {_ADJACENT_CELLS_CONDITION})::BIGINT AS nearby_complaints
FROM counts a GROUP BY 1, 2
"""

HOTSPOT_REGIONS = f"""{_WITH_CELLS},
nodes AS (
    SELECT *, row_number() OVER (ORDER BY category, cell_y, cell_x) AS node FROM counts
    QUALIFY n > median(n) OVER (PARTITION BY category)),
links AS (SELECT a.node AS a, b.node AS b FROM nodes a JOIN nodes b ON a.category = b.category AND {_ADJACENT_CELLS_CONDITION}),
{_COMPONENT_LABELS_CTE}
SELECT category, arg_min(cell_y, node) AS cell_y, arg_min(cell_x, node) AS cell_x, count(*) AS cells,
       sum(n)::BIGINT AS complaints, max(n) AS peak_complaints
FROM nodes JOIN labels USING (node) GROUP BY category, label
"""

INCIDENT_CLUSTERS = f"""{WITH_MODELS},
nodes AS (
    SELECT complaint_id, complaint_type, created_at, floor(latitude * 1000)::INT AS cell_y,
           floor(longitude * 1000)::INT AS cell_x, row_number() OVER (ORDER BY created_at, complaint_id) AS node
    FROM staged),
links AS (
    SELECT a.node AS a, b.node AS b
    FROM (SELECT *, created_at::DATE + unnest([-1, 0, 1]) AS near_day FROM nodes) a
    JOIN nodes b ON a.complaint_type = b.complaint_type AND near_day = b.created_at::DATE
    WHERE {_ADJACENT_CELLS_CONDITION} AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 3600000000),
{_COMPONENT_LABELS_CTE}
SELECT own.complaint_id, earliest.complaint_id AS incident_id, count(*) OVER (PARTITION BY label) AS incident_size,
       earliest.created_at AS incident_started_at
FROM nodes own JOIN labels USING (node) JOIN nodes earliest ON earliest.node = label
"""
