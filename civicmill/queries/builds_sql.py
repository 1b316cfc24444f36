"""DuckDB SQL for the results of `civicmill.queries.builds`."""

from civicmill.queries.assurance_sql import (
    dimension_checks_sql,
    enriched_checks_sql,
    fact_checks_sql,
    source_checks_sql,
    staging_checks_sql,
    summary_checks_sql,
)
from civicmill.queries.common_sql import (
    BRONZE,
    BRONZE_BY_RUN,
    RUN_TIMESTAMP_LITERALS,
    WITH_MODELS,
    WITH_RUNS,
    boroughs,
    explode_json_array_sql,
    enriched,
    fact,
    flatten_sql,
    history,
    latest,
    replay_history_sql,
    staged,
    summary,
    types,
)
from civicmill.queries.ingestion_sql import WITH_PAGES


def _checks_pass_expr(results: str) -> str:
    return f"NOT EXISTS (FROM {results} WHERE failures > 0 AND severity = 'error')"


def _gated_run_sql(n: int, bronze: str, clock: str) -> str:
    """Return the CTEs for run ``n``. The fact merge and snapshot are skipped if an earlier stage has an error."""
    return f""",
    staged_{n} AS {staged(bronze)},
    enriched_{n} AS {enriched(f"staged_{n}", clock)},
    boroughs_{n} AS {boroughs(f"staged_{n}")},
    types_{n} AS {types(f"staged_{n}")},
    early_{n} AS (
        SELECT 1 AS step, * FROM ({staging_checks_sql(f"staged_{n}")})
        UNION ALL SELECT 2, * FROM ({enriched_checks_sql(f"enriched_{n}")})
        UNION ALL SELECT 3, * FROM ({dimension_checks_sql(f"boroughs_{n}", f"types_{n}")})),
    delta_{n} AS (
        FROM {fact(f"staged_{n}", clock)} WHERE {_checks_pass_expr(f"early_{n}")}
        AND extracted_at > (SELECT ifnull(max(extracted_at), '-infinity') FROM merged_{n - 1})),
    merged_{n} AS (FROM merged_{n - 1} ANTI JOIN delta_{n} USING (complaint_id) UNION ALL FROM delta_{n}),
    summary_{n} AS {summary(f"merged_{n}", f"boroughs_{n}", f"types_{n}")},
    results_{n} AS (
        FROM early_{n}
        UNION ALL SELECT 4, * FROM ({fact_checks_sql(f"merged_{n}", f"boroughs_{n}", f"types_{n}", f"staged_{n}")})
        UNION ALL SELECT 5, * FROM ({summary_checks_sql(f"summary_{n}")})),
    states_{n} AS (
        FROM states_{n - 1} UNION ALL BY NAME
        SELECT *, {clock} AS valid_from FROM {latest(flatten_sql(bronze))} WHERE {_checks_pass_expr(f"results_{n}")}),
    sizes_{n}(step, stage, size) AS (
        SELECT 1, 'staging', count(*) FROM staged_{n}
        UNION ALL SELECT 2, 'enriched', count(*) FROM enriched_{n}
        UNION ALL SELECT 3, 'dimensions', count(*) + (SELECT count(*) FROM types_{n}) FROM boroughs_{n}
        UNION ALL SELECT 4, 'fact', count(*) FROM merged_{n}
        UNION ALL SELECT 5, 'summary', count(*) FROM summary_{n}
        UNION ALL SELECT 6, 'history', count(*) FROM {history(f"states_{n}")}),
    stages_{n} AS (
        SELECT {clock} AS run_at, step, stage, size, count(*) FILTER (failures > 0) AS failed,
               count(*) FILTER (failures > 0 AND severity = 'error') AS errors
        FROM sizes_{n} LEFT JOIN results_{n} USING (step) GROUP BY ALL)
    """


TRANSFORM_RUN = f"""{WITH_MODELS},
merged_0 AS (FROM fact LIMIT 0),
states_0 AS (SELECT complaint_id FROM fact LIMIT 0)
{"".join(map(_gated_run_sql, (1, 2, 3), BRONZE_BY_RUN, RUN_TIMESTAMP_LITERALS))}
SELECT run_at, stage,
       CASE WHEN blocked THEN 'skipped' WHEN errors > 0 THEN 'error' WHEN failed > 0 THEN 'warn' ELSE 'pass' END
           AS result,
       if(blocked, NULL, size) AS stage_rows, if(blocked, NULL, failed) AS failed_checks
FROM (SELECT *, sum(errors) OVER (PARTITION BY run_at ORDER BY step) > errors AS blocked
      FROM (FROM stages_1 UNION ALL FROM stages_2 UNION ALL FROM stages_3))
"""

TRANSFORM_RESUME = f"{WITH_RUNS} FROM {summary('merged_3', 'boroughs', 'types')}"

API_TO_DASHBOARD = f"""{WITH_PAGES},
loaded AS (
    SELECT raw_data, dense_rank() OVER (ORDER BY received_at, run_id, page_offset) AS filename,
           TIMESTAMP '2026-05-01 05:00' AS extracted_at, 'S3' AS source_relation, record_index
    FROM landed),
staged AS {staged("loaded")},
enriched AS {enriched("staged")},
results AS ({staging_checks_sql("staged")} UNION ALL {enriched_checks_sql("enriched")})
FROM {summary(fact("staged"), boroughs("staged"), types("staged"))} WHERE {_checks_pass_expr("results")}
"""

LANDING_TO_FACT_MERGE = f"""{WITH_MODELS},
enlarged AS (
    FROM {BRONZE} UNION ALL
    SELECT raw_data, filename, TIMESTAMP '2026-05-09 05:00', 'S3', record_index
    FROM {explode_json_array_sql("(FROM landed_files ANTI JOIN complaints_raw USING (filename))", "content")})
SELECT complaint_id, if(held.complaint_sk IS NULL, 'insert', 'update') AS change_type, held.status AS previous_status,
       f.status, f.borough_sk, f.complaint_type_sk, f.created_at, f.closed_at, f.response_time_hours, f.is_resolved,
       f.days_since_created, f.extracted_at
FROM {fact(staged("enlarged"), "TIMESTAMP '2026-05-09 06:00'")} f LEFT JOIN fact held USING (complaint_id)
WHERE f.extracted_at > (SELECT ifnull(max(extracted_at), '-infinity') FROM fact)
"""

PUBLISH_LAYERS = WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{relation}' AS relation, '{kind}' AS kind, count(*) AS row_count,
               {column_count} AS column_count FROM {source}"""
    for layer, relation, kind, source, column_count in (
        ("bronze", "complaints_raw", "table", "complaints_raw", 4),
        ("silver", "flatten_complaints", "view", "complaints_raw", 23),
        ("silver", "stage_complaints", "view", "staged", 23),
        ("silver", "enrich_complaints", "view", "enriched", 37),
        ("silver", "borough_lookup", "table", "borough_lookup", 5),
        ("silver", "complaint_type_lookup", "table", "complaint_type_lookup", 4),
        ("gold", "dim_borough", "table", "boroughs", 9),
        ("gold", "dim_complaint_type", "table", "types", 7),
        ("gold", "fact", "table", "fact", 34),
        ("gold", "daily_summary", "table", "summary", 13),
    )
)


def _per_model_run_sql(n: int, bronze: str, clock: str) -> str:
    """Return the CTEs for run ``n`` with each model's upstream dependencies. An upstream error skips the model."""
    through_staging = "'complaints_raw', 'stage_complaints'"
    fact_upstream = (
        f"{through_staging}, 'enrich_complaints', 'borough_lookup', 'complaint_type_lookup', "
        "'dim_borough', 'dim_complaint_type'"
    )
    return f""",
    staged_{n} AS {staged(bronze)},
    enriched_{n} AS {enriched(f"staged_{n}", clock)},
    boroughs_{n} AS {boroughs(f"staged_{n}")},
    types_{n} AS {types(f"staged_{n}")},
    early_{n} AS (
        {source_checks_sql()} UNION ALL {staging_checks_sql(f"staged_{n}")} UNION ALL {enriched_checks_sql(f"enriched_{n}")}
        UNION ALL {dimension_checks_sql(f"boroughs_{n}", f"types_{n}")}),
    delta_{n} AS (
        FROM {fact(f"staged_{n}", clock)} WHERE {_checks_pass_expr(f"early_{n}")}
        AND extracted_at > (SELECT ifnull(max(extracted_at), '-infinity') FROM merged_{n - 1})),
    merged_{n} AS (FROM merged_{n - 1} ANTI JOIN delta_{n} USING (complaint_id) UNION ALL FROM delta_{n}),
    summary_{n} AS {summary(f"merged_{n}", f"boroughs_{n}", f"types_{n}")},
    results_{n} AS (
        FROM early_{n} UNION ALL {fact_checks_sql(f"merged_{n}", f"boroughs_{n}", f"types_{n}", f"staged_{n}")}
        UNION ALL {summary_checks_sql(f"summary_{n}")}),
    states_{n} AS (FROM states_{n - 1} UNION ALL BY NAME SELECT *, {clock} AS valid_from FROM {latest(flatten_sql(bronze))}),
    sizes_{n}(model, above, size) AS (
        SELECT 'complaints_raw', [], count(*) FROM {bronze}
        UNION ALL SELECT 'borough_lookup', [], count(*) FROM borough_lookup
        UNION ALL SELECT 'complaint_type_lookup', [], count(*) FROM complaint_type_lookup
        UNION ALL SELECT 'flatten_complaints', ['complaints_raw'], count(*) FROM {bronze}
        UNION ALL SELECT 'history', ['complaints_raw'], count(*) FROM {history(f"states_{n}")}
        UNION ALL SELECT 'stage_complaints', ['complaints_raw'], count(*) FROM staged_{n}
        UNION ALL SELECT 'enrich_complaints', [{through_staging}], count(*) FROM enriched_{n}
        UNION ALL SELECT 'dim_borough', [{through_staging}, 'borough_lookup'], count(*) FROM boroughs_{n}
        UNION ALL SELECT 'dim_complaint_type', [{through_staging}, 'complaint_type_lookup'], count(*) FROM types_{n}
        UNION ALL SELECT 'fact', [{fact_upstream}], count(*) FROM merged_{n}
        UNION ALL SELECT 'daily_summary', [{fact_upstream}, 'fact'], count(*) FROM summary_{n}),
    models_{n} AS (
        SELECT {clock} AS run_at, model, above, size, count(failures) AS checks,
               count(*) FILTER (failures > 0) AS failed, count(*) FILTER (failures > 0 AND severity = 'error') AS errors
        FROM sizes_{n} LEFT JOIN results_{n} USING (model) GROUP BY ALL)
    """


BUILD_ALL_MODELS = f"""{WITH_MODELS},
merged_0 AS (FROM fact LIMIT 0),
states_0 AS (SELECT complaint_id FROM fact LIMIT 0)
{"".join(map(_per_model_run_sql, (1, 2, 3), BRONZE_BY_RUN, RUN_TIMESTAMP_LITERALS))}
SELECT run_at, model,
       CASE WHEN blocked THEN 'skipped' WHEN errors > 0 THEN 'error' WHEN failed > 0 THEN 'warn' ELSE 'pass' END
           AS result,
       if(blocked, NULL, size) AS model_rows, if(blocked, NULL, checks) AS checks_run,
       if(blocked, NULL, failed) AS failed_checks
FROM (SELECT *, list_has_any(above, list(model) FILTER (errors > 0) OVER (PARTITION BY run_at)) AS blocked
      FROM (FROM models_1 UNION ALL FROM models_2 UNION ALL FROM models_3))
"""

_IS_WITHDRAWN = "extracted_at::DATE BETWEEN DATE '2026-04-10' AND DATE '2026-04-16'"
REMAINING_BRONZE = f"(FROM {BRONZE} WHERE NOT {_IS_WITHDRAWN})"


def _row_counts_by_id_sql(relation: str) -> str:
    return f"(SELECT trim(complaint_id, ' ') AS id, count(*) AS n FROM {relation} GROUP BY id)"


WITHDRAW_LOADS = f"""
SELECT w.id AS complaint_id, w.n AS withdrawn_rows,
       CASE WHEN a.complaint_id IS NULL AND b.complaint_id IS NOT NULL THEN 'removed'
            WHEN b.complaint_id IS NULL AND a.complaint_id IS NOT NULL THEN 'restored'
            WHEN a IS DISTINCT FROM b THEN 'reverted' ELSE 'none' END AS effect,
       a.status, a.extracted_at, ifnull(hb.n, 0) AS versions_before, ifnull(ha.n, 0) AS versions_after
FROM {_row_counts_by_id_sql(flatten_sql(f"(FROM {BRONZE} WHERE {_IS_WITHDRAWN})"))} w
LEFT JOIN {fact(staged(BRONZE))} b ON b.complaint_id = w.id
LEFT JOIN {fact(staged(REMAINING_BRONZE))} a ON a.complaint_id = w.id
LEFT JOIN {_row_counts_by_id_sql(replay_history_sql(BRONZE))} hb ON hb.id = w.id
LEFT JOIN {_row_counts_by_id_sql(replay_history_sql(REMAINING_BRONZE))} ha ON ha.id = w.id
WHERE w.id IS NOT NULL
"""
