"""DuckDB reference SQL for the queries in ``archive``."""

from starassay.queries.shared_sql import (
    IN_2023,
    ARCHIVE_LINE_CTES,
    EVENT_LOG_CTE,
    as_json,
    build_query,
)

SCAN_EVENT_SHARDS = build_query(
    EVENT_LOG_CTE,
    f"""SELECT format, day, count(*) AS n_rows, count(*) FILTER (type = 'WatchEvent') AS n_stars,
        count(DISTINCT actor) AS n_actors, count(DISTINCT repo) AS n_repos,
        count(*) - count(org) AS null_orgs, count(*) - count(payload) AS null_payloads,
        min(created_at) AS first_at, max(created_at) AS last_at
    FROM log, (VALUES ('parquet'), ('json')) AS formats(format) WHERE {IN_2023} GROUP BY ALL""",
)

INGEST_ARCHIVE_LINES = build_query(ARCHIVE_LINE_CTES, "FROM delivered")

QUARANTINE_ARCHIVE_LINES = build_query(
    ARCHIVE_LINE_CTES,
    """SELECT line_id, file_name, coalesce(fault, 'superseded') AS reason, line
    FROM checked_lines ANTI JOIN delivered USING (line_id)""",
)

MERGE_DELIVERED_EVENTS = build_query(
    EVENT_LOG_CTE,
    ARCHIVE_LINE_CTES,
    """fates AS (
        SELECT day, repo, if(id IN (SELECT id FROM delivered), 'removed', 'kept') AS fate FROM log
        UNION ALL
        SELECT day, repo, if(id IN (SELECT id FROM log), 'updated', 'inserted') FROM delivered
    )""",
    """SELECT day, count(*) FILTER (fate IN ('removed', 'kept')) AS rows_before,
        count(*) FILTER (fate = 'removed') AS rows_removed,
        count(*) FILTER (fate = 'updated') AS rows_updated,
        count(*) FILTER (fate = 'inserted') AS rows_inserted,
        count(*) FILTER (fate <> 'removed') AS rows_after,
        count(*) FILTER (fate <> 'removed' AND repo IS NULL) AS null_repos_after
    FROM fates GROUP BY ALL""",
)

AUDIT_ARCHIVE_SHARDS = build_query(
    EVENT_LOG_CTE,
    """calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM log
    )""",
    f"""SELECT day, count(id) AS n_rows, count(id) - count(DISTINCT id) AS repeated_rows,
        count(DISTINCT id) FILTER (first_day < day) AS seen_earlier,
        count(id) FILTER (created_at::DATE < day) AS late_rows,
        count(id) - count(actor) AS null_logins, count(id) - count(repo) AS null_repos,
        count(id) - count({as_json("payload", "OBJECT")}) AS bad_payloads,
        count(DISTINCT hour(created_at)) FILTER (created_at::DATE = day) AS hours_covered
    FROM calendar
        LEFT JOIN (SELECT *, min(day) OVER (PARTITION BY id) AS first_day FROM log) USING (day)
    GROUP BY ALL""",
)

IDENTITY_RENAMES = build_query(
    EVENT_LOG_CTE,
    """used AS (
        SELECT kind, entity_id, name, min(created_at) AS first_seen, max(created_at) AS last_seen,
            count(*) AS n
        FROM (
            SELECT 'actor' AS kind, actor_id AS entity_id, actor AS name, created_at FROM log
            UNION ALL SELECT 'repo', repo_id, repo, created_at FROM log
        ) WHERE entity_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
    )""",
    """SELECT *, first(name) OVER (
        PARTITION BY kind, entity_id ORDER BY last_seen DESC, name DESC) AS current_name
    FROM used QUALIFY count(*) OVER (PARTITION BY kind, entity_id) > 1""",
)
